"""Near duplicates by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.components import components
from tidewell.llm.text import text_or_empty
from tidewell.operators.lineage import materialize

SEED = 42
BITS = 64
#: Shingle hashes whose bits are counted at once: bounds the memory of a very long text.
BLOCK = 1 << 16


def fingerprint(text: str, words_per_shingle: int) -> int:
    """The SimHash of a text: bit by bit, the majority over its shingles' XXH64 hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words])[:n].tolist()
    ends = (ends[-n:] - 1).tolist()
    joined = b" ".join(words)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, BLOCK):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts[at : at + BLOCK], ends[at : at + BLOCK])),
            dtype="<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > n).tolist())


def fingerprints(text: Column, words_per_shingle: int) -> Column:
    """``fingerprint`` of each text, as a long with the same 64 bits."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.array([fingerprint(t, words_per_shingle) for t in texts], dtype=np.uint64)
            yield pd.Series(found.view(np.int64))

    return of(text)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def covering_masks(max_bits: int) -> list[int]:
    """Masks such that any ``max_bits`` positions or fewer are all blank in at least one of them.

    Each position has a nonzero vector of ``max_bits + 1`` bits; mask v shows the
    positions whose vector has an odd product with v.  Fewer equations than
    unknowns always leave a nonzero v that blanks every differing position, so
    two fingerprints within the radius are equal under that mask.
    """
    vectors = 2 ** (max_bits + 1) - 1
    return [
        sum(1 << i for i in range(BITS) if (v & (i % vectors + 1)).bit_count() % 2) for v in range(1, vectors + 1)
    ]


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a, b`` that connect the distinct ``fingerprint`` values within ``max_bits`` of each other.

    The covering masks give the fingerprints that share a bucket with another;
    all others have no neighbour.  A bucket's members are not compared in pairs.
    Instead every candidate names the points within half the radius of itself:
    two fingerprints are within the radius exactly if they name a common point.
    At most as many fingerprints as a point has such neighbours can name it, so
    these groups have a fixed size bound, 65 for a radius of 2.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    shown = [
        F.struct(F.lit(v).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("shown"))
        for v, m in enumerate(covering_masks(max_bits))
    ]
    tables = prints.select("fingerprint", F.explode(F.array(*shown)).alias("bucket"))
    shared = (
        tables.groupBy("bucket")
        .agg(F.min("fingerprint").alias("lo"), F.max("fingerprint").alias("hi"))
        .where("lo < hi")
        .select("bucket")
    )
    candidates = tables.join(shared, "bucket").select("fingerprint").distinct()
    flips = [
        _signed(sum(1 << i for i in which)) for k in range(max_bits // 2 + 1) for which in combinations(range(BITS), k)
    ]
    named = candidates.select(
        "fingerprint",
        F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(x)) for x in flips])).alias("point"),
    )
    groups = named.groupBy("point").agg(F.collect_set("fingerprint").alias("members")).where(F.size("members") > 1)
    return groups.select(F.array_min("members").alias("b"), F.explode("members").alias("a")).where("a <> b").distinct()


def near_copies(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` per document: near copies share a component.

    Fingerprints of at most ``max_bits`` different bits are linked, and
    ``component_id`` is the smallest doc_id that links reach.  ``fingerprint``
    has 16 hex digits.  Equal fingerprints become one node before any search, so
    thousands of copies cost as much as one text.

    Texts that are null or hold no word have fingerprint 0 and are linked like
    any other.  Rows that repeat a doc_id are looked at one by one.  A row
    without doc_id gets the component of its text, null if that has no doc_id.
    """
    prints = materialize(
        docs.select("doc_id", fingerprints(text_or_empty("text"), words_per_shingle).alias("fingerprint"))
    )
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    linked = components(near_links(nodes, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = nodes.join(linked, "fingerprint", "left").withColumn("root", F.coalesce("component", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    labelled = rooted.select("fingerprint", "root").join(smallest, "root")
    return prints.join(labelled, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
