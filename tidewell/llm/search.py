"""Ranked search for words over whole texts.

Documents are read once into segments, small inverted indexes that hold the terms
somebody asks for.  Every task then answers all items over its own segments.  It
reads posting lists in two ways.  Those of rare terms are short, so they are summed
up first, term at a time.  Their sums then count as one more list with a known
highest score, and this list and the long ones are read document at a time: lists
that cannot lift a document among the best are not walked through, only looked up
for the documents that the others name.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.llm.text import text_or_empty
from tidewell.operators.lineage import materialize

#: Items that are answered in one reading of the documents.
ITEMS = 1000
#: Documents in a segment, at most.
SEGMENT = 1 << 14
#: Bytes of a text that are cut into words at once: bounds the memory of a very long text.
STRETCH = 1 << 20
#: A list is short if it names at most one of so many documents of its segment.
SHORT = 64
#: Documents that are scored together between two looks at the worst score that still counts.
TOGETHER = 4096
#: Groups in which the tasks' best documents are ranked before the last ranking.
GROUPS = 64

#: Every byte of a term in lower case, every other byte as a space.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())

INDEX = "doc_ids binary, sizes binary, terms array<int>, holders array<int>, places binary, counts binary"
FOUND = "item_id long, doc_id long, score long"


def words(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, some at a time: runs of letters, digits and all that is not ASCII."""
    plain, at = text.translate(LETTERS), 0
    while at < len(plain):
        end = plain.find(b" ", at + STRETCH)
        end = len(plain) if end < 0 else end
        yield plain[at:end].split()
        at = end


# ---------------------------------------------------------------- index


def _segments(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Inverted indexes of the vocabulary's terms; documents without any term at all are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        for some in batched(_counted(rows, vocabulary), SEGMENT):
            doc_ids, sizes, found = zip(*some)
            terms = np.array([t for counts in found for t in counts], dtype=np.int32)
            counts = np.array([n for counts in found for n in counts.values()], dtype=np.int64)
            places = np.repeat(np.arange(len(found), dtype=np.int32), [len(counts) for counts in found])
            order = np.argsort(terms, kind="stable")
            held, holders = np.unique(terms, return_counts=True)
            packed = [np.array(doc_ids, np.int64), np.array(sizes, np.int64), held, holders, places[order], counts[order]]
            columns = [
                pa.array([x.astype(np.int32)], pa.list_(pa.int32())) if i in (2, 3) else pa.array([x.tobytes()])
                for i, x in enumerate(packed)
            ]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in INDEX.split(", ")])

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), text_or_empty("text").cast("binary"))
    return texts.mapInArrow(run, INDEX)


def _counted(rows: Iterator[tuple[int, bytes]], vocabulary: dict[bytes, int]) -> Iterator[tuple[int, int, dict[int, int]]]:
    for doc_id, text in rows:
        size, counts = 0, Counter()
        for some in words(text):
            size += len(some)
            counts.update(filter(vocabulary.__contains__, some))
        if size:
            yield doc_id, size, {vocabulary[term]: n for term, n in counts.items()}


# ---------------------------------------------------------------- scores


@dataclass(frozen=True)
class Corpus:
    """Counts over all documents: how many have terms, all their terms, and the holders of each term."""

    documents: int
    terms: int
    holders: dict[int, int]

    def weight(self, term: int) -> int:
        """Rare terms weigh more."""
        return int(1000 * log((2 * self.documents + 2) / (2 * self.holders[term] + 1)))

    def lengths(self, sizes: np.ndarray) -> np.ndarray:
        """How long documents are in percent of the average, half of it levelled out."""
        return 50 + 50 * sizes * self.documents // self.terms


def _corpus(segments: DataFrame) -> Corpus:
    sizes = segments.mapInArrow(_sizes, "documents long, terms long")
    documents, terms = sizes.agg(F.sum("documents"), F.sum("terms")).first()
    held = segments.select(F.inline(F.arrays_zip("terms", "holders"))).groupBy("terms").agg(F.sum("holders").alias("n"))
    return Corpus(documents or 0, terms or 0, {row.terms: row.n for row in held.collect()})


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [np.frombuffer(x, np.int64) for x in batch.column("sizes").to_pylist()]
        columns = [pa.array([len(x) for x in sizes], pa.int64()), pa.array([int(x.sum()) for x in sizes], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["documents", "terms"])


@dataclass(frozen=True)
class Postings:
    """Documents by place, in order, with what each gains, ``highest`` at most."""

    places: np.ndarray
    gains: np.ndarray
    highest: int

    def of(self, places: np.ndarray) -> np.ndarray:
        """What the documents at some places gain, found by skipping through the list."""
        at = np.minimum(np.searchsorted(self.places, places), len(self.places) - 1)
        return np.where(self.places[at] == places, self.gains[at], 0)


@dataclass
class Best:
    """The ``k`` documents with the highest scores so far; smaller ids win ties."""

    k: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    doc_ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def needed(self) -> int:
        """A document with a lower score has no chance."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        scores, doc_ids = np.append(self.scores, scores), np.append(self.doc_ids, doc_ids)
        order = np.lexsort((doc_ids, -scores))[: self.k]
        self.scores, self.doc_ids = scores[order], doc_ids[order]


def summed(lists: list[Postings]) -> Postings:
    """One list with the sums of several."""
    places, at = np.unique(np.concatenate([x.places for x in lists]), return_inverse=True)
    gains = np.zeros(len(places), np.int64)
    np.add.at(gains, at, np.concatenate([x.gains for x in lists]))
    return Postings(places, gains, int(gains.max()))


def search(lists: list[Postings], doc_ids: np.ndarray, best: Best) -> None:
    """Add to ``best`` the documents of a segment that belong there."""
    short = [x for x in lists if len(x.places) * SHORT <= len(doc_ids)]
    full = [x for x in lists if len(x.places) * SHORT > len(doc_ids)] + ([summed(short)] if short else [])
    full.sort(key=lambda x: -x.highest)
    # what the lists from each one on can add together
    rest = [*np.cumsum([x.highest for x in full[::-1]])[::-1].tolist(), 0]
    # a document that only the last lists name has no chance, so the first ones name all candidates
    naming = sum(most >= best.needed for most in rest[:-1])
    if not naming:
        return
    candidates = np.unique(np.concatenate([x.places for x in full[:naming]]))
    for start in range(0, len(candidates), TOGETHER):
        places = candidates[start : start + TOGETHER]
        scores = np.zeros(len(places), np.int64)
        for postings, most in zip(full, rest):
            hopeful = scores + most >= best.needed
            places, scores = places[hopeful], scores[hopeful]
            if not len(places):
                break
            scores = scores + postings.of(places)
        hopeful = scores >= best.needed
        if hopeful.any():
            best.add(scores[hopeful], doc_ids[places[hopeful]])


def _answers(segments: DataFrame, items: dict[int | None, set[int]], corpus: Corpus, k: int) -> DataFrame:
    """Each task's best ``k`` documents for every item."""
    weights = {term: corpus.weight(term) for term in corpus.holders}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: Best(k) for item in items}
        for row in (row for batch in batches for one in range(len(batch)) for row in batch.slice(one, 1).to_pylist()):
            doc_ids, sizes, counts = (np.frombuffer(row[c], np.int64) for c in ("doc_ids", "sizes", "counts"))
            places = np.frombuffer(row["places"], np.int32)
            weight = np.repeat(np.array([weights[t] for t in row["terms"]], np.int64), row["holders"])
            gains = weight * (1_000_000_000 * counts // (1000 * counts + 20 * corpus.lengths(sizes)[places]))
            lists, at = {}, 0
            for term, n in zip(row["terms"], row["holders"]):
                own = gains[at : at + n]
                lists[term] = Postings(places[at : at + n], own, int(own.max()))
                at += n
            for item, terms in items.items():
                if held := [lists[t] for t in sorted(terms & lists.keys()) if lists[t].highest > 0]:
                    search(held, doc_ids, best[item])
        for item, found in best.items():
            columns = [pa.array([item] * len(found.scores), pa.int64()), pa.array(found.doc_ids), pa.array(found.scores)]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return segments.mapInArrow(run, FOUND)


def ranked_search(items: DataFrame, docs: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that suit each item's words best.

    ``items`` has ``item_id, text`` and ``docs`` has ``doc_id, text``.  A term
    counts once for an item, whatever its number there.  Scores are whole numbers
    above 0; equal ones rank by smaller doc_id.

    Rows of ``items`` with the same item_id are one item with all their words.
    Null texts have no words, and an item without words that any document holds
    has no rows.  Documents without doc_id take no part.  Each row of a repeated
    doc_id is a document of its own.

    Items are answered ``ITEMS`` at a time, each time in one reading of all
    documents, so neither the driver nor a task ever holds more of them.
    """
    asked = items.select(F.col("item_id").cast("long"), text_or_empty("text").cast("binary").alias("text"))
    found = items.sparkSession.createDataFrame([], FOUND)
    for some in batched(asked.groupBy("item_id").agg(F.collect_list("text").alias("texts")).toLocalIterator(), ITEMS):
        terms = {row.item_id: {t for text in row.texts for part in words(bytes(text)) for t in part} for row in some}
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*terms.values())))}
        segments = materialize(_segments(docs, vocabulary))
        numbers = {item: {vocabulary[t] for t in own} for item, own in terms.items()}
        found = found.unionByName(_answers(segments, numbers, _corpus(segments), k))
    order = [F.desc("score"), F.col("doc_id")]
    group = F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS))
    within = F.row_number().over(Window.partitionBy("item_id", "group").orderBy(*order))
    best = found.withColumn("group", group).withColumn("rank", within).where(F.col("rank") <= k)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(*order))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
