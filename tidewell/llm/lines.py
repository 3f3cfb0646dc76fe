"""Removing lines that many documents repeat: menus, licence notes, cookie banners."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.llm.text import WHITE_SPACE, lower_ascii, sha256, text_or_empty
from tidewell.operators.lineage import checkpoint_folder, materialize

MIN_CHARS = 10
#: Occurrences from which on a line is too common to lie in one range.
COMMON = 1_000_000
#: Common lines that are sent to every executor: 16 MB of hashes.
MOST_BROADCAST = 1_000_000
HASH = ["high", "low"]


def line_key(line: Column) -> Column:
    """What makes two lines equal: their text without outer white space and case."""
    return lower_ascii(F.btrim(line, F.lit(WHITE_SPACE)))


def _text_key() -> Column:
    # tells rows apart that share a doc_id but not a text
    return F.xxhash64("text").alias("text_key")


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a table below the session's checkpoint folder."""
    spark = df.sparkSession
    path = f"{checkpoint_folder(spark)}/line-hashes-{uuid4()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _common_lines(seen: DataFrame, common: int) -> DataFrame:
    """Hashes with about ``common`` occurrences or more, estimated from one occurrence in a hundred."""
    sample = seen.where(F.pmod(F.xxhash64("doc_id", "position"), F.lit(100)) == 0)
    return sample.groupBy(*HASH).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= common / 100).select(*HASH)


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, common: int = COMMON) -> DataFrame:
    """Per document that loses lines, a run-length bitmap of them.

    Returns ``doc_id, text_key, dropped``: ``dropped`` lists the runs of lost
    lines as ``(first, last)`` line numbers from 0; all other lines are kept.  No
    text is returned or shuffled, only 128-bit line hashes.

    A line is lost if its key has ``min_chars`` code points or more and a
    document with a smaller doc_id holds the key too.  Texts are split once, into
    a table of hashes below the checkpoint folder, where it stays.  The hashes are
    range-partitioned and sorted by document and position, so that each hash's
    occurrences stream past its first one.

    All occurrences of a hash lie in one range.  Lines with more than about
    ``common`` of them go another way, with the same result: a partially
    aggregated minimum finds their first document, and a join marks the others in
    as many tasks as it takes.
    """
    lines = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", _text_key(), F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    keys = lines.withColumn("key", line_key(F.col("line"))).where(F.length("key") >= min_chars)
    # two hashes with different seeds: 128 bits
    hashes = [F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low")]
    seen = _written(keys.select(*hashes, "doc_id", "text_key", "position"))

    often = materialize(_common_lines(seen, common))
    # both small tables have a row per common line
    small = F.broadcast if often.count() <= MOST_BROADCAST else lambda table: table
    so_far = Window.partitionBy(*HASH).orderBy("doc_id", "position")
    ranges = seen.join(small(often), HASH, "left_anti").repartitionByRange(*HASH)
    lost = ranges.withColumn("first_doc", F.first("doc_id").over(so_far)).where("doc_id > first_doc")
    spread = seen.join(small(often), HASH, "left_semi")
    firsts = small(spread.groupBy(*HASH).agg(F.min("doc_id").alias("first_doc")))
    lost_often = spread.join(firsts, HASH).where("doc_id > first_doc")

    positions = (
        lost.unionByName(lost_often)
        .groupBy("doc_id", "text_key")
        .agg(F.sort_array(F.collect_set("position")).alias("at"))
    )
    first = F.filter("at", lambda x, i: (i == 0) | (F.get("at", i - 1) != x - 1))
    last = F.filter("at", lambda x, i: (i == F.size("at") - 1) | (F.get("at", i + 1) != x + 1))
    runs = F.zip_with(first, last, lambda a, b: F.struct(a.alias("first"), b.alias("last")))
    return positions.select("doc_id", "text_key", runs.alias("dropped"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with its repeated lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    Every document stays, if need be with an empty text.  ``n_lines`` counts the
    lines before any was dropped.  A null text is one empty line.  A row without
    doc_id keeps its lines, and they make no other document lose any.  Other
    columns pass through, except that the two counts replace any of their names.
    """
    rows = docs.withColumn("text", text_or_empty("text"))
    dropped = repeated_lines(rows, min_chars).select(
        F.col("doc_id").alias("__doc_id"), F.col("text_key").alias("__text_key"), F.col("dropped").alias("__dropped")
    )
    joined = rows.join(
        dropped, (rows.doc_id == F.col("__doc_id")) & (F.xxhash64(rows.text) == F.col("__text_key")), "left"
    )
    lines = F.split("text", "\n")
    runs = F.col("__dropped")
    # what is kept lies between the end of one run and the start of the next
    gap_starts = F.concat(F.array(F.lit(0)), F.transform(runs, lambda r: r["last"] + 1))
    gap_ends = F.concat(F.transform(runs, lambda r: r["first"]), F.array(F.size(lines)))
    kept = F.flatten(F.zip_with(gap_starts, gap_ends, lambda a, b: F.slice(lines, a + 1, b - a)))
    lost = F.aggregate(runs, F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1)
    return joined.select(
        *[
            F.when(runs.isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")
            if c == "text"
            else rows[c]
            for c in docs.columns
            if c not in ("n_lines", "n_dropped")
        ],
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(lost, F.lit(0).cast("long")).alias("n_dropped"),
    )


def line_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, n_lines, n_dropped`` and the digest of what is kept, per document."""
    return drop_repeated_lines(docs.select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", sha256(F.col("text")).alias("kept_sha256")
    )
