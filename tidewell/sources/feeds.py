"""Feed tables and the source registry.

Feeds are stored as they arrived: ``seq`` is the arrival order and a
redelivered line repeats its row with the same ``seq``.  ``arrival_ts`` and
``batch_id`` never decrease as ``seq`` rises, which lets ordered operators cut
each key's history into time chunks and work on the chunks in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PERSON_FEED = "person_feed"
TEXT_FEED = "text_feed"
TWEET_FEED = "tweet_feed"
FEED_SOURCES = "feed_sources"

# record_format of a registered source -> the feed table holding its rows
FORMAT_TABLES = {"person_line": PERSON_FEED, "text_line": TEXT_FEED, "tweet_csv": TWEET_FEED}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A feed table or the registry."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def distinct_deliveries(df: DataFrame, along: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Keep one row per ``seq``.

    Copies of a ``seq`` are identical in every column, so removing identical
    rows keeps exactly one row per seq.  ``distinct`` groups on the columns
    themselves: a hash aggregate with no buffers that also drops local copies
    before its shuffle, and any partitioning on a subset of the columns (such
    as the keys in ``along`` that a following operator needs) already
    satisfies it, so no extra shuffle by seq is added.
    """
    return df.distinct()


@dataclass(frozen=True)
class Source:
    source_id: int
    source_name: str
    kind: str
    port: int | None
    record_format: str
    field_delimiter: str | None
    quote_char: str | None
    skip_header: bool
    comment_prefix: str | None
    lenient: bool
    field_names: tuple[str, ...]


def registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source registry."""
    return read_table(spark, tables_dir, FEED_SOURCES)


def load_registry(spark: SparkSession, tables_dir: str) -> dict[int, Source]:
    """The source registry as Python settings, used to build per-source expressions."""
    return {
        r.source_id: Source(
            source_id=r.source_id,
            source_name=r.source_name,
            kind=r.kind,
            port=r.port,
            record_format=r.record_format,
            field_delimiter=r.field_delimiter,
            quote_char=r.quote_char,
            skip_header=bool(r.skip_header),
            comment_prefix=r.comment_prefix,
            lenient=bool(r.lenient),
            field_names=tuple(r.field_names or ()),
        )
        for r in registry(spark, tables_dir).collect()
    }


def source_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``source_id, source_name, port`` of the registry."""
    return registry(spark, tables_dir).select("source_id", "source_name", "port")
