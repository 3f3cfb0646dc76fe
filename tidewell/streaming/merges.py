"""A table of the best row per key, kept up to date by a stream.

Each micro-batch writes only its own winners, ``<table>/batch=<id>``, however large
the table is.  A retried micro-batch writes the same part again, and a restart
goes on from the checkpoint, so no row counts twice.  Readers get the best of all
parts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewell.streaming.ledgers import BATCH, for_each_batch, part

BEST = "best"


def _best_by_key(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.max(BEST).alias(BEST))


def read_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The best row of every key so far: the key and the fields that rank and describe it."""
    parts = spark.read.parquet(table).drop(BATCH)
    (key,) = [c for c in parts.columns if c != BEST]
    fields = [f.name for f in parts.schema[BEST].dataType if f.name != key]
    return _best_by_key(parts, key).select(key, *[f"{BEST}.{name}" for name in fields])


def merge_best_by_key(
    stream: DataFrame, table: str, checkpoint: str, key: str, best: Callable[[], Column], trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``table`` holding, per ``key``, the row with the highest ``best()`` struct seen so far.

    The struct's order decides the winner.  It is a pure function of a row, so the
    best of all parts is the best of all rows.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        _best_by_key(batch.select(key, best().alias(BEST)), key).write.mode("overwrite").parquet(part(table, batch_id))

    return for_each_batch(stream, add, checkpoint, trigger)
