"""Sinks: formatted text lines, user callbacks, keyed folders and one-read fan-out.

Batch writers use Spark's file sources (each task writes its own files and the
job commits them atomically); the streaming fan-out uses ``foreachBatch`` and
overwrites a folder named by the batch id, so a retried batch is harmless.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_lines(df: DataFrame, message: Column | str, path: str, mode: str = "errorifexists", by: list[str] | None = None) -> None:
    """Write one text line per row (``message``), optionally one folder per value of ``by``."""
    out = df.select(F.col(message).alias("value") if isinstance(message, str) else message.alias("value"), *(by or []))
    writer = out.write.mode(mode)
    if by:
        writer = writer.partitionBy(*by)
    writer.text(path)


def write_by(df: DataFrame, path: str, by: list[str], fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write each value of ``by`` (a route, a shard) to its own folder ``<path>/<col>=<value>``."""
    df.write.mode(mode).partitionBy(*by).format(fmt).save(path)


def write_shards(df: DataFrame, path: str, shard: str, shards: int, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write rows so that partition ``i`` of the output holds exactly shard ``i``.

    Rows are moved to the partition their shard column names (no hashing), so a
    rule-based shard lands in its own output partition and files.
    """
    df.repartitionById(shards, F.col(shard)).write.mode(mode).format(fmt).save(path)


def log_rows(df: DataFrame, message: str, logger_name: str = "tidewell") -> None:
    """Log one line per row (column ``message``) from the executors, partition by partition."""

    def emit(rows: Iterable) -> None:
        import logging

        log = logging.getLogger(logger_name)
        log.setLevel(logging.INFO)
        if not log.hasHandlers():  # a worker has none; its standard error goes to the executor's log
            log.addHandler(logging.StreamHandler())
        for r in rows:
            log.info(r[message])

    df.select(message).foreachPartition(emit)


def to_callback(df: DataFrame, callback: Callable[[Iterable], None]) -> None:
    """Hand every row to user code, one partition at a time on the executors."""
    df.foreachPartition(callback)


def fan_out(
    stream: DataFrame,
    branches: dict[str, Callable[[DataFrame], DataFrame]],
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Feed several branches from one read of a stream, each to ``<out>/<branch>/batch=<id>``.

    The micro-batch is persisted once and every branch reads it, so the source
    is read once however many branches there are.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, branch in branches.items():
                branch(batch).write.mode("overwrite").parquet(f"{out}/{name}/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
