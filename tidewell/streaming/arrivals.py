"""Arrival numbers and times for a folder of plain text files.

Jobs that depend on arrival order need a ``seq``, which plain text lacks.  Here every
line gets the next number, by file name and by its place in the file, and the time at
which it was taken in.  Both are stored with the line, so they last: a later run goes
on from the last number, and a retried micro-batch keeps its time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewell.streaming.ledgers import BATCH, for_each_batch, part

NUMBERED = "arrival_no bigint, taken_at timestamp, line string"
TAKEN = "taken_at timestamp, lines bigint"
#: Rows of the table of file blocks up to which it is sent to every task; there is one for each 128 MB or so of text.
BROADCAST = 1_000_000


def number_lines_stream(
    spark: SparkSession, folder: str, table: str, log: str, checkpoint: str, trigger: dict | None = None,
    clock: Callable[[], dt.datetime] = dt.datetime.now,
) -> StreamingQuery:
    """Add the lines of new files in ``folder`` to ``table``: ``arrival_no``, ``taken_at`` and ``line``.

    Only a line feed ends a line.  New files must have higher names than those taken
    in before.  ``log`` keeps the time and the last number of each micro-batch.

    Files are read in blocks at once.  A first pass counts each block's lines, and the
    second adds the number of all lines before the block to the place within it.
    """
    begin = spark.createDataFrame([(dt.datetime(1970, 1, 1), 0)], TAKEN)
    begin.write.mode("ignore").parquet(part(log, -1))
    block = ["file_name", "block"]

    def number(lines: DataFrame, batch_id: int) -> None:
        logged = spark.read.schema(f"{TAKEN}, {BATCH} bigint").parquet(log).where(F.col(BATCH).isin(batch_id - 1, batch_id)).collect()
        before, retried = ([row for row in logged if row[BATCH] == b] for b in (batch_id - 1, batch_id))
        placed = lines.withColumn("at", F.monotonically_increasing_id())
        blocks = placed.groupBy(*block).agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first")).persist()
        try:
            n_blocks, n_lines = blocks.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
            taken_at = retried[0].taken_at if retried else max(clock(), before[0].taken_at)
            if not retried:
                stamp = spark.createDataFrame([(taken_at, before[0].lines + n_lines)], TAKEN)
                stamp.write.mode("overwrite").parquet(part(log, batch_id))
            earlier = F.sum("n").over(Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1))
            shift = F.coalesce(earlier, F.lit(0)) - F.col("first") + before[0].lines + 1
            shifts = blocks.select(*block, shift.alias("shift"))
            numbered = placed.join(F.broadcast(shifts) if n_blocks <= BROADCAST else shifts, block)
            rows = numbered.select((F.col("at") + F.col("shift")).alias("arrival_no"), F.lit(taken_at).alias("taken_at"), F.col("value").alias("line"))
            rows.write.mode("overwrite").parquet(part(table, batch_id))
        finally:
            blocks.unpersist()

    lines = spark.readStream.option("lineSep", "\n").text(folder)
    lines = lines.select("value", F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block"))
    return for_each_batch(lines, number, checkpoint, trigger)


def read_numbered(spark: SparkSession, table: str) -> DataFrame:
    """The numbered lines so far."""
    return spark.read.schema(NUMBERED).parquet(table)


def as_feed(numbered: DataFrame, source_id: int, lines_per_batch: int = 100_000) -> DataFrame:
    """Numbered lines in the form of a feed table, for the jobs that read one."""
    batch = F.floor(F.col("arrival_no") / lines_per_batch).alias("batch_id")
    return numbered.select(
        F.col("arrival_no").alias("seq"), F.lit(source_id).cast("bigint").alias("source_id"), batch,
        F.col("taken_at").alias("arrival_ts"), "line",
    )
