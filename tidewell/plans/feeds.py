"""Jobs over the registered sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.functions.time import MICROS, floor_time
from tidewell.sources.feeds import FORMAT_TABLES, distinct_deliveries, load_registry, read_table, source_names

DEFAULT_SOURCE = "persons-a"


def source_rows_by_name(spark: SparkSession, tables_dir: str, source_name: str = DEFAULT_SOURCE) -> DataFrame:
    """Rows of one registered input, looked up by name: one per distinct seq, line unchanged.

    The source's record format picks the feed table; an unknown name gives no rows.
    """
    match = [s for s in load_registry(spark, tables_dir).values() if s.source_name == source_name]
    table = FORMAT_TABLES.get(match[0].record_format) if match else None
    if table is None:
        return spark.createDataFrame([], "seq bigint, arrival_ts timestamp, line string")
    feed = read_table(spark, tables_dir, table).where(F.col("source_id") == match[0].source_id)
    return distinct_deliveries(feed.select("seq", "arrival_ts", "line"))


def source_silences(spark: SparkSession, tables_dir: str, silence_seconds: int = 60) -> DataFrame:
    """Stretches of more than ``silence_seconds`` in which a registered input received nothing.

    Every received row counts, whatever its line holds.  Times are first reduced
    to the first and last arrival per source and slot of that length.  A slot is
    too short to hold a silence, so only neighbouring slots are compared, and a
    busy source's rows are never sorted.
    """
    times = [read_table(spark, tables_dir, t).select("source_id", "arrival_ts") for t in sorted(FORMAT_TABLES.values())]
    slot = floor_time("arrival_ts", silence_seconds * MICROS["second"])
    slots = reduce(DataFrame.unionByName, times).groupBy("source_id", slot.alias("slot")).agg(
        F.min("arrival_ts").alias("silence_end"), F.max("arrival_ts").alias("last_arrival")
    )
    before = F.lag("last_arrival").over(Window.partitionBy("source_id").orderBy("slot"))
    silences = slots.withColumn("silence_start", before).where(
        F.unix_micros("silence_end") - F.unix_micros("silence_start") > silence_seconds * MICROS["second"]
    )
    return silences.join(source_names(spark, tables_dir), "source_id").select(
        "source_id", "source_name", "silence_start", "silence_end"
    )
