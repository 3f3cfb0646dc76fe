"""Streaming window jobs whose watermark is carried from batch to batch.

Spark's built-in watermark filters late rows with the watermark of the
previous micro-batch (so that stateful operators can be chained).  These jobs
need the stricter rule "a batch's watermark comes from every earlier batch",
so they carry it themselves inside ``foreachBatch``:

1. read the carried maximum from the ``<state>/batch=<id>`` folder of the batch before;
2. drop rows whose window ended at or before ``carried - delay``;
3. write the batch's partial aggregates to ``<out>/batch=<id>``;
4. write the batch's new maximum and its dropped-row count to ``<state>/batch=<id>``.

Every write overwrites the batch's own folder, so a retried batch changes
nothing, and the checkpoint makes a restart continue with the next batch.
The final result adds the partial aggregates per window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewell.functions.time import marker_time
from tidewell.operators.windows import windowed
from tidewell.streaming.ledgers import for_each_batch, for_new_deliveries


def _carried(spark: SparkSession, state: str, batch_id: int):
    """The latest time over all earlier batches; the folder of the batch before must be readable."""
    return spark.read.parquet(f"{state}/batch={batch_id - 1}").first()["latest"] if batch_id else None


def carried_watermark_sink(
    rows: DataFrame,
    out: str,
    state: str,
    checkpoint: str,
    event_col: str,
    delay_seconds: int,
    aggregate: Callable[[DataFrame], DataFrame],
    trigger: dict | None = None,
    ledger: str | None = None,
) -> StreamingQuery:
    """Run ``aggregate`` per batch over rows not yet closed by the carried watermark.

    ``rows`` must carry ``window_end`` and ``event_col`` (the column whose
    maximum moves the watermark; nulls never move it).  With a ``ledger``, each
    ``seq`` counts once, however late a copy of it comes.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = _carried(spark, state, batch_id)
        batch.persist()
        try:
            late = F.lit(False)
            if latest is not None:
                late = F.col("window_end") <= F.timestamp_micros(F.unix_micros(F.lit(latest)) - F.lit(delay_seconds * 1_000_000))
            aggregate(batch.where(~late)).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
            newest, dropped = batch.agg(F.max(event_col), F.count(F.when(late, 1))).first()
        finally:
            batch.unpersist()
        moved = max([x for x in (latest, newest) if x is not None], default=None)
        spark.createDataFrame([(moved, dropped)], "latest timestamp, dropped_late bigint").write.mode("overwrite").parquet(
            f"{state}/batch={batch_id}"
        )

    return for_new_deliveries(rows, apply, ledger, checkpoint, trigger) if ledger else for_each_batch(rows, apply, checkpoint, trigger)


def minute_counts(tweets: DataFrame, out: str, state: str, checkpoint: str, delay_seconds: int = 10,
                  trigger: dict | None = None) -> StreamingQuery:
    """Tweets per user and event-time minute; a batch drops tweets of minutes closed by earlier batches."""
    rows = windowed(tweets.select("user_id", "created_at"), "created_at", "1 minute")
    count = lambda df: df.groupBy("user_id", "window_start", "window_end").agg(F.count(F.lit(1)).alias("tweet_count"))
    return carried_watermark_sink(rows, out, state, checkpoint, "created_at", delay_seconds, count, trigger)


def native_minute_counts(tweets: DataFrame, out: str, checkpoint: str, delay: str = "10 seconds",
                         trigger: dict | None = None) -> StreamingQuery:
    """Per user and event-time minute with Spark's built-in watermark, in update mode.

    Spark drops a late row by the watermark of the previous micro-batch (so
    that stateful operators can be chained), one batch later than the carried
    rule of :func:`minute_counts`; it therefore keeps at least the rows that
    :func:`minute_counts` keeps.  Each batch's updated counts go to
    ``<out>/batch=<id>``; the largest count per key is the latest.
    """
    t = tweets.withWatermark("created_at", delay)
    counts = t.groupBy("user_id", F.window("created_at", "1 minute").alias("w")).agg(F.count(F.lit(1)).alias("tweet_count"))
    counts = counts.select("user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tweet_count")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def window_chains(persons: DataFrame, keys: list[str], size: str, out: str, checkpoint: str,
                  delay: str | None = "0 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Person chains per key and arrival window with Spark's watermark, in update mode.

    Each micro-batch writes the groups it changed, with their whole aggregate so
    far, to ``<out>/batch=<id>``; a group's latest row is the one with the
    highest ``person_count``.  Closed windows leave the state store as the
    watermark passes them.  ``delay=None`` keeps a watermark the stream
    already has (for example from dropping redelivered copies).
    """
    from tidewell.operators.windows import ordered_concat

    t = persons if delay is None else persons.withWatermark("arrival_ts", delay)
    agg = t.groupBy(*keys, F.window("arrival_ts", size).alias("w")).agg(
        F.count(F.lit(1)).alias("person_count"),
        ordered_concat("first_name", "seq").alias("first_names"),
        ordered_concat("last_name", "seq").alias("last_names"),
        F.sum("age").cast("bigint").alias("age_sum"),
    )
    agg = agg.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "person_count", "first_names", "last_names", "age_sum")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = agg.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def latest_groups(spark: SparkSession, out: str, keys: list[str], order: str) -> DataFrame:
    """The latest row per group from an update log: the one with the highest ``order`` value."""
    log = spark.read.parquet(out).drop("batch")
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in log.columns if c not in keys]), F.col(order)).alias("b"))
    return best.select(*keys, "b.*")


def latest_counts(spark: SparkSession, out: str, keys: list[str], value: str) -> DataFrame:
    """Final counts from an update log: counts only grow, so the largest per key is the latest."""
    return spark.read.parquet(out).groupBy(*keys).agg(F.max(value).alias(value))


def punctuated_sums(lines: DataFrame, out: str, state: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Length sums per 10-second window of arrival; marker lines of earlier batches close windows."""
    rows = windowed(lines.withColumn("marker_ts", marker_time("line")), "arrival_ts", "10 seconds")
    sums = lambda df: df.groupBy("window_start", "window_end").agg(F.sum(F.length("line")).cast("bigint").alias("length_sum"))
    return carried_watermark_sink(rows, out, state, checkpoint, "marker_ts", 0, sums, trigger, ledger=f"{state}-seen")


def final_sums(spark: SparkSession, out: str, keys: list[str], value: str) -> DataFrame:
    """Add up the per-batch partial aggregates."""
    return spark.read.parquet(out).groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


def dropped_late(spark: SparkSession, state: str) -> int:
    """Rows dropped as late over all batches so far."""
    return spark.read.parquet(state).agg(F.sum("dropped_late")).first()[0] or 0
