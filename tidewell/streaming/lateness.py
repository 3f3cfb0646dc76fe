"""Rows on time and late rows of a stream, each in a table of its own.

A row is late when its window has ended by the watermark: the latest event time of
all rows before it, less a delay.  Spark's own watermark stands still within a
micro-batch and drops what is late.  Here it moves with every row, so results don't
depend on how the input is cut into files, and late rows are kept.  The latest time is
carried from one micro-batch to the next; within one it is a chunked running maximum.

``on_time`` and ``late`` can feed further streams.  Start those once this one has
stopped for the moment, since a retried micro-batch writes its part anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewell.functions.time import MICROS, floor_time, marker_time, plus_micros
from tidewell.operators.watermarks import is_late, with_prior_max
from tidewell.operators.windows import windowed
from tidewell.sources.feeds import TEXT_FEED, TWEET_FEED, Source, load_registry
from tidewell.sources.tweets import classify, tweets
from tidewell.streaming.jobs import TEXT_FEED_SCHEMA, TWEET_FEED_SCHEMA
from tidewell.streaming.ledgers import AVAILABLE_NOW, for_each_batch, for_new_deliveries, part
from tidewell.streaming.tables import feed_stream, new_folder

ON_TIME, LATE, LATEST = "on_time", "late", "latest"
TWEET_COLUMNS = "seq bigint, user_id string, created_at timestamp, arrival_ts timestamp, window_end timestamp"
#: The part that ends a table of rows on time.
LAST_PART = -1


def split_late(table: str, event: str, delay_seconds: int) -> Callable[[DataFrame, int], None]:
    """A micro-batch step that adds rows to ``<table>/on_time`` and ``<table>/late``.

    Rows have ``seq``, ``arrival_ts``, ``window_end`` and ``event``, a time or null.
    """

    def step(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        carried = spark.read.parquet(part(f"{table}/{LATEST}", batch_id - 1)).first()[0] if batch_id else None
        chunked = rows.withColumn("__chunk", floor_time("arrival_ts", MICROS["minute"]))
        before = F.greatest("prior_max", F.lit(carried).cast("timestamp"))
        marked = with_prior_max(chunked, event, "prior_max", chunk="__chunk").withColumn(
            "watermark_ts", plus_micros(before, -delay_seconds * MICROS["second"])
        )
        marked = marked.withColumn("is_late", is_late("window_end", "watermark_ts")).drop("__chunk", "prior_max").persist()
        try:
            for name, kept in ((ON_TIME, ~F.col("is_late")), (LATE, F.col("is_late"))):
                marked.where(kept).drop("is_late").write.mode("overwrite").parquet(part(f"{table}/{name}", batch_id))
            newest = marked.agg(F.greatest(F.max(event), F.lit(carried).cast("timestamp")).alias("latest"))
            newest.write.mode("overwrite").parquet(part(f"{table}/{LATEST}", batch_id))
        finally:
            marked.unpersist()

    return step


# ---------------------------------------------------------------- tweets


def tweets_by_lateness_stream(
    feed: DataFrame, sources: dict[int, Source], table: str, checkpoint: str, delay_seconds: int = 10, trigger: dict | None = None
) -> StreamingQuery:
    """Part the tweets whose event-time hour is still open from those that come too late for it."""
    sent = tweets(classify(feed, sources)).select("seq", "user_id", "created_at", "arrival_ts")
    hours = sent.withColumn("window_end", plus_micros(floor_time("created_at", MICROS["hour"]), MICROS["hour"]))
    return for_each_batch(hours, split_late(table, "created_at", delay_seconds), checkpoint, trigger)


def _hourly(spark: SparkSession, table: str, delay_seconds: int) -> DataFrame:
    on_time = spark.readStream.schema(TWEET_COLUMNS).parquet(f"{table}/{ON_TIME}")
    # a tweet on time is less than an hour and the delay behind, so Spark drops none
    timed = on_time.withWatermark("created_at", f"{MICROS['hour'] // MICROS['second'] + delay_seconds} seconds")
    return timed.groupBy("user_id", F.window("created_at", "1 hour").alias("hour")).agg(F.count(F.lit(1)).alias("tweet_count"))


def _publish(rows: DataFrame, out: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start(out)


def hourly_counts_stream(
    spark: SparkSession, table: str, out: str, checkpoint: str, delay_seconds: int = 10, trigger: dict | None = None
) -> StreamingQuery:
    """Publish each user's tweets on time per hour, once the hour has closed."""
    hourly = _hourly(spark, table, delay_seconds)
    return _publish(hourly.select("user_id", F.col("hour.start").alias("hour_start"), "tweet_count"), out, checkpoint, trigger)


def best_hours_stream(
    spark: SparkSession, table: str, out: str, checkpoint: str, delay_seconds: int = 10, trigger: dict | None = None
) -> StreamingQuery:
    """Publish each user's best hour of a day, once the day has closed.

    One stream counts tweets per hour and picks the best of these counts per day.
    """
    hourly = _hourly(spark, table, delay_seconds).select("user_id", "hour", "tweet_count", (-F.unix_micros("hour.start")).alias("earlier"))
    best = hourly.groupBy("user_id", F.window("hour", "1 day").alias("day")).agg(F.max(F.struct("tweet_count", "earlier")).alias("best"))
    start = F.timestamp_micros(-F.col("best.earlier"))
    rows = best.select(
        "user_id", F.date_from_unix_date(F.floor(F.unix_micros("day.start") / MICROS["day"]).cast("int")).alias("day"),
        start.alias("hour_start"), plus_micros(start, MICROS["hour"]).alias("hour_end"), "best.tweet_count",
    )
    return _publish(rows, out, checkpoint, trigger)


def end_input(spark: SparkSession, table: str) -> None:
    """Close all windows that are still open: no tweet will follow.

    A last row far in the future moves the watermark past them.  Its own window never
    closes, so it is never published.
    """
    last = spark.read.schema("latest timestamp").parquet(f"{table}/{LATEST}").agg(F.max("latest").alias("latest"))
    row = last.where("latest is not null").select(plus_micros("latest", 9 * MICROS["day"]).alias("created_at"))
    row.write.mode("overwrite").parquet(part(f"{table}/{ON_TIME}", LAST_PART))


def _whole_feed(spark: SparkSession, tables_dir: str, job: str) -> str:
    """All tweets by lateness, in a table that has ended."""
    folder = new_folder(spark, job)
    feed = feed_stream(spark, tables_dir, TWEET_FEED, TWEET_FEED_SCHEMA)
    tweets_by_lateness_stream(feed, load_registry(spark, tables_dir), f"{folder}/tweets", f"{folder}/tweets-progress").awaitTermination()
    end_input(spark, f"{folder}/tweets")
    return folder


def tweet_best_hour_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's hour with the most tweets on every day; the earliest wins a tie, and late tweets don't count."""
    folder = _whole_feed(spark, tables_dir, "best-hours")
    best_hours_stream(spark, f"{folder}/tweets", f"{folder}/best", f"{folder}/best-progress").awaitTermination()
    schema = "user_id string, day date, hour_start timestamp, hour_end timestamp, tweet_count bigint"
    return spark.read.schema(schema).parquet(f"{folder}/best")


def corrected_counts(spark: SparkSession, table: str, published: str) -> DataFrame:
    """The published hourly counts, the late tweets since, and both together."""
    on_time = spark.read.schema("user_id string, hour_start timestamp, tweet_count bigint").parquet(published)
    late = spark.read.schema(TWEET_COLUMNS).parquet(f"{table}/{LATE}")
    late = late.groupBy("user_id", plus_micros("window_end", -MICROS["hour"]).alias("hour_start")).agg(F.count(F.lit(1)).alias("late_count"))
    counts = [F.coalesce(c, F.lit(0)) for c in ("tweet_count", "late_count")]
    return on_time.join(late, ["user_id", "hour_start"], "full").select(
        "user_id", "hour_start", counts[0].alias("on_time_count"), counts[1].alias("late_count"), (counts[0] + counts[1]).alias("tweet_count")
    )


def tweet_counts_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly tweets per user as first published, and with the late ones that a stream set aside."""
    folder = _whole_feed(spark, tables_dir, "corrected-counts")
    hourly_counts_stream(spark, f"{folder}/tweets", f"{folder}/hours", f"{folder}/hours-progress").awaitTermination()
    return corrected_counts(spark, f"{folder}/tweets", f"{folder}/hours")


# ---------------------------------------------------------------- clock lines


def clock_lines_by_lateness_stream(
    feed: DataFrame, clock_source_id: int, table: str, ledger: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Part the clock feed's lines by whether a marker before them has closed their 10 seconds."""
    lines = feed.where((F.col("source_id") == clock_source_id) & F.col("line").isNotNull())
    lines = lines.select("seq", "arrival_ts", marker_time("line").alias("marker_ts"), F.length("line").alias("length"))
    lines = windowed(lines, "arrival_ts", "10 seconds")
    return for_new_deliveries(lines, split_late(table, "marker_ts", 0), ledger, checkpoint, trigger)


def length_sums_on_time(spark: SparkSession, table: str) -> DataFrame:
    """Length of the lines on time in each 10 seconds, and whether a marker has closed them."""
    schema = "seq bigint, window_start timestamp, window_end timestamp, length int"
    sums = spark.read.schema(schema).parquet(f"{table}/{ON_TIME}").groupBy("window_start", "window_end").agg(F.sum("length").alias("length_sum"))
    latest = spark.read.schema("latest timestamp").parquet(f"{table}/{LATEST}").agg(F.max("latest")).first()[0]
    closed = F.coalesce(F.col("window_end") <= F.lit(latest).cast("timestamp"), F.lit(False))
    return sums.select("*", closed.alias("closed"))


def punctuated_length_sums_streamed(spark: SparkSession, tables_dir: str, clock_source: str = "lines-clock") -> DataFrame:
    """10-second length sums of the clock feed, exact to the line however its files are cut."""
    folder = new_folder(spark, "clock-lines")
    clock = next((s.source_id for s in load_registry(spark, tables_dir).values() if s.source_name == clock_source), -1)
    feed = feed_stream(spark, tables_dir, TEXT_FEED, TEXT_FEED_SCHEMA)
    clock_lines_by_lateness_stream(feed, clock, f"{folder}/lines", f"{folder}/ledger", f"{folder}/progress").awaitTermination()
    return length_sums_on_time(spark, f"{folder}/lines")
