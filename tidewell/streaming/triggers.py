"""Streams that react to single rows as they arrive: flood control, count triggers and alerts.

``*_stream`` functions start or continue a query; the jobs named after them run
one over all of a feed, in a new folder below the session's checkpoint folder, and
return what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewell.functions.persons import is_placeholder, parse_persons
from tidewell.functions.time import MICROS, floor_time, plus_micros
from tidewell.sources.feeds import PERSON_FEED, TWEET_FEED, Source, load_registry
from tidewell.sources.tweets import classify, tweets
from tidewell.streaming.folds import Step, fold_by_key
from tidewell.streaming.jobs import PERSON_FEED_SCHEMA, TWEET_FEED_SCHEMA
from tidewell.streaming.ledgers import AVAILABLE_NOW, BATCH, for_each_batch, part
from tidewell.streaming.tables import feed_stream, new_folder

HOUR = MICROS["hour"]


def _append(rows: DataFrame, out: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start(out)


# ---------------------------------------------------------------- flood control


def at_most(allowed: int, seconds: int) -> Step:
    """Allow a row unless so many allowed ones came less than ``seconds`` before it."""

    def step(before: list[int] | None, row: tuple) -> tuple[list[int], tuple]:
        recent = [at for at in before or [] if row.at - at < seconds * MICROS["second"]]
        verdict = len(recent), len(recent) < allowed
        return [*recent, row.at] if verdict[1] else recent, verdict

    return step


def tweets_throttled_stream(
    feed: DataFrame, sources: dict[int, Source], out: str, checkpoint: str, rule: Step = at_most(5, 60),
    forget_seconds: int = 60, trigger: dict | None = None,
) -> StreamingQuery:
    """Write the rule's verdict on every tweet, given what it remembers of the tweet's user."""
    sent = tweets(classify(feed, sources))
    verdicts = fold_by_key(
        sent, ["user_id"], rule, "recent_allowed int, allowed boolean", [], forget_seconds
    )
    return _append(verdicts.select("seq", "user_id", "arrival_ts", "recent_allowed", "allowed"), out, checkpoint, trigger)


def tweets_throttled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tweet, whether its user had already posted five allowed ones within the last minute."""
    folder = new_folder(spark, "throttled")
    feed = feed_stream(spark, tables_dir, TWEET_FEED, TWEET_FEED_SCHEMA)
    tweets_throttled_stream(feed, load_registry(spark, tables_dir), f"{folder}/table", f"{folder}/progress").awaitTermination()
    schema = "seq bigint, user_id string, arrival_ts timestamp, recent_allowed int, allowed boolean"
    return spark.read.schema(schema).parquet(f"{folder}/table")


# ---------------------------------------------------------------- count trigger


def on_every(nth: int, seconds: int) -> Step:
    """Count the rows of each window and sum their ages; report both on every ``nth`` row.

    A row of a new window starts afresh, so nothing is kept of a window that is over.
    """

    def step(before: list[int] | None, row: tuple) -> tuple[tuple, tuple | None]:
        start = row.at - row.at % (seconds * MICROS["second"])
        count, total = before[1:] if before and before[0] == start else (0, 0)
        now = start, count + 1, total + int(row.age)
        return now, now if now[1] % nth == 0 else None

    return step


def family_count_trigger_stream(
    feed: DataFrame, out: str, checkpoint: str, every: int = 2, seconds: int = 20, trigger: dict | None = None
) -> StreamingQuery:
    """Write a family's running age sum on every second person of a window; a closed window is forgotten silently."""
    persons = parse_persons(feed).where(F.col("error").isNull() & ~is_placeholder("first_name", "last_name", "age"))
    sums = fold_by_key(
        persons, ["last_name"], on_every(every, seconds), "start long, person_count long, age_sum long", ["age"], seconds, once=True,
    )
    start = F.timestamp_micros("start")
    rows = sums.select(
        "last_name", start.alias("window_start"), plus_micros(start, seconds * MICROS["second"]).alias("window_end"),
        "seq", "person_count", "age_sum",
    )
    return _append(rows, out, checkpoint, trigger)


def family_count_triggers_streamed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per family and 20-second window, the running age sum on every second person, as a stream reported it."""
    folder = new_folder(spark, "count-triggers")
    feed = feed_stream(spark, tables_dir, PERSON_FEED, PERSON_FEED_SCHEMA)
    family_count_trigger_stream(feed, f"{folder}/table", f"{folder}/progress").awaitTermination()
    schema = "last_name string, window_start timestamp, window_end timestamp, seq bigint, person_count bigint, age_sum bigint"
    return spark.read.schema(schema).parquet(f"{folder}/table")


# ---------------------------------------------------------------- alerts


def tag_surges_stream(
    feed: DataFrame, sources: dict[int, Source], alerts: str, users: str, checkpoint: str, every: int = 3,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write an alert for every third different user who takes up a tag within an hour of arrival.

    The ``users`` table holds who has used which tag in which hour.  Each
    micro-batch reads only the hours that it has tweets of, so an hour that is over
    is never looked at again.  Users are numbered by Spark's sort, which spills, so a
    tag that everybody uses needs no task with much memory.
    """
    tag = ["hour_start", "tag"]
    seen = f"hour_start timestamp, tag string, user_id string, {BATCH} bigint"

    def alert(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy(*tag, "user_id").agg(F.min("seq").alias("seq"))
        earlier = batch.sparkSession.createDataFrame([], "hour_start timestamp, tag string, known bigint")
        if batch_id > 0:
            since = batch.agg(F.min("hour_start")).first()[0]
            before = batch.sparkSession.read.schema(seen).parquet(users)
            before = before.where((F.col(BATCH) < batch_id) & (F.col("hour_start") >= F.lit(since)))
            first = first.join(before, [*tag, "user_id"], "left_anti")
            earlier = before.groupBy(*tag).agg(F.count("*").alias("known"))
        first.persist()
        try:
            number = F.row_number().over(Window.partitionBy(*tag).orderBy("seq"))
            numbered = first.withColumn("number", number).join(earlier, tag, "left")
            numbered = numbered.withColumn("user_count", F.col("number") + F.coalesce("known", F.lit(0)))
            found = numbered.where(F.col("user_count") % every == 0).select("seq", "tag", "hour_start", "user_id", "user_count")
            found.write.mode("overwrite").parquet(part(alerts, batch_id))
            first.select(*tag, "user_id").write.mode("overwrite").parquet(part(users, batch_id))
        finally:
            first.unpersist()

    uses = tweets(classify(feed, sources)).select("seq", floor_time("arrival_ts", HOUR).alias("hour_start"), "user_id", F.explode("tags").alias("tag"))
    return for_each_batch(uses, alert, checkpoint, trigger)


def tag_surge_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tweets that brought a tag its third, sixth, ... different user within an hour."""
    folder = new_folder(spark, "tag-surges")
    feed = feed_stream(spark, tables_dir, TWEET_FEED, TWEET_FEED_SCHEMA)
    sources = load_registry(spark, tables_dir)
    tag_surges_stream(feed, sources, f"{folder}/alerts", f"{folder}/users", f"{folder}/progress").awaitTermination()
    schema = "seq bigint, tag string, hour_start timestamp, user_id string, user_count bigint"
    return spark.read.schema(schema).parquet(f"{folder}/alerts").drop(BATCH)
