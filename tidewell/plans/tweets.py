"""Jobs over typed tweets: counts by arrival and event time, watermark audits,
sessions, tag rankings, sketches and ingestion reports.

"All sources as one stream in seq order" means the watermark before a tweet
is a running maximum over tweets with a smaller seq; it is computed with the
chunked prefix scan over hourly arrival chunks (arrival time never decreases
as seq rises), so the whole feed is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.functions.time import MICROS, epoch_millis, floor_time, plus_micros, seconds_between, utc_day
from tidewell.operators.sessions import sessionize
from tidewell.operators.watermarks import is_late, with_prior_max
from tidewell.operators.windows import windowed
from tidewell.sources.tweets import QUARANTINE, SKIPPED, TWEET, classified_lines, tweets_parsed

HOUR = MICROS["hour"]
ARRIVAL_CHUNK = "__arrival_chunk"
# Keyless running maxima put a whole chunk of the feed in one task, so chunks are
# one minute of arrival: small tasks at any volume, and one summary row per minute.
CHUNK_MICROS = MICROS["minute"]


def _hour_bounds(ts: str, prefix: str = "hour") -> list:
    start = floor_time(ts, HOUR)
    return [start.alias(f"{prefix}_start"), plus_micros(start, HOUR).alias(f"{prefix}_end")]


def _with_prior_created(t: DataFrame) -> DataFrame:
    """Add ``prior_max``: the latest created_at among tweets with a smaller seq (any source, any user)."""
    t = t.withColumn(ARRIVAL_CHUNK, floor_time("arrival_ts", CHUNK_MICROS))
    return with_prior_max(t, "created_at", "prior_max", chunk=ARRIVAL_CHUNK).drop(ARRIVAL_CHUNK)


def tweet_hourly_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets per user and UTC event-time hour over all history, nothing dropped."""
    t = tweets_parsed(spark, tables_dir).select("user_id", *_hour_bounds("created_at"))
    return t.groupBy("user_id", "hour_start", "hour_end").agg(F.count(F.lit(1)).alias("tweet_count"))


def tweet_best_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's hour with the most tweets; the earliest hour wins a tie."""
    hourly = tweet_hourly_user_counts(spark, tables_dir)
    best = hourly.groupBy("user_id").agg(
        F.max(F.struct(F.col("tweet_count"), (-F.unix_micros("hour_start")).alias("neg"), "hour_start", "hour_end")).alias("b")
    )
    return best.select("user_id", "b.hour_start", "b.hour_end", "b.tweet_count")


def tweet_champions_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users with the most tweets of every event-time hour; all who share the highest count."""
    hourly = tweet_hourly_user_counts(spark, tables_dir).select("hour_start", "user_id", "tweet_count")
    most = hourly.groupBy("hour_start").agg(F.max("tweet_count").alias("tweet_count"))
    message = F.concat(F.lit("Tweet champion is "), "user_id", F.lit(" with "), F.col("tweet_count").cast("string"), F.lit(" tweets"))
    return hourly.join(most, ["hour_start", "tweet_count"]).select("hour_start", "user_id", "tweet_count", message.alias("message"))


def tweet_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets per user per 10-second window of arrival time."""
    t = windowed(tweets_parsed(spark, tables_dir).select("user_id", "arrival_ts"), "arrival_ts", "10 seconds")
    return t.groupBy("user_id", "window_start", "window_end").agg(F.count(F.lit(1)).alias("tweet_count"))


def _minute_watermarks(spark: SparkSession, tables_dir: str, delay_seconds: int) -> DataFrame:
    """Per tweet: its event-time minute, the watermark before it and whether that minute was still open."""
    t = _with_prior_created(tweets_parsed(spark, tables_dir).select("seq", "user_id", "created_at", "arrival_ts"))
    t = windowed(t, "created_at", "1 minute")
    t = t.withColumn("watermark_ts", plus_micros("prior_max", -delay_seconds * MICROS["second"]))
    return t.withColumn("kept", ~is_late("window_end", "watermark_ts"))


def _minute_counts(spark: SparkSession, tables_dir: str, delay_seconds: int) -> DataFrame:
    kept = _minute_watermarks(spark, tables_dir, delay_seconds).where(F.col("kept"))
    return kept.groupBy("user_id", "window_start", "window_end").agg(F.count(F.lit(1)).alias("tweet_count"))


def tweet_minute_counts_ascending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and event-time minute; the watermark is the latest time seen (ascending times assumed)."""
    return _minute_counts(spark, tables_dir, 0)


def tweet_minute_counts_bounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and event-time minute, tolerating 10 seconds of disorder."""
    return _minute_counts(spark, tables_dir, 10)


def tweet_watermark_trace(spark: SparkSession, tables_dir: str, delay_seconds: int = 10) -> DataFrame:
    """Audit of the bounded minute counts: every tweet with the watermark it met and whether it counted.

    ``watermark_ts`` is the latest event time among tweets with a smaller seq
    minus the delay (null before the first tweet); ``kept`` is false when the
    tweet's minute had already closed.  Counting the kept rows per user and
    minute gives ``tweet_minute_counts_bounded`` exactly.  The prior maximum
    comes from the chunked prefix scan, so no task holds the whole feed.
    """
    t = _minute_watermarks(spark, tables_dir, delay_seconds)
    return t.select("seq", "user_id", "created_at", "window_start", "window_end", "watermark_ts", "kept")


def stream_minute_counts_by_batch(spark: SparkSession, tables_dir: str, delay_seconds: int = 10) -> DataFrame:
    """Final result of the hourly micro-batch form: a batch's watermark comes from earlier batches only.

    The per-batch table has one row per arrival hour, so its running maximum
    is cheap; rows are then filtered against their batch's watermark.
    """
    t = tweets_parsed(spark, tables_dir).select("user_id", "created_at", floor_time("arrival_ts", HOUR).alias("batch_hour"))
    per_batch = t.groupBy("batch_hour").agg(F.max("created_at").alias("batch_max"))
    earlier = Window.orderBy("batch_hour").rowsBetween(Window.unboundedPreceding, -1)
    wm = per_batch.select(
        "batch_hour", plus_micros(F.max("batch_max").over(earlier), -delay_seconds * MICROS["second"]).alias("watermark_ts")
    )
    t = windowed(t, "created_at", "1 minute").join(wm, "batch_hour", "left")
    kept = t.where(~is_late("window_end", "watermark_ts"))
    return kept.groupBy("user_id", "window_start", "window_end").agg(F.count(F.lit(1)).alias("tweet_count"))


def late_tweets(spark: SparkSession, tables_dir: str, delay_seconds: int = 10) -> DataFrame:
    """Tweets an hourly event-time count with a 10-second delay would drop because their hour had closed."""
    t = _with_prior_created(tweets_parsed(spark, tables_dir).select("seq", "user_id", "created_at", "arrival_ts"))
    t = t.select("*", *_hour_bounds("created_at", "window"))
    t = t.withColumn("watermark_ts", plus_micros("prior_max", -delay_seconds * MICROS["second"]))
    return t.where(is_late("window_end", "watermark_ts")).select("seq", "user_id", "created_at", "window_start", "watermark_ts")


def out_of_order_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets whose event time is earlier than the latest event time already seen."""
    t = _with_prior_created(tweets_parsed(spark, tables_dir).select("seq", "user_id", "created_at", "arrival_ts"))
    return t.where(F.col("created_at") < F.col("prior_max")).select("seq", "user_id", "created_at", "prior_max")


def epoch_millis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event and arrival time as epoch milliseconds (rounded down)."""
    t = tweets_parsed(spark, tables_dir)
    return t.select("seq", epoch_millis("created_at").alias("created_at_ms"), epoch_millis("arrival_ts").alias("arrival_ms"))


def top_tags_hourly(spark: SparkSession, tables_dir: str, k: int = 10, buckets: int = 64) -> DataFrame:
    """The k most used tags in every event-time hour; ties broken by tag in code-point order.

    Ranking is two-stage so that a busy hour's whole tag vocabulary never sits
    in one task: tags are first ranked inside (hour, hash bucket of the tag)
    and only each bucket's k best survive; the final rank per hour then sees at
    most ``buckets * k`` rows.  (uses desc, tag asc) is a total order and each
    tag belongs to one bucket, so the hour's top k are always among the
    survivors and the result is exact.
    """
    t = tweets_parsed(spark, tables_dir).select(floor_time("created_at", HOUR).alias("hour_start"), F.explode("tags").alias("tag"))
    uses = t.groupBy("hour_start", "tag").agg(F.count(F.lit(1)).alias("uses"))
    order = (F.desc("uses"), F.asc("tag"))
    bucket = F.pmod(F.xxhash64("tag"), F.lit(buckets))
    local = Window.partitionBy("hour_start", "__bucket").orderBy(*order)
    best = uses.withColumn("__bucket", bucket).withColumn("__r", F.row_number().over(local)).where(F.col("__r") <= k)
    rank = F.row_number().over(Window.partitionBy("hour_start").orderBy(*order))
    return best.withColumn("tag_rank", rank).where(F.col("tag_rank") <= k).select("hour_start", "tag_rank", "tag", "uses")


def tweet_user_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 60, bucket_seconds: int = 300) -> DataFrame:
    """Per user, sessions of tweets in event time, ending after a minute without tweets."""
    t = tweets_parsed(spark, tables_dir).select("seq", "user_id", "created_at")
    s = sessionize(
        t, ["user_id"], "created_at", gap_seconds, bucket_seconds,
        {"__n": F.count(F.lit(1))}, {"tweet_count": F.sum("__n").cast("bigint")},
    )
    return s.select("user_id", "session_start", "session_end", "tweet_count")


def duplicate_tweet_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines repeating an earlier line of the same file exactly, with the first line number."""
    from tidewell.sources.feeds import TWEET_FEED, read_table

    f = read_table(spark, tables_dir, TWEET_FEED).select("seq", "file_name", "line_no", "line")
    first = F.min("line_no").over(Window.partitionBy("file_name", "line"))
    f = f.withColumn("first_line_no", first)
    return f.where(F.col("line_no") > F.col("first_line_no")).select("seq", "file_name", "line_no", "first_line_no")


def tweet_lag_by_hour(spark: SparkSession, tables_dir: str, threshold_seconds: float = 10.0) -> DataFrame:
    """Per source and arrival hour: tweets, the largest lag behind event time, and lags over 10 s."""
    t = tweets_parsed(spark, tables_dir)
    t = t.select("source_id", floor_time("arrival_ts", HOUR).alias("hour_start"), seconds_between("arrival_ts", "created_at").alias("lag"))
    return t.groupBy("source_id", "hour_start").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.max("lag").alias("max_lag_seconds"),
        F.count(F.when(F.col("lag") > threshold_seconds, 1)).alias("over_10s"),
    )


def approx_hourly_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per event-time hour, and the hour's tweet count.

    The result must be within 2% in every hour, including hours with a few
    dozen users.  Spark's HyperLogLog++ keeps only dense registers, so at such
    small counts a single register collision already costs more than 2%;
    the count is therefore exact, in two partially aggregated steps: distinct
    (hour, user) pairs with their tweet counts, then one row per hour.
    """
    t = tweets_parsed(spark, tables_dir).select(floor_time("created_at", HOUR).alias("hour_start"), "user_id")
    pairs = t.groupBy("hour_start", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("hour_start").agg(
        F.sum("n").alias("tweets"),
        F.count(F.lit(1)).cast("double").alias("distinct_users"),
    )


def approx_top_tags_daily(
    spark: SparkSession, tables_dir: str, min_share: float = 0.01, buckets: int = 64
) -> DataFrame:
    """Tags with at least ``min_share`` of a UTC day's tag uses, with their use counts.

    Counts come from a partially aggregated (day, tag) count, which is exact;
    the day totals are a one-row-per-day table joined back.  The join is
    salted: each tag falls in a hash bucket and the totals are repeated once
    per bucket, so a busy day's tags are joined by ``buckets`` tasks rather
    than one, whether or not the totals end up broadcast.
    """
    t = tweets_parsed(spark, tables_dir).select(utc_day("created_at").alias("event_day"), F.explode("tags").alias("tag"))
    uses = t.groupBy("event_day", "tag").agg(F.count(F.lit(1)).alias("uses"))
    # the bucket's not-null check is stated before the branches split, so both
    # sides read the same partial count and share its shuffle
    keyed = uses.withColumn("__bucket", F.pmod(F.xxhash64("tag"), F.lit(buckets)).cast("int")).where(F.col("__bucket").isNotNull())
    totals = keyed.groupBy("event_day").agg(F.sum("uses").alias("total"))
    salted = totals.select("event_day", "total", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("__bucket"))
    out = keyed.join(salted, ["event_day", "__bucket"]).where(F.col("uses") >= F.col("total") * F.lit(min_share))
    return out.select("event_day", "tag", F.col("uses").cast("double").alias("uses"))


def tweet_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines read, skipped, typed and quarantined, with the arrival span."""
    c = classified_lines(spark, tables_dir)
    return c.groupBy("file_name").agg(
        F.first("source_id").alias("source_id"),
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(F.col("kind") == SKIPPED, 1)).alias("skipped"),
        F.count(F.when(F.col("kind") == TWEET, 1)).alias("tweets"),
        F.count(F.when(F.col("kind") == QUARANTINE, 1)).alias("quarantined"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )


def idle_flush_hourly_counts(
    spark: SparkSession, tables_dir: str, delay_seconds: int = 10, idle_seconds: int = 900
) -> DataFrame:
    """Hourly counts per user whose open hours also close when the user goes quiet.

    An hour closes for everyone when a tweet arrives whose time lies
    ``delay_seconds`` or more past the hour's end (``closed_by`` is
    ``watermark``), and for one user when that user sent nothing for more than
    ``idle_seconds`` (``idle``).  A user who comes back within the hour opens a
    new count.  Tweets that arrive after the watermark closed their hour are
    counted apart (``late``), in the hour they belong to.  Every tweet is in
    exactly one count.  ``closed_at`` is the arrival clock when the count closed.

    A user's tweets are first reduced to counts per hour and slot of
    ``idle_seconds`` of arrival.  A slot is too short to hold a quiet stretch,
    so stretches are found among those few rows however busy the user is.
    """
    t = tweets_parsed(spark, tables_dir).select("user_id", "created_at", "arrival_ts", *_hour_bounds("created_at"))
    t = t.join(_hour_closings(t, delay_seconds), "hour_end")
    late = F.coalesce(F.col("arrival_ts") > F.col("passed_at"), F.lit(False))
    slot = floor_time("arrival_ts", idle_seconds * MICROS["second"])
    pieces = t.groupBy("user_id", "hour_start", "hour_end", "passed_at", late.alias("late"), slot.alias("slot")).agg(
        F.count(F.lit(1)).alias("n"), F.min("arrival_ts").alias("first"), F.max("arrival_ts").alias("last")
    )
    in_order = Window.partitionBy("user_id").orderBy("first", "last")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    quiet = F.coalesce(F.col("first") > plus_micros(before, idle_seconds * MICROS["second"]), F.lit(False))
    pieces = pieces.withColumn("quiet", quiet.cast("int"))
    pieces = pieces.withColumn("stretch", F.sum("quiet").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = pieces.withColumn("idle_at", plus_micros(F.max("last").over(Window.partitionBy("user_id", "stretch")), idle_seconds * MICROS["second"]))
    counts = pieces.groupBy("user_id", "hour_start", "hour_end", "passed_at", "late", "stretch", "idle_at").agg(
        F.sum("n").alias("tweet_count"), F.min("first").alias("first_arrival"), F.max("last").alias("last_arrival")
    )
    by_idle = F.col("passed_at").isNull() | (F.col("idle_at") < F.col("passed_at"))
    return counts.select(
        "user_id", "hour_start", "hour_end", "tweet_count", "first_arrival",
        F.when(F.col("late"), F.col("last_arrival")).otherwise(F.least("idle_at", "passed_at")).alias("closed_at"),
        F.when(F.col("late"), "late").when(by_idle, "idle").otherwise("watermark").alias("closed_by"),
    )


def _hour_closings(t: DataFrame, delay_seconds: int) -> DataFrame:
    """``hour_end`` of every tweet's hour and ``passed_at``, when the watermark reached it (null: never).

    Works on one row per event-time hour: the first arrival that lifts the
    watermark into each hour, then the earliest of these from an hour on.
    """
    reached = floor_time(plus_micros("created_at", -delay_seconds * MICROS["second"]), HOUR)
    lifts = t.groupBy(reached.alias("hour_end")).agg(F.min("arrival_ts").alias("at"), F.lit(False).alias("wanted"))
    ends = t.select("hour_end", F.lit(None).cast("timestamp").alias("at"), F.lit(True).alias("wanted")).distinct()
    hours = lifts.unionByName(ends).groupBy("hour_end").agg(F.min("at").alias("at"), F.max("wanted").alias("wanted"))
    from_here_on = Window.orderBy(F.desc("hour_end")).rowsBetween(Window.unboundedPreceding, 0)
    return hours.select("hour_end", F.min("at").over(from_here_on).alias("passed_at"), "wanted").where("wanted").drop("wanted")
