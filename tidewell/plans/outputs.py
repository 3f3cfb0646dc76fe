"""Writers that deliver the jobs' results the way their consumers read them:
one folder per route, shard or branch, message lines as text, quarantines as tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.persons import rejection_message
from tidewell.operators.lineage import materialize
from tidewell.plans import persons, texts
from tidewell.plans import tweets as tweet_jobs
from tidewell.sources import tweets
from tidewell.sources.sinks import log_rows, to_callback, write_by, write_lines


def write_routes(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Each labelled sub-stream (hello, hi, other) to ``<out>/route=<label>``."""
    write_by(texts.route_by_first_token(spark, tables_dir), out, ["route"])


def write_shards(spark: SparkSession, tables_dir: str, out: str, shards: int = 2) -> None:
    """Valid persons to ``<out>/shard=<n>`` by the initial of their family name."""
    write_by(persons.shard_by_initial(spark, tables_dir, shards), out, ["shard"])


def write_fanout(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Each transform branch to ``<out>/branch=<name>``, all from one read of the lines."""
    write_by(texts.text_transform_fanout(spark, tables_dir), out, ["branch"])


def write_eviction_messages(spark: SparkSession, tables_dir: str, out: str) -> None:
    """The eviction job's message lines as text files."""
    write_lines(persons.family_eviction_sums(spark, tables_dir), "message", out)


def write_running_max_and_sum(spark: SparkSession, tables_dir: str, out: str) -> None:
    """The families' running highest ages to ``<out>/max`` and age sums to ``<out>/sum``, from one read of the feed."""
    both = materialize(persons.family_running_max_and_sum(spark, tables_dir))
    both.drop("age_sum").write.parquet(f"{out}/max")
    both.drop("max_age").write.parquet(f"{out}/sum")


def write_count_trigger_messages(spark: SparkSession, tables_dir: str, out: str) -> None:
    """The count-trigger job's message lines as text files."""
    write_lines(persons.family_count_trigger_sums(spark, tables_dir), "message", out)


def land_text_files(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Every received line once, as text files in ``<out>/source_name=<name>``; null payloads have no text."""
    landed = texts.land_text_lines(spark, tables_dir).where(F.col("line").isNotNull())
    write_lines(landed, "line", out, by=["source_name"])


def hand_receipts(spark: SparkSession, tables_dir: str, callback: Callable[[Iterable], None]) -> None:
    """Give every receipt message to a user-supplied sink, partition by partition."""
    to_callback(texts.receipt_messages(spark, tables_dir), callback)


def write_person_quarantine(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Rejected person lines with their reason, apart from the valid records."""
    persons.rejected_lines(spark, tables_dir).write.parquet(out)


def write_tweet_quarantine(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Landed tweet lines that are neither skipped nor tweets, with the reason."""
    tweets.tweet_quarantine(spark, tables_dir).write.parquet(out)


def socket_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Stream <port>: <line>' for every line of the two merged sockets, as each input logs it."""
    merged = texts.merge_tagged_sockets(spark, tables_dir).select("seq", "port")
    lines = texts.distinct_lines(spark, tables_dir).select("seq", "line")
    return merged.join(lines, "seq").select("seq", F.format_string("Stream %d: %s", "port", "line").alias("message"))


def rejection_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One log line per rejected person line with its reason."""
    r = persons.rejected_lines(spark, tables_dir)
    return r.select("seq", rejection_message("line").alias("message"))


def longest_line_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One log line per result of the longest-line-per-prefix job."""
    r = texts.longest_line_per_prefix(spark, tables_dir)
    return r.select("seq", F.format_string("Longest line for prefix '%s' after %d: %s (%d)", "prefix", "seq", "line", "length").alias("message"))


def out_of_order_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One log line per tweet whose time is earlier than the latest time seen before it."""
    t = tweet_jobs.out_of_order_tweets(spark, tables_dir)
    return t.select("seq", F.format_string("Tweet %d of %s is out of order", "seq", F.col("created_at").cast("string")).alias("message"))


def log_messages(df: DataFrame, logger_name: str = "tidewell") -> None:
    """Send a message DataFrame (column ``message``) to the executors' logs."""
    log_rows(df, "message", logger_name)
