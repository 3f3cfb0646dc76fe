"""Landed short-message CSV lines, read with each source's declared settings.

Every ``tweet_feed`` row is exactly one of:

* ``skipped``     the header (line 1 when the source skips headers) or a comment line;
* ``tweet``       three fields whose second is a real ``yyyy-MM-dd HH:mm:ss`` time (UTC);
* ``quarantine``  anything else, with reason ``field_count`` or ``bad_time``.

Per-source settings come from the registry and become one ``CASE`` with a branch
for each different setting, however many sources share it, so every regular
expression is a literal Spark compiles once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.time import event_time
from tidewell.sources.delimited import by_value, split_by_setting
from tidewell.sources.feeds import TWEET_FEED, Source, load_registry, read_table

SKIPPED, TWEET, QUARANTINE = "skipped", "tweet", "quarantine"
FIELD_COUNT, BAD_TIME = "field_count", "bad_time"
TWEET_COLUMNS = ["seq", "source_id", "file_name", "line_no", "arrival_ts", "user_id", "created_at", "tags"]


def _is_skipped(sources: dict[int, Source]) -> F.Column:
    cond = F.lit(False)
    for (skip_header, comment_prefix), ids in by_value({i: (s.skip_header, s.comment_prefix) for i, s in sources.items()}).items():
        rule = F.lit(False)
        if skip_header:
            rule = rule | (F.col("line_no") == 1)
        if comment_prefix:
            rule = rule | F.col("line").startswith(comment_prefix)
        cond = cond | (F.col("source_id").isin(ids) & rule)
    return cond


def split_tags(text: F.Column) -> F.Column:
    """Pieces between '#' that are not blank after trimming, in order and untrimmed; '' gives []."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "#", -1), lambda x: x.rlike(r"[^\x00-\x20]"))


def classify(feed: DataFrame, sources: dict[int, Source]) -> DataFrame:
    """Add ``kind``, ``reason``, ``well_formed``, the three raw fields and, for tweets, ``created_at``.

    Staged so the split and the date parse run once per row; a generator ends
    the stages so filters on ``kind`` apply to the finished columns.
    """
    settings = {
        sid: (s.field_delimiter or ",", s.quote_char) for sid, s in sources.items() if s.record_format == "tweet_csv"
    }
    want = F.lit(3)
    for fields, ids in by_value({i: len(s.field_names) or 3 for i, s in sources.items()}).items():
        want = F.when(F.col("source_id").isin(ids), F.lit(fields)).otherwise(want)
    keep = feed.columns
    s1 = feed.select(*keep, split_by_setting("line", "source_id", settings).alias("__fields"), want.alias("__want"),
                     _is_skipped(sources).alias("__skipped"))
    s2 = s1.select(
        *keep, "__skipped",
        (F.size("__fields") == F.col("__want")).alias("well_formed"),
        F.get(F.col("__fields"), 0).alias("f1"),
        F.get(F.col("__fields"), 1).alias("f2"),
        F.get(F.col("__fields"), 2).alias("f3"),
    )
    s3 = s2.select("*", F.when(F.col("well_formed"), event_time("f2")).alias("created_at"))
    kind = (
        F.when(F.col("__skipped"), F.lit(SKIPPED))
        .when(F.col("well_formed") & F.col("created_at").isNotNull(), F.lit(TWEET))
        .otherwise(F.lit(QUARANTINE))
    )
    reason = F.when(~F.col("__skipped") & ~(F.col("well_formed") & F.col("created_at").isNotNull()),
                    F.when(~F.col("well_formed"), F.lit(FIELD_COUNT)).otherwise(F.lit(BAD_TIME)))
    labels = F.struct(kind.alias("kind"), reason.alias("reason"))
    return s3.select(*keep, "well_formed", "f1", "f2", "f3", "created_at", F.inline(F.array(labels)))


def classified_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify(read_table(spark, tables_dir, TWEET_FEED), load_registry(spark, tables_dir))


def tweets(classified: DataFrame) -> DataFrame:
    """Typed tweets: user as written, UTC event time and the tag list."""
    t = classified.where(F.col("kind") == TWEET)
    return t.select(
        "seq", "source_id", "file_name", "line_no", "arrival_ts",
        F.col("f1").alias("user_id"),
        "created_at",
        split_tags(F.col("f3")).alias("tags"),
    )


def tweets_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed tweets of every landed file, read with each source's settings."""
    return tweets(classified_lines(spark, tables_dir))


def tweet_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are neither skipped nor tweets, with reason field_count or bad_time."""
    q = classified_lines(spark, tables_dir).where(F.col("kind") == QUARANTINE)
    return q.select("seq", "source_id", "file_name", "line_no", "line", "reason")


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed records as raw string fields f1..f3 (dates unchecked); malformed lines give no row."""
    c = classified_lines(spark, tables_dir)
    c = c.where((F.col("kind") != SKIPPED) & F.col("well_formed"))
    return c.select("seq", "source_id", "f1", "f2", "f3")


def malformed_strict_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed lines of strict (non-lenient) sources, with file and line number, to report."""
    sources = load_registry(spark, tables_dir)
    strict = [sid for sid, s in sources.items() if not s.lenient]
    c = classified_lines(spark, tables_dir)
    bad = c.where((F.col("kind") != SKIPPED) & ~F.col("well_formed") & F.col("source_id").isin(strict))
    return bad.select("seq", "source_id", "file_name", "line_no", "line")
