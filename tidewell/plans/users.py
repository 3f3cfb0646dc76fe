"""Jobs about users and tags over the whole tweet history: profiles, retention, and tags used together."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.time import utc_day
from tidewell.operators.udfs import table_function
from tidewell.sources.tweets import tweets_parsed


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last tweet, activity and favourite tag of every user.

    Both counts are taken in two steps, per day and per tag first, so that a busy
    user's tweets are added up before they meet.
    """
    t = tweets_parsed(spark, tables_dir).select("user_id", "created_at", "tags")
    days = t.groupBy("user_id", utc_day("created_at").alias("day")).agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.count(F.lit(1)).alias("n")
    )
    activity = days.groupBy("user_id").agg(
        F.min("first").alias("first_tweet"), F.max("last").alias("last_tweet"), F.sum("n").alias("tweet_count"),
        F.count(F.lit(1)).alias("active_days"),
    )
    uses = t.select("user_id", F.explode("tags").alias("tag")).groupBy("user_id", "tag").agg(F.count(F.lit(1)).alias("n"))
    # most uses first, then the tag that sorts first
    favourite = F.min(F.struct((-F.col("n")).alias("fewest"), "tag"))["tag"]
    tags = uses.groupBy("user_id").agg(F.count(F.lit(1)).alias("tag_count"), favourite.alias("favourite_tag"))
    return activity.join(tags, "user_id", "left").select(
        *activity.columns, F.coalesce("tag_count", F.lit(0)).alias("tag_count"), "favourite_tag"
    )


def user_retention_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users who joined on a day, how many are active on each later day.

    Users are counted per joining day and distance, so the last step sees a few rows
    for each pair of days.
    """
    active = tweets_parsed(spark, tables_dir).select("user_id", utc_day("created_at").alias("day")).distinct()
    joined = active.groupBy("user_id").agg(F.min("day").alias("first_day"))
    since = F.date_diff("day", "first_day").alias("days_since")
    counts = active.join(joined, "user_id").groupBy("first_day", since).agg(F.count(F.lit(1)).alias("active_users"))
    sizes = counts.where("days_since = 0").select("first_day", F.col("active_users").alias("joined_users"))
    return counts.join(sizes, "first_day").select(
        "first_day", "days_since", "active_users", "joined_users", (F.col("active_users") / F.col("joined_users")).alias("retention")
    )


def every_pair(tweets: DataFrame) -> DataFrame:
    """Two different tags of a tweet at a time, in code-point order.

    A tweet's pairs are made tag by tag, so a long list never stands in memory as all its pairs.
    """
    first = tweets.select("tags", F.explode("tags").alias("tag_a"))
    return first.select("tag_a", F.explode(F.filter("tags", lambda tag: tag > F.col("tag_a"))).alias("tag_b"))


def tag_pairs(spark: SparkSession, tables_dir: str, pairs: Callable[[DataFrame], DataFrame] | type = every_pair) -> DataFrame:
    """Tags that stand together in tweets, how often, and their share of the tweets that have either.

    ``pairs`` is the user's function from a tweet's ``tags``, all different, to any number of
    ``tag_a, tag_b`` rows: one over columns, as :func:`every_pair`, or the class of a Python
    table function.  Pairs are counted where they arise before they are shuffled.
    """
    used = tweets_parsed(spark, tables_dir).select(F.array_distinct("tags").alias("tags")).where(F.size("tags") > 0)
    if isinstance(pairs, type):
        of_tweet = table_function(pairs, "tag_a string, tag_b string")
        found = used.lateralJoin(of_tweet(F.col("tags").outer()))
    else:
        found = pairs(used)
    both = found.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("tweet_count"))
    single = used.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    a, b = (single.select(F.col("tag").alias(f"tag_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    share = F.col("tweet_count") / (F.col("n_a") + F.col("n_b") - F.col("tweet_count"))
    return both.join(a, "tag_a").join(b, "tag_b").select("tag_a", "tag_b", "tweet_count", share.alias("similarity"))
