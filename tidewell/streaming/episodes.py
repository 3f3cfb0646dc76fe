"""Stretches of time in which a tag stays in use, from a stream whose tweets may be late.

A late tweet can join two episodes, so none is ever final.  The stream therefore
keeps what decides about episodes in a table: per tag, user and slot of time, the
first and last use and their number.  A slot is as long as the longest pause, so all
of a tag's uses in it belong to one episode.  Micro-batches only add to the table,
and episodes are joined when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewell.functions.time import MICROS, floor_time
from tidewell.sources.feeds import TWEET_FEED, Source, load_registry
from tidewell.sources.tweets import classify, tweets
from tidewell.streaming.jobs import TWEET_FEED_SCHEMA
from tidewell.streaming.ledgers import for_each_batch, part
from tidewell.streaming.tables import feed_stream, new_folder

PAUSE_SECONDS = 3600
USES = "tag string, slot timestamp, user_id string, first struct<at: timestamp, seq: bigint>, last_use timestamp, use_count bigint"


def tag_uses_stream(
    feed: DataFrame, sources: dict[int, Source], table: str, checkpoint: str, pause_seconds: int = PAUSE_SECONDS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Add each micro-batch's uses of tags to the table."""

    def add(uses: DataFrame, batch_id: int) -> None:
        summed = uses.groupBy("tag", "slot", "user_id").agg(
            F.min(F.struct(F.col("created_at").alias("at"), "seq")).alias("first"),
            F.max("created_at").alias("last_use"),
            F.count(F.lit(1)).alias("use_count"),
        )
        summed.write.mode("overwrite").parquet(part(table, batch_id))

    slot = floor_time("created_at", pause_seconds * MICROS["second"]).alias("slot")
    uses = tweets(classify(feed, sources)).select("seq", "created_at", slot, "user_id", F.explode("tags").alias("tag"))
    return for_each_batch(uses, add, checkpoint, trigger)


def read_episodes(spark: SparkSession, table: str, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """The episodes of all tags so far: bounds, uses, different users and who began."""
    uses = spark.read.schema(USES).parquet(table)
    slots = uses.groupBy("tag", "slot").agg(F.min("first.at").alias("opens"), F.max("last_use").alias("closes"))
    in_order = Window.partitionBy("tag").orderBy("slot")
    pause = F.unix_micros("opens") - F.unix_micros(F.lag("closes").over(in_order))
    starts = F.when(pause <= pause_seconds * MICROS["second"], 0).otherwise(1)
    # one row per tag and slot: a popular tag has no more than others
    numbered = slots.withColumn("starts", starts).select("tag", "slot", F.sum("starts").over(in_order).alias("episode"))
    by_user = uses.join(numbered, ["tag", "slot"]).groupBy("tag", "episode", "user_id").agg(
        F.min(F.struct("first", "user_id")).alias("first"), F.max("last_use").alias("last_use"), F.sum("use_count").alias("use_count")
    )
    episodes = by_user.groupBy("tag", "episode").agg(
        F.min("first").alias("first"), F.max("last_use").alias("last_use"), F.sum("use_count").alias("use_count"),
        F.count(F.lit(1)).alias("user_count"),
    )
    return episodes.select(
        "tag", F.col("first.first.at").alias("first_use"), "last_use", "use_count", "user_count", F.col("first.user_id").alias("started_by")
    )


def tag_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches without a pause of over an hour in which a tag is used."""
    folder = new_folder(spark, "tag-episodes")
    feed = feed_stream(spark, tables_dir, TWEET_FEED, TWEET_FEED_SCHEMA)
    tag_uses_stream(feed, load_registry(spark, tables_dir), f"{folder}/uses", f"{folder}/progress").awaitTermination()
    return read_episodes(spark, f"{folder}/uses")
