"""Jobs over free text lines: landing, transforms, routing, rolling per line or prefix,
ingestion-time sums and the punctuated (marker-driven) watermark of the clock feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.functions.text import capitalize_first, chars_except, prefix, space_words
from tidewell.functions.time import MICROS, floor_time, marker_time, utc_day
from tidewell.operators.prefix import MAX, SUM, Running, running
from tidewell.operators.routing import route_by_token
from tidewell.operators.udfs import Evictor, evict_windows
from tidewell.operators.watermarks import is_late
from tidewell.operators.windows import windowed
from tidewell.sources.feeds import TEXT_FEED, distinct_deliveries, load_registry, read_table, source_names

CLOCK_SOURCE = "lines-clock"
MERGED_SOURCES = ("lines-a", "lines-b")
ROUTES = ["hello", "hi"]


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines with a payload (copies of a seq still present)."""
    return read_table(spark, tables_dir, TEXT_FEED).where(F.col("line").isNotNull())


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_deliveries(text_lines(spark, tables_dir))


def land_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered line once, byte for byte, with its source name (null payloads kept)."""
    feed = distinct_deliveries(read_table(spark, tables_dir, TEXT_FEED))
    return feed.join(source_names(spark, tables_dir).select("source_id", "source_name"), "source_id", "left").select(
        "seq", "source_id", "source_name", "batch_id", "arrival_ts", "line"
    )


def receipt_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Received socket data <line>' for every received line."""
    return distinct_lines(spark, tables_dir).select(
        "seq", F.concat(F.lit("Received socket data "), F.col("line")).alias("message")
    )


FANOUT_BRANCHES = ("map", "filter", "flatmap", "process", "transform")
KEEP_WHOLE = ["send"]


def text_transform_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five branches of one read: reverse, filter on 's', split into characters, capitalize, transform.

    All branches come from one generator over a single scan: each line yields
    an array of (branch, pos, value) records that is exploded once.
    """
    lines = distinct_lines(spark, tables_dir)
    line = F.col("line")
    one = lambda branch, value: F.array(F.struct(F.lit(branch).alias("branch"), F.lit(0).alias("pos"), value.alias("value")))
    chars = F.transform(
        chars_except(line, KEEP_WHOLE),
        lambda x, i: F.struct(F.lit("flatmap").alias("branch"), i.alias("pos"), x.alias("value")),
    )
    records = F.concat(
        one("map", F.reverse(line)),
        F.when(line.contains("s"), one("filter", line)).otherwise(F.array().cast("array<struct<branch:string,pos:int,value:string>>")),
        chars,
        one("process", capitalize_first(line)),
        one("transform", reverse_transform(line)),
    )
    return lines.select("seq", F.inline(records)).select("branch", "seq", "pos", "value")


def reverse_transform(line):
    """The custom record transform of the fan-out: replaces the value by its reversal."""
    return F.reverse(line)


def route_by_first_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label lines hello, hi or other by their first token; all-space lines get no route."""
    lines = distinct_lines(spark, tables_dir)
    return lines.select("seq", route_by_token("line", ROUTES).alias("route"), "line").where(F.col("route").isNotNull())


def merge_tagged_sockets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the two merged sockets, each marked with its port."""
    sources = {s.source_name: s for s in load_registry(spark, tables_dir).values()}
    chosen = [sources[n] for n in MERGED_SOURCES if n in sources]
    ports = spark.createDataFrame([(s.source_id, s.port) for s in chosen], "source_id bigint, port int")
    lines = distinct_lines(spark, tables_dir).where(F.col("source_id").isin([s.source_id for s in chosen]))
    out = lines.join(F.broadcast(ports), "source_id")
    return out.select(
        "seq", "source_id", "port", F.format_string("I am %d message: %s", F.col("port"), F.col("line")).alias("message")
    )


def line_reduce_and_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed by the line itself: the n-th arrival's concatenating reduce and seeded fold.

    Both depend only on n, the running count of the exact line, which the
    chunked prefix scan computes without putting a common line in one task.
    """
    lines = text_lines(spark, tables_dir)
    counted = running(lines, ["line"], "seq", "batch_id", [Running("n", SUM, F.lit(1))], distinct_on="seq")
    n = F.col("n").cast("int")
    return counted.select(
        "seq",
        "line",
        F.repeat(F.col("line"), n).alias("reduced"),
        F.concat(F.lit("Value chain:"), F.repeat(F.concat(F.lit(" --> "), F.col("line")), n)).alias("folded"),
    )


def split_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per space-separated word with its position."""
    lines = distinct_lines(spark, tables_dir)
    return lines.select("seq", F.posexplode(space_words("line")).alias("pos", "word"))


WINNER_COPIES = 4


def _prefixed(lines: DataFrame) -> DataFrame:
    return lines.withColumn("prefix", prefix("line")).withColumn("length", F.length("line"))


def longest_line_per_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After every line, the longest line so far sharing its two-character prefix (earlier wins a tie).

    The running maximum holds lengths and numbers only.  The few lines that were
    ever the longest join it at the end, in ``WINNER_COPIES`` copies, so that the
    rows of a common prefix are spread over several tasks.
    """
    lines = _prefixed(text_lines(spark, tables_dir)).select("seq", "batch_id", "prefix", "length", "line")
    best = Running("best", MAX, F.struct(F.col("length"), (-F.col("seq")).alias("neg_seq")))
    out = running(lines, ["prefix"], "seq", "batch_id", [best], distinct_on="seq").withColumn("winner_seq", -F.col("best.neg_seq"))
    copies = F.explode(F.sequence(F.lit(0), F.lit(WINNER_COPIES - 1)))
    winners = out.where(F.col("seq") == F.col("winner_seq")).select("winner_seq", "line", copies.alias("copy"))
    rows = out.select(
        "seq", "prefix", "winner_seq", F.col("best.length").alias("length"), F.pmod("batch_id", F.lit(WINNER_COPIES)).cast("int").alias("copy")
    )
    # the lines make the result far larger than these rows, so their partitions are not merged by size
    rows = rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "winner_seq", "copy")
    return rows.join(winners.hint("shuffle_hash"), ["winner_seq", "copy"]).select("seq", "prefix", "winner_seq", "line", "length")


def prefix_longest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest line for every prefix after all input; a max needs no deduplication."""
    lines = _prefixed(text_lines(spark, tables_dir))
    best = lines.groupBy("prefix").agg(F.max(F.struct(F.col("length"), (-F.col("seq")).alias("neg_seq"), "seq", "line")).alias("b"))
    return best.select("prefix", "b.seq", "b.line", "b.length")


def ingest_length_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total code-point length of the lines received in each 10-second window of ingestion time."""
    lengths = text_lines(spark, tables_dir).select("seq", "arrival_ts", F.length("line").alias("length"))
    rows = windowed(distinct_deliveries(lengths), "arrival_ts", "10 seconds")
    return rows.groupBy("window_start", "window_end").agg(F.sum("length").cast("bigint").alias("length_sum"))


def without_longest(rows: Column, count: Column, start: Column, end: Column) -> Column:
    """Evictor: all of a window's rows but the longest, the first of them on equal length."""
    longest = F.array_max(F.transform(rows, lambda r: F.struct(r["length"].alias("length"), (-r["seq"]).alias("neg_seq"))))
    # the outer transform binds the longest row once for the whole filter
    kept = F.transform(F.array(longest), lambda best: F.filter(rows, lambda r: r["seq"] != -best["neg_seq"]))
    return F.flatten(kept)


def length_sums_without_longest(spark: SparkSession, tables_dir: str, evictor: Evictor = without_longest) -> DataFrame:
    """Length sums per source and 10-second window of arrival after ``evictor`` took a line out.

    Windows that the evictor empties give no row.
    """
    lengths = text_lines(spark, tables_dir).select("seq", "source_id", "arrival_ts", F.length("line").alias("length"))
    windows = evict_windows(distinct_deliveries(lengths), ["source_id"], "arrival_ts", "10 seconds", "seq", ["length"], evictor)
    return windows.where(F.size("kept") > 0).select(
        "source_id", "window_start", "window_end",
        F.get("evicted", F.lit(0)).alias("evicted_seq"),
        F.size("kept").cast("bigint").alias("line_count"),
        F.aggregate(F.col("kept").getField("length"), F.lit(0).cast("bigint"), lambda total, n: total + n).alias("length_sum"),
    )


# ---------------------------------------------------------------- punctuated watermark


def clock_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the clock source with their marker time (null for ordinary lines)."""
    ids = [s.source_id for s in load_registry(spark, tables_dir).values() if s.source_name == CLOCK_SOURCE]
    lines = text_lines(spark, tables_dir).where(F.col("source_id").isin(ids))
    return lines.withColumn("marker_ts", marker_time("line"))


def clock_marker_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clock-feed line: marker flag, marker time and the watermark after the line."""
    lines = clock_lines(spark, tables_dir)
    lines = lines.withColumn("__chunk", floor_time("arrival_ts", MICROS["minute"]))
    traced = running(
        lines, [], "seq", "__chunk", [Running("watermark_ts", MAX, F.col("marker_ts"))], distinct_on="seq"
    )
    return traced.select("seq", F.col("marker_ts").isNotNull().alias("is_marker"), "marker_ts", "watermark_ts")


def _punctuated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clock lines with the watermark before each line and their 10-second window."""
    lines = windowed(clock_lines(spark, tables_dir), "arrival_ts", "10 seconds")
    # keyless scan: one-minute arrival chunks keep every task small
    lines = lines.withColumn("__chunk", floor_time("arrival_ts", MICROS["minute"]))
    lines = running(
        lines, [], "seq", "__chunk", [Running("watermark_ts", MAX, F.col("marker_ts"), inclusive=False)], distinct_on="seq"
    )
    return lines.withColumn("late", is_late("window_end", "watermark_ts"))


def punctuated_length_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-second length sums where only marker lines move the watermark and late lines are dropped."""
    rows = _punctuated(spark, tables_dir)
    per_window = rows.groupBy("window_start", "window_end").agg(
        F.sum(F.when(~F.col("late"), F.length("line"))).cast("bigint").alias("length_sum"),
        F.count(F.when(~F.col("late"), 1)).alias("kept"),
        F.max("marker_ts").alias("window_marker"),
    )
    # final watermark: one value over the per-window table (one row per 10 s of the feed)
    final = F.max("window_marker").over(Window.partitionBy())
    out = per_window.withColumn("final_wm", final).where(F.col("kept") > 0)
    return out.select(
        "window_start", "window_end", "length_sum",
        F.coalesce(F.col("final_wm") >= F.col("window_end"), F.lit(False)).alias("closed"),
    )


def punctuated_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clock-feed lines dropped because a marker had already closed their window."""
    rows = _punctuated(spark, tables_dir).where(F.col("late"))
    return rows.select("seq", "arrival_ts", "window_start", "watermark_ts", F.length("line").alias("length"))


def stream_punctuated_length_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final result of the micro-batch form: each landing batch uses the latest marker of earlier batches.

    Markers in the same batch never make each other's rows late.  The per-batch
    watermark table has one row per landing batch.
    """
    lengths = clock_lines(spark, tables_dir).select("seq", "batch_id", "arrival_ts", "marker_ts", F.length("line").alias("length"))
    lines = windowed(distinct_deliveries(lengths), "arrival_ts", "10 seconds")
    per_batch = lines.groupBy("batch_id").agg(F.max("marker_ts").alias("batch_marker"))
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    wm = per_batch.select("batch_id", F.max("batch_marker").over(earlier).alias("watermark_ts"))
    kept = lines.join(wm, "batch_id", "left").where(~is_late("window_end", "watermark_ts"))
    return kept.groupBy("window_start", "window_end").agg(F.sum("length").cast("bigint").alias("length_sum"))


# ---------------------------------------------------------------- feed health

BLANK_LINE = r"^[ \t\r\n]*$"  # empty, or only spaces, tabs, carriage returns and line feeds


def text_feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily delivery report per text socket: what arrived, what was repeated and what was empty.

    ``lines`` counts every delivered row, ``deliveries`` distinct seq,
    ``redelivered`` the extra copies and ``lost_payloads`` deliveries without a
    line.  Over the deliveries, ``blank_lines`` counts lines with nothing but
    spaces, tabs or line breaks, ``chars`` sums line lengths (code points) and
    ``longest`` is the longest line.  Each row is reduced to a few numbers
    before any shuffle, copies are folded per seq (partially, spread by seq),
    then summed per source and day, so no long line or busy source crosses
    the network whole.
    """
    feed = read_table(spark, tables_dir, TEXT_FEED).select(
        "source_id", utc_day("arrival_ts").alias("arrival_day"), "seq",
        F.col("line").isNull().alias("lost"),
        F.col("line").rlike(BLANK_LINE).alias("blank"),
        F.length("line").alias("length"),
    )
    per_seq = feed.groupBy("source_id", "arrival_day", "seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("lost").alias("lost"),
        F.first("blank").alias("blank"),
        F.first("length").alias("length"),
    )
    daily = per_seq.groupBy("source_id", "arrival_day").agg(
        F.sum("copies").alias("lines"),
        F.count(F.lit(1)).alias("deliveries"),
        (F.sum("copies") - F.count(F.lit(1))).alias("redelivered"),
        F.count(F.when(F.col("lost"), 1)).alias("lost_payloads"),
        F.count(F.when(F.col("blank"), 1)).alias("blank_lines"),
        F.sum("length").cast("bigint").alias("chars"),
        F.max("length").alias("longest"),
    )
    out = daily.join(source_names(spark, tables_dir).select("source_id", "source_name"), "source_id", "left")
    return out.select(
        "source_id", "source_name", "arrival_day", "lines", "deliveries", "redelivered", "lost_payloads",
        "blank_lines", "chars", "longest",
    )
