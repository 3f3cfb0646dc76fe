"""Jobs over person lines: validation, rolling family aggregates and windows.

Every job after ``person_records`` reads the valid stream: parsed, checked,
without the placeholder person, one row per arrival ``seq``.  A family is a
``last_name`` compared exactly.
"""

from __future__ import annotations

import hmac
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.functions.persons import is_placeholder, parse_persons
from tidewell.functions.text import trim_control
from tidewell.functions.time import MICROS, floor_time, plus_micros, utc_day
from tidewell.operators.prefix import CONCAT, MAX, MIN, SUM, Running, running
from tidewell.operators.sessions import sessionize
from tidewell.operators.udfs import change_values
from tidewell.operators.windows import CHAIN_SEP, every_nth, ordered_concat, windowed
from tidewell.sources.feeds import PERSON_FEED, distinct_deliveries, read_table, source_names

RECORD_COLUMNS = ["seq", "source_id", "batch_id", "arrival_ts", "first_name", "last_name", "age", "error"]
PERSON_COLUMNS = ["seq", "source_id", "batch_id", "arrival_ts", "first_name", "last_name", "age"]


def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered person line, parsed (redelivered copies still present)."""
    feed = read_table(spark, tables_dir, PERSON_FEED).select("seq", "source_id", "batch_id", "arrival_ts", "line")
    return parse_persons(feed)


def person_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct seq: typed fields, or the first reason the line fails."""
    return distinct_deliveries(parsed_lines(spark, tables_dir)).select(*RECORD_COLUMNS)


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine side of ``person_records``: each rejected line as it arrived, with its reason.

    One row per distinct seq whose line fails the person checks, keeping the
    raw line (null when the payload was lost) so it can be inspected or
    replayed.  Only the failing rows reach the copy-removing ``distinct``.
    """
    return distinct_deliveries(_rejected_with_copies(spark, tables_dir))


def _rejected_with_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_table(spark, tables_dir, PERSON_FEED).select("seq", "source_id", "batch_id", "arrival_ts", "line")
    checked = parse_persons(feed.withColumn("raw_line", F.col("line")))
    return checked.where(F.col("error").isNotNull()).select(
        "seq", "source_id", "batch_id", "arrival_ts", F.col("raw_line").alias("line"), "error"
    )


def mend_separators(line: Column) -> Column:
    """Semicolons become commas; a line without either is cut at its runs of spaces."""
    commas = F.replace(line, F.lit(";"), F.lit(","))
    return F.when(commas.contains(","), commas).otherwise(F.regexp_replace(trim_control(commas), " +", ","))


def person_rejects_repaired(
    spark: SparkSession, tables_dir: str, repair: Callable[[Column], Column] = mend_separators
) -> DataFrame:
    """Rejected lines that pass the person checks once ``repair`` has mended them.

    ``repair`` maps the raw line to the line to check again.  Lines that fail a
    second time, lost payloads and the placeholder person give no row.
    """
    rejected = _rejected_with_copies(spark, tables_dir).select("seq", "source_id", "arrival_ts", repair(F.col("line")).alias("line"))
    mended = parse_persons(rejected).where(F.col("error").isNull() & ~is_placeholder("first_name", "last_name", "age"))
    return distinct_deliveries(mended.select("seq", "source_id", "arrival_ts", "first_name", "last_name", "age"))


def valid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid persons without the placeholder, copies of a seq not yet removed.

    Jobs remove copies themselves, inside the partitioning their keys need.
    """
    p = parsed_lines(spark, tables_dir)
    return p.where(F.col("error").isNull() & ~is_placeholder("first_name", "last_name", "age")).select(*PERSON_COLUMNS)


def valid_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned person stream: one row per valid, non-placeholder seq."""
    return distinct_deliveries(valid_lines(spark, tables_dir))


def keyed_code(secret: bytes) -> Callable[[list[str]], list[str]]:
    """HMAC-SHA-256 of each text under a secret key, in hexadecimal digits."""
    return lambda texts: [hmac.digest(secret, text.encode(), "sha256").hex() for text in texts]


def persons_pseudonymised(
    spark: SparkSession, tables_dir: str, change: Callable[[list[str]], list[str]] = keyed_code(b"test-key")
) -> DataFrame:
    """Valid persons whose names are replaced by what ``change`` makes of them.

    Equal names get equal codes, first and last alike, so every family job runs on
    the result as on the persons themselves.  Pass :func:`keyed_code` with your own
    secret; the default is for trials.
    """
    names = ["first_name", "last_name"]
    coded = change_values(valid_persons(spark, tables_dir).select("seq", "source_id", "arrival_ts", *names, "age"), names, change)
    return coded.withColumnsRenamed({"first_name": "first_code", "last_name": "last_code"})


# ---------------------------------------------------------------- rolling, per family


def _chunked(df: DataFrame, chunk_seconds: int | None) -> tuple[DataFrame, str]:
    """The chunk column for family scans: the landing batch, or finer arrival-time chunks.

    Arrival time never decreases as seq rises, so either follows arrival order.
    Finer chunks spread a large family over more tasks on big inputs.
    """
    if chunk_seconds is None:
        return df, "batch_id"
    return df.withColumn("__chunk", floor_time("arrival_ts", chunk_seconds * 1_000_000)), "__chunk"


def oldest_per_family(spark: SparkSession, tables_dir: str, chunk_seconds: int | None = None) -> DataFrame:
    """After every person, the oldest person so far in the family; the earlier one wins a tie."""
    best = Running("best", MAX, F.struct(F.col("age"), (-F.col("seq")).alias("neg_seq"), F.col("seq"), F.col("first_name")))
    v, chunk = _chunked(valid_lines(spark, tables_dir), chunk_seconds)
    out = running(v, ["last_name"], "seq", chunk, [best], distinct_on="seq")
    return out.select(
        "seq",
        "last_name",
        F.col("best.seq").alias("winner_seq"),
        F.col("best.first_name").alias("first_name"),
        F.col("best.age").alias("age"),
    )


def family_running_max_and_sum(spark: SparkSession, tables_dir: str, chunk_seconds: int | None = None) -> DataFrame:
    """After every person, the family's highest age and age sum so far; other fields from its first row."""
    measures = [
        Running("max_age", MAX, F.col("age")),
        Running("age_sum", SUM, F.col("age").cast("bigint")),
        Running("first", MIN, F.struct("seq", "first_name")),
    ]
    v, chunk = _chunked(valid_lines(spark, tables_dir), chunk_seconds)
    out = running(v, ["last_name"], "seq", chunk, measures, distinct_on="seq")
    return out.select(
        "seq", "last_name", F.col("first.first_name").alias("first_name"), "max_age", F.col("age_sum").cast("bigint")
    )


def family_global_count_trigger(
    spark: SparkSession, tables_dir: str, every: int = 3, chunk_seconds: int | None = None
) -> DataFrame:
    """On each family's n-th, 2n-th, ... person, the chain of all its persons so far; nothing is purged.

    A family shares one last name, so that chain is the name repeated.
    """
    measures = [
        Running("person_count", SUM, F.lit(1).cast("bigint")),
        Running("first_names", CONCAT, F.col("first_name"), sep=CHAIN_SEP),
        Running("age_sum", SUM, F.col("age").cast("bigint")),
    ]
    v, chunk = _chunked(valid_lines(spark, tables_dir), chunk_seconds)
    out = running(v, ["last_name"], "seq", chunk, measures, distinct_on="seq")
    before = F.repeat(F.concat("last_name", F.lit(CHAIN_SEP)), (F.col("person_count") - 1).cast("int"))
    return out.where(F.col("person_count") % every == 0).select(
        "last_name", "seq", "person_count", "first_names", F.concat(before, "last_name").alias("last_names"), "age_sum"
    )


def family_oldest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current oldest person of every family (smaller seq on equal age).

    A plain max over a struct: partial aggregation runs before the shuffle and
    copies of a seq cannot change a maximum, so no deduplication is needed.
    """
    v = valid_lines(spark, tables_dir)
    best = v.groupBy("last_name").agg(F.max(F.struct(F.col("age"), (-F.col("seq")).alias("neg_seq"), "seq", "first_name")).alias("b"))
    return best.select("last_name", "b.seq", "b.first_name", "b.age")


# ---------------------------------------------------------------- windows of arrival time


def _chain_aggs(with_sum: bool = True) -> list:
    aggs = [
        F.count(F.lit(1)).alias("person_count"),
        ordered_concat("first_name", "seq").alias("first_names"),
        ordered_concat("last_name", "seq").alias("last_names"),
    ]
    if with_sum:
        aggs.append(F.sum("age").cast("bigint").alias("age_sum"))
    return aggs


def _joined_chains(order: str) -> list:
    """The same figures for a longer window, from those of its parts."""
    return [
        F.sum("person_count").alias("person_count"),
        ordered_concat("first_names", order).alias("first_names"),
        ordered_concat("last_names", order).alias("last_names"),
        F.sum("age_sum").alias("age_sum"),
    ]


def _window_chains(
    spark: SparkSession, tables_dir: str, keys: list[str], size: str, slide: str | None = None,
    offset: str | None = None, with_sum: bool = True,
) -> DataFrame:
    v = valid_lines(spark, tables_dir).select("seq", "arrival_ts", "first_name", "last_name", "age")
    v = windowed(v, "arrival_ts", size, slide, offset).drop("arrival_ts")
    group = [*keys, "window_start", "window_end"]
    v = distinct_deliveries(v.repartition(*keys, "window_start"), along=group)
    return v.groupBy(*group).agg(*_chain_aggs(with_sum))


def persons_tumbling_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain of all persons per 30-second window of arrival, no key."""
    return _window_chains(spark, tables_dir, [], "30 seconds")


def persons_tumbling_offset_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain of all persons per one-hour window starting ten minutes past the hour.

    Each minute is chained first, so no task sorts the rows of a whole hour.
    """
    minutes = _window_chains(spark, tables_dir, [], "1 minute").withColumnRenamed("window_start", "minute").drop("window_end")
    hours = windowed(minutes, "minute", "1 hour", "1 hour", "10 minutes").groupBy("window_start", "window_end")
    return hours.agg(*_joined_chains("minute"))


def persons_sliding_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain of all persons over 30-second windows starting every 15 seconds.

    Each 15 seconds are chained first, so a person is sent once and not once per
    window.  All windows that start in one minute are then joined from their
    chains in one task; the last of them reaches 15 seconds into the next minute.
    """
    slots = _window_chains(spark, tables_dir, [], "15 seconds").withColumnRenamed("window_start", "slot").drop("window_end")
    minutes = windowed(slots, "slot", "75 seconds", "1 minute").withColumnRenamed("window_start", "minute").drop("window_end")
    start = F.explode(F.array(plus_micros("slot", -15 * MICROS["second"]), "slot"))
    halves = minutes.repartition("minute").withColumn("window_start", start)
    halves = halves.where(F.col("window_start").between(F.col("minute"), plus_micros("minute", 45 * MICROS["second"])))
    return halves.groupBy("minute", "window_start").agg(*_joined_chains("slot")).select(
        "window_start", plus_micros("window_start", 30 * MICROS["second"]).alias("window_end"),
        "person_count", "first_names", "last_names", "age_sum",
    )


def persons_tumbling_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per age and 30-second window, the chains of first and last names; age is the key."""
    out = _window_chains(spark, tables_dir, ["age"], "30 seconds", with_sum=False)
    return out.select("age", "window_start", "window_end", "person_count", "first_names", "last_names")


def persons_tumbling_by_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per family and 30-second window, name chains (the family name too) and the age sum."""
    out = _window_chains(spark, tables_dir, ["last_name"], "30 seconds")
    return out.select("last_name", "window_start", "window_end", "person_count", "first_names", "last_names", "age_sum")


def persons_sessions_all(spark: SparkSession, tables_dir: str, gap_seconds: int = 60, bucket_seconds: int = 60) -> DataFrame:
    """Chain of all persons per session of arrivals; a session ends after ``gap_seconds`` of quiet.

    With no key, a time bucket's rows share one task, so buckets are short.
    """
    v = valid_lines(spark, tables_dir)
    piece = {
        "__n": F.count(F.lit(1)),
        "__firsts": ordered_concat("first_name", "seq"),
        "__lasts": ordered_concat("last_name", "seq"),
        "__ages": F.sum("age"),
    }
    merge = {
        "person_count": F.sum("__n").cast("bigint"),
        "first_names": ordered_concat("__firsts", "__bucket"),
        "last_names": ordered_concat("__lasts", "__bucket"),
        "age_sum": F.sum("__ages").cast("bigint"),
    }
    s = sessionize(v, [], "arrival_ts", gap_seconds, bucket_seconds, piece, merge, tie_order="seq", distinct_on="seq")
    return s.select("session_start", "session_end", "person_count", "first_names", "last_names", "age_sum")


# ---------------------------------------------------------------- eviction and count triggers

EVICTED_PERSON = ("Duncan", "Macleod")


def family_eviction_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per family and 5-second window, the age sum after evicting every Duncan Macleod.

    Eviction looks at one row at a time, so it is a filter before the
    aggregation; windows left empty never form a group.
    """
    first, last = EVICTED_PERSON
    v = valid_persons(spark, tables_dir).where(~((F.col("first_name") == first) & (F.col("last_name") == last)))
    v = windowed(v, "arrival_ts", "5 seconds")
    out = v.groupBy("last_name", "window_start", "window_end").agg(F.sum("age").cast("bigint").alias("age_sum"))
    return out.withColumn(
        "message", F.format_string("Persons with last name '%s' has %d sum of ages", "last_name", "age_sum")
    )


def family_count_trigger_sums(spark: SparkSession, tables_dir: str, every: int = 2) -> DataFrame:
    """Per family and 20-second window, the running age sum on every second person."""
    v = windowed(valid_lines(spark, tables_dir), "arrival_ts", "20 seconds")
    keys = ["last_name", "window_start"]
    v = distinct_deliveries(v.repartition(*keys), along=keys)
    out = every_nth(v, keys, "seq", every, {"age_sum": "age"})
    return out.select(
        "last_name", "window_start", "window_end", "seq", "person_count", "age_sum",
        F.format_string("Summary age of %s - %d", "last_name", "age_sum").alias("message"),
    )


# ---------------------------------------------------------------- quality, routing, quantiles


def person_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count of rejected lines per source and reason (distinct seq)."""
    r = parsed_lines(spark, tables_dir).where(F.col("error").isNotNull())
    r = r.select("source_id", utc_day("arrival_ts").alias("arrival_day"), "error", "seq")
    counts = r.groupBy("source_id", "arrival_day", "error").agg(F.count_distinct("seq").alias("rejected"))
    out = counts.join(source_names(spark, tables_dir), "source_id", "left")
    return out.select("source_id", "source_name", "arrival_day", "error", "rejected")


def shard_by_initial(spark: SparkSession, tables_dir: str, shards: int = 2) -> DataFrame:
    """Shard 0 for families starting with ASCII 'a' or 'A', shard 1 otherwise; one shard gives 0."""
    v = valid_persons(spark, tables_dir)
    if shards <= 1:
        shard = F.lit(0)
    else:
        shard = F.when(F.substring("last_name", 1, 1).isin("a", "A"), F.lit(0)).otherwise(F.lit(1))
    return v.select("seq", "last_name", shard.cast("int").alias("shard"))


def approx_family_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of ages per family, from an exact age histogram.

    Ages are 0..199, so a family's histogram has at most 200 rows however large
    the family: the histogram is built with partial aggregation and the rank
    search runs over those few rows.  The result is exact.
    """
    v = valid_lines(spark, tables_dir)
    once = v.select("last_name", "age", "seq").distinct()  # one row per seq, shuffled by seq
    hist = once.groupBy("last_name", "age").agg(F.count(F.lit(1)).alias("n"))
    fam = Window.partitionBy("last_name")
    upto = fam.orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.select(
        "last_name", "age", "n",
        F.sum("n").over(upto).alias("cum"),
        F.sum("n").over(fam).alias("persons"),
    )

    def at(q: float):
        # rank ceil(q * persons), in integers so that 0.9 * 10 is exactly 9
        frac = Fraction(q).limit_denominator(10_000)
        rank = F.expr(f"(persons * {frac.numerator} + {frac.denominator - 1}) div {frac.denominator}")
        return F.min(F.when(F.col("cum") >= rank, F.col("age")))

    return hist.groupBy("last_name").agg(
        F.first("persons").cast("bigint").alias("persons"),
        at(0.5).cast("int").alias("age_median"),
        at(0.9).cast("int").alias("age_p90"),
    )


def family_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Family names that differ only in case, each with its persons and the commonest spelling.

    Every family job counts such spellings as separate families.  On equal
    numbers the main spelling is the first in code-point order.
    """
    once = valid_lines(spark, tables_dir).select("last_name", "seq").distinct()
    spellings = once.groupBy("last_name").agg(F.count(F.lit(1)).alias("persons")).withColumn("folded", F.upper("last_name"))
    main = spellings.groupBy("folded").agg(
        F.count(F.lit(1)).alias("spellings"), F.min(F.struct(-F.col("persons"), F.col("last_name"))).getField("last_name").alias("main_spelling")
    )
    return spellings.join(main.where("spellings > 1"), "folded").select("last_name", "persons", "main_spelling")


def person_feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily delivery report per person source: what arrived, what was repeated and what was usable.

    ``lines`` counts every delivered row, ``deliveries`` distinct seq,
    ``redelivered`` the extra copies, ``lost_payloads`` deliveries without a
    line, and ``valid`` / ``placeholders`` / ``rejected`` split the deliveries
    by the person checks.  Copies are folded per seq first (partially, before
    the shuffle, which is spread by seq), then summed per source and day.
    """
    feed = read_table(spark, tables_dir, PERSON_FEED).select(
        "seq", "source_id", "arrival_ts", F.col("line").isNull().alias("lost"), "line"
    )
    p = parse_persons(feed)
    per_seq = p.groupBy("source_id", utc_day("arrival_ts").alias("arrival_day"), "seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("error").alias("error"),
        F.first(is_placeholder("first_name", "last_name", "age")).alias("placeholder"),
        F.first("lost").alias("lost"),
    )
    daily = per_seq.groupBy("source_id", "arrival_day").agg(
        F.sum("copies").alias("lines"),
        F.count(F.lit(1)).alias("deliveries"),
        (F.sum("copies") - F.count(F.lit(1))).alias("redelivered"),
        F.count(F.when(F.col("lost"), 1)).alias("lost_payloads"),
        F.count(F.when(F.col("error").isNull() & ~F.col("placeholder"), 1)).alias("valid"),
        F.count(F.when(F.col("error").isNull() & F.col("placeholder"), 1)).alias("placeholders"),
        F.count(F.when(F.col("error").isNotNull(), 1)).alias("rejected"),
    )
    out = daily.join(source_names(spark, tables_dir).select("source_id", "source_name"), "source_id", "left")
    return out.select(
        "source_id", "source_name", "arrival_day", "lines", "deliveries", "redelivered", "lost_payloads",
        "valid", "placeholders", "rejected",
    )
