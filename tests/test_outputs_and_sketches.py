"""Job writers by round trip; approximate jobs against exact counts; plan properties."""

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tidewell.functions.time import utc_day
from tests.feeds import at, write_feeds
from tidewell.plans import outputs, persons, texts, tweets
from tidewell.plans.jobs import JOBS
from tidewell.sources.tweets import tweets_parsed


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.01")


def test_routes_and_shards_round_trip(spark, tables):
    out = Path(tempfile.mkdtemp(prefix="out-"))
    outputs.write_routes(spark, tables, str(out / "routes"))
    back = spark.read.parquet(str(out / "routes")).select("seq", "route", "line")
    assert back.exceptAll(texts.route_by_first_token(spark, tables)).count() == 0
    assert back.count() == texts.route_by_first_token(spark, tables).count()
    outputs.write_shards(spark, tables, str(out / "shards"))
    shard0 = spark.read.parquet(str(out / "shards" / "shard=0"))
    assert shard0.where(~F.substring("last_name", 1, 1).isin("a", "A")).count() == 0


def test_landed_text_files_hold_every_line_once(spark, tables):
    out = Path(tempfile.mkdtemp(prefix="out-"))
    outputs.land_text_files(spark, tables, str(out / "landed"))
    back = spark.read.option("lineSep", "\n").text(str(out / "landed"))
    want = texts.land_text_lines(spark, tables).where(F.col("line").isNotNull())
    # lines holding a line break cannot come back one per line; every other line does
    plain = want.where(~F.col("line").contains("\n") & ~F.col("line").contains("\r"))
    assert back.select("value", "source_name").exceptAll(want.select(F.col("line").alias("value"), "source_name")).count() == 0
    assert back.count() >= plain.count()


def test_distinct_users_within_two_percent(spark, tables):
    t = tweets_parsed(spark, tables).select(F.window("created_at", "1 hour").start.alias("hour_start"), "user_id")
    exact = {r.hour_start: r.n for r in t.groupBy("hour_start").agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {r.hour_start: r.distinct_users for r in tweets.approx_hourly_distinct_users(spark, tables).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[h] - exact[h]) <= 0.02 * exact[h] for h in exact)


def test_top_tags_daily_share_bounds(spark, tables):
    t = tweets_parsed(spark, tables).select(utc_day("created_at").alias("event_day"), F.explode("tags").alias("tag"))
    uses = t.groupBy("event_day", "tag").count()
    totals = {r.event_day: r.total for r in uses.groupBy("event_day").agg(F.sum("count").alias("total")).collect()}
    exact = {(r.event_day, r.tag): r["count"] for r in uses.collect()}
    got = {(r.event_day, r.tag): r.uses for r in tweets.approx_top_tags_daily(spark, tables).collect()}
    for key, n in exact.items():
        share = n / totals[key[0]]
        if share >= 0.01:
            assert key in got
        if share < 0.009:
            assert key not in got
    assert all(abs(got[k] - exact[k]) <= 0.02 * exact[k] for k in got)


def test_quantiles_are_exact_ranks(spark, tables):
    ages = persons.valid_persons(spark, tables).groupBy("last_name").agg(F.sort_array(F.collect_list("age")).alias("a"))
    want = {}
    for r in ages.collect():
        n = len(r.a)
        want[r.last_name] = (n, r.a[(n + 1) // 2 - 1], r.a[(9 * n + 9) // 10 - 1])
    got = {r.last_name: (r.persons, r.age_median, r.age_p90) for r in persons.approx_family_age_quantiles(spark, tables).collect()}
    assert got == want


def test_idle_flush_counts_every_tweet_once(spark, tables):
    out = tweets.idle_flush_hourly_counts(spark, tables)
    counted = out.groupBy("user_id", "hour_start").agg(F.sum("tweet_count").alias("n"))
    hourly = tweets.tweet_hourly_user_counts(spark, tables).select("user_id", "hour_start", "tweet_count")
    assert counted.exceptAll(hourly).count() == 0 and hourly.exceptAll(counted).count() == 0
    assert {r.closed_by for r in out.select("closed_by").distinct().collect()} == {"idle", "watermark", "late"}


def test_idle_flush_closes_hours_of_quiet_users(spark, tmp_path):
    # made-up tweets: (arrival second, user, time)
    sent = [
        (10, "ann", "00:00:10"), (20, "ann", "00:00:20"),  # then quiet for over 15 minutes
        (2000, "ann", "00:33:20"), (2900, "ann", "00:48:20"),  # back in the same hour, 15 minutes apart
        (3500, "bo", "00:58:20"), (3609, "cy", "01:00:09"), (3611, "cy", "01:00:11"),  # the last one closes the hour
        (3700, "bo", "00:59:00"),
    ]
    folder = write_feeds(spark, tmp_path, tweets=[(i, 6, s, f"{u},2026-03-02 {t},#a") for i, (s, u, t) in enumerate(sent)])
    out = tweets.idle_flush_hourly_counts(spark, folder)
    start = int(at(0).timestamp())
    second = lambda c: F.unix_timestamp(c) - start
    found = out.select("user_id", second("hour_start"), "tweet_count", second("first_arrival"), second("closed_at"), "closed_by")
    assert sorted(tuple(r) for r in found.collect()) == [
        ("ann", 0, 2, 10, 920, "idle"), ("ann", 0, 2, 2000, 3611, "watermark"),
        ("bo", 0, 1, 3500, 3611, "watermark"), ("bo", 0, 1, 3700, 3700, "late"), ("cy", 3600, 2, 3609, 4511, "idle"),
    ]


@pytest.mark.parametrize("buckets", [1, 2, 7])
def test_top_tags_two_stage_rank_does_not_depend_on_buckets(spark, tables, buckets):
    want = tweets.top_tags_hourly(spark, tables)
    got = tweets.top_tags_hourly(spark, tables, buckets=buckets)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("buckets", [1, 5])
def test_top_tags_daily_salting_does_not_change_the_result(spark, tables, buckets):
    want = tweets.approx_top_tags_daily(spark, tables)
    got = tweets.approx_top_tags_daily(spark, tables, buckets=buckets)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_watermark_trace_accounts_for_the_bounded_minute_counts(spark, tables):
    trace = tweets.tweet_watermark_trace(spark, tables)
    assert trace.count() == tweets_parsed(spark, tables).count()
    recount = trace.where("kept").groupBy("user_id", "window_start", "window_end").agg(F.count(F.lit(1)).alias("tweet_count"))
    counts = tweets.tweet_minute_counts_bounded(spark, tables)
    assert recount.exceptAll(counts).count() == 0 and counts.exceptAll(recount).count() == 0
    # only the first tweet in seq order meets no watermark
    assert trace.where(F.col("watermark_ts").isNull()).count() == 1


@pytest.mark.parametrize("name", sorted(JOBS))
def test_batch_plans_stay_in_the_jvm(spark, tables, name):
    plan = JOBS[name](spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_log_lines(spark, tables):
    socket = outputs.socket_log_lines(spark, tables)
    merged = texts.merge_tagged_sockets(spark, tables)
    assert socket.count() == merged.count()
    assert socket.where(~F.col("message").rlike(r"^Stream (9999|9998): ")).count() == 0
    rejects = outputs.rejection_log_lines(spark, tables)
    assert rejects.count() == persons.person_records(spark, tables).where("error is not null").count()
    outputs.log_messages(rejects.limit(5))


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _raw_paths_under(node):
    """True when some path from ``node`` reaches a file scan without passing an aggregate."""
    name = node.nodeName()
    if "Aggregate" in name or name in ("Scan ExistingRDD", "ExistingRDD"):
        return False
    if name.startswith("Scan") or "FileScan" in name or name == "BatchScan":
        return True
    return any(_raw_paths_under(c) for c in _children(node))


def _single_partition_exchanges(node):
    found = []
    if node.nodeName() == "Exchange" and "SinglePartition" in node.toString().splitlines()[0]:
        found.append(node)
    for c in _children(node):
        found.extend(_single_partition_exchanges(c))
    return found


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_single_partition_over_raw_rows(spark, tables, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = JOBS[name](spark, tables)._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert not [e for e in _single_partition_exchanges(plan) if _raw_paths_under(e)]


def test_text_feed_health_against_a_replay(spark, tmp_path):
    import datetime as dt
    import re

    day1, day2 = dt.datetime(2026, 3, 2, 10), dt.datetime(2026, 3, 3, 23, 59)
    # made-up socket lines for the test: copies, a lost payload, blank and odd-space lines, emoji
    feed = [
        (1, 3, day1, "hello world"), (1, 3, day1, "hello world"),
        (2, 3, day1, "\t \r"), (3, 3, day1, None), (4, 3, day1, ""),
        (5, 4, day1, "ǆß 😀"),
        (6, 4, day2, " x "), (6, 4, day2, " x "), (6, 4, day2, " x "),
        (7, 3, day2, "　"),
    ]
    rows = [(seq, src, seq // 4, ts + dt.timedelta(seconds=seq), line) for seq, src, ts, line in feed]
    spark.createDataFrame(rows, "seq bigint, source_id bigint, batch_id bigint, arrival_ts timestamp, line string") \
        .write.parquet(str(tmp_path / "text_feed.parquet"))
    spark.createDataFrame([(3, "lines-a", 9001), (4, "lines-b", 9002)], "source_id bigint, source_name string, port int") \
        .write.parquet(str(tmp_path / "feed_sources.parquet"))

    want = {}
    copies = {}
    for seq, src, ts, line in feed:
        copies[seq] = copies.get(seq, 0) + 1
    for seq, src, ts, line in {r[0]: r for r in feed}.values():
        day = (ts + dt.timedelta(seconds=seq)).date()
        w = want.setdefault((src, day), [0, 0, 0, 0, 0, 0, None])
        w[0] += copies[seq]
        w[1] += 1
        w[2] += copies[seq] - 1
        w[3] += line is None
        w[4] += line is not None and re.fullmatch(r"[ \t\r\n]*", line) is not None
        if line is not None:
            w[5] += len(line)
            w[6] = len(line) if w[6] is None else max(w[6], len(line))

    out = texts.text_feed_health(spark, str(tmp_path)).collect()
    got = {(r.source_id, r.arrival_day): [r.lines, r.deliveries, r.redelivered, r.lost_payloads, r.blank_lines, r.chars, r.longest]
           for r in out}
    assert got == want
    assert {r.source_name for r in out} == {"lines-a", "lines-b"}
