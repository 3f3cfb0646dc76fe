"""Every job runs on the small and the odd tables and returns its declared columns."""

import pytest
from pyspark.sql import functions as F

from tidewell.plans.jobs import JOBS
from tidewell.sources import tweets as tweet_sources

DECLARED = {
    "person_records": "seq bigint, source_id bigint, batch_id bigint, arrival_ts timestamp, first_name string, last_name string, age int, error string",
    "valid_persons": "seq bigint, source_id bigint, batch_id bigint, arrival_ts timestamp, first_name string, last_name string, age int",
    "person_rejects_quarantine": "seq bigint, source_id bigint, batch_id bigint, arrival_ts timestamp, line string, error string",
    "oldest_per_family": "seq bigint, last_name string, winner_seq bigint, first_name string, age int",
    "family_running_max_and_sum": "seq bigint, last_name string, first_name string, max_age int, age_sum bigint",
    "family_eviction_sums": "last_name string, window_start timestamp, window_end timestamp, age_sum bigint, message string",
    "family_count_trigger_sums": "last_name string, window_start timestamp, window_end timestamp, seq bigint, person_count bigint, age_sum bigint, message string",
    "family_global_count_trigger": "last_name string, seq bigint, person_count bigint, first_names string, last_names string, age_sum bigint",
    "persons_tumbling_all": "window_start timestamp, window_end timestamp, person_count bigint, first_names string, last_names string, age_sum bigint",
    "persons_sessions_all": "session_start timestamp, session_end timestamp, person_count bigint, first_names string, last_names string, age_sum bigint",
    "persons_tumbling_by_age": "age int, window_start timestamp, window_end timestamp, person_count bigint, first_names string, last_names string",
    "land_text_lines": "seq bigint, source_id bigint, source_name string, batch_id bigint, arrival_ts timestamp, line string",
    "text_feed_health": "source_id bigint, source_name string, arrival_day date, lines bigint, deliveries bigint, redelivered bigint, lost_payloads bigint, blank_lines bigint, chars bigint, longest int",
    "text_transform_fanout": "branch string, seq bigint, pos int, value string",
    "split_words": "seq bigint, pos int, word string",
    "longest_line_per_prefix": "seq bigint, prefix string, winner_seq bigint, line string, length int",
    "punctuated_length_sums": "window_start timestamp, window_end timestamp, length_sum bigint, closed boolean",
    "clock_marker_watermarks": "seq bigint, is_marker boolean, marker_ts timestamp, watermark_ts timestamp",
    "tweets_parsed": "seq bigint, source_id bigint, file_name string, line_no int, arrival_ts timestamp, user_id string, created_at timestamp, tags array<string>",
    "tweet_quarantine": "seq bigint, source_id bigint, file_name string, line_no int, line string, reason string",
    "tweet_lag_by_hour": "source_id bigint, hour_start timestamp, tweets bigint, max_lag_seconds double, over_10s bigint",
    "approx_hourly_distinct_users": "hour_start timestamp, tweets bigint, distinct_users double",
    "approx_top_tags_daily": "event_day date, tag string, uses double",
    "tweet_file_report": "file_name string, source_id bigint, line_count bigint, skipped bigint, tweets bigint, quarantined bigint, first_arrival timestamp, last_arrival timestamp",
    "top_tags_hourly": "hour_start timestamp, tag_rank int, tag string, uses bigint",
    "tweet_watermark_trace": "seq bigint, user_id string, created_at timestamp, window_start timestamp, window_end timestamp, watermark_ts timestamp, kept boolean",
    "epoch_millis": "seq bigint, created_at_ms bigint, arrival_ms bigint",
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_with_declared_columns(spark, tables, name):
    df = JOBS[name](spark, tables)
    df.write.format("noop").mode("overwrite").save()
    if name in DECLARED:
        want = [tuple(c.strip().split(" ", 1)) for c in DECLARED[name].split(", ")]
        assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == want


def test_malformed_strict_lines_are_field_count_quarantines_of_strict_sources(spark, data_root):
    tables = str(data_root / "odd")
    bad = tweet_sources.malformed_strict_lines(spark, tables)
    q = tweet_sources.tweet_quarantine(spark, tables).where(F.col("reason") == "field_count")
    strict = [r.source_id for r in spark.read.parquet(f"{tables}/feed_sources.parquet").where("NOT lenient").collect()]
    assert sorted(r.seq for r in bad.collect()) == sorted(r.seq for r in q.where(F.col("source_id").isin(strict)).collect())
