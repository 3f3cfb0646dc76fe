"""The catalogue of named jobs, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewell.plans import feeds, persons, texts, tweets, users
from tidewell.sources import tweets as tweet_sources
from tidewell.streaming import episodes, lateness, tables, triggers

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # person lines
    "person_records": persons.person_records,
    "valid_persons": persons.valid_persons,
    "oldest_per_family": persons.oldest_per_family,
    "family_running_max_and_sum": persons.family_running_max_and_sum,
    "family_eviction_sums": persons.family_eviction_sums,
    "family_count_trigger_sums": persons.family_count_trigger_sums,
    "family_global_count_trigger": persons.family_global_count_trigger,
    "family_oldest_snapshot": persons.family_oldest_snapshot,
    "persons_tumbling_all": persons.persons_tumbling_all,
    "persons_tumbling_offset_all": persons.persons_tumbling_offset_all,
    "persons_sliding_all": persons.persons_sliding_all,
    "persons_sessions_all": persons.persons_sessions_all,
    "persons_tumbling_by_age": persons.persons_tumbling_by_age,
    "persons_tumbling_by_family": persons.persons_tumbling_by_family,
    "person_reject_summary": persons.person_reject_summary,
    "person_rejects_quarantine": persons.rejected_lines,
    "shard_by_initial": persons.shard_by_initial,
    "approx_family_age_quantiles": persons.approx_family_age_quantiles,
    "person_feed_health": persons.person_feed_health,
    # text lines
    "land_text_lines": texts.land_text_lines,
    "text_feed_health": texts.text_feed_health,
    "receipt_messages": texts.receipt_messages,
    "text_transform_fanout": texts.text_transform_fanout,
    "route_by_first_token": texts.route_by_first_token,
    "merge_tagged_sockets": texts.merge_tagged_sockets,
    "line_reduce_and_fold": texts.line_reduce_and_fold,
    "split_words": texts.split_words,
    "longest_line_per_prefix": texts.longest_line_per_prefix,
    "prefix_longest_snapshot": texts.prefix_longest_snapshot,
    "ingest_length_sums": texts.ingest_length_sums,
    "clock_marker_watermarks": texts.clock_marker_watermarks,
    "punctuated_length_sums": texts.punctuated_length_sums,
    "punctuated_late_lines": texts.punctuated_late_lines,
    "stream_punctuated_length_sums": texts.stream_punctuated_length_sums,
    # registry
    "source_rows_by_name": feeds.source_rows_by_name,
    # tweet files
    "tweets_parsed": tweet_sources.tweets_parsed,
    "csv_scan": tweet_sources.csv_scan,
    "tweet_quarantine": tweet_sources.tweet_quarantine,
    "tweet_best_hour": tweets.tweet_best_hour,
    "tweet_arrival_counts": tweets.tweet_arrival_counts,
    "tweet_minute_counts_ascending": tweets.tweet_minute_counts_ascending,
    "tweet_minute_counts_bounded": tweets.tweet_minute_counts_bounded,
    "tweet_watermark_trace": tweets.tweet_watermark_trace,
    "stream_minute_counts_by_batch": tweets.stream_minute_counts_by_batch,
    "late_tweets": tweets.late_tweets,
    "out_of_order_tweets": tweets.out_of_order_tweets,
    "epoch_millis": tweets.epoch_millis_job,
    "idle_flush_hourly_counts": tweets.idle_flush_hourly_counts,
    "tweet_hourly_user_counts": tweets.tweet_hourly_user_counts,
    "top_tags_hourly": tweets.top_tags_hourly,
    "tweet_user_sessions": tweets.tweet_user_sessions,
    "duplicate_tweet_lines": tweets.duplicate_tweet_lines,
    "tweet_lag_by_hour": tweets.tweet_lag_by_hour,
    "approx_hourly_distinct_users": tweets.approx_hourly_distinct_users,
    "tweet_file_report": tweets.tweet_file_report,
    "approx_top_tags_daily": tweets.approx_top_tags_daily,
    # repairs, audits and streamed tables
    "person_rejects_repaired": persons.person_rejects_repaired,
    "family_spellings": persons.family_spellings,
    "length_sums_without_longest": texts.length_sums_without_longest,
    "source_silences": feeds.source_silences,
    "tweet_champions_hourly": tweets.tweet_champions_hourly,
    "text_lines_landed_stream": tables.text_lines_landed,
    "word_counts": tables.word_counts,
    "tweets_deduplicated": tables.tweets_deduplicated,
    "tweets_throttled": triggers.tweets_throttled,
    "family_count_triggers_streamed": triggers.family_count_triggers_streamed,
    "tag_surge_alerts": triggers.tag_surge_alerts,
    "tag_episodes": episodes.tag_episodes,
    "tweet_best_hour_daily": lateness.tweet_best_hour_daily,
    "tweet_counts_corrected": lateness.tweet_counts_corrected,
    "punctuated_length_sums_streamed": lateness.punctuated_length_sums_streamed,
    # users, tags and shared copies of the person stream
    "persons_pseudonymised": persons.persons_pseudonymised,
    "tag_pairs": users.tag_pairs,
    "user_profiles": users.user_profiles,
    "user_retention_daily": users.user_retention_daily,
}
