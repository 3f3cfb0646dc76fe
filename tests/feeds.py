"""Small feed tables that a test writes for itself."""

import datetime as dt

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
FEED = "seq bigint, source_id bigint, batch_id bigint, arrival_ts timestamp, line string"
TWEETS = "seq bigint, source_id bigint, file_name string, line_no int, arrival_ts timestamp, line string"
SOURCES = (
    "source_id bigint, source_name string, kind string, host string, port int, path string, record_format string, "
    "field_delimiter string, row_delimiter string, quote_char string, skip_header boolean, comment_prefix string, "
    "lenient boolean, field_names array<string>, field_types array<string>"
)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def write_feeds(spark, folder, persons=(), texts=(), tweets=()):
    """Feeds of ``(seq, source_id, second, line)`` rows, in two files each, and a registry of their sources."""
    for name, rows in (("person_feed", persons), ("text_feed", texts)):
        rows = [(seq, source, second // 600, at(second), line) for seq, source, second, line in rows]
        spark.createDataFrame(rows, FEED).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    rows = [(seq, source, f"f{source}", seq, at(second), line) for seq, source, second, line in tweets]
    spark.createDataFrame(rows, TWEETS).repartition(2).write.parquet(f"{folder}/tweet_feed.parquet")
    sources = [
        (i, name, "socket", None, 9000 + i, None, fmt, delimiter, "\n", quote, False, comment, True, None, None)
        for i, name, fmt, delimiter, quote, comment in [
            (1, "persons", "person_line", ",", None, None),
            (3, "lines", "text_line", None, None, None),
            (6, "tweets", "tweet_csv", ",", None, None),
            (8, "quoted", "tweet_csv", ";", '"', "//"),
        ]
    ]
    spark.createDataFrame(sources, SOURCES).write.parquet(f"{folder}/feed_sources.parquet")
    return str(folder)
