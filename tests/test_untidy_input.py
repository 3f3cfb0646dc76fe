"""Input that once lost rows, stalled a job or needed a small registry."""

import time

import pytest
from pyspark.sql import functions as F

from tidewell.functions.persons import parse_persons
from tidewell.functions.text import capitalize_first, space_words
from tidewell.sources.delimited import split_fields
from tidewell.sources.feeds import Source
from tidewell.sources.files import read_delimited
from tidewell.sources.tweets import classify
from tidewell.streaming.landing import land_lines
from tidewell.streaming.merges import merge_best_by_key, read_snapshot


def source(i, prefix="//", lenient=True):
    return Source(i, f"s{i}", "directory", None, "tweet_csv", ";", '"', True, prefix, lenient, ("user", "at", "tags"))


def test_long_inner_runs_parse_fast(spark):
    lines = spark.createDataFrame([("a" + " " * 100_000 + "b",), ("a" + "," * 100_000 + "b",)], "line string")
    start = time.perf_counter()
    assert [r.n for r in lines.select(F.size(space_words("line")).alias("n")).collect()] == [100_001, 1]
    assert [r.error is None for r in parse_persons(lines).collect()] == [False, False]
    assert time.perf_counter() - start < 10


def test_capitals_of_letters_whose_upper_case_is_longer(spark):
    words = spark.createDataFrame([("ᾳx",), ("ßx",), ("ǆx",), ("hELLO",)], "w string")
    assert [r[0] for r in words.select(capitalize_first("w")).collect()] == ["ᾼx", "ßx", "Ǆx", "HELLO"]


def test_quotes_inside_an_enclosed_field(spark):
    row = spark.createDataFrame([('"a""b";"x;y";"',)], "line string").select(split_fields("line", ";", '"')).first()
    assert row[0] == ['a""b', "x;y", '"']


def test_records_that_begin_like_a_comment(spark, tmp_path):
    # made-up records
    (tmp_path / "in.csv").write_text("user;at;tags\n// exported\n/ann;2026-03-02 00:00:01;#a\n// a;b;c\nbob;too few\n")
    rows = read_delimited(spark, str(tmp_path), source(8)).collect()
    assert [tuple(r) for r in rows] == [("/ann", "2026-03-02 00:00:01", "#a")]
    with pytest.raises(Exception, match="Malformed record: bob;too few"):
        read_delimited(spark, str(tmp_path), source(8, lenient=False)).collect()


def test_a_registry_of_many_sources(spark):
    sources = {i: source(i, "//" if i % 2 else "#") for i in range(20_000)}
    feed = spark.createDataFrame([(19_999, 5, "// x"), (19_998, 5, "// x"), (7, 1, "a")], "source_id long, line_no int, line string")
    assert [r.kind for r in classify(feed, sources).orderBy(F.desc("source_id")).collect()] == ["skipped", "quarantine", "skipped"]


def landing(spark, folder):
    return spark.readStream.schema("k string, v long").option("maxFilesPerTrigger", 1).parquet(str(folder))


def test_no_key_is_lost_while_a_part_of_the_table_is_away(spark, tmp_path):
    rows = lambda k: spark.createDataFrame([(k, 1)], "k string, v long").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    run = lambda: merge_best_by_key(
        landing(spark, tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ckpt"), "k", lambda: F.struct("v", "k")
    ).awaitTermination()
    rows("a")
    run()
    (tmp_path / "table" / "batch=0").rename(tmp_path / "elsewhere")
    rows("b")
    run()
    (tmp_path / "elsewhere").rename(tmp_path / "table" / "batch=0")
    assert sorted(map(tuple, read_snapshot(spark, str(tmp_path / "table")).collect())) == [("a", 1), ("b", 1)]


def test_lines_of_unregistered_sources_are_landed(spark, tmp_path):
    spark.createDataFrame([(1, "known"), (2, "unknown")], "source_id long, line string").write.parquet(str(tmp_path / "in"))
    lines = spark.readStream.schema("source_id long, line string").parquet(str(tmp_path / "in"))
    names = spark.createDataFrame([(1, "one")], "source_id long, source_name string")
    land_lines(lines, names, str(tmp_path / "out"), str(tmp_path / "ckpt"), {"availableNow": True}).awaitTermination()
    assert {r.value for r in spark.read.text(str(tmp_path / "out")).collect()} == {"known", "unknown"}


def test_out_of_order_tweets_are_logged(spark, data_root):
    from tidewell.plans.outputs import log_messages, out_of_order_log_lines

    lines = out_of_order_log_lines(spark, str(data_root / "sf0.001"))
    assert lines.where("message like 'Tweet % is out of order'").count() == lines.count() > 0
    log_messages(lines)
