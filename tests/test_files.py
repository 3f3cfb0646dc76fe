"""Landed-file readers by round trip, plus small time helpers."""

import datetime as dt
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from tidewell.functions.time import epoch_millis, from_epoch_millis, ingestion_stamp
from tidewell.sources.feeds import Source
from tidewell.sources.files import read_delimited, read_lines, register_source
from tidewell.sources.sinks import write_shards


def source(**kw):
    base = dict(source_id=1, source_name="s", kind="directory", port=None, record_format="tweet_csv",
                field_delimiter=",", quote_char=None, skip_header=False, comment_prefix=None, lenient=True,
                field_names=("user_id", "created_at", "tags"))
    base.update(kw)
    return Source(**base)


def test_read_lines_round_trip(spark):
    folder = Path(tempfile.mkdtemp(prefix="lines-"))
    (folder / "a.txt").write_text("hello x\n\n  spaced\nтекст\n")
    rows = read_lines(spark, str(folder)).collect()
    assert sorted(r.value for r in rows) == sorted(["hello x", "", "  spaced", "текст"])


def test_delimited_files_with_header_comment_and_quotes(spark):
    folder = Path(tempfile.mkdtemp(prefix="csv-"))
    # made-up landed file: header, a comment line, quoted fields and one short record
    (folder / "f.csv").write_text(
        'user_id;created_at;tags\n// exported\n"u1";2026-03-02 00:00:01;"#a;b"\nu2;2026-03-02 00:00:02;\nu3;oops\n'
    )
    s = source(field_delimiter=";", quote_char='"', skip_header=True, comment_prefix="//", lenient=True)
    rows = read_delimited(spark, str(folder), s).collect()
    assert [(r.user_id, r.created_at, r.tags) for r in rows] == [("u1", "2026-03-02 00:00:01", "#a;b"), ("u2", "2026-03-02 00:00:02", "")]


def test_unquoted_source_keeps_quotes(spark):
    folder = Path(tempfile.mkdtemp(prefix="csv-"))
    (folder / "f.csv").write_text('"u1",2026-03-02 00:00:01,#a\n')
    rows = read_delimited(spark, str(folder), source()).collect()
    assert rows[0].user_id == '"u1"'


def test_register_source_view(spark, data_root):
    view = register_source(spark, str(data_root / "sf0.001"), "lines-clock")
    n = spark.sql(f"SELECT count(*) AS n FROM {view}").first().n
    assert n == spark.read.parquet(str(data_root / "sf0.001" / "text_feed.parquet")).where("source_id = 5").select("seq").distinct().count()


def test_epoch_millis_round_trip_and_stamp(spark):
    ts = dt.datetime(2026, 3, 2, 0, 37, 34, 218048)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    r = df.select(epoch_millis("ts").alias("ms")).select("ms", from_epoch_millis("ms").alias("back")).first()
    assert r.back == ts.replace(microsecond=218000)
    assert ingestion_stamp(df).first().ingest_ts is not None


def test_shards_land_in_their_own_partitions(spark):
    out = Path(tempfile.mkdtemp(prefix="shards-")) / "out"
    df = spark.createDataFrame([(i, "abc"[i % 3]) for i in range(30)], "seq bigint, name string")
    sharded = df.withColumn("shard", F.when(F.col("name") == "a", 0).otherwise(1))
    write_shards(sharded, str(out), "shard", 2)
    parts = sorted(out.glob("part-*"))
    shards_per_file = [sorted({r.shard for r in spark.read.parquet(str(p)).collect()}) for p in parts]
    assert sorted(map(tuple, shards_per_file)) == [(0,), (1,)]
