"""User-defined logic helpers and sinks, checked on small built rows and by round trips."""

import datetime as dt
import tempfile
from pathlib import Path

import pandas as pd
from pyspark.sql import functions as F

from tidewell.operators.udfs import evict_then_fold, explode_records, ordered_fold, record_transform, table_function, vectorized
from tidewell.operators.windows import windowed
from tidewell.sources.sinks import to_callback, write_by, write_lines

EPOCH = dt.datetime(1970, 1, 1)


def test_vectorized_transform_and_predicate(spark):
    df = spark.createDataFrame([("abc",), ("",), ("тест",)], "s string")
    rev = vectorized(lambda s: s.str[::-1], "string")
    has_s = vectorized(lambda s: s.str.contains("s"), "boolean")
    rows = df.select(rev("s").alias("r"), has_s("s").alias("f")).collect()
    assert [(r.r, r.f) for r in rows] == [("cba", False), ("", False), ("тсет", False)]


def test_record_transform_keeps_order_columns(spark):
    df = spark.createDataFrame([(1, EPOCH, "ab"), (2, EPOCH, "xyz")], "seq bigint, ts timestamp, line string")
    out = record_transform(df, lambda b: pd.DataFrame({"line": b["line"].str[::-1]}), "line string, seq bigint, ts timestamp", keep=["seq", "ts"])
    assert sorted((r.seq, r.line) for r in out.collect()) == [(1, "ba"), (2, "zyx")]


def test_explode_records_and_table_function(spark):
    df = spark.createDataFrame([(1, "hi there"), (2, "")], "seq bigint, line string")
    out = explode_records(df, "line", lambda c: F.split(c, " "), "word")
    assert sorted((r.seq, r.pos, r.word) for r in out.collect()) == [(1, 0, "hi"), (1, 1, "there"), (2, 0, "")]

    class Capitalize:
        def eval(self, line: str):
            if line:
                yield (line[:1].upper() + line[1:],)

    cap = table_function(Capitalize, "value string")
    assert [r.value for r in cap(F.lit("hELLO")).collect()] == ["HELLO"]


def test_ordered_fold_and_eviction(spark):
    # made-up persons for the test
    rows = [(1, "Duncan", "Macleod", 40), (2, "Ann", "Macleod", 30), (3, "Bo", "Lee", 0), (4, "Duncan", "Macleod", 1)]
    df = spark.createDataFrame([(s, EPOCH + dt.timedelta(seconds=s), f, l, a) for s, f, l, a in rows],
                               "seq bigint, ts timestamp, first_name string, last_name string, age int")
    w = windowed(df, "ts", "5 seconds")
    chain = w.groupBy("last_name").agg(
        ordered_fold("first_name", "seq", F.lit("Value chain:"), lambda acc, x: F.concat(acc, F.lit(" --> "), x)).alias("c")
    )
    assert dict((r.last_name, r.c) for r in chain.collect()) == {
        "Macleod": "Value chain: --> Duncan --> Ann --> Duncan", "Lee": "Value chain: --> Bo"}
    evicted = w.groupBy("last_name").agg(
        evict_then_fold(["first_name", "age"], "seq", lambda r: r.getField("first_name") != "Duncan", F.lit(0).cast("bigint"),
                        lambda acc, r: acc + r.getField("age")).alias("s")
    )
    assert dict((r.last_name, r.s) for r in evicted.collect()) == {"Macleod": 30, "Lee": 0}
    only_duncan = spark.createDataFrame([(1, "Duncan", 40)], "seq bigint, first_name string, age int").groupBy().agg(
        evict_then_fold(["first_name", "age"], "seq", lambda r: r.getField("first_name") != "Duncan", F.lit(0).cast("bigint"),
                        lambda acc, r: acc + r.getField("age")).alias("s"))
    assert only_duncan.first().s is None


def test_line_and_keyed_sinks_round_trip(spark):
    out = Path(tempfile.mkdtemp(prefix="sink-"))
    df = spark.createDataFrame([(1, "hi", "hi"), (2, "hello x", "hello"), (3, "", "other"), (4, "  a", "other")],
                               "seq bigint, line string, route string")
    write_lines(df, "line", str(out / "lines"), by=["route"])
    back = spark.read.text(str(out / "lines"))
    assert sorted((r.value, r.route) for r in back.collect()) == sorted((r.line, r.route) for r in df.collect())
    write_by(df, str(out / "routes"), ["route"])
    assert spark.read.parquet(str(out / "routes" / "route=other")).count() == 2


def test_callback_sees_every_row(spark, tmp_path):
    df = spark.range(50).repartition(4)
    target = tmp_path / "seen"
    target.mkdir()

    def record(rows):
        ids = [r.id for r in rows]
        if ids:
            (target / f"{min(ids)}.txt").write_text(",".join(map(str, ids)))

    to_callback(df, record)
    seen = sorted(int(x) for f in target.iterdir() for x in f.read_text().split(","))
    assert seen == list(range(50))
