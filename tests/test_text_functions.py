"""Text column functions on hand-built lines, including empty, all-space and non-ASCII ones."""

import pytest

from tidewell.functions.text import capitalize_first, chars_except, first_token, prefix, space_words
from tidewell.operators.routing import route_by_token


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr("s").alias("r")).first().r


@pytest.mark.parametrize("line,words", [
    ("a  b ", ["a", "", "b"]), ("", [""]), ("   ", []), (" a", ["", "a"]), ("a\tb c", ["a\tb", "c"]),
])
def test_space_words(spark, line, words):
    assert one(spark, space_words, line) == words


@pytest.mark.parametrize("line,chars", [
    ("send", ["send"]), ("sent", ["s", "e", "n", "t"]), ("", []), ("send ", ["s", "e", "n", "d", " "]),
    ("a😀", ["a", "😀"]),
])
def test_chars_keep_send_whole(spark, line, chars):
    assert one(spark, lambda c: chars_except(c, ["send"]), line) == chars


@pytest.mark.parametrize("line,out", [
    ("hELLO wORLD", "HELLO wORLD"), ("ß", "ß"), ("ǆx", "Ǆx"), ("", ""), ("1abc", "1abc"), ("éa", "Éa"),
])
def test_capitalize_first(spark, line, out):
    assert one(spark, capitalize_first, line) == out


@pytest.mark.parametrize("line,route", [
    ("hello x", "hello"), ("hi", "hi"), ("Hello", "other"), ("hills", "other"), ("", "other"),
    (" hello", "other"), ("   ", None), ("hi\tthere", "other"), ("hello", "hello"),
])
def test_route_by_first_token(spark, line, route):
    assert one(spark, lambda c: route_by_token(c, ["hello", "hi"]), line) == route


def test_first_token_and_prefix(spark):
    assert one(spark, first_token, "ab cd") == "ab"
    assert one(spark, prefix, "a") == "a"
    assert one(spark, prefix, "") == ""
    assert one(spark, prefix, "😀😀x") == "😀😀"


def test_reverse_round_trip(spark):
    from pyspark.sql import functions as F

    lines = ["", "test", "тест", "a😀b", "send "]
    df = spark.createDataFrame([(x,) for x in lines], "s string")
    rows = df.select("s", F.reverse("s").alias("r"), F.reverse(F.reverse("s")).alias("rr")).collect()
    assert [r.r for r in rows] == ["", "tset", "тсет", "b😀a", " dnes"]
    assert all(r.rr == r.s for r in rows)


def test_tagged_union_keeps_duplicates(spark):
    from tidewell.operators.routing import tagged_union

    a = spark.createDataFrame([(1, "x"), (2, "x")], "seq bigint, line string")
    b = spark.createDataFrame([(3, "x")], "seq bigint, line string")
    out = tagged_union({"9999": a, "9998": b}, "port")
    assert sorted((r.seq, r.port) for r in out.collect()) == [(1, "9999"), (2, "9999"), (3, "9998")]


@pytest.mark.parametrize("name,shard", [("Apple", 0), ("apple", 0), ("pear", 1), ("", 1), ("álgebra", 1), ("аист", 1), (" a", 1)])
def test_initial_shard(spark, name, shard):
    from tidewell.operators.routing import initial_shard

    assert one(spark, lambda c: initial_shard(c, 2), name) == shard
    assert one(spark, lambda c: initial_shard(c, 1), name) == 0
