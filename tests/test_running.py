"""The chunked running aggregate against a brute-force replay, on random ordered rows."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import shuffled_bytes
from tests.feeds import write_feeds
from tidewell.operators.prefix import CONCAT, MAX, SUM, Running, running
from tidewell.plans import texts as texts_plan


def brute(rows):
    """Replay rows in seq order per key, exactly as a one-row-at-a-time stream would."""
    out, state = {}, {}
    for seq, key, chunk, v, name in sorted(rows, key=lambda r: r[0]):
        s = state.setdefault(key, {"best": None, "sum": 0, "chain": [], "prior": None})
        prior = s["best"]
        cand = (v, -seq)
        s["best"] = cand if prior is None or cand > prior else prior
        s["sum"] += v
        s["chain"].append(name)
        out[seq] = (-s["best"][1], s["sum"], "-->".join(s["chain"]), None if prior is None else prior[0])
    return out


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(0, 5), st.sampled_from(["a", "b", "c"])),
    min_size=0, max_size=60,
)


@settings(max_examples=12, deadline=None)
@given(rows_strategy, st.integers(1, 8))
def test_running_matches_replay(spark, spec, partitions):
    # seq rises with the chunk, as batch ids rise with arrival order
    rows = [(i * 10 + 1, key, i // 7, v, name) for i, (key, v, name) in enumerate(spec)]
    random.Random(len(rows)).shuffle(rows)
    df = spark.createDataFrame(rows, "seq bigint, key string, chunk bigint, v int, name string").repartition(partitions)
    out = running(df, ["key"], "seq", "chunk", [
        Running("best", MAX, F.struct(F.col("v"), (-F.col("seq")).alias("n"), F.col("seq"))),
        Running("total", SUM, F.col("v").cast("bigint")),
        Running("chain", CONCAT, F.col("name"), sep="-->"),
        Running("prior_max", MAX, F.col("v"), inclusive=False),
    ])
    got = {r.seq: (r.best.seq, r.total, r.chain, r.prior_max) for r in out.collect()}
    assert got == brute(rows)


def test_running_drops_copies_of_a_seq(spark):
    rows = [(1, "k", 0, 3), (1, "k", 0, 3), (2, "k", 1, 4), (3, "k", 1, 1), (3, "k", 1, 1)]
    df = spark.createDataFrame(rows, "seq bigint, key string, chunk bigint, v int")
    out = running(df, ["key"], "seq", "chunk", [Running("n", SUM, F.lit(1))], distinct_on="seq")
    assert sorted((r.seq, r.n) for r in out.collect()) == [(1, 1), (2, 2), (3, 3)]


def test_carry_is_joined_by_shuffle_not_broadcast(spark):
    # the carry table grows with keys x chunks, so it must never be broadcast, however small it looks
    rows = [(i, f"k{i % 3}", i // 4, i % 5, "n") for i in range(40)]
    df = spark.createDataFrame(rows, "seq bigint, key string, chunk bigint, v int, name string")
    out = running(df, ["key"], "seq", "chunk", [Running("chain", CONCAT, F.col("name"), sep="-")])
    out.collect()
    final = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ShuffledHashJoin" in final
    assert "BroadcastHashJoin" not in final and "BroadcastExchange" not in final


def test_long_chains_are_not_shuffled_once_per_chunk(spark):
    # one key over 1,500 chunks: its text has 15 kB, a copy of it for every chunk so far 11 MB
    rows = [(i, "k", i, f"name-{i:05}") for i in range(1500)]
    df = spark.createDataFrame(rows, "seq bigint, key string, chunk bigint, name string")
    out = running(df, ["key"], "seq", "chunk", [Running("chain", CONCAT, F.col("name"), sep="-")], distinct_on="seq")
    got = {r.seq: r.chain for r in out.collect()}
    assert got == {i: "-".join(r[3] for r in rows[: i + 1]) for i in range(1500)}
    assert 0 < shuffled_bytes(out) < 2_000_000


def test_chains_skip_nulls_and_can_leave_out_the_current_row(spark):
    rows = [(1, "k", 0, None), (2, "k", 0, "é"), (3, "k", 1, ""), (4, "k", 1, None), (5, "k", 2, "b")]
    df = spark.createDataFrame(rows, "seq bigint, key string, chunk bigint, name string")
    out = running(df, ["key"], "seq", "chunk", [
        Running("chain", CONCAT, F.col("name"), sep="-->"),
        Running("before", CONCAT, F.col("name"), sep="-->", inclusive=False),
    ])
    got = [(r.chain, r.before) for r in sorted(out.collect(), key=lambda r: r.seq)]
    assert got == [("", ""), ("é", ""), ("é-->", "é"), ("é-->", "é-->"), ("é-->-->b", "é-->")]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40), st.integers(0, 9)), max_size=60), st.integers(2, 4))
def test_count_trigger_fires_floor_rows_over_n(spark, spec, n):
    import datetime as dt

    from tidewell.operators.windows import every_nth, windowed

    epoch = dt.datetime(1970, 1, 1)
    rows = [(i, k, epoch + dt.timedelta(seconds=t), a) for i, (k, t, a) in enumerate(spec)]
    df = spark.createDataFrame(rows, "seq bigint, k string, ts timestamp, age int")
    w = windowed(df, "ts", "20 seconds")
    got = every_nth(w, ["k", "window_start"], "seq", n, {"age_sum": "age"}).collect()
    groups = {}
    for seq, k, ts, a in rows:
        groups.setdefault((k, int((ts - epoch).total_seconds()) // 20), []).append((seq, a))
    want = []
    for key, members in groups.items():
        members.sort()
        for i in range(n, len(members) + 1, n):
            want.append((members[i - 1][0], i, sum(a for _, a in members[:i])))
    assert sorted((r.seq, r.person_count, r.age_sum) for r in got) == sorted(want)


def test_a_long_line_is_not_shuffled_once_per_batch(spark, tmp_path):
    # invented lines: the longest comes first, then a short one in each of 400 landing batches
    texts = [(1, 3, 0, "ab" + "x" * 20_000)] + [(i + 2, 3, i * 600, f"ab{i}") for i in range(400)] + [(1000, 3, 240_000, "ab" + "y" * 20_000)]
    out = texts_plan.longest_line_per_prefix(spark, write_feeds(spark, tmp_path, texts=texts))
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(seq, "ab", 1, texts[0][3], 20_002) for seq, *_ in texts]
    assert 0 < shuffled_bytes(out) < 1_000_000
