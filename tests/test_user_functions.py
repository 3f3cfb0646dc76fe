"""Jobs that take a user's function: changed values and rows from a table function. All lines are made up."""

import hashlib
import hmac
from collections import Counter
from itertools import combinations

from tests.feeds import at, write_feeds
from tidewell.operators.udfs import change_values
from tidewell.plans import persons, users


def test_changed_values_keep_order_and_time(spark):
    rows = [(1, "", "b", at(1)), (2, None, "", at(2)), (3, "x" * 300_000, None, at(3)), (4, "b", "é", at(4))]
    df = spark.createDataFrame(rows, "seq long, a string, b string, ts timestamp")
    seen = change_values(df, ["b", "a"], lambda texts: [f"<{text}>" for text in texts])
    assert seen.columns == df.columns and seen.where("false").collect() == []
    got = {r.seq: (r.a, r.b, r.ts) for r in seen.collect()}
    times = {r.seq: r.ts for r in df.collect()}
    mark = lambda text: None if text is None else f"<{text}>"
    assert got == {seq: (mark(a), mark(b), times[seq]) for seq, a, b, _ in rows}


def test_families_by_code(spark, tmp_path):
    people = ["Lee,Lee,5", "Bo,Lee,3", "Bo,lee,3", "Unknown,Unknown,0", "x", "É" * 5000 + ",Lee,7"]
    folder = write_feeds(spark, tmp_path, persons=[(i, 1, i, line) for i, line in enumerate(people)])
    secret = b"made up for this test"
    code = lambda name: hmac.new(secret, name.encode(), hashlib.sha256).hexdigest()
    coded = persons.persons_pseudonymised(spark, folder, persons.keyed_code(secret)).collect()
    plain = {r.seq: r for r in persons.valid_persons(spark, folder).collect()}
    assert len(coded) == len(plain) == 4
    for r in coded:
        p = plain[r.seq]
        assert (r.first_code, r.last_code, r.age, r.arrival_ts) == (code(p.first_name), code(p.last_name), p.age, p.arrival_ts)


def test_tweets_with_no_one_and_many_pairs(spark, tmp_path):
    tags = [[], ["a"], ["a", "a"], ["b", "a"], ["a", "b", "a", "é", " c"], ["z", "é"], [f"t{i}" for i in range(60)]]
    sent = [(i, 6, i, f"u,2026-03-02 00:00:0{i},{''.join('#' + t for t in own)}") for i, own in enumerate(tags)]
    folder = write_feeds(spark, tmp_path, tweets=sent)
    pairs = Counter(pair for own in tags for pair in combinations(sorted(set(own)), 2))
    single = Counter(t for own in tags for t in set(own))
    got = {(r.tag_a, r.tag_b): (r.tweet_count, r.similarity) for r in users.tag_pairs(spark, folder).collect()}
    assert got == {(a, b): (n, n / (single[a] + single[b] - n)) for (a, b), n in pairs.items()}


class Neighbours:
    """A user's own rule: only tags that follow each other."""

    def eval(self, tags):
        yield from zip(tags, tags[1:])


def test_another_table_function(spark, tmp_path):
    folder = write_feeds(spark, tmp_path, tweets=[(1, 6, 1, "u,2026-03-02 00:00:00,#c#a#b")])
    got = users.tag_pairs(spark, folder, Neighbours).collect()
    assert sorted((r.tag_a, r.tag_b) for r in got) == [("a", "b"), ("c", "a")]
