"""Tables that streams keep up to date: copies across batches, restarts and whole feeds. All lines are made up."""

from tests.feeds import  at, write_feeds
from tidewell.plans.outputs import write_running_max_and_sum

TEXTS = [
    (1, 3, 0, "to be or  not to be"), (2, 3, 1, " x\ty \r"), (3, 4, 2, "unregistered"), (4, 3, 3, None), (5, 3, 4, ""),
    (6, 3, 5, "x\ny"), (7, 3, 6, "To be"), (8, 3, 7, "To be"), (9, 3, 8, "long " * 20_000),
]
SENT = [
    (1, 6, 0, "ann,2026-03-02 00:00:00,#a#b"), (2, 6, 9, "ann,2026-03-02 00:00:00,#a#b"), (3, 8, 9000, '"ann";2026-03-02 00:00:00;##a#b'),
    (4, 6, 1, "ann,2026-03-02 00:00:00,#b#a"), (5, 6, 2, "Ann,2026-03-02 00:00:00,#a#b"), (6, 6, 3, "no tweet"),
]
LANDED = sorted([
    ("lines", "to be or  not to be"), ("lines", " x\ty \r"), ("", "unregistered"), ("lines", ""), ("lines", "x"), ("lines", "y"),
    ("lines", "To be"), ("lines", "To be"), ("lines", "long " * 20_000),
])
WORDS = {"to": 2, "be": 4, "or": 1, "not": 1, "x\ty": 1, "\r": 1, "unregistered": 1, "x\ny": 1, "To": 2, "long": 20_000}


def landed(df):
    return sorted((r.source_name or "", r.line) for r in df.collect())


def test_running_maximum_and_sum_as_two_outputs(spark, tmp_path):
    people = [(1, 1, 0, "Ann,Lee,5"), (2, 1, 1, "Bo,Lee,3"), (3, 1, 700, "Cy,Lee,9"), (4, 1, 701, "Di,Ray,1")]
    write_running_max_and_sum(spark, write_feeds(spark, tmp_path / "tables", persons=people), str(tmp_path / "out"))
    found = {name: spark.read.parquet(str(tmp_path / "out" / name)).orderBy("seq").collect() for name in ("max", "sum")}
    assert [(r.last_name, r.first_name, r.max_age) for r in found["max"]] == [("Lee", "Ann", 5), ("Lee", "Ann", 5), ("Lee", "Ann", 9), ("Ray", "Di", 1)]
    assert [r.age_sum for r in found["sum"]] == [5, 8, 17, 1]
