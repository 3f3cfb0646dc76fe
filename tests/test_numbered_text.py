"""Arrival numbers for plain text folders. All lines are made up."""

import datetime as dt

from tests.feeds import write_feeds
from tidewell.plans import persons
from tidewell.streaming.arrivals import as_feed, number_lines_stream, read_numbered


def test_numbers_last_and_go_on(spark, tmp_path):
    inbox, table, log = tmp_path / "in box", str(tmp_path / "lines"), str(tmp_path / "log")
    inbox.mkdir()
    files = [
        {"b.txt": "three\nfour\r\n\n", "a.txt": "one\ntwo"},
        {"c.txt": "é" * 30_000 + "\n \nsame\nsame\n"},
        {"d.txt": "", "e.txt": "last\n"},
    ]
    lines, stamps = ["one", "two", "three", "four\r", "", "é" * 30_000, " ", "same", "same", "last"], []
    clock = [dt.datetime(2026, 3, 2, 12), dt.datetime(2026, 3, 2, 11), dt.datetime(2026, 3, 2, 13)]
    # a small block size splits the long file over tasks
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        for arrived, now in zip(files, clock):
            for name, text in arrived.items():
                (inbox / name).write_bytes(text.encode())
            number_lines_stream(spark, str(inbox), table, log, str(tmp_path / "progress"), clock=lambda: now).awaitTermination()
            stamps.append({r.arrival_no: (r.line, r.taken_at) for r in read_numbered(spark, table).collect()})
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [stamps[-1][i + 1][0] for i in range(len(stamps[-1]))] == lines
    assert all(stamps[-1][i] == kept for earlier in stamps for i, kept in earlier.items())
    times = [stamps[-1][i + 1][1] for i in range(10)]
    # the clock was set back before the second file, but times never fall
    assert times == [clock[0]] * 9 + [clock[2]]

    # a micro-batch that is run again keeps its numbers and its time
    (tmp_path / "progress" / "commits" / "2").unlink()
    (tmp_path / "progress" / "commits" / ".2.crc").unlink(missing_ok=True)
    number_lines_stream(spark, str(inbox), table, log, str(tmp_path / "progress")).awaitTermination()
    assert {r.arrival_no: (r.line, r.taken_at) for r in read_numbered(spark, table).collect()} == stamps[-1]


def test_ordered_jobs_run_on_plain_text(spark, tmp_path):
    people = ["Ann,Lee,5", "Bo,Lee,3", "nobody", "Cy,Lee,9", "Di,Lee,9", "Eve,Ray,1"]
    (tmp_path / "in").mkdir()
    for i in range(3):
        (tmp_path / "in" / f"{i}.txt").write_text("\n".join(people[2 * i : 2 * i + 2]) + "\n")
    number_lines_stream(spark, str(tmp_path / "in"), str(tmp_path / "lines"), str(tmp_path / "log"), str(tmp_path / "progress")).awaitTermination()
    tables = tmp_path / "tables"
    write_feeds(spark, tables)
    as_feed(read_numbered(spark, str(tmp_path / "lines")), 1).write.mode("overwrite").parquet(str(tables / "person_feed.parquet"))
    got = persons.oldest_per_family(spark, str(tables)).orderBy("seq").collect()
    assert [(r.seq, r.first_name, r.age) for r in got] == [(1, "Ann", 5), (2, "Ann", 5), (4, "Cy", 9), (5, "Cy", 9), (6, "Eve", 1)]
