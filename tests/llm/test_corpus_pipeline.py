"""Stages of the corpus pipeline on tables with missing and repeated ids."""

import random
from collections import Counter

import numpy as np

from corpus_pipeline import STAGES, known_language, one_of_each_group, run
from tidewell.llm.sampling import labelled_texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, None, None, 0) for i, t in rows], SCHEMA)


def test_one_row_of_each_group_stays(spark):
    # made-up texts: missing ids, equal rows, and one id for different texts
    rows = [(None, "only here, without an id"), (None, "twice without an id"), (None, "twice without an id")]
    rows += [(None, "also with an id"), (7, "also with an id"), (5, "equal rows of one id"), (5, "equal rows of one id")]
    rows += [(1, "the first of two copies"), (2, "the first of two copies"), (2, "another text of a repeated id")]
    kept = one_of_each_group(spark, frame(spark, rows), "").collect()
    got = {(r.doc_id, r.text) for r in kept}
    want = {(None, rows[0][1]), (None, rows[1][1]), (7, rows[4][1]), (5, rows[5][1]), (1, rows[7][1]), (2, rows[9][1])}
    assert got == want and len(kept) == len(want)


def test_texts_stay_if_no_document_names_its_language(spark):
    docs = frame(spark, [(1, "words"), (2, "12 -- 3"), (3, None), (4, "ещё слова")])
    assert {r.doc_id for r in known_language(spark, docs, "").collect()} == {1, 4}


def made_up_documents(spark, n=400):
    """Prose of two invented languages with columns whose names a stage might use itself, and no ``n_chars``."""
    rng = random.Random(8)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "er", "un"]}
    rows = []
    for i in range(n):
        lang = rng.choice(["aa", "bb"])
        words = ["".join(rng.choices(sounds[lang], k=4)) for _ in range(rng.randrange(300, 900))]
        rows.append((i, " ".join(words) + "\na line that all of them share", lang, rng.choice("xyz"), *[f"{name}{i}" for name in "abcdefg"]))
    own = ["found", "place", "copy", "copies", "mixed_id", "row", "a.b"]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{name}` string" for name in own)
    return spark.createDataFrame(rows, schema), own


def test_stages_leave_other_columns_alone(spark, tmp_path):
    docs, own = made_up_documents(spark)
    before = {r.doc_id: r[4:] for r in docs.collect()}
    for name, stage in STAGES[:-1]:
        path = str(tmp_path / name)
        stage(spark, docs, "").write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == ["doc_id", "text", "lang", "source", *own]
    rows = docs.collect()
    assert len(rows) > 400 and all(r[4:] == before[r.doc_id] for r in rows)
    assert sum("all of them share" in r.text for r in rows) == Counter(r.doc_id for r in rows)[0]


def test_whole_pipeline(spark, tmp_path):
    made_up_documents(spark)[0].coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = run(spark, str(tmp_path)).collect()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append(p)
    assert all(sum(p.length for p in s) in {2**i for i in range(12)} for s in sequences.values())
    assert all(len(np.frombuffer(p.token_ids, "<u4")) == p.length for p in pieces)
    # the copies of a document go to different sequences, but for a few where a small task runs out of others
    together = [s for s in sequences.values() if len({p.doc_id for p in s}) < len(s)]
    assert len(together) < len(sequences) / 20


def test_a_sample_is_bounded_and_the_same_in_every_run(spark):
    rows = [(7, f"text {i % 3}", "a") for i in range(1500)] + [(i, f"of {i}", "ab"[i % 2]) for i in range(100, 5100)]
    rows += [(None, "no id", "a"), (8, None, "a"), (9, "no label", None), (10, "rare", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    sample = lambda df: sorted(tuple(r) for r in labelled_texts(df, df, 1000).collect())
    got = sample(docs)
    counts = Counter(label for _, label in got)
    assert counts["c"] == 1 and all(950 < counts[x] <= 1000 for x in "ab") and len(set(got)) == len(got)
    assert sample(docs.repartition(7)) == got
