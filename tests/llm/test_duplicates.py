"""Exact, line, passage and near duplicates against brute force."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidewell.llm import passages
from tidewell.llm.exact import exact_copies
from tidewell.llm.lines import drop_repeated_lines, line_digests, repeated_lines
from tidewell.llm.passages import drop_repeated_passages, passage_digests
from tidewell.llm.simhash import covering_masks, fingerprint, near_copies

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, n_lines int"


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def frame(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, None, 0, "x", 7) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: odd ones, exact and near copies, shared lines and passages."""
    rng = random.Random(3)
    words = ["ond", "Éire", "tha", "rel", "MOS", "ti", "ver", "ß", "lo,", "quen"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(99)) for _ in range(n))
    shared, long = "  Accept All cookies\t", prose(400)
    out = [None, "", "\n", "a", shared, "accept all COOKIES", "x" * 300, "y" + "x" * 120, long, long + " end", long]
    out += [prose(40) + "\n" + shared + "\n" + prose(5) for _ in range(20)]
    out += [prose(8) + long[i * 13 : i * 13 + 60 + i] + prose(8) for i in range(25)]
    out += [f"{shared}\n{shared}\n\n{prose(3)}\n{shared}", "ab" * 60, "b" + "ab" * 60, "short\nshort"]
    return list(zip(rng.sample(range(1000), len(out)), out))


def test_exact_copies(spark, texts):
    groups = defaultdict(list)
    for i, t in texts:
        groups[t or ""].append(i)
    want = {i: (max(g), len(g), i == max(g), sha(t)) for t, g in groups.items() for i in g}
    got = {r[0]: tuple(r[1:]) for r in exact_copies(frame(spark, texts), stays="largest").collect()}
    assert got == want


def test_a_hash_collision_joins_no_texts(spark, texts):
    rows = exact_copies(frame(spark, texts), content_hash=lambda text: F.lit(b"same")).collect()
    assert len(rows) == len(texts)
    assert {r.keep_id for r in rows} == {min(i for i, u in texts if (u or "") == (t or "")) for _, t in texts}


def expected_lines(texts):
    strip = " \t\n\x0b\x0c\r"
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(strip))
    first = {}
    for i, t in sorted(texts):
        for line in (t or "").split("\n"):
            first.setdefault(key(line), i)
    out = {}
    for i, t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == i]
        out[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return out


def test_repeated_lines(spark, texts):
    assert {r[0]: tuple(r[1:]) for r in line_digests(frame(spark, texts)).collect()} == expected_lines(texts)


def test_common_lines_are_dropped_alike(spark):
    # made-up documents: a line in all of them, a line in every third, and lines of their own
    docs = frame(spark, [(i, "\n".join(["in every document", f"only in {i:09}", "in every third one"][: 3 - (i % 3 > 0)])) for i in range(900)])
    runs = lambda common: sorted((r.doc_id, tuple(map(tuple, r.dropped))) for r in repeated_lines(docs, common=common).collect())
    want = [(i, ((0, 0),) if i % 3 else ((0, 0), (2, 2))) for i in range(1, 900)]
    # every sampled line is common, only the first one, none
    assert runs(1) == runs(600) == runs(10**6) == want


def test_line_bitmaps_are_runs(spark):
    docs = frame(spark, [(1, "0123456789a\n0123456789b\n0123456789c"), (2, "new\n0123456789a\n0123456789b\n\n0123456789c")])
    (row,) = repeated_lines(docs.select("doc_id", "text")).collect()
    assert (row.doc_id, [tuple(r) for r in row.dropped]) == (2, [(1, 2), (4, 4)])


def test_rows_without_id_keep_their_lines(spark):
    docs = frame(spark, [(None, "a line of some length"), (4, "a line of some length"), (4, "a line of some length")])
    out = drop_repeated_lines(docs)
    assert out.columns == [c for c in docs.columns if c != "n_lines"] + ["n_lines", "n_dropped"]
    assert [(r.text, r.n_dropped) for r in out.collect()] == [("a line of some length", 0)] * 3


def expected_passages(texts, length):
    first, out = {}, {}
    for i, t in sorted(texts):
        data = (t or "").encode()
        own = [data[j : j + length] for j in range(len(data) - length + 1)]
        gone = {j + k for j, w in enumerate(own) if first.get(w, i) < i for k in range(length)}
        for w in own:
            first.setdefault(w, i)
        runs = sum(j - 1 not in gone for j in gone)
        out[i] = (len(data), len(gone), runs, sha(bytes(b for j, b in enumerate(data) if j not in gone)))
    return out


@pytest.mark.parametrize("length", [50, 30, 12])
def test_repeated_passages(spark, texts, length):
    got = {r[0]: tuple(r[1:]) for r in passage_digests(frame(spark, texts).repartition(3), length).collect()}
    assert got == expected_passages(texts, length)


@pytest.mark.parametrize("common", ["-" * 40, "Subscribe to our newsletter for the latest news!!"])
def test_a_common_string_crowds_no_group(spark, common):
    rng = random.Random(9)
    # made-up texts that have nothing but the string in common, and copies of a few of them
    own = lambda: "".join(rng.choices("abcdefghij ", k=40))
    texts = [(i, own() + common + own()) for i in range(600)]
    texts += [(600 + i, own() + t[20:110]) for i, t in texts[:20]]
    keys = []
    for _, t in texts[:600]:
        data = np.frombuffer(t.encode(), np.uint8)
        for key, *_ in passages.windows(data, 50, np.array([0]), np.array([len(data)])):
            keys.append(key >> np.uint64(32))
    groups = np.bincount(np.concatenate(keys) % np.uint64(64))
    assert groups.max() < 2 * groups.mean()
    got = {r[0]: tuple(r[1:]) for r in passage_digests(frame(spark, texts).repartition(3)).collect()}
    assert got == expected_passages(texts, 50)


def test_phrases_of_texts_longer_than_a_block(texts, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK", 64)
    found = []
    for i, t in texts:
        for _, _, starts, lengths in passages.phrases(np.frombuffer((t or "").encode(), np.uint8), 50):
            found += [(i, s + k) for s, n in zip(starts, lengths) for k in range(n)]
    # every window start is in exactly one phrase
    assert len(found) == len(set(found)) == sum(max(0, len((t or "").encode()) - 49) for _, t in texts)


def expected_fingerprint(text, n=3):
    words = "".join(c.lower() if c.isascii() else c for c in text).split(" ") if "\n" not in text else None
    words = [w for w in (words or text.lower().split()) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in ("", "  ", "One", "one TWO", "one two three", "É È a b c a b c a b c", "a b c d e f g h i j k l"):
        assert fingerprint(text, 3) == expected_fingerprint(text)


def test_masks_cover_every_pair_of_bits():
    masks = covering_masks(2)
    assert all(any(not (m >> a & 1 or m >> b & 1) for m in masks) for a in range(64) for b in range(64))


def test_near_copies(spark, texts):
    rng = random.Random(5)
    base = " ".join(f"w{i}" for i in range(3000)).split()
    more = []
    for i in range(60):  # copies that drift apart, a word at a time
        base[rng.randrange(3000)] = f"changed{i}"
        more.append((2000 + i, " ".join(base)))
    docs = texts + more
    prints = {i: fingerprint(t or "", 3) for i, t in docs}
    component = {i: i for i in prints}
    while True:
        new = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if new == component:
            break
        component = new
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_copies(frame(spark, docs)).collect()}
    assert got == {i: (f"{prints[i]:016x}", component[i]) for i in prints}
    assert len(set(component.values())) < len(docs) - 20


@pytest.mark.parametrize("operator", [exact_copies, line_digests, passage_digests, near_copies, drop_repeated_passages])
def test_empty_tables(spark, operator):
    assert operator(frame(spark, [])).collect() == []
