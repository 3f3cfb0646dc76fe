"""Ranked search against a plain count of every word in every text. All texts are made up."""

import random
import re
from collections import Counter, defaultdict
from math import log

import numpy as np
import pytest

from tidewell.llm import search
from tidewell.llm.search import Best, Postings, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plainly(items, docs, k):
    counts = [(i, Counter(terms(text))) for i, text in docs if i is not None]
    counts = [(i, c) for i, c in counts if c]
    n_docs, length = len(counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(terms(text))
    out = set()
    for item, wanted in asked.items():
        scores = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n_docs // length
            weight = lambda t: int(1000 * log((2 * n_docs + 2) / (2 * holders[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if t in c)
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.fixture
def corpus(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "é", "日本", "ß3"]
    prose = lambda n: rng.choice([" ", "\n", "_", "-"]).join(vocabulary[int(rng.paretovariate(0.6)) % 304] for _ in range(n))
    docs = [(i, prose(rng.randrange(0, 60))) for i in range(700)]
    docs += [(800, None), (801, ""), (802, " --- \x7f"), (None, "w1 w2"), (5, "W1 w1 W300"), (803, docs[7][1]), (804, "w1 " * 30_000)]
    items = [(i, prose(25)) for i in range(12)] + [(20, None), (21, "nowhere"), (3, "w1 É"), (None, "w2 W2 w2"), (22, "日本")]
    frame = lambda rows, name: spark.createDataFrame([(*row, 0, "x") for row in rows], f"{name} long, text string, rank int, score string")
    return items, docs, frame(items, "item_id"), frame(docs, "doc_id").repartition(3)


@pytest.mark.parametrize("segment, together, items_at_once", [(1 << 14, 4096, 1000), (100, 16, 5)])
def test_best_documents(corpus, monkeypatch, segment, together, items_at_once):
    monkeypatch.setattr(search, "ITEMS", items_at_once)
    monkeypatch.setattr(search, "STRETCH", 1000)
    items, docs, items_frame, docs_frame = corpus
    got = {tuple(r) for r in ranked_search(items_frame, docs_frame, k=10).collect()}
    assert got == plainly(items, docs, 10)


def test_nothing_to_search(corpus):
    _, _, items, docs = corpus
    assert ranked_search(items.limit(0), docs).collect() == []
    assert ranked_search(items, docs.limit(0)).collect() == []


def test_long_lists_are_only_looked_up(monkeypatch):
    """Once enough documents hold the rare word, those that only hold common ones are never scored."""
    rng = np.random.default_rng(5)
    monkeypatch.setattr(search, "TOGETHER", 64)
    common = [Postings(np.arange(0, 10_000, step), rng.integers(1, 9, len(range(0, 10_000, step))), 8) for step in (1, 2)]
    rare = Postings(np.arange(0, 10_000, 100), np.full(100, 1000), 1000)
    looked_up = []
    monkeypatch.setattr(Postings, "of", lambda self, places, of=Postings.of: looked_up.append(len(places)) or of(self, places))
    best = Best(5)
    search.search([*common, rare], np.arange(10_000), best)
    first = sum(looked_up)
    search.search([*common, rare], np.arange(10_000), best)
    assert best.needed > 1000 and sum(looked_up) - first <= 3 * 100
    every = sum(p.of(np.arange(10_000)) for p in [*common, rare])
    assert best.scores.tolist()[::2] == sorted(every.tolist())[::-1][:3]
