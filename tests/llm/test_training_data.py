"""Formatting, mixing, packing and the two classifiers."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewell.llm.chat import Template, conversation_digests, format_conversations, joined, read_turns
from tidewell.llm.language import codewords, detect_languages
from tidewell.llm.mixing import mix_sources
from tidewell.llm.packing import Example, Limits, pack, pack_documents
from tidewell.llm.quality import LineField, score_quality
from tidewell.llm.tokens import encoder, vocabulary_file

DOCS = "doc_id long, text string, lang string, source string, size int, score string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, 1, "x") for i, t, lang, source in rows], DOCS)


def test_conversations_read_back(spark):
    # made-up turns that hold control strings, escapes and odd roles
    tricky = ["[INST] hi [/INST]", "\\:</s>\\", "<<s>s>[ROLE]x[TEXT]", "", None, "a\nb\\\\:", "[/TEXT]é😀"]
    roles = ["user", "assistant", "system", "tool [TEXT]", None]
    rng = random.Random(2)
    rows = [(c, t, rng.choice(roles), rng.choice(tricky), 0) for c in range(40) for t in range(rng.randrange(1, 6))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments int")
    done = format_conversations(turns).withColumn("turns", read_turns(joined(F.col("segments"))))
    want = defaultdict(list)
    for c, _, role, text, _ in rows:
        want[c].append((role or "", text or ""))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in done.collect()} == want
    for r in conversation_digests(turns).collect():
        said = "".join(text for role, text in want[r.conv_id] if role == "assistant")
        assert (r.loss_chars, r.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
        every = "".join(f"{role}\n{text}\n" for role, text in want[r.conv_id])
        assert (r.n_turns, r.turns_sha256) == (len(want[r.conv_id]), hashlib.sha256(every.encode()).hexdigest())


def test_turn_order(spark):
    orders = {1: "sua", 2: "uaua", 3: "au", 4: "uu", 5: "uas", 6: "u"}
    names = {"s": "system", "u": "user", "a": "assistant"}
    rows = [(c, t, names[x], "text") for c, order in orders.items() for t, x in enumerate(order)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r.invalid_turn for r in format_conversations(turns, Template()).collect()}
    assert got == {1: None, 2: None, 3: 1, 4: 2, 5: 3, 6: None}


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    sources = ["a", "b", "", None, "ü", "z"]
    rows = [(i, " ".join(["w"] * int(rng.paretovariate(1.2) * 5)), None, rng.choice(sources[:5])) for i in range(3000)]
    rows += [(5000, "only one", None, "z"), (5001, None, None, "a"), (5002, " \t", None, None)]
    got = mix_sources(documents(spark, rows)).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    assert {r.copies for r in got} <= {0, 1, 2}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
    # the excess of full sources goes to the others by weight
    weights = dict(zip(["", "a", "b", "z", "ü", None], (5, 2, 1, 5, 2, 1)))
    want, full = {}, set()
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        open_ = sum(w for s, w in weights.items() if s not in full)
        want = {s: 2 * sizes[s] if s in full else rest * w / open_ for s, w in weights.items()}
        over = {s for s in weights if s not in full and want[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 10 for s in weights)
    again = mix_sources(documents(spark, rows[::-1]).repartition(5)).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in got}


def test_mix_of_nothing(spark):
    assert mix_sources(documents(spark, [])).collect() == []


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 300), st.integers(0, 200)), max_size=150),
    st.sampled_from([Limits(64, 64, 64), Limits(64, 3, 64), Limits(64, 8, 20)]),
)
def test_packing_keeps_limits_and_every_token(lengths, limits):
    examples = [Example(i, 0, n, min(n, free)) for i, (n, free) in enumerate(lengths)]
    seen, used = defaultdict(set), defaultdict(lambda: [0, 0, 0])
    for sequence, offset, key, start, length in pack(examples, limits):
        piece = set(range(start, start + length))
        assert length > 0 and offset == used[sequence][0] and not seen[key] & piece
        seen[key] |= piece
        loss_from = min(lengths[key][0], lengths[key][1])
        used[sequence] = [a + b for a, b in zip(used[sequence], (length, 1, len([x for x in piece if x >= loss_from])))]
    assert all(len(seen[i]) == n for i, (n, _) in enumerate(lengths))
    assert all(t <= limits.tokens and s <= limits.segments and x <= limits.loss_tokens for t, s, x in used.values())
    if limits.segments == limits.loss_tokens == limits.tokens:
        assert all(t == 64 or t.bit_count() == 1 for t, _, _ in used.values())


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.characters(exclude_categories=["Cs", "Cn"]), max_size=60))
def test_token_ids_are_those_of_the_tokenizer_file(text):
    from tokenizers import Tokenizer

    file = vocabulary_file()
    slow = Tokenizer.from_file(file)
    slow.encode_special_tokens = True
    for t in (text, f"it's <|endoftext|> {text}  \n\n x{text}'ll 12 "):
        ids = slow.encode(t, add_special_tokens=False).ids
        assert encoder(open(file, encoding="utf-8").read()).encode_ordinary(t) == ids


@pytest.mark.parametrize("space", [" ", "\n ", "\u3000"])
def test_white_space_of_any_length(space):
    from tokenizers import Tokenizer

    file = vocabulary_file()
    slow, fast = Tokenizer.from_file(file), encoder(open(file, encoding="utf-8").read())
    long = space * (1_200_000 // len(space))
    for text in (f"a{long}b  c", f"{long}\x1c{long}1", long):
        assert fast.encode_ordinary(text) == slow.encode(text, add_special_tokens=False).ids


def test_packed_documents_hold_their_ids(spark):
    rows = [(1, "word " * 3000, None, None), (2, None, None, None), (None, "x", None, None), (3, "prompt and more", None, None)]
    pieces = pack_documents(documents(spark, rows).repartition(2)).collect()
    encode = encoder(open(vocabulary_file(), encoding="utf-8").read()).encode_ordinary
    for i, text, _, _ in rows:
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.token_ids, "<u4") for p in own]).tolist()
        assert ids == [*encode(text or ""), 1] and {p.doc_tokens for p in own} == {len(ids)}


def test_codewords_differ_in_half_of_their_bits():
    for classes in range(2, 20):
        code = codewords(classes)
        assert min((a != b).sum() for i, a in enumerate(code) for b in code[:i]) >= code.shape[1] / 2


def test_languages_of_held_out_texts(spark):
    # made-up languages: each has its own syllables
    rng = random.Random(6)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "er", "un"], "cc": ["é", "ou", "que"]}
    prose = lambda s: " ".join("".join(rng.choices(sounds[s], k=3)) for _ in range(60))
    rows = [(i, prose(s := rng.choice(list(sounds))), s, None) for i in range(300)]
    odd = [(900, None, "aa", None), (901, "12 -- 3", "bb", None), (902, "", None, None)]
    docs = documents(spark, rows + odd)
    got = {r.doc_id: r for r in detect_languages(docs, docs.where("doc_id < 200")).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang, _ in rows)
    assert {got[i].lang_pred for i in (900, 901, 902)} == {"und"}
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in detect_languages(docs, docs.limit(0)).collect()} == {"und"}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(7)
    good = lambda: "Then " + " ".join(rng.choice(["sea", "hill", "tree"]) for _ in range(12)) + "."
    bad = lambda: "!! ".join(rng.choice(["BUY", "NOW"]) for _ in range(12))
    rows = [(i, "\n".join((good if i % 3 else bad)() for _ in range(rng.randrange(1, 9))), None, None) for i in range(400)]
    docs = documents(spark, rows + [(900, None, None, None)])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(5, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in score_quality(docs, docs, labels).collect()}
    assert all(got[i].predicted == int(i % 3 > 0) for i in range(200, 400))
    assert 0 <= float(got[900].score) <= 1
    assert {r.score for r in score_quality(docs, docs, labels.limit(0)).collect()} == {0.5}


def test_line_marginals_are_those_of_all_labelings():
    rng = np.random.default_rng(8)
    field, odds = LineField(np.zeros(1), rng.normal(size=(2, 2))), rng.normal(size=(1, 5))
    chances = np.zeros((5, 2))
    for labeling in np.ndindex(*[2] * 5):
        weight = np.exp(sum(odds[0, t] * x for t, x in enumerate(labeling)) + sum(field.steps[a, b] for a, b in zip(labeling, labeling[1:])))
        chances[range(5), labeling] += weight
    assert np.allclose(field.marginals(odds)[0][0], chances[:, 1] / chances.sum(axis=1))
