"""Token ids with shared chunks against the tokenizers library on whole texts. All texts are made up."""

import json
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidewell.llm import encoding
from tidewell.llm.encoding import Encoder, Words, chunks, decode_documents, encode_documents, know, shared_chunks
from tidewell.llm.tokens import vocabulary_file

PATH = vocabulary_file("word_bpe_49k.json")
CONTENT = open(PATH, encoding="utf-8").read()
WORDS = Words(CONTENT)
LIBRARY = Tokenizer.from_file(PATH)
LIBRARY.encode_special_tokens = True

ANY = st.text(alphabet=st.characters(exclude_categories=["Cs"]), max_size=40)
TRICKY = st.sampled_from(["don't ", "é", " ́x", " ", "\x0b", "\x1c", "\x85", "İ", "ΣΑΣ ", "<|endoftext|>", "12 ", "\r\n", "가"])


def ids(text):
    return LIBRARY.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(ANY | TRICKY, max_size=12), st.integers(1, 30), st.sampled_from([0, 4096]))
def test_joins_of_known_chunks(parts, size, stretch):
    """However a text is cut, and whichever chunks are known, its ids are those of the whole."""
    text = "".join(parts).encode()
    cut = [text[i : i + size] for i in range(0, len(text), size)]
    encoder = Encoder(WORDS, {chunk: know(chunk, WORDS) for chunk in cut[::2] if chunk.split(None, 1) != [chunk]})
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(encoding, "chunks", lambda _: iter(cut))
        patch.setattr(encoding, "STRETCH", stretch)
        found = encoder.encode(text)
    assert np.frombuffer(found, "<u4").tolist() == ids(text.decode())


def test_ranks_decide():
    """Each token is what its own letters merge to, so no other pair can make it where the file knows none."""
    model = json.loads(CONTENT)["model"]
    ranks = {tuple(pair): i for i, pair in enumerate(model["merges"])}
    assert all(model["vocab"][a + b] == 512 + i for (a, b), i in ranks.items())
    for token in model["vocab"]:
        parts = [*token.removesuffix("</w>")] or [*token]
        parts[-1] += "</w>" * (token.endswith("</w>") and len(token) > 4)
        while len(parts) > 1:
            _, i = min((ranks.get(pair, len(ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        assert parts == [token]


def test_chunks_follow_content():
    rng = random.Random(1)
    passage = bytes(rng.choices(b"abcdefgh \n", k=20_000))
    for text in (b"", b"x", passage, b" " * 10_000, passage * 120):
        assert b"".join(chunks(text)) == text and max(map(len, chunks(text)), default=0) <= encoding.LONGEST
    shifted = set(chunks(b"some other beginning " + passage))
    assert len(shifted & set(chunks(passage))) >= len(set(chunks(passage))) - 2


def test_documents_and_back(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choices(["ka", "lo", "É", "n't", "7"], k=3)) for _ in range(n))
    passage = prose(600)
    texts = [prose(50) + passage + prose(50) for _ in range(20)] + [passage, passage, None, "", " \n", "x" * 50_000, "Ab <|endoftext|> é"]
    rows = [(i if i != 3 else None, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string").repartition(3)
    known = shared_chunks(docs, CONTENT)
    assert sum(len(chunk) for chunk in known) > len(passage) * 0.7
    assert len(shared_chunks(docs, CONTENT, most=len(known) - 1)) < len(known)
    got = {r.doc_id: r for r in decode_documents(encode_documents(docs)).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        want = ids(text or "")
        assert np.frombuffer(got[doc_id].token_ids, "<u4").tolist() == want
        assert got[doc_id].decoded == LIBRARY.decode(want, skip_special_tokens=False)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_documents(encode_documents(docs)).collect() == []
