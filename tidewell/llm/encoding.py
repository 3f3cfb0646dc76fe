"""Token ids of whole texts and back, where chunks that texts share are encoded once.

A rolling hash cuts every text into chunks.  Cuts depend on the bytes before them
alone, so a passage is cut alike wherever it stands.  Chunks are counted over all
texts, and the most frequent ones are encoded once and handed to every task.  A cut
may go through a word, whose ids then depend on both sides.  So the words at a
chunk's ends are encoded again together with what stands next to them, out to the
nearest white space: from there on the ids agree with those of the whole text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.text import text_or_empty
from tidewell.llm.tokens import byte_letters, vocabulary_file

#: A chunk ends where so many bits of the rolling hash are 0: every 256 bytes on average.
BITS = 8
#: Bytes of a chunk, at most.
LONGEST = 2048
#: Chunks that are encoded once for all tasks, at most; those that fewer texts hold are encoded where they stand.
SHARED = 1 << 15
#: Chunks that are encoded at once: bounds the memory of a very long text.
STRETCH = 4096
#: Texts that a task hands on together.
TOGETHER = 500

END_OF_WORD = "</w>"
#: Characters beyond Latin letters, which are all in normal form and have one lower-case letter each.
UNUSUAL = re.compile("[^\x00-\u024f]+")

#: A shared chunk: what stands before its first white space, the ids of the words after that, and what follows the last.
Known = tuple[bytes, bytes, bytes]


@lru_cache(maxsize=1)
def _bytes_at_random() -> np.ndarray:
    return np.random.default_rng(0).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunks(text: bytes) -> Iterator[bytes]:
    """The text in pieces whose ends depend on the 16 bytes before them, or on ``LONGEST``."""
    at = 0
    for start in range(0, len(text), 1 << 20):
        # the hash doubles with every byte; sums over 1, 2, 4 and 8 neighbours give that over 16
        before = min(start, 15)
        hashes = _bytes_at_random()[np.frombuffer(text[start - before : start + (1 << 20)], np.uint8)]
        for step in (1, 2, 4, 8):
            hashes = np.append(hashes[:step], hashes[step:] + (hashes[:-step] << np.uint32(step)))
        for end in (np.flatnonzero(hashes[before:] >> np.uint32(32 - BITS) == 0) + start + 1).tolist():
            while at < end:
                yield text[at : min(end, at + LONGEST)]
                at = min(end, at + LONGEST)
    while at < len(text):
        yield text[at : at + LONGEST]
        at += LONGEST


def edges(chunk: bytes) -> tuple[bytes, bytes]:
    """What stands before a chunk's first white space and after its last."""
    head = b"" if chunk[:1].isspace() else chunk.split(None, 1)[0]
    tail = b"" if chunk[-1:].isspace() else chunk.rsplit(None, 1)[-1]
    return head, tail


class Words:
    """Finds the ids of words between white space by a ``tokenizers`` file whose tokens mark ends of words.

    In such a file an id is also the rank of its merge, and every token is what its
    own letters merge to, so ranks alone decide and the faster ``tiktoken`` finds the
    same ids.  Words with characters from ``UNUSUAL`` on, whose normal form and
    lower case are less simple, go to ``tokenizers`` itself.
    """

    def __init__(self, vocabulary: str):
        import regex
        import tiktoken

        content, letters = json.loads(vocabulary), byte_letters()
        ranks = {}
        for token, rank in content["model"]["vocab"].items():
            inside = token.removesuffix(END_OF_WORD)
            ranks[bytes(letters[c] for c in inside or token) + b"\n" * (inside not in ("", token))] = rank
        self.parts = regex.compile(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        # white space never stands in a word, so a line feed can mark its end
        self.merged = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.vocabulary = vocabulary

    def __call__(self, text: bytes) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        words, ids, at = b" ".join(text.split()).decode(), [], 0
        while odd := UNUSUAL.search(words, at):
            start, end = words.rfind(" ", at, odd.start()) + 1 or at, words.find(" ", odd.end())
            end = len(words) if end < 0 else end
            ids += self._usual(words[at:start])
            ids += tokenizer(self.vocabulary).encode(words[start:end], add_special_tokens=False).ids
            at = end
        return np.array(ids + self._usual(words[at:]), "<u4").tobytes()

    def _usual(self, words: str) -> list[int]:
        return self.merged("".join([f"{part}\n" for part in self.parts(words.lower())]))


class Encoder:
    """Finds the ids of texts, with the help of what is known of some chunks."""

    def __init__(self, words: Words, shared: dict[bytes, Known]):
        self.words, self.shared = words, shared

    def pieces(self, text: bytes) -> Iterator[tuple[bytes, bytes]]:
        """The text as stretches to encode, each followed by ids that are known already."""
        fresh: list[bytes] = []
        for chunk in chunks(text):
            known = self.shared.get(chunk)
            if known is None and len(fresh) > STRETCH and chunk.split(None, 1) != [chunk]:
                known = know(chunk, self.words)
            if known:
                head, ids, tail = known
                yield b"".join([*fresh, head]), ids
                fresh = [tail]
            else:
                fresh.append(chunk)
        yield b"".join(fresh), b""

    def encode(self, text: bytes) -> bytes:
        return b"".join(x for stretch, ids in self.pieces(text) for x in (self.words(stretch), ids))


def know(chunk: bytes, words: Words) -> Known:
    head, tail = edges(chunk)
    return head, words(chunk[len(head) : len(chunk) - len(tail)]), tail


@lru_cache(maxsize=2)
def tokenizer(vocabulary: str):
    """The tokenizer whose file has this content; special tokens' strings are ordinary text."""
    from tokenizers import Tokenizer

    made = Tokenizer.from_str(vocabulary)
    made.encode_special_tokens = True
    made.no_truncation()
    made.no_padding()
    return made


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(text_or_empty("text").cast("binary").alias("text"))


def shared_chunks(docs: DataFrame, vocabulary: str, most: int = SHARED) -> dict[bytes, Known]:
    """The chunks that stand in the texts most often, at least twice, with the ids of their inner words.

    All chunks are counted, by hash.  How often a chunk must occur follows from how
    many chunks occur how often, so that no more than ``most`` qualify.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [_key(chunk) for text in batch.column(0).to_pylist() for chunk in chunks(text)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64())], ["key"])

    uses = _texts(docs).mapInArrow(count, "key long").groupBy("key").agg(F.count("*").alias("uses")).where("uses > 1")
    # steps of a tenth: some hundred different ones, however often a chunk occurs
    uses = uses.select("key", F.floor(F.log("uses") * 10).alias("step"))
    enough, total = None, 0
    for step, n in sorted(uses.groupBy("step").count().collect(), reverse=True):
        total += n
        if total > most:
            break
        enough = step
    if enough is None:
        return {}
    wanted = {row.key for row in uses.where(F.col("step") >= enough).select("key").collect()}

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = set(wanted)
        for batch in batches:
            found = []
            for chunk in (chunk for text in batch.column(0).to_pylist() for chunk in chunks(text)):
                if (key := _key(chunk)) in left:
                    left.remove(key)
                    found.append((key, chunk))
            columns = [pa.array([key for key, _ in found], pa.int64()), pa.array([chunk for _, chunk in found], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "chunk"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(vocabulary)
        for batch in batches:
            # a chunk without white space has no words of its own
            own = [chunk for chunk in batch.column("chunk").to_pylist() if chunk.split(None, 1) != [chunk]]
            columns = [own, *zip(*[know(chunk, words) for chunk in own])] if own else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in columns], ["chunk", "head", "ids", "tail"])

    once = _texts(docs).mapInArrow(pick, "key long, chunk binary").groupBy("key").agg(F.min("chunk").alias("chunk"))
    known = once.select("chunk").mapInArrow(encode, "chunk binary, head binary, ids binary, tail binary")
    return {bytes(row.chunk): (bytes(row.head), bytes(row.ids), bytes(row.tail)) for row in known.collect()}


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, token_ids`` for every row of ``docs``: the ids of its whole text, as little-endian unsigned 32-bit numbers.

    ``vocabulary`` is the path of a ``tokenizers`` file whose words end at white
    space.  Null and empty texts have no ids.  Rows that share a doc_id, or have
    none, are encoded like all others.

    Texts are never shuffled.  Only hashes of their chunks are, and the bounded
    table of shared chunks is all that tasks exchange.
    """
    content = Path(vocabulary or vocabulary_file("word_bpe_49k.json")).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast(shared_chunks(docs, content))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Words(content), shared.value)
        for batch in _smaller(batches):
            found = [encoder.encode(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "token_ids"])

    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, token_ids binary")


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the text that the library makes of ``token_ids``; special tokens show.

    ``vocabulary`` names no decoder, so the library puts a space between any two tokens.
    """
    content = Path(vocabulary or vocabulary_file("word_bpe_49k.json")).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = json.loads(content)
        tokens = {i: token for token, i in model["model"]["vocab"].items()} | {x["id"]: x["content"] for x in model["added_tokens"]}
        for batch in _smaller(batches):
            texts = [" ".join(map(tokens.__getitem__, np.frombuffer(ids.as_py() or b"", "<u4").tolist())) for ids in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "token_ids", "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, token_ids binary, decoded string")


def _smaller(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, TOGETHER) for batch in batches for at in range(0, len(batch), TOGETHER))


def _key(chunk: bytes) -> int:
    return xxhash.xxh3_64_intdigest(chunk) - (1 << 63)
