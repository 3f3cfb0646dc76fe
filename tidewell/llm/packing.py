"""Packing examples into fixed-length training sequences by vector bin packing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.text import text_or_empty
from tidewell.llm.tokens import encoder, vocabulary_file

END = 1
#: Waiting examples from which the next one for a sequence is chosen.
POOL = 64

NAMES = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
TYPES = [*[pa.int64()] * 6, pa.binary()]


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold at most."""

    tokens: int = 2048
    segments: int = 2048
    loss_tokens: int = 2048


@dataclass
class Example:
    """What is left of a tokenized example; tokens from ``loss_from`` on bear loss."""

    key: int
    start: int
    end: int
    loss_from: int = 0

    def head(self, room: int, loss_room: int) -> int:
        """Length of the longest beginning that fits."""
        return min(self.end - self.start, room, max(self.loss_from - self.start, 0) + loss_room)


def pack(examples: Iterable[Example], limits: Limits) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces as ``(sequence, offset, key, start, length)``; each sequence's follow each other.

    One sequence is open at a time.  It takes the waiting example whose demands
    (tokens, segments, loss tokens, as shares of the limits) have the largest
    dot product with the room left, so it uses up its limits together.  If
    that example does not fit, its beginning goes in and the rest waits.  When
    examples run out, the last tokens go to sequences whose lengths are powers of
    two, largest first, since these need no padding.
    """
    waiting: list[Example] = []
    arriving, sequence = iter(examples), 0
    caps = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
    while True:
        while len(waiting) < POOL and (example := next(arriving, None)) is not None:
            # whole sequences of one long example need no choice
            while example.head(limits.tokens, limits.loss_tokens) == limits.tokens:
                yield sequence, 0, example.key, example.start, limits.tokens
                example.start += limits.tokens
                sequence += 1
            if example.start < example.end:
                waiting.append(example)
        if not waiting:
            return
        size = limits.tokens
        if len(waiting) < POOL and (left := sum(x.end - x.start for x in waiting)) < size:
            size = 1 << (left.bit_length() - 1)
        demand = np.array([(x.end - x.start, 1, x.end - max(x.start, min(x.loss_from, x.end))) for x in waiting])
        shares, used = np.minimum(demand / caps, 1.0), 0
        room = np.array([size, limits.segments, limits.loss_tokens], dtype=float)
        open_ = np.ones(len(waiting), dtype=bool)
        while room[0] > 0 and room[1] > 0 and open_.any():
            i = int(np.where(open_, shares @ (room / caps), -1.0).argmax())
            example, open_[i] = waiting[i], False
            length = example.head(int(room[0]), int(room[2]))
            if length == 0:
                continue
            loss = max(0, example.start + length - max(example.start, example.loss_from))
            yield sequence, used, example.key, example.start, length
            example.start += length
            used += length
            room -= (length, 1, loss)
        waiting = [x for x in waiting if x.start < x.end]
        sequence += 1


def pack_documents(
    docs: DataFrame, limits: Limits = Limits(), vocabulary: str | None = None, prompt: str | None = None
) -> DataFrame:
    """The pieces of all documents in packed sequences, with their token ids.

    Returns ``doc_id, start, length, doc_tokens, sequence_id, offset, token_ids``:
    ``token_ids`` holds little-endian unsigned 32-bit ids, ``start`` counts the
    document's ids before the piece, and ``offset`` is its place in the sequence.
    A document's ids are those of its text by the tokenizer file ``vocabulary``,
    then id 1; documents are cut where a sequence ends.  For instruction data,
    ``prompt`` names a column with a text that precedes each document's own and
    bears no loss.

    Each input partition is packed by itself, while it is read: nothing is
    shuffled, and only ``POOL`` examples and one Arrow batch are in memory.  A task
    that is run again reads the same rows and makes the same sequences.

    Null texts are empty and have the end token only.  Every row is packed, also
    if others repeat its doc_id.
    """
    content = Path(vocabulary or vocabulary_file()).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(content).encode_ordinary
        first_id = TaskContext.get().partitionId() << 40
        held: dict[int, tuple[int | None, np.ndarray]] = {}

        def examples() -> Iterator[Example]:
            rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
            for key, (doc_id, before, text) in enumerate(rows):
                asked = encode(before)
                ids = np.array([*asked, *encode(text), END], dtype="<u4")
                held[key] = (doc_id, ids)
                yield Example(key, 0, len(ids), len(asked))

        def pieces() -> Iterator[tuple]:
            for sequence, offset, key, start, length in pack(examples(), limits):
                doc_id, ids = held[key]
                if start + length == len(ids):
                    del held[key]
                piece = ids[start : start + length].tobytes()
                yield doc_id, start, length, len(ids), first_id + sequence, offset, piece

        for rows in batched(pieces(), 1024):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], NAMES)

    asked = text_or_empty(prompt) if prompt else F.lit("")
    rows = docs.select(F.col("doc_id").cast("long"), asked.alias("prompt"), text_or_empty("text").alias("text"))
    return rows.mapInArrow(run, ", ".join(f"{n} {'binary' if n == 'token_ids' else 'long'}" for n in NAMES))
