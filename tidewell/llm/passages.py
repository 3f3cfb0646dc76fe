"""Removing passages that an earlier document holds, however they are shifted or cut.

Prefix-free parsing keeps this affordable.  A rolling hash runs over every text;
where its minimum within a window of ``length`` bytes changes, a new phrase
begins.  Phrases depend on content alone, so copies of a passage are parsed into
the same phrases wherever they stand, and the dictionary of distinct phrases is
all that needs sorting:

1. a phrase that an earlier document holds too is repeated as a whole;
2. two different phrases can have a passage in common only if they have the same
   trigger, the string with the least hash.  Only the windows of such phrases,
   mostly those at the edges of copied passages, are sorted one by one.  Each goes
   where its own hash sends it, so a string that many texts share crowds no group.

Windows and phrases are sorted by their hashes, which puts equal ones next to each
other just as a suffix array does.  Sorted runs are merged through Spark's
shuffle, as packed arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.text import sha256, text_or_empty
from tidewell.operators.lineage import materialize

LENGTH = 50
#: Bytes of a trigger.  Longer ones are rarer by chance, but make more phrases.
TRIGGER = 20
#: Windows of a text that are parsed at once: bounds the memory of a very long text.
BLOCK = 1 << 19
#: Phrases with one trigger that a task hands on; where it has more, all further ones are open.
HANDED_ON = 8
#: Bytes of text for each group of phrases that is sorted in one task.
PER_GROUP = 16 << 20

BASE = 0x9E3779B97F4A7C15
REPEATED, OPEN, UNDECIDED = 1, 2, 3
#: Bytes of a packed key, entry, start or length, and document.
KEY, ENTRY, START, DOC = 4, 6, 4, 8
#: A row between the steps: documents with their numbers of spans, and the spans' packed columns.
PACKED = "bucket int, state int, doc_ids binary, counts binary, keys binary, entries binary, starts binary, lengths binary"


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of any substring of ``data``, a block of windows of ``length`` bytes."""

    def __init__(self, data: np.ndarray, length: int):
        n = BLOCK + length
        self.inverse = _powers(pow(BASE, -1, 1 << 64), n)
        sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, n)[: len(data)], dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), sums])

    def all(self, length: int) -> np.ndarray:
        """Of every substring of ``length`` bytes."""
        n = len(self.sums) - length
        return _mixed((self.sums[length:] - self.sums[:n]) * self.inverse[:n])

    def at(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - width + span], values[width - span :]) if width > span else values


def _blocks(data: np.ndarray, length: int) -> Iterator[tuple[int, Hashes]]:
    """Blocks of a text: where each begins, and its hashes."""
    for at in range(0, len(data) - length + 1, BLOCK):
        yield at, Hashes(data[at : at + BLOCK + length - 1], length)


def phrases(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``triggers, hashes, starts, lengths`` of the phrases of a text.

    A phrase is a run of window starts whose windows have the same trigger.
    """
    trigger = min(TRIGGER, length)
    for at, hashes in _blocks(data, length):
        triggers = _least(hashes.all(trigger), length - trigger + 1)
        starts = np.concatenate([[0], np.flatnonzero(triggers[1:] != triggers[:-1]) + 1])
        ends = np.append(starts[1:], len(triggers))
        yield triggers[starts], hashes.at(starts, ends + length - 1), starts + at, ends - starts


def windows(data: np.ndarray, length: int, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The same for the single windows that begin in the given spans.

    A second hash, of the window's first half, makes the key differ where only whole hashes are equal.
    """
    wanted = _covered(len(data), starts, lengths)
    for at, hashes in _blocks(data, length):
        whole = hashes.all(length)
        found = np.flatnonzero(wanted[at : at + len(whole)])
        whole, half = whole[found], hashes.at(found, found + length // 2)
        yield _mixed(whole + half), whole, found + at, np.ones(len(found), dtype=np.int64)


def _covered(n: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in a span."""
    edges = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edges, np.minimum(starts, n), 1)
    np.add.at(edges, np.minimum(starts + lengths, n), -1)
    return np.cumsum(edges[:-1]) > 0


def settle(keys: np.ndarray, entries: np.ndarray, docs: np.ndarray, several: int | None) -> np.ndarray:
    """State of each span: repeated if a smaller document has the same entry.

    Other spans are undecided.  Where a key has more than ``several`` entries,
    those beyond them are open instead, since other texts may share a part of them.
    """
    if not len(keys):
        return np.zeros(0, dtype=np.int8)
    order = np.lexsort((entries, keys))
    k, e, d = keys[order], entries[order], docs[order]
    new_key = np.append(True, k[1:] != k[:-1])
    new_entry = new_key | np.append(True, e[1:] != e[:-1])
    entry, state = np.cumsum(new_entry) - 1, np.full(len(k), UNDECIDED, dtype=np.int8)
    if several is not None:
        state[entry - entry[new_key][np.cumsum(new_key) - 1] >= several] = OPEN
    state[d > np.minimum.reduceat(d, np.flatnonzero(new_entry))[entry]] = REPEATED
    out = np.empty_like(state)
    out[order] = state
    return out


def _shared_keys(keys: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Which spans have a key that another entry has as well."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
    differs = np.minimum.reduceat(entries[order], first) < np.maximum.reduceat(entries[order], first)
    out = np.empty(len(keys), dtype=bool)
    out[order] = np.repeat(differs, np.diff(np.append(first, len(keys))))
    return out


def _planes(values: np.ndarray, width: int) -> bytes:
    """The ``width`` lowest bytes: all first ones, then all second ones, and so on, so small numbers compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _from_planes(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(-1, n)
    out = np.zeros((n, 8), np.uint8)
    out[:, : len(planes)] = planes.T
    return out.view("<u8").ravel()


def _runs(docs: np.ndarray, keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where spans begin that do not just continue the one before."""
    goes_on = (docs[1:] == docs[:-1]) & (keys[1:] == keys[:-1]) & (starts[1:] == starts[:-1] + lengths[:-1])
    return np.flatnonzero(np.append(True, ~goes_on))


def _pack(bucket: int, state: int, docs: np.ndarray, *columns: np.ndarray) -> tuple:
    """A row of spans in the order of their places.  Windows next to each other make one span with many entries."""
    keys, entries, starts, lengths = columns
    if state != UNDECIDED:
        keys, entries = np.zeros_like(keys), entries[:0]
    # phrases have one entry each; merged, they could no longer be told apart
    if state != UNDECIDED or lengths.max() == 1:
        run = _runs(docs, keys, starts, lengths)
        docs, keys, starts, lengths = docs[run], keys[run], starts[run], np.add.reduceat(lengths, run)
    first = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
    counts = np.diff(np.append(first, len(docs)))
    hashes = (_planes(keys, KEY), _planes(entries, ENTRY)) if state == UNDECIDED else (b"", b"")
    return bucket, state, _planes(docs[first], DOC), _planes(counts, START), *hashes, _planes(starts, START), _planes(lengths, START)


def _unpack(row: dict) -> tuple[np.ndarray, ...]:
    """``docs, keys, entries, starts, lengths`` as they were packed; settled spans have no keys or entries."""
    ids, counts = (_from_planes(row[c], len(row["doc_ids"]) // DOC).astype(np.int64) for c in ("doc_ids", "counts"))
    docs = np.repeat(ids, counts)
    starts, lengths = (_from_planes(row[c], len(docs)).astype(np.int64) for c in ("starts", "lengths"))
    if row["state"] != UNDECIDED:
        return docs, starts[:0], starts[:0], starts, lengths
    keys = _from_planes(row["keys"], len(docs))
    entries = _from_planes(row["entries"], len(row["entries"]) // ENTRY)
    if len(entries) > len(docs):
        within = np.arange(len(entries)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        docs, keys, starts = (np.repeat(x, lengths) for x in (docs, keys, starts))
        starts, lengths = starts + within, np.ones_like(starts)
    return docs, keys, entries, starts, lengths


def _hand_on(found: list[tuple[np.ndarray, ...]], buckets: int, several: int | None) -> Iterator[tuple]:
    """Settle what one task's documents tell, and send undecided spans to where their keys meet."""
    if not found:
        return
    docs, keys, entries, starts, lengths = (np.concatenate(x) for x in zip(*found))
    state = settle(keys, entries, docs, several)
    bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
    # what is settled already only passes through, spread over all buckets
    bucket = np.where(state == UNDECIDED, bucket, docs % buckets)
    yield from _split(bucket, state, docs, keys, entries, starts, lengths)


def _split(bucket: np.ndarray, state: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """A packed row for each bucket and state."""
    order = np.lexsort((state, bucket))
    cuts = np.flatnonzero((np.diff(bucket[order]) != 0) | (np.diff(state[order]) != 0)) + 1
    for part in np.split(order, cuts) if len(order) else []:
        yield _pack(int(bucket[part[0]]), int(state[part[0]]), *(x[part] for x in columns))


def _frame(rows: list[tuple]) -> pa.RecordBatch:
    names = [x.split()[0] for x in PACKED.split(", ")]
    kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 6]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 8, kinds)], names)


def _meet(table: pa.Table, buckets: int, look_closer: bool) -> pa.Table:
    """Decide the spans whose keys fall into one bucket, and send them on to their documents."""
    rows = table.to_pylist()
    out = [(np.full(len(x[0]), r["state"], np.int8), x[0], *x[3:]) for r in rows if r["state"] != UNDECIDED for x in [_unpack(r)]]
    if undecided := [_unpack(r) for r in rows if r["state"] == UNDECIDED]:
        docs, keys, entries, starts, lengths = (np.concatenate(x) for x in zip(*undecided))
        state = settle(keys, entries, docs, None)
        if look_closer:
            state[(state == UNDECIDED) & _shared_keys(keys, entries)] = OPEN
        out.append(tuple(x[state != UNDECIDED] for x in (state, docs, starts, lengths)))
    state, docs, starts, lengths = (np.concatenate(x) for x in zip(*out))
    order = np.lexsort((starts, docs))
    state, docs, starts, lengths = (x[order] for x in (state, docs, starts, lengths))
    none = np.zeros(len(docs), np.uint64)
    return pa.Table.from_batches([_frame(list(_split(docs % buckets, state, docs, none, none, starts, lengths)))])


def _by_document(table: pa.Table) -> pa.Table:
    """``doc_id, repeated, open``: each document's spans, those next to each other as one."""
    found: dict[int, dict[int, list[np.ndarray]]] = {}
    for row in table.to_pylist():
        docs, _, _, starts, lengths = _unpack(row)
        first = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
        for doc, part in zip(docs[first].tolist(), np.split(np.column_stack([starts, lengths]), first[1:])):
            found.setdefault(doc, {REPEATED: [], OPEN: []})[row["state"]].append(part)

    def merged(parts: list[np.ndarray]) -> bytes | None:
        if not parts:
            return None
        spans = np.concatenate(parts)
        starts, lengths = spans[np.argsort(spans[:, 0], kind="stable")].T
        run = _runs(starts * 0, starts * 0, starts, lengths)
        return np.column_stack([starts[run], np.add.reduceat(lengths, run)]).astype("<u4").tobytes()

    columns = [pa.array([merged(x[s]) for x in found.values()], pa.binary()) for s in (REPEATED, OPEN)]
    return pa.table([pa.array(list(found), pa.int64()), *columns], ["doc_id", "repeated", "open"])


def _decided(packed: DataFrame, buckets: int, look_closer: bool) -> DataFrame:
    """Per document, its repeated and its open spans."""
    met = packed.groupBy("bucket").applyInArrow(lambda table: _meet(table, buckets, look_closer), PACKED)
    return met.groupBy("bucket").applyInArrow(_by_document, "doc_id long, repeated binary, open binary")


def _spans(packed: bytes | None) -> np.ndarray:
    """Starts and lengths."""
    return np.frombuffer(packed or b"", "<u4").reshape(-1, 2).astype(np.int64).T


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: each text without what earlier documents hold.

    A byte of the UTF-8 text goes if a string of ``length`` bytes that covers it
    also starts in a document with a smaller doc_id.  Matches never cross
    documents, overlaps count, and all strings are judged on the full input.
    ``n_spans`` counts the removed runs and ``kept`` holds the other bytes,
    which may end within a character.

    A passage that a third of all documents share is settled mostly where the
    documents are read: each task hands on the smallest document that holds it.

    A null text is empty.  A row without doc_id keeps its text and takes nothing
    from others.  Rows that repeat a doc_id are one document; if their texts
    differ, each loses the places that any of them loses.
    """
    rows = docs.select("doc_id", text_or_empty("text").cast("binary").alias("text"))
    known = rows.where("doc_id is not null")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // PER_GROUP))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                for columns in phrases(np.frombuffer(text.as_buffer(), np.uint8), length):
                    found.append((np.full(len(columns[0]), doc), *columns))
            yield _frame(list(_hand_on(found, buckets, HANDED_ON)))

    def look_closer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, text, spans in zip(batch["doc_id"].to_pylist(), batch["text"], batch["open"].to_pylist()):
                for columns in windows(np.frombuffer(text.as_buffer(), np.uint8), length, *_spans(spans)):
                    found.append((np.full(len(columns[0]), doc), *columns))
            yield _frame(list(_hand_on(found, buckets, None)))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, *spans in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "whole", "single"))):
                starts, lengths = np.hstack([_spans(x) for x in spans])
                gone = _covered(len(text), starts, lengths + length - 1)
                runs = int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if runs else text
                out.append((doc, len(text), len(text) - len(kept), runs, kept))
            kinds = [*[pa.int64()] * 4, pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 5, kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    first = materialize(_decided(known.mapInArrow(parse, PACKED), buckets, True))
    # both joins shuffle the texts alike, so Spark does it once
    unclear = known.join(first.where(F.col("open").isNotNull()).select("doc_id", "open"), "doc_id")
    second = _decided(unclear.mapInArrow(look_closer, PACKED), buckets, False)
    marked = (
        known.join(first.select("doc_id", F.col("repeated").alias("whole")), "doc_id", "left")
        .join(second.select("doc_id", F.col("repeated").alias("single")), "doc_id", "left")
        .unionByName(rows.where("doc_id is null"), allowMissingColumns=True)
    )
    return marked.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def passage_digests(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The counts of :func:`drop_repeated_passages` and the digest of what is kept."""
    return drop_repeated_passages(docs, length).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", sha256(F.col("kept")).alias("kept_sha256")
    )
