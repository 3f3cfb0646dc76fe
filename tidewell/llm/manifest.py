"""A Merkle tree over a dataset: one digest that stands for all rows, and proofs that a row belongs to it.

Digests travel forward in time.  Nodes are labelled by level and place, and each one
sends its digest to its parent's label through a queue that is ordered by label.  A
parent is due when all its children have sent.  One sweep of the tasks handles the
nodes of ``LEVELS`` levels: within a task the queue is a heap, and between sweeps
it is a shuffle sorted by label.  Then the sweeps are gone through in reverse, and
every node hands its children the part of their proofs that lies above them.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.operators.lineage import materialize

#: Children of a node.
FANOUT = 8
#: Levels that are handled in one sweep, and the nodes that a task holds for them at once.
LEVELS = 4
TOGETHER = FANOUT**LEVELS

#: The siblings before and after a node, joined; one pair for each level above it.
Proof = list[tuple[str, str]]
PROOF = "array<struct<before: string, after: string>>"


def digest(texts: Iterable[str]) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its number of bytes, a colon and its text; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: str, proof: Proof) -> str:
    """The root that follows from a leaf and its proof."""
    for before, after in proof:
        leaf = digest([before, leaf, after])
    return leaf


# ---------------------------------------------------------------- within a task


def forward(leaves: list[str], levels: int) -> list[list[str]]:
    """The digests of each level, from the leaves up."""
    done: list[list[str]] = [[] for _ in range(levels + 1)]
    # (label of the receiver, label of the sender, digest)
    queue = [((0, place), place, leaf) for place, leaf in enumerate(leaves)]
    heapify(queue)
    while queue:
        level, place = label = queue[0][0]
        sent = []
        while queue and queue[0][0] == label:
            sent.append(heappop(queue)[2])
        own = digest(sent) if level else sent[0]
        done[level].append(own)
        if level < levels:
            heappush(queue, ((level + 1, place // FANOUT), place, own))
    return done


def backward(nodes: list[list[str]], above: Proof) -> list[Proof]:
    """The proof of each leaf, given that of the topmost node."""
    proofs = [above]
    for level in reversed(nodes[:-1]):
        runs = [level[i : i + FANOUT] for i in range(0, len(level), FANOUT)]
        proofs = [
            [("".join(run[:i]), "".join(run[i + 1 :])), *proofs[parent]] for parent, run in enumerate(runs) for i in range(len(run))
        ]
    return proofs


def _levels(nodes: int) -> int:
    """Levels that a sweep adds above so many nodes of a tree."""
    levels = 0
    while nodes > 1 and levels < LEVELS:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


# ---------------------------------------------------------------- sweeps


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their ``place`` in their tree, from 0, and the ``nodes`` it has.

    Rows are sorted over all tasks; a small table of how many each task holds of
    each tree then gives the numbers, so a tree of any size is spread over tasks.
    """
    by = ["tree", *order]
    rows = materialize(leaves.repartitionByRange(*by).sortWithinPartitions(*by))
    rows = rows.select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("at"))
    held = rows.groupBy("tree", "task").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    held = held.select("tree", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("nodes"))
    return rows.join(held, ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("task", "at", "shift")


def _sweep_up(nodes: DataFrame) -> DataFrame:
    """The nodes ``LEVELS`` levels higher."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        tree, place, total = (rows.column(c)[0].as_py() for c in ("tree", "place", "nodes"))
        top = forward(rows.column("digest").to_pylist(), _levels(total))[-1][0]
        found = {"tree": [tree], "place": [place // TOGETHER], "nodes": [-(-total // TOGETHER)], "digest": [top]}
        return pa.table(found)

    groups = nodes.select("tree", "place", "nodes", "digest").groupBy("tree", F.floor(F.col("place") / TOGETHER))
    return groups.applyInArrow(run, "tree string, place long, nodes long, digest string")


def _sweep_down(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The proofs of ``nodes``, given those of the nodes ``LEVELS`` levels higher."""

    def run(rows: pa.Table, top: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        levels = forward(rows.column("digest").to_pylist(), _levels(rows.column("nodes")[0].as_py()))
        proofs = backward(levels, _read(top.column("proof")[0]))
        same = {c: [top.column(c)[0].as_py()] * len(rows) for c in ("subroot", "root")}
        written = pa.array([[{"before": b, "after": a} for b, a in proof] for proof in proofs], top.schema.field("proof").type)
        return pa.table({"tree": rows.column("tree"), "place": rows.column("place"), "proof": written} | same)

    return _together(nodes.select("tree", "place", "nodes", "digest"), above).applyInArrow(
        run, f"tree string, place long, proof {PROOF}, subroot string, root string"
    )


def _together(nodes: DataFrame, above: DataFrame):
    """Each run of nodes with the node that it leads to."""
    return nodes.groupBy("tree", F.floor(F.col("place") / TOGETHER).alias("run")).cogroup(
        above.groupBy("tree", F.col("place").alias("run"))
    )


def _read(proof: pa.Scalar) -> Proof:
    return [(level["before"], level["after"]) for level in proof.as_py()]


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """All sweeps from the leaves up to one node per tree."""
    sweeps, widest = [nodes], nodes.agg(F.max("nodes")).first()[0] or 0
    while len(sweeps) == 1 or widest > 1:
        sweeps.append(materialize(_sweep_up(sweeps[-1])))
        widest = -(-widest // TOGETHER)
    return sweeps


def merkle_manifest(rows: DataFrame) -> DataFrame:
    """What each row needs to prove that it belongs to the dataset.

    ``rows`` has ``part, id, leaf, shown``: the part of the dataset that a row
    belongs to, its id, its digest, and the digest of the row as somebody shows it
    now.  Each part is a tree over its rows by ascending id, and its root is the
    ``subroot``; another tree over these, by part, has the ``root``.  Parts and
    ids may be null and come first then.  Rows with the same id follow each other
    by digest.

    Returns ``id, leaf, subroot, root, proof_sha256, folded_root, verified``: the
    digest of the row's proof, the root that follows from ``shown`` and the proof,
    and whether it is the true one.  No rows give no rows.
    """
    # part names sort as before, with null first
    tree = F.coalesce(F.concat(F.lit("="), F.col("part").cast("string")), F.lit("")).alias("tree")
    leaves = _placed(rows.select(tree, "id", F.col("leaf").alias("digest"), "shown"), ["id", "digest"])
    parts = _climb(leaves)
    tops = parts[-1].select(F.lit("").alias("tree"), F.col("tree").alias("part"), "digest")
    roots = _placed(tops, ["part"])
    whole = _climb(roots)

    root = F.col("digest").alias("root")
    above = whole[-1].select("tree", "place", F.array().cast(PROOF).alias("proof"), F.lit("").alias("subroot"), root)
    for nodes in whole[-2::-1]:
        above = _sweep_down(nodes, above)
    own = roots.select("place", "part", F.col("digest").alias("own"))
    above = above.join(own, "place").select(
        F.col("part").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("own").alias("subroot"), "root"
    )
    for nodes in parts[-2:0:-1]:
        above = _sweep_down(nodes, above)
    return _together(leaves, above).applyInArrow(
        _prove, "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    )


def _prove(rows: pa.Table, top: pa.Table) -> pa.Table:
    rows = rows.sort_by("place")
    leaves, shown = rows.column("digest").to_pylist(), rows.column("shown").to_pylist()
    proofs = backward(forward(leaves, _levels(rows.column("nodes")[0].as_py())), _read(top.column("proof")[0]))
    subroot, root = (top.column(c)[0].as_py() for c in ("subroot", "root"))
    folded = [fold(leaf, proof) for leaf, proof in zip(shown, proofs)]
    return pa.table(
        {
            "id": rows.column("id"),
            "leaf": leaves,
            "subroot": [subroot] * len(rows),
            "root": [root] * len(rows),
            "proof_sha256": [digest(text for level in proof for text in level) for proof in proofs],
            "folded_root": folded,
            "verified": [x == root for x in folded],
        }
    )
