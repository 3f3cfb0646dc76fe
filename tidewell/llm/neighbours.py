"""Exact search for the highest inner products with a dual cover tree.

Queries and data are indexed together.  A bounded sample of pivots is the tree's top
level, and every vector belongs to its nearest pivot.  Below each pivot lie blocks of
bounded size, each with a cover tree of its own that is built once and stored with
the block.  The search goes from the top down in pairs of nodes, one with queries and
one with data.  A pair is looked into only if the highest product that the centres
and covering radii allow could still enter the best k of some query in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.operators.lineage import materialize

#: Vectors in a block, on average.
BLOCK = 4096
#: Pivots around which vectors are grouped, at most: a bounded sample.
PIVOTS = 1024
#: A node's children cover it with radii smaller by this factor, and lie farther apart than these.
BASE = 1.3
#: Children of a node, at most: one that needs more is a leaf.  So is one with few vectors.
CHILDREN, LEAF = 64, 16
#: Pairs of vectors that are multiplied at once sooner than looked into any further.
AT_ONCE = 4096
LOWEST = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Tree:
    """A cover tree over ``vectors``, which are sorted so that each node has a run of them.

    ``nodes`` has a row per node: start and end of its run, the place of its centre,
    and its first child and their number.  The root comes first.
    """

    ids: np.ndarray
    vectors: np.ndarray
    nodes: np.ndarray
    radii: np.ndarray

    def pack(self) -> dict[str, bytes]:
        return {name: getattr(self, name).tobytes() for name in TREE}

    @staticmethod
    def unpack(packed: dict[str, bytes]) -> Tree:
        ids, radii = np.frombuffer(packed["ids"], np.int64), np.frombuffer(packed["radii"])
        vectors, nodes = np.frombuffer(packed["vectors"]), np.frombuffer(packed["nodes"], np.int64)
        return Tree(ids, vectors.reshape(len(ids), -1), nodes.reshape(-1, 5), radii)


TREE = ["ids", "vectors", "nodes", "radii"]


def cover_tree(ids: np.ndarray, vectors: np.ndarray) -> Tree:
    """Children are chosen farthest first, which keeps them apart, until they cover their node."""
    order = np.arange(len(vectors))
    nodes = [[0, len(vectors), 0, 0, 0]]
    radii = [float(np.linalg.norm(vectors - vectors[0], axis=1).max())]
    at = 0
    while at < len(nodes):
        (start, end, centre, _, _), enough = nodes[at], radii[at] / BASE
        at += 1
        if end - start <= LEAF or enough == 0:
            continue
        rows = order[start:end]
        own, pivots = vectors[rows], [centre]
        nearest, distance = np.zeros(len(rows), dtype=int), np.linalg.norm(vectors[rows] - vectors[centre], axis=1)
        while distance.max() > enough and len(pivots) < CHILDREN:
            pivot = int(distance.argmax())
            away = np.linalg.norm(own - own[pivot], axis=1)
            closer = away < distance
            nearest[closer], distance[closer] = len(pivots), away[closer]
            pivots.append(int(rows[pivot]))
        if distance.max() > enough:
            continue
        nodes[at - 1][3:] = len(nodes), len(pivots)
        order[start:end] = rows[np.argsort(nearest, kind="stable")]
        for child, pivot in enumerate(pivots):
            mine = nearest == child
            nodes.append([start, start + int(mine.sum()), pivot, 0, 0])
            radii.append(float(distance[mine].max()))
            start += int(mine.sum())
    packed = np.array(nodes, np.int64)
    packed[:, 2] = np.argsort(order)[packed[:, 2]]
    return Tree(ids[order], vectors[order], packed, np.array(radii))


def highest_products(a: np.ndarray, reach_a: np.ndarray, b: np.ndarray, reach_b: np.ndarray) -> np.ndarray:
    """For each pair of centres, what no product of vectors within their reaches exceeds."""
    length_a, length_b = np.linalg.norm(a, axis=1)[:, None], np.linalg.norm(b, axis=1)
    exact = a @ b.T + reach_a[:, None] * length_b + length_a * reach_b + reach_a[:, None] * reach_b
    return exact + 1e-9 * np.abs(exact) + 1e-3


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of each pair of rows, which are whole numbers."""
    return np.rint(a @ b.T).astype(np.int64)


def search_trees(asked: Tree, data: Tree, k: int, floor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of ``data`` for each row of ``asked``, as places in both and scores.

    Only scores of ``floor`` or more matter.  A vector is not its own neighbour.
    """
    # one number orders by score, then by smaller id
    order = np.argsort(data.ids, kind="stable")
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))[::-1]
    base = len(order)
    best = np.full((len(asked.ids), k), LOWEST)
    width = min(asked.vectors.shape[1], data.vectors.shape[1])
    ours, theirs = asked.vectors[:, :width], data.vectors[:, :width]

    def bounds(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return highest_products(ours[asked.nodes[a, 2]], asked.radii[a], theirs[data.nodes[b, 2]], data.radii[b])

    top = np.zeros(1, dtype=int)
    pairs = [(float(bounds(top, top)[0, 0]), 0, 0)]
    while pairs:
        highest, a, b = pairs.pop()
        a_start, a_end, _, a_first, a_children = asked.nodes[a]
        b_start, b_end, _, b_first, b_children = data.nodes[b]
        worst = best[a_start:a_end].min()
        if highest < max(floor, worst // base if worst > LOWEST else -np.inf):
            continue
        if (a_children or b_children) and (a_end - a_start) * (b_end - b_start) > AT_ONCE:
            below_a = np.arange(a_first, a_first + a_children) if a_children else np.array([a])
            below_b = np.arange(b_first, b_first + b_children) if b_children else np.array([b])
            limits = bounds(below_a, below_b)
            # the most promising pair comes last and is looked into first
            for i in np.argsort(limits, axis=None):
                x, y = divmod(int(i), len(below_b))
                pairs.append((float(limits[x, y]), int(below_a[x]), int(below_b[y])))
            continue
        scores = products(ours[a_start:a_end], theirs[b_start:b_end]) * base + place[b_start:b_end]
        scores[asked.ids[a_start:a_end, None] == data.ids[None, b_start:b_end]] = LOWEST
        merged = np.hstack([best[a_start:a_end], scores])
        best[a_start:a_end] = np.partition(merged, merged.shape[1] - k, axis=1)[:, -k:]
    who, at = np.nonzero(best > LOWEST)
    found = best[who, at]
    return who, order[::-1][found % base], found // base


def _whole_numbers(vector: str, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def _matrix(rows: list[np.ndarray]) -> np.ndarray:
    width = max(1, *map(len, rows))
    return np.stack([np.pad(row, (0, width - len(row))) for row in rows])


def _pivots(vectors: DataFrame) -> np.ndarray:
    """The tree's top level: a sample by hash, the same in every run."""
    n = vectors.count()
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(max(1, min(PIVOTS, -(-n // BLOCK)))).collect()
    return _matrix([np.array(row.vector) for row in rows] or [np.zeros(1)])


def _blocks(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """``pivot, block, centre, radius, reach`` and the packed tree of each block.

    ``radius`` covers the block from its own centre, and ``reach`` from its pivot.
    """
    wide = centres.shape[1]
    lengths = (centres**2).sum(axis=1)

    @F.pandas_udf("int")
    def nearest(found: pd.Series) -> pd.Series:
        near = [int((lengths - 2 * (centres[:, : len(v)] @ v[:wide])).argmin()) for v in found]
        return pd.Series(near, dtype="int32")

    grouped = materialize(vectors.withColumn("pivot", nearest("vector")))
    # a crowded pivot, such as one that many equal vectors share, has several blocks
    crowds = {row["pivot"]: row["count"] for row in grouped.groupBy("pivot").count().collect()}
    slices = F.get(F.array(*[F.lit(-(-crowds.get(p, 1) // BLOCK)) for p in range(len(centres))]), F.col("pivot"))

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        pivot = int(frame["pivot"].iloc[0])
        tree = cover_tree(frame["vec_id"].to_numpy(dtype=np.int64), _matrix(frame["vector"].tolist()))
        both = max(wide, tree.vectors.shape[1])
        padded = np.pad(tree.vectors, ((0, 0), (0, both - tree.vectors.shape[1])))
        reach = np.linalg.norm(padded - np.pad(centres[pivot], (0, both - wide)), axis=1).max()
        key = f"{pivot}-{frame['slice'].iloc[0]}"
        centre = tree.vectors[tree.nodes[0, 2]]
        head = {"pivot": pivot, "block": key, "centre": centre, "radius": tree.radii[0], "reach": float(reach)}
        return pd.DataFrame([head | tree.pack()])

    schema = "pivot int, block string, centre array<double>, radius double, reach double, " + ", ".join(f"{c} binary" for c in TREE)
    sliced = grouped.withColumn("slice", F.pmod(F.xxhash64("vec_id"), slices))
    return materialize(sliced.groupBy("pivot", "slice").applyInPandas(build, schema))


def _search(pairs: DataFrame, asked: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """The best ``k`` in each pair of blocks (``asked_block, data_block, floor``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
            ours, theirs = (Tree.unpack({c: row[f"{side}_{c}"] for c in TREE}) for side in ("asked", "data"))
            who, what, scores = search_trees(ours, theirs, k, row["floor"])
            columns = [pa.array([row["asked_block"]] * len(who), pa.string()), who, ours.ids[who], theirs.ids[what], scores]
            names = ["asked_block", "asked_row", "query_id", "vec_id", "score"]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    sides = [
        blocks.select(*[F.col(c).alias(f"{side}_{c}") for c in ("block", *TREE)]) for side, blocks in (("asked", asked), ("data", data))
    ]
    full = pairs.join(sides[0], "asked_block").join(sides[1], "data_block")
    return full.mapInArrow(run, "asked_block string, asked_row long, query_id long, vec_id long, score long")


def _reaches(blocks: DataFrame, pivots: int) -> np.ndarray:
    """How far the vectors of each pivot lie from it; below 0 if it has none."""
    reaches = np.full(pivots, -1.0)
    for row in blocks.groupBy("pivot").agg(F.max("reach").alias("reach")).collect():
        reaches[row.pivot] = row.reach
    return reaches


def _block_pairs(pivots: np.ndarray, asked: DataFrame, data: DataFrame) -> DataFrame:
    """The blocks below pairs of pivots (rows of two numbers), with the highest product each pair allows."""
    spark = asked.sparkSession
    pairs = spark.createDataFrame(pd.DataFrame(pivots, columns=["asked_pivot", "data_pivot"]), "asked_pivot int, data_pivot int")
    for side, blocks in (("asked", asked), ("data", data)):
        pairs = pairs.join(blocks.select(*[F.col(c).alias(f"{side}_{c}") for c in ("pivot", "block", "centre", "radius")]), f"{side}_pivot")
    product = lambda a, b: F.aggregate(
        F.zip_with(a, b, lambda x, y: F.coalesce(x * y, F.lit(0.0))), F.lit(0.0), lambda total, x: total + x
    )
    length = lambda a: F.sqrt(product(a, a))
    a, b, ra, rb = F.col("asked_centre"), F.col("data_centre"), F.col("asked_radius"), F.col("data_radius")
    exact = product(a, b) + ra * length(b) + rb * length(a) + ra * rb
    return pairs.select("asked_pivot", "asked_block", "data_block", (exact + F.abs(exact) * 1e-9 + 1e-3).alias("highest"))


def nearest_by_product(queries: DataFrame, vectors: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the highest product for each query.

    Both tables have ``vec_id`` and ``vector``.  A component x counts as
    ``floor(scale * x)``, and products are exact.  Equal scores rank by smaller
    vec_id; a query is not its own neighbour.

    First each block of queries is held against the block of data that promises
    most.  The worst kth scores found there then rule out most pairs of pivots, and
    of the blocks below those that are left.  Blocks of a bounded size are compared,
    never single rows.

    Vectors that are null, or hold a null or non-finite component, take no part,
    nor do rows without vec_id.  Components that a shorter vector lacks count as
    0.  A vec_id that repeats counts once for each of its rows, and each row of a
    repeated query has ``k`` neighbours of its own.
    """

    def usable(table: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
        return table.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite).select(
            F.col("vec_id").cast("long"), _whole_numbers("vector", scale).alias("vector")
        )

    wanted, stored = usable(queries), usable(vectors)
    centres = _pivots(stored)
    asked, data = _blocks(wanted, centres), _blocks(stored, centres)
    ours, theirs = _reaches(asked, len(centres)), _reaches(data, len(centres))
    highest = highest_products(centres, np.maximum(ours, 0), centres, np.maximum(theirs, 0))
    highest[ours < 0], highest[:, theirs < 0] = -np.inf, -np.inf
    likely = np.stack([np.arange(len(centres)), highest.argmax(axis=1)], axis=1)
    promising = F.max_by("data_block", F.struct("highest", "data_block")).alias("data_block")
    tried = _block_pairs(likely, asked, data).groupBy("asked_pivot", "asked_block").agg(promising)
    first = materialize(_search(tried.withColumn("floor", F.lit(float("-inf"))), asked, data, k))

    lowest = F.lit(float("-inf"))
    enough = first.groupBy("asked_block", "asked_row").agg(F.count("*").alias("n"), F.min("score").cast("double").alias("kth"))
    full = enough.where(F.col("n") >= k).groupBy("asked_block").agg(F.count("*").alias("full"), F.min("kth").alias("kth"))
    # nothing is ruled out for a block while one of its rows has fewer than k neighbours
    sizes = asked.select(F.col("block").alias("asked_block"), (F.octet_length("ids") / 8).alias("size"))
    floor = F.when(F.col("full") == F.col("size"), F.col("kth")).otherwise(lowest).alias("floor")
    floors = materialize(tried.join(sizes, "asked_block").join(full, "asked_block", "left").select(*tried.columns, floor))
    needed = np.full(len(centres), np.inf)
    for row in floors.groupBy("asked_pivot").agg(F.min("floor").alias("floor")).collect():
        needed[row.asked_pivot] = row.floor
    left = np.argwhere((highest >= needed[:, None]) & (highest > -np.inf))
    rest = (
        _block_pairs(left, asked, data)
        .join(floors.select("asked_block", "data_block"), ["asked_block", "data_block"], "left_anti")
        .join(floors.select("asked_block", "floor"), "asked_block")
        .where("highest >= floor")
        .select("asked_block", "data_block", "floor")
    )
    found = first.unionByName(_search(rest, asked, data, k))
    rank = F.row_number().over(Window.partitionBy("asked_block", "asked_row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
