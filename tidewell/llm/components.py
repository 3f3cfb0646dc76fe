"""Connected components of a graph that no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.operators.lineage import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (longs ``a, b``): the smallest node it reaches.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one (large star), then its smaller ones (small
    star).  Chains shrink by about half each time, and the number of edges never
    grows.  A node's neighbours are never gathered: the smallest is a partially
    aggregated minimum, which a join hands back.
    """
    links = materialize(_downward(edges.select("a", "b")))
    before, now = None, _signature(links)
    while now != before:
        links = materialize(_small_star(_large_star(links)))
        before, now = now, _signature(links)
    # each remaining edge leads from a node straight to its component's smallest
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _signature(links: DataFrame) -> tuple[int, int | None]:
    """Number and combined hash of the edges: equal when no edge has changed."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger end ``a`` to its smaller end ``b``; loops go."""
    return (
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _downward(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _downward(moved.unionByName(least.select("a", F.col("m").alias("b"))))
