"""Routing, sharding and tagged merges of line streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.text import col, first_token


def route_by_token(line: Column | str, routes: list[str], default: str = "other") -> Column:
    """Label by the first space-delimited token: a token equal to a route names it, else ``default``.

    A line made only of spaces has no token and gets null (no route).
    """
    token = first_token(line)
    out = None
    for r in routes:
        out = F.when(token == r, F.lit(r)) if out is None else out.when(token == r, F.lit(r))
    fallback = F.when(token.isNotNull(), F.lit(default))
    return fallback if out is None else out.otherwise(fallback)


def initial_shard(key: Column | str, shards: int, initials: tuple[str, ...] = ("a", "A")) -> Column:
    """Shard 0 for keys starting with one of ``initials``, 1 otherwise; a single shard is always 0."""
    if shards <= 1:
        return F.lit(0)
    return F.when(F.substring(col(key), 1, 1).isin(*initials), F.lit(0)).otherwise(F.lit(1))


def tagged_union(inputs: dict[str, DataFrame], tag_col: str = "tag") -> DataFrame:
    """Merge inputs with the same columns, marking each row with its input's tag; duplicates stay."""
    out = None
    for tag, df in inputs.items():
        t = df.withColumn(tag_col, F.lit(tag))
        out = t if out is None else out.unionByName(t)
    return out
