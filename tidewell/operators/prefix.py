"""Running (prefix) aggregates per key in arrival order, computed in parallel.

A rolling aggregate reports after every row the aggregate of the key's rows up
to that row.  Partitioning by key alone would put a hot key's whole history in
one task, so the history is cut into ordered *chunks* (a landing batch, an
arrival-time bucket, ...) that must never decrease as the order column rises:

1. summarise every (key, chunk) with an ordinary aggregate;
2. over that small table, carry the aggregate of all earlier chunks of the key;
3. aggregate inside each (key, chunk) with a window and join the carry to the result.

Rows are shuffled once, by (key, chunk); the summary shuffle carries one row
per chunk.  The measures must be associative: max, min and sum are.  A hot key
is spread over as many tasks as it has chunks.

A concatenation is as long as the key's history, so it is not carried per
chunk.  Each key's whole chain is built once, a running sum says how much of it
a row has reached, and the row takes that much from its start.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX, MIN, SUM, CONCAT = "max", "min", "sum", "concat"

# characters of a chain for which one more group of tasks shares its rows
SHARE = 10_000


@dataclass(frozen=True)
class Running:
    """One running measure.

    ``kind`` is max, min, sum or concat; ``expr`` the per-row value (a struct
    for arg-max style measures); ``sep`` joins concatenated values;
    ``inclusive`` says whether the current row counts (False gives the value
    over strictly earlier rows, null for the key's first row).
    """

    name: str
    kind: str
    expr: Column
    sep: str = ""
    inclusive: bool = True


def _v(m: Running) -> str:
    return f"__v_{m.name}"


def _c(m: Running) -> str:
    return f"__c_{m.name}"


def _l(m: Running) -> str:
    return f"__l_{m.name}"


def _chunk_agg(m: Running) -> Column:
    v = _v(m)
    if m.kind == MAX:
        return F.max(v).alias(v)
    if m.kind == MIN:
        return F.min(v).alias(v)
    if m.kind == SUM:
        return F.sum(v).alias(v)
    raise ValueError(m.kind)


def _window_agg(m: Running, w) -> Column:
    v = _v(m)
    if m.kind == MAX:
        return F.max(v).over(w)
    if m.kind == MIN:
        return F.min(v).over(w)
    if m.kind == SUM:
        return F.sum(v).over(w)
    raise ValueError(m.kind)


def _merge(m: Running, carry: Column, local: Column) -> Column:
    if m.kind == MAX:
        return F.greatest(carry, local)
    if m.kind == MIN:
        return F.least(carry, local)
    if m.kind == SUM:
        return F.when(carry.isNull() & local.isNull(), F.lit(None)).otherwise(
            F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
        )
    raise ValueError(m.kind)


def _with_chains(
    df: DataFrame, keys: list[str], order: str, chunk: str, measures: list[Running], distinct_on: str | None
) -> DataFrame:
    """``running`` for measures with concatenations among them."""
    chains = [m for m in measures if m.kind == CONCAT]
    values = df.select("*", *[m.expr.alias(f"__text_{m.name}") for m in chains])
    reached = [
        Running(f"__end_{m.name}", SUM, F.length(f"__text_{m.name}").cast("bigint") + len(m.sep), inclusive=m.inclusive) for m in chains
    ]
    # Each task's rows go on in order of their chunks, a key's among all others'.
    numbers = [m for m in measures if m.kind != CONCAT] + reached
    rows = _running(values, keys, order, [chunk, *keys], chunk, numbers, distinct_on)
    # The chains are far longer than the rows shuffled here, so the number of
    # partitions is fixed: merged by their size, they would leave few tasks.
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = lambda length: F.least(F.lit(partitions), F.floor(length / SHARE) + 1)
    for m in chains:
        v, end = f"__text_{m.name}", F.coalesce(f"__end_{m.name}", F.lit(0))
        once = values.where(F.col(v).isNotNull() & F.col(chunk).isNotNull()).select(*keys, chunk, order, v).repartition(*keys, chunk)
        if distinct_on is not None:
            once = once.dropDuplicates([*keys, chunk, distinct_on])
        joined = lambda by: F.array_join(F.sort_array(F.collect_list(F.struct(by, v))).getField(v), m.sep).alias(v)
        whole = once.groupBy(*keys, chunk).agg(joined(order)).groupBy(*keys).agg(joined(chunk).alias("__whole"))
        # A long chain is sent to several shares of its rows.  They are dealt by
        # hash, so rows with long chains lie among others and a writer that
        # buffers some hundred rows holds few of them.
        whole = whole.withColumn("__share", F.explode(F.sequence(F.lit(0), shares(F.length("__whole")).cast("int") - 1)))
        dealt = rows.withColumn("__share", F.pmod(F.xxhash64(order), shares(F.greatest(end - len(m.sep), F.lit(0)))).cast("int"))
        dealt = dealt.repartition(partitions, *keys, "__share").join(whole.hint("shuffle_hash"), on=[*keys, "__share"], how="left")
        chain = F.coalesce(F.substring("__whole", F.lit(1), (end - len(m.sep)).cast("int")), F.lit(""))
        rows = dealt.withColumn(m.name, chain).drop("__share", "__whole", v, f"__end_{m.name}")
    return rows


def running(
    df: DataFrame,
    keys: list[str],
    order: str,
    chunk: str,
    measures: list[Running],
    distinct_on: str | None = None,
) -> DataFrame:
    """Add one column per measure holding its running value per ``keys`` in ``order``.

    ``chunk`` must be non-decreasing in ``order`` within a key.  Concatenations
    need an ``order`` without ties, once copies are dropped.  Key columns
    must not be null (rows with a null key are dropped).  With ``distinct_on``, rows repeating that column (with
    identical contents) are dropped first, inside the same partitioning.
    Output rows are the input rows (deduplicated) plus the measure columns.
    """
    if any(m.kind == CONCAT for m in measures):
        return _with_chains(df, keys, order, chunk, measures, distinct_on)
    return _running(df, keys, order, [*keys, chunk], chunk, measures, distinct_on)


def _running(
    df: DataFrame, keys: list[str], order: str, part: list[str], chunk: str, measures: list[Running], distinct_on: str | None
) -> DataFrame:
    """``running`` without concatenations; each task's rows are sorted by ``part``, the keys and the chunk."""
    # Stating the keys' non-null filter up front keeps the row side and the
    # summary side identical, so both read one shuffle instead of two.
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in part])
    base = df.where(present).select("*", *[m.expr.alias(_v(m)) for m in measures]).repartition(*keys, chunk)
    if distinct_on is not None:
        base = base.dropDuplicates([*part, distinct_on])

    idempotent = all(m.kind in (MAX, MIN) for m in measures)
    if not keys and idempotent:
        # A keyless scan keeps many row columns the summary does not need, so the
        # two sides cannot share the shuffle; a maximum ignores copies, so the
        # summary is aggregated straight from the input, partially before its
        # (one row per chunk per task) shuffle.
        source = df.where(present).select(*part, *[m.expr.alias(_v(m)) for m in measures])
    else:
        source = base
    summary = source.groupBy(*part).agg(*[_chunk_agg(m) for m in measures])
    earlier = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*part, *[_window_agg(m, earlier).alias(_c(m)) for m in measures])

    # The window comes before the join, so that its sort holds no carried values.
    # The rows are already hash-partitioned by (keys, chunk), so a shuffle join
    # moves only the carry table, whose size grows with keys x chunks: it is
    # never broadcast.
    in_chunk = Window.partitionBy(*part).orderBy(order)
    local = [
        _window_agg(m, in_chunk.rowsBetween(Window.unboundedPreceding, 0 if m.inclusive else -1)).alias(_l(m)) for m in measures
    ]
    rows = base.select("*", *local).join(carry.hint("shuffle_hash"), on=[*keys, chunk], how="left")
    result = rows.select("*", *[_merge(m, F.col(_c(m)), F.col(_l(m))).alias(m.name) for m in measures])
    return result.drop(*[name(m) for m in measures for name in (_v, _c, _l)])
