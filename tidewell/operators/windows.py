"""Time windows over a stored time column, and count-triggered windows.

Windows are ``[start, end)`` and aligned to the epoch (plus an optional
offset), as Spark's ``window`` function builds them, so the same grouping
serves batch replays and streaming aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHAIN_SEP = "-->"


def ordered_concat(value: str, order: str, sep: str = CHAIN_SEP) -> Column:
    """Aggregate: the group's ``value`` strings joined by ``sep`` in ``order``."""
    return F.array_join(F.sort_array(F.collect_list(F.struct(F.col(order), F.col(value)))).getField(value), sep)


def windowed(df: DataFrame, ts: str, size: str, slide: str | None = None, offset: str | None = None) -> DataFrame:
    """Add ``window_start`` and ``window_end``; a sliding window repeats the row once per window."""
    if offset is not None:
        w = F.window(ts, size, slide or size, offset)
    elif slide is not None:
        w = F.window(ts, size, slide)
    else:
        w = F.window(ts, size)
    return df.withColumn("__w", w).select(
        "*", F.col("__w.start").alias("window_start"), F.col("__w.end").alias("window_end")
    ).drop("__w")


def every_nth(
    df: DataFrame, keys: list[str], order: str, n: int, sums: dict[str, str] | None = None
) -> DataFrame:
    """Count trigger: keep a group's n-th, 2n-th, ... row with its running position and sums.

    ``sums`` maps output names to columns summed over the group's rows up to the
    kept row.  A group's remainder after its last multiple of ``n`` is never
    reported.  Use for groups bounded by time; unbounded keys use
    ``operators.prefix.running`` instead.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    out = df.withColumn("person_count", F.row_number().over(w).cast("bigint"))
    for name, c in (sums or {}).items():
        out = out.withColumn(name, F.sum(c).over(upto).cast("bigint"))
    return out.where(F.col("person_count") % n == 0)
