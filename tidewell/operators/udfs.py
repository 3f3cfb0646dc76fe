"""User-defined logic: scalar transforms and predicates, table functions,
partition-wise record transforms, ordered folds and window evictors.

Built-in expressions stay the fast path; these helpers are for a user's own
logic.  Python runs over Arrow batches (``pandas_udf``, ``mapInPandas``) or as
SQL higher-order functions, never one JVM-to-Python call per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructField, StructType

from tidewell.operators.windows import windowed


def vectorized(fn: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[[Column], Column]:
    """A reusable scalar transform or predicate over whole Arrow batches."""
    return pandas_udf(fn, return_type)


def record_transform(
    df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str, keep: list[str] | None = None
) -> DataFrame:
    """Replace each record's value with ``fn`` of it, partition by partition.

    ``keep`` names columns passed through unchanged (for example ``seq`` and a
    timestamp), so order and time survive the transform.
    """
    keep = keep or []

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = fn(batch)
            for k in keep:
                out[k] = batch[k].to_numpy()
            yield out

    return df.mapInPandas(run, schema)


def change_values(df: DataFrame, columns: list[str], change: Callable[[list], list]) -> DataFrame:
    """Replace the values of some columns by what a user's function makes of them; all others pass untouched.

    ``change`` gets the different values of an Arrow batch, of all these columns
    together, and returns as many strings.  Null values stay null and don't reach it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.chunked_array([batch.column(c) for c in columns]).unique().drop_null()
            changed = pa.array(change(values.to_pylist()), pa.string())
            for c in columns:
                place = batch.schema.get_field_index(c)
                new = changed.take(pc.index_in(batch.column(c), value_set=values))
                batch = batch.set_column(place, pa.field(c, pa.string()), new)
            yield batch

    schema = StructType([StructField(f.name, StringType() if f.name in columns else f.dataType) for f in df.schema])
    return df.mapInArrow(run, schema)


def explode_records(df: DataFrame, column: str, fn: Callable[[Column], Column], alias: str = "value") -> DataFrame:
    """Emit any number of rows per input row: ``fn`` maps ``column`` to an array of outputs.

    Each output row keeps the input's other columns and its position ``pos``.
    """
    return df.select("*", F.posexplode(fn(F.col(column))).alias("pos", alias))


def table_function(handler: type, schema: str):
    """A Python table function (one input row to any number of rows) over Arrow batches.

    ``handler`` is a class with ``eval(self, *args)`` yielding output tuples, as
    ``pyspark.sql.functions.udtf`` expects; call the result with columns inside
    ``DataFrame.lateralJoin`` or with literals on its own.
    """
    return F.udtf(handler, returnType=schema, useArrow=True)


def ordered_fold(values: str, order: str, zero: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Aggregate: fold a group's ``values`` in ``order`` from ``zero`` with ``step(acc, value)``.

    Use it for groups bounded in size (a time window); unbounded keys need the
    chunked running operators.
    """
    ordered = F.transform(F.sort_array(F.collect_list(F.struct(F.col(order), F.col(values)))), lambda x: x.getField(values))
    return F.aggregate(ordered, zero, step)


def evict_then_fold(
    values: list[str], order: str, keep: Callable[[Column], Column], zero: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Aggregate: drop the window rows ``keep`` rejects (it sees each row as a struct), then fold the rest.

    Returns null when eviction empties the window, so callers can drop it.
    """
    rows = F.sort_array(F.collect_list(F.struct(F.col(order).alias("__order"), *[F.col(v) for v in values])))
    kept = F.filter(rows, keep)
    return F.when(F.size(kept) > 0, F.aggregate(kept, zero, step))


Evictor = Callable[[Column, Column, Column, Column], Column]


def evict_windows(df: DataFrame, keys: list[str], ts: str, size: str, order: str, values: list[str], evictor: Evictor) -> DataFrame:
    """Tumbling windows of ``ts`` per key, after a user's evictor has seen each whole window.

    ``evictor(rows, count, start, end)`` gets the window's rows as an array of
    structs (``order``, ``ts`` and ``values``, in ``order``), their number and the
    window's bounds, and returns the array of rows that stay.  The result has the
    keys, ``window_start``, ``window_end``, ``kept`` (the rows that stay) and
    ``evicted`` (the ``order`` values of the others).  A window's rows meet in one
    task, so pass the few values that the job needs, not whole lines.
    """
    fields = list(dict.fromkeys([order, ts, *values]))
    groups = windowed(df.select(*keys, *[c for c in fields if c not in keys]), ts, size).groupBy(*keys, "window_start", "window_end")
    full = groups.agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("rows"))
    kept = full.select("*", evictor(F.col("rows"), F.size("rows"), F.col("window_start"), F.col("window_end")).alias("kept"))
    evicted = F.array_except(F.col("rows").getField(order), F.col("kept").getField(order))
    return kept.select(*keys, "window_start", "window_end", "kept", evicted.alias("evicted"))
