"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd

FEEDS = ("feed_sources", "person_feed", "text_feed", "tweet_feed")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = Path(tables_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NA:
        return None
    return v


def rows_of(records: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return rows_of(con.execute(sql).fetchall())


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"rows {len(a)} vs {len(b)}; only spark: {only_a}; only sql: {only_b}"


def shuffled_bytes(df):
    """Bytes that the shuffles of a frame's last run held, from the metrics of its plan."""

    def total(plan):
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return total(plan.executedPlan())
        if kind.endswith("QueryStageExec"):
            return total(plan.plan())
        own = plan.metrics().apply("dataSize").value() if kind == "ShuffleExchangeExec" else 0
        children = plan.children()
        return own + sum(total(children.apply(i)) for i in range(children.size()))

    return total(df._jdf.queryExecution().executedPlan())
