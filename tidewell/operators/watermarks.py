"""Watermark policies replayed over a recorded feed.

Spark's streaming watermark advances between micro-batches.  To audit or
replay a recorded feed row by row, the watermark before each row is a running
maximum over the rows with a smaller ``seq``; these helpers compute it with
the chunked prefix scan so no single task sees the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.operators.prefix import MAX, Running, running


def with_prior_max(
    df: DataFrame, value: str, out: str, order: str = "seq", chunk: str = "batch_id", inclusive: bool = False,
    keys: list[str] | None = None,
) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over earlier rows (``inclusive`` adds the row itself)."""
    return running(df, keys or [], order, chunk, [Running(out, MAX, F.col(value), inclusive=inclusive)])


def is_late(window_end: str, watermark: str) -> F.Column:
    """A row is late when its window ends at or before the watermark."""
    return F.col(watermark).isNotNull() & (F.col(window_end) <= F.col(watermark))
