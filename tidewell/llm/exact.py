"""Exact duplicates of whole texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.text import sha256, text_or_empty


def exact_copies(
    docs: DataFrame,
    *,
    stays: str = "smallest",
    normalise: Callable[[Column], Column] = lambda text: text,
    content_hash: Callable[[Column], Column] = lambda text: F.unhex(F.md5(text)),
) -> DataFrame:
    """One row per document with the copy of its text that stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, keep_id, group_size, kept, text_sha256``.  Of equal texts, after
    ``normalise``, the row with the smallest (or ``stays="largest"``) doc_id stays.

    Texts are grouped by a 128-bit ``content_hash`` and, within a hash, by their
    bytes, so a hash collision never joins two texts.  Spark counts the copies
    where it reads them and ships each distinct text once per input partition,
    however often it is repeated.

    A null text is an empty one.  Rows that repeat a doc_id count one by one
    towards ``group_size`` and stay together.  A row without doc_id is counted,
    but stays only where its whole group has none.
    """
    pick = {"smallest": F.min, "largest": F.max}[stays]
    rows = docs.select("doc_id", normalise(text_or_empty("text")).alias("text"))
    key = [content_hash(F.col("text")).alias("content_hash"), sha256(F.col("text")).alias("text_sha256")]
    groups = (
        rows.groupBy(key[0], "text")
        .agg(pick("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("content_hash", key[1], "keep_id", "group_size")
    )
    return (
        rows.select("doc_id", *key)
        .join(groups, ["content_hash", "text_sha256"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )
