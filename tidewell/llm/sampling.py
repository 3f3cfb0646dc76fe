"""A bounded sample of labelled texts for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Hashes are compared by their remainder here.
PARTS = 1 << 40


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """``text, label`` of at most ``per_label`` documents for each label, the same in every run.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, label``, of which
    there should be a handful of values.  Labels are counted first.  A hash of the id
    then leaves about twice as many ids of each label as wanted, wherever the rows
    are, and only these are ranked by it.  So no task ever meets all rows of a
    frequent label.  The chosen ids, whose number is bounded, are broadcast.

    Rows without text, label or doc_id are left out.  An id that repeats counts
    once for each of its labels, with its first text in code-point order.
    """
    named = labels.select("doc_id", "label").where("doc_id is not null and label is not null")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    share = F.lit(2.0 * per_label) / F.col("n")
    counts = named.groupBy("label").agg(F.count("*").alias("n"))
    likely = named.join(F.broadcast(counts), "label").where(place < share * PARTS).select("doc_id", "label").distinct()
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = likely.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_label).drop("rank")
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null")
    return texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("text", "label")
