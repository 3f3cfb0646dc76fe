"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.llm.text import WORD, text_or_empty
from tidewell.operators.lineage import materialize

#: Documents of one source and size that are ranked in one task.
RANKED_TOGETHER = 10_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``source, source_size, target``: how many words the mix should take from each source.

    ``sizes`` has ``source`` and ``source_size``.  The sources in code point
    order, null last, weigh ``weights`` in turn and divide ``share`` times all
    words.  Where that exceeds ``most`` times a source's words, the source gets
    just these, and the others divide the excess by weight.
    """
    spark = sizes.sparkSession
    # a distributed numbering: a window over all sources would sort them in one task
    order = sizes.orderBy(F.asc_nulls_last("source")).rdd.zipWithIndex()
    cycle = list(weights)
    numbered = spark.createDataFrame(
        order.map(lambda x: (x[0]["source"], x[0]["source_size"], float(cycle[x[1] % len(cycle)]))),
        "source string, source_size long, weight double",
    )
    numbered = materialize(numbered)
    total = share * (numbered.agg(F.sum("source_size")).first()[0] or 0)
    cap = F.col("source_size") * F.lit(float(most))
    level = 0.0
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        taken, open_weight = numbered.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (total - (taken or 0.0)) / open_weight if open_weight else level
        if raised <= level:
            break
        level = raised
    return numbered.select("source", "source_size", F.least(cap, F.col("weight") * F.lit(level)).alias("target"))


def balanced_rates(sizes: np.ndarray, counts: np.ndarray, target: float, most: float) -> np.ndarray:
    """Rates in [0, most] for documents of each size, nearest to even ones, that take ``target`` words.

    Among all rates that meet the constraint, these have the greatest entropy.
    They have the form ``most / (1 + exp(-(a + t * size)))``, with ``a`` such that
    a tilt ``t`` of 0 keeps every document once.  Newton's method finds the tilt
    at the minimum of the convex dual, whose slope is the number of words taken
    minus the target; a bracket keeps its steps from running away.
    """
    total = float((sizes * counts).sum())
    if total == 0 or target <= 0:
        return np.full(len(sizes), 1.0 if total == 0 else 0.0)
    if target >= most * total:
        return np.full(len(sizes), float(most))
    words, scaled = sizes * counts / total, sizes / sizes.max()
    even = -np.log(most - 1.0) if most > 1 else 0.0

    def rates(tilt: float) -> np.ndarray:
        return most / (1.0 + np.exp(-np.clip(even + tilt * scaled, -500, 500)))

    def excess(tilt: float) -> float:
        return float((words * rates(tilt)).sum()) - target / total

    low, high, tilt = -1.0, 1.0, 0.0
    while excess(low) > 0 and low > -1e12:
        low *= 2
    while excess(high) < 0 and high < 1e12:
        high *= 2
    for _ in range(100):
        slope, r = excess(tilt), rates(tilt)
        if abs(slope) < 1e-9:
            break
        low, high = (low, tilt) if slope > 0 else (tilt, high)
        curve = float((words * scaled * r * (1 - r / most)).sum())
        newton = tilt - slope / curve if curve > 0 else low
        tilt = newton if low < newton < high else (low + high) / 2
    return rates(tilt)


def whole_copies(sizes: np.ndarray, counts: np.ndarray, rates: np.ndarray, most: int) -> np.ndarray:
    """How many copies the documents of each size get together.

    From the largest size down, what rounding takes too much or too little is made
    up for by the next sizes, so a source ends within about one short document of its target.
    """
    copies, owed = np.zeros(len(sizes), dtype=np.int64), 0.0
    for i in np.argsort(-sizes, kind="stable"):
        owed += counts[i] * rates[i] * sizes[i]
        copies[i] = min(max(round(owed / sizes[i]), 0), most * counts[i]) if sizes[i] else counts[i]
        owed -= copies[i] * sizes[i]
    return copies


def _balance(frame: pd.DataFrame, most: int) -> pd.DataFrame:
    frame = frame.sort_values("size")
    sizes, counts = frame["size"].to_numpy(dtype=float), frame["n"].to_numpy()
    rates = balanced_rates(sizes, counts, float(frame["target"].iloc[0]), most)
    return frame.assign(rate=rates, copies=whole_copies(sizes, counts, rates, most))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, most: int = 2
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, rate, copies``.

    ``size`` is the number of words of ``text``.  Each source's target comes from
    :func:`source_targets`; :func:`balanced_rates` gives its documents rates, and
    these are rounded to 0 to ``most`` whole copies.

    The Newton iterations of a source need no more than how many documents it has
    of each size, so a task gets this table, not the documents; k different sizes
    take k*k/2 words at least, which keeps it small.  Which documents of a size
    get one copy more is decided by the order of a hash of doc_id, in groups of
    about ``RANKED_TOGETHER``, so repeated runs agree.

    A null text has size 0; texts without words are taken once.  Null is a source
    of its own.  Rows that repeat a doc_id are looked at one by one.
    """
    sized = materialize(
        docs.select(
            "doc_id", F.col("source").cast("string").alias("source"),
            F.regexp_count(text_or_empty("text"), F.lit(WORD)).cast("long").alias("size"),
        )
    )
    classes = materialize(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    by_source = classes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(by_source, weights, share, most)
    wanted = classes.alias("c").join(targets.alias("t"), F.expr("c.source <=> t.source")).select(
        "c.source", "size", "n", "source_size", "target"
    )
    schema = "source string, size long, n long, source_size long, target double, rate double, copies long"
    balanced = wanted.groupBy("source").applyInPandas(lambda frame: _balance(frame, most), schema)

    joined = sized.alias("d").join(balanced.alias("b"), F.expr("d.source <=> b.source and d.size = b.size")).select(
        "doc_id", "d.source", "d.size", "source_size", "target", "rate", "n", F.col("copies").alias("together")
    )
    order = F.xxhash64("doc_id")
    group = F.pmod(F.shiftright(order, 20), F.ceil(F.col("n") / RANKED_TOGETHER))
    rank = F.row_number().over(Window.partitionBy("source", "size", group).orderBy(order, "doc_id")).cast("long")
    # spreads the copies of a size evenly over its documents
    copies = F.expr("rank * together div n - (rank - 1) * together div n")
    return joined.withColumn("rank", rank).select(
        "doc_id", "source", "size", "source_size", "target", "rate",
        copies.alias("copies"),
    )
