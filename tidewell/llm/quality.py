"""Document quality from a conditional random field over lines."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.sampling import labelled_texts
from tidewell.llm.text import text_or_empty


def _byte_classes() -> tuple[np.ndarray, int]:
    """A class for each byte: every punctuation mark, upper case, lower case, digits, space, other control, non-ASCII."""
    classes = np.full(256, 5)
    for i, marks in enumerate((string.ascii_lowercase, string.ascii_uppercase, string.digits, " \t")):
        classes[[ord(c) for c in marks]] = i
    classes[128:] = 4
    for i, mark in enumerate(string.punctuation):
        classes[ord(mark)] = 6 + i
    return classes, 6 + len(string.punctuation)


CLASSES, N_CLASSES = _byte_classes()


def repeated_words(line: bytes) -> float:
    """Share of the line's words that only repeat the word before them."""
    words = line.split()
    return sum(map(eq, words, words[1:])) / len(words) if words else 0.0


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line, with those of its neighbours, and the lines' lengths in bytes (1 at least)."""
    encoded = text.encode("utf-8", "replace")
    data = np.frombuffer(encoded, dtype=np.uint8)
    breaks = data == 10
    lines = np.cumsum(breaks) - breaks
    n = int(breaks.sum()) + 1
    counts = np.bincount(lines * N_CLASSES + CLASSES[data], minlength=n * N_CLASSES).reshape(n, N_CLASSES)
    lengths = np.maximum(counts.sum(axis=1), 1)
    again = np.array([repeated_words(line) for line in encoded.split(b"\n")])
    own = np.column_stack([np.sqrt(counts / lengths[:, None]), np.log1p(lengths) / 10, again]).astype(np.float32)
    blank = np.zeros((1, own.shape[1]), dtype=np.float32)
    before, after = np.vstack([blank, own[:-1]]), np.vstack([own[1:], blank])
    return np.hstack([own, before, after, np.ones((n, 1), dtype=np.float32)]), lengths


@dataclass(frozen=True)
class LineField:
    """A chain of labels, bad (0) or good (1), one for each line.

    ``weights`` give a line's log odds of being good; ``steps[a, b]`` scores label
    b after label a.
    """

    weights: np.ndarray
    steps: np.ndarray

    def marginals(self, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For chains of equal length, by the forward-backward method: each line's chance of being good,
        and how often each pair of labels is expected.  ``odds`` has a row for each chain."""
        chains, n = odds.shape
        local = np.stack([np.ones_like(odds), np.exp(np.clip(odds, -30, 30))], axis=2)
        local /= local.sum(axis=2, keepdims=True)
        step = np.exp(self.steps)
        ahead, behind = np.empty_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0]
        for t in range(1, n):
            ahead[:, t] = (ahead[:, t - 1] @ step) * local[:, t]
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(n - 2, -1, -1):
            behind[:, t] = (behind[:, t + 1] * local[:, t + 1]) @ step.T
            behind[:, t] /= behind[:, t].sum(axis=1, keepdims=True)
        both = ahead * behind
        good = both[:, :, 1] / both.sum(axis=2)
        pairs = ahead[:, :-1, :, None] * step * (local[:, 1:] * behind[:, 1:])[:, :, None, :]
        return good, (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))

    def quality(self, text: str) -> float:
        """The lines' chances of being good, averaged by length: 0 to 1."""
        features, lengths = line_features(text)
        good, _ = self.marginals((features @ self.weights)[None])
        return float(np.clip((good[0] * lengths).sum() / lengths.sum(), 0, 1))


def fit(examples: list[tuple[np.ndarray, int]], rounds: int = 150, rate: float = 0.1, decay: float = 1e-4) -> LineField:
    """Maximum likelihood by gradient steps (Adam); every line has its document's label.

    Both labels weigh the same, however frequent they are.
    """
    by_length: dict[int, list[int]] = {}
    for i, (features, _) in enumerate(examples):
        by_length.setdefault(len(features), []).append(i)
    groups = [
        (np.stack([examples[i][0] for i in at]), np.array([examples[i][1] for i in at])) for at in by_length.values()
    ]
    share = np.bincount([label for _, label in examples], minlength=2) / len(examples)
    width = examples[0][0].shape[1]
    point, mean, square = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
    total = sum(len(features) for features, _ in examples)
    for k in range(1, rounds + 1):
        field, slope = LineField(point[:width], point[width:].reshape(2, 2)), decay * point
        for features, labels in groups:
            for label in (0, 1):
                if not (own := labels == label).any():
                    continue
                given = features[own]
                good, pairs = field.marginals(given @ field.weights)
                seen = np.zeros((2, 2))
                seen[label, label] = good.shape[0] * (good.shape[1] - 1)
                weight = 0.5 / share[label] / total
                slope[:width] += weight * np.tensordot(good - label, given, axes=2)
                slope[width:] += weight * (pairs - seen).ravel()
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        point = point - rate * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.999**k)) + 1e-8)
    return LineField(point[:width].astype(np.float32), point[width:].reshape(2, 2))


def train(docs: DataFrame, labels: DataFrame, per_label: int = 1000) -> LineField | None:
    """Learn from ``docs`` (``doc_id, text``) with ``labels`` (``doc_id, quality``), at most ``per_label`` of each label.

    Returns None unless there are documents of both labels.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: line_features(t)[0].astype(np.float16).tobytes())

    width = line_features("")[0].shape[1]
    rows = labelled_texts(docs, known, per_label).select("label", features("text").alias("features")).toPandas()
    if rows["label"].nunique() < 2:
        return None
    given = [np.frombuffer(x, dtype=np.float16).reshape(-1, width).astype(np.float32) for x in rows["features"]]
    # in one order, however Spark returned the rows
    order = sorted(range(len(given)), key=lambda i: rows["features"][i])
    return fit([(given[i], int(rows["label"][i])) for i in order])


def quality_scores(text: Column, field: LineField | None) -> Column:
    """Chance from 0 to 1 that each whole text is good; without a field, 0.5 for all."""

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: field.quality(t) if field else 0.5).astype(float)

    return of(text)


def score_quality(docs: DataFrame, labelled: DataFrame, labels: DataFrame, least: float = 0.3, **training) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 from a score of ``least`` on).

    The model learns from the texts of ``labelled`` that ``labels`` marks, and
    scores by ``text`` alone; a null text is an empty one.  The two columns
    replace any of their names; all others pass through.
    """
    field = train(labelled, labels, **training)
    scored = docs.withColumn("score", quality_scores(text_or_empty("text"), field))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
