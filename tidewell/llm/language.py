"""Language identification with error-correcting output codes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.sampling import labelled_texts
from tidewell.llm.text import text_or_empty

UNKNOWN = "und"
FEATURES = 2048
#: Bytes counted at once: bounds the memory of a very long text.
BLOCK = 1 << 20


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def ngram_profile(text: str) -> np.ndarray:
    """Unit vector of the hashed counts of all three-byte strings of a text, in lower case."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), dtype=np.uint8)
    counts = np.zeros(FEATURES)
    for at in range(0, len(data) - 2, BLOCK):
        part = data[at : at + BLOCK + 2].astype(np.uint32)
        keys = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
        counts += np.bincount(keys >> np.uint32(21), minlength=FEATURES)
    roots = np.sqrt(counts)
    return (roots / max(np.linalg.norm(roots), 1e-9)).astype(np.float32)


def codewords(classes: int) -> np.ndarray:
    """A codeword of +1 and -1 for each class; any two differ in half of the bits or more.

    These are rows of a Hadamard matrix of twice as many rows as classes at
    least, without the columns in which all classes agree.
    """
    order = 1 << max(2, (2 * classes - 1).bit_length())
    rows = np.arange(1, classes + 1)[:, None] & np.arange(order)[None, :]
    code = 1 - 2 * (np.bitwise_count(rows) % 2).astype(int)
    differs = (code != code[0]).any(axis=0)
    return code[:, differs] if classes > 1 else code[:, 1:]


@dataclass(frozen=True)
class LanguageModel:
    """Binary classifiers, one for each bit of the languages' codewords."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bit_weights: np.ndarray
    least_margin: float = 0.02

    def predict(self, profiles: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and whether the two nearest codewords are almost equally near, per row."""
        margins = profiles @ self.weights[:-1] + self.weights[-1]
        # what each codeword loses by the classifiers' answers; bits learned better weigh more
        losses = np.exp(-margins[:, None, :] * self.code[None]) @ self.bit_weights
        chances = np.exp(-4 * (losses - losses.min(axis=1, keepdims=True)))
        chances /= chances.sum(axis=1, keepdims=True)
        ranked = np.sort(np.pad(chances, ((0, 0), (1, 0))), axis=1)
        best = losses.argmin(axis=1)
        return [self.languages[i] for i in best], ranked[:, -1], ranked[:, -1] - ranked[:, -2] < self.least_margin


def train(docs: DataFrame, per_language: int = 1000, ridge: float = 1e-2) -> LanguageModel | None:
    """Learn from ``doc_id, text, lang`` of at most ``per_language`` documents of each language.

    The sample is the same in every run and covers rare languages as well as
    frequent ones.  Rows without language or letters don't count.  Returns None if
    no row is left.
    """

    @F.pandas_udf("binary")
    def profile(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: ngram_profile(t).tobytes() if has_letter(t) else None)

    sample = labelled_texts(docs, docs.select("doc_id", F.col("lang").alias("label")), per_language)
    rows = sample.select("label", profile("text").alias("profile")).toPandas().dropna()
    if rows.empty:
        return None
    languages = sorted(rows["label"].unique())
    code = codewords(len(languages))
    wanted = code[[languages.index(x) for x in rows["label"]]].astype(float)
    given = np.stack([np.frombuffer(x, dtype=np.float32) for x in rows["profile"]]).astype(float)
    given = np.hstack([given, np.ones((len(given), 1))])
    weights = np.linalg.solve(given.T @ given + ridge * np.eye(given.shape[1]), given.T @ wanted)
    right = ((given @ weights) * wanted > 0).mean(axis=0)
    return LanguageModel(languages, code, weights.astype(np.float32), right / right.sum())


def identify(text: Column, model: LanguageModel | None) -> Column:
    """``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` of each whole text, as a struct.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if ``model`` is None.
    """

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "ambiguous": False}, index=range(len(texts)))
            written = [i for i, t in enumerate(texts) if model and has_letter(t)]
            for at in range(0, len(written), 256):
                part = written[at : at + 256]
                out.loc[part] = list(zip(*model.predict(np.stack([ngram_profile(texts.iloc[i]) for i in part]))))
            yield out

    return of(text)


def detect_languages(docs: DataFrame, labelled: DataFrame, **training) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``ambiguous``, learned from ``labelled`` (``doc_id, text, lang``).

    Predictions depend on ``text`` alone.  The three columns replace any of their
    names; all others pass through.
    """
    model = train(labelled, **training)
    found = identify(text_or_empty("text"), model)
    return docs.withColumn("__found", found).withColumns(
        {c: F.col("__found")[c] for c in ("lang_pred", "score", "ambiguous")}
    ).drop("__found")
