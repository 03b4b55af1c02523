"""Text quality by positive-unlabelled learning.

Only documents marked as good are trusted. All other text of the corpus is unlabelled: part
of it is good, in a share (the class prior) that is estimated from the scores of a first fit.
The classifier minimises the non-negative unbiased risk: the loss on trusted texts as good,
plus the loss on unlabelled texts as bad less what the good ones among them add to it, which
never counts as less than nothing.

The features describe a text's form, not its words: shares of letter case, digits, signs and
blanks, word and line lengths, and how much of it repeats. They are computed over the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from mercato.llm.tables import held_out, labelled_sample

#: Kinds of characters that are counted.
KINDS = ["lower", "upper", "digit", "blank", "line end", "sentence mark", "other mark", "other"]


def _kind_table() -> np.ndarray:
    table = np.full(0x3000, 7, np.uint8)
    for code in range(len(table)):
        char = chr(code)
        table[code] = (1 if char.isupper() else 0 if char.isalpha() else 2 if char.isdigit() else 4 if char == "\n"
                       else 3 if char.isspace() else 5 if char in ".,;:?'\"-()" else 6 if char.isprintable() else 7)
    return table


_KINDS = _kind_table()


def text_features(text: str | None) -> np.ndarray:
    """Form of a text; for a null or blank text, zeros and a last entry of one."""
    words = (text or "").split()
    if not words:
        return np.concatenate([np.zeros(15), [1.0]])
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    counts = np.bincount(_KINDS[np.minimum(codes, len(_KINDS) - 1)], minlength=8)
    lines = [line for line in text.split("\n") if line.strip()]
    pairs = len(set(zip(words, words[1:], strict=False)))
    mean = (len(codes) - counts[3] - counts[4]) / len(words)
    return np.concatenate([np.sqrt(counts / len(codes)), [
        np.log1p(len(words)) / 10,
        min(mean, 50.0) / 10,
        len(set(words)) / len(words) ** 0.8,
        1 - pairs / max(len(words) - 1, 1) if len(words) > 1 else 0.0,
        1 - len(set(lines)) / len(lines),
        np.log1p(len(text) / len(lines)) / 10,
        float(len(words) < 5),
        0.0,
    ]])


def _expand(x: np.ndarray) -> np.ndarray:
    """Features with their squares and products."""
    i, j = np.triu_indices(x.shape[1])
    return np.hstack([x, x[:, i] * x[:, j]])


@dataclass
class QualityModel:
    """A logistic curve over the scaled features and their products."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    offset: float
    prior: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((_expand(features) - self.mean) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights + self.offset, -30, 30)))


def _fit(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int) -> tuple[np.ndarray, float]:
    """Weights that minimise the non-negative risk with the logistic loss, by Adam over all rows."""
    w = np.zeros(good.shape[1] + 1)
    first, second = np.zeros_like(w), np.zeros_like(w)
    good, mixed = (np.hstack([x, np.ones((len(x), 1))]) for x in (good, mixed))
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        p, q = sigmoid(good @ w), sigmoid(mixed @ w)
        negative = -np.log1p(-np.minimum(q, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-9)).mean()
        as_bad = mixed.T @ q / len(q) - prior * good.T @ p / len(p)
        gradient = -prior * good.T @ (1 - p) / len(p) + as_bad if negative >= 0 else -as_bad
        gradient[:-1] += 1e-3 * w[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        w -= 0.03 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good texts among unlabelled ones: the least ratio of the two groups above any score."""
    cuts = np.quantile(good, np.linspace(0.02, 0.9, 45))
    above = lambda x: np.array([(x >= cut).mean() for cut in cuts])
    slack = np.sqrt(np.log(100) / (2 * len(mixed))) + np.sqrt(np.log(100) / (2 * len(good)))
    ratios = (above(mixed) + slack * above(good)) / np.maximum(above(good), 0.05)
    return float(np.clip(ratios.min() - slack, 0.05, 0.98))


def train_quality(good: np.ndarray, mixed: np.ndarray, steps: int = 800) -> QualityModel:
    """Learn from the features of trusted and of unlabelled texts. Without either, every score is 0.5."""
    if not len(good) or not len(mixed):
        size = _expand(np.zeros((1, 16))).shape[1]
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(size), 0.0, 0.5)
    x, u = _expand(good), _expand(mixed)
    mean, scale = u.mean(0), u.std(0) + 1e-3
    x, u = (np.clip((part - mean) / scale, -8, 8) for part in (x, u))
    w, b = _fit(x, u, 0.5, steps // 4)
    prior = estimate_prior(x @ w + b, u @ w + b)
    w, b = _fit(x, u, prior, steps)
    return QualityModel(mean, scale, w, b, prior)


@F.pandas_udf(ArrayType(DoubleType()))
def _features(texts: pd.Series) -> pd.Series:
    return pd.Series([text_features(text) for text in texts])


def fit_quality(documents: DataFrame, labels: DataFrame, trusted: int = 3000, unlabelled: int = 6000) -> QualityModel:
    """Train on the features of at most ``trusted`` good and ``unlabelled`` other training documents.

    Both samples are picked by the hash of the id. Labels of bad documents are not read.
    """
    good = labelled_sample(documents, labels.where("quality = 1"), "quality", trusted)
    ids = (documents.where(~held_out() & F.col("doc_id").isNotNull()).select("doc_id")
           .orderBy(F.xxhash64("doc_id", F.lit("unlabelled")), "doc_id").limit(unlabelled).distinct())
    mixed = documents.join(F.broadcast(ids), "doc_id").select("text")
    rows = (good.select(F.lit(1).alias("good"), "text").union(mixed.select(F.lit(0), "text"))
            .select("good", _features("text").alias("x")).collect())
    rows.sort(key=lambda r: (r["good"], r["x"]))
    part = lambda kind: np.array([r["x"] for r in rows if r["good"] == kind]).reshape(-1, 16)
    return train_quality(part(1), part(0))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """All rows and columns of ``documents`` with ``quality_score`` from 0 to 1, higher for likelier good texts.

    Null and blank texts are scored by the features of an empty text. A column of that name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        features = np.array([text_features(text) for text in texts]).reshape(-1, 16)
        return pd.Series(shared.value.scores(features), dtype="float64")

    return documents.withColumn("quality_score", score("text"))
