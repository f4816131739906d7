"""Text quality learnt from trusted positives and unlabelled text.

A classifier for good text is fitted without negative examples.  With the
share of good text in the unlabelled part (the class prior) known, the risk
on the missing negatives is the risk of calling unlabelled text good less the
part that the positives explain.  An estimate of that below zero is
overfitting; it is then pushed back up (non-negative risk, Kiryo et al.,
NeurIPS 2017).  The model is additive over binned shape features of the text,
such as repetition, symbols, capitals and word length, none of which depend
on the language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.storage import stored, text_of

BINS = 12
#: Documents taken, about, at least of each kind of unlabelled text.
OF_A_KIND = 8


def text_features(text: str | None) -> list[float]:
    """Shape of a whole text as shares and lengths; an empty text gives zeros."""
    raw = (text or "").encode("utf-8")
    words = raw.split()
    if not words:
        return [0.0] * 12
    size, count = len(raw), len(words)
    seen = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256) / size
    upper, digits, space = seen[65:91].sum(), seen[48:58].sum(), seen[9:14].sum() + seen[32]
    letters = upper + seen[97:123].sum() + seen[128:].sum()
    stops = seen[44] + seen[46]
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=count)
    pairs = len(set(zip(words, words[1:]))) / max(1, count - 1)
    repeated = sum(a == b for a, b in zip(words, words[1:])) / max(1, count - 1)
    return [upper, digits, 1 - letters - digits - space - stops, seen[124], stops * size / count,
            len(set(words)) / count ** 0.9, pairs, repeated, float(lengths.mean()), float(lengths.std()),
            (lengths > 20).mean(), np.log1p(count)]


@dataclass
class QualityModel:
    """Bin edges per feature and one weight per bin; small enough to travel with a task."""

    edges: np.ndarray
    weights: np.ndarray
    prior: float

    def columns(self, features: np.ndarray) -> np.ndarray:
        """The index of each value's bin among all weights; the last weight is the constant."""
        bins = [np.searchsorted(e, f, side="right") + i * BINS for i, (e, f) in enumerate(zip(self.edges, features.T))]
        return np.column_stack([*bins, np.full(len(features), len(self.weights) - 1)])

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of good text."""
        return 1 / (1 + np.exp(-self.weights[self.columns(features)].sum(axis=1)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, weights: np.ndarray | None = None,
                            steps: int = 1000, rate: float = 0.3, decay: float = 1e-5) -> QualityModel:
    """Minimise the non-negative risk of a logistic model by Adam, over features of two samples.

    An unlabelled row counts as many as its weight.
    """
    grid = np.linspace(0, 1, BINS + 1)[1:-1]
    weights = np.ones(len(unlabelled)) if weights is None else weights
    both, share = np.concatenate([positive, unlabelled]), np.concatenate([np.full(len(positive), weights.mean()), weights])
    edges = np.array([np.quantile(f, grid, weights=share, method="inverted_cdf") for f in both.T])
    model = QualityModel(edges, np.zeros(len(edges) * BINS + 1), prior)
    sides = [(model.columns(positive), np.full(len(positive), 1 / len(positive))), (model.columns(unlabelled), weights / weights.sum())]
    moment, spread = np.zeros_like(model.weights), np.zeros_like(model.weights)

    def slope(side: tuple[np.ndarray, np.ndarray], towards: float) -> tuple[float, np.ndarray]:
        """Mean logistic loss of calling all rows ``towards``, and its gradient."""
        columns, shares = side
        margin = model.weights[columns].sum(axis=1)
        change = (1 / (1 + np.exp(-margin)) - towards) * shares
        gradient = np.bincount(columns.ravel(), np.repeat(change, columns.shape[1]), len(model.weights))
        return float(np.logaddexp(0, -margin if towards else margin) @ shares), gradient

    for step in range(1, steps + 1):
        _, good = slope(sides[0], 1.0)
        taken, taken_slope = slope(sides[0], 0.0)
        all_bad, bad_slope = slope(sides[1], 0.0)
        if all_bad - prior * taken >= 0:
            gradient = prior * good + bad_slope - prior * taken_slope
        else:
            gradient = prior * taken_slope - bad_slope
        gradient = gradient + decay * model.weights
        moment = 0.9 * moment + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient ** 2
        model.weights -= rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return model


def _features_column() -> Column:
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts])

    return features(text_of("text"))


def _drawn(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows, or all if there are fewer, drawn by a hash of ``doc_id``."""
    share = most / max(rows.count(), 1)
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share)


def _weighed(docs: DataFrame, most: int) -> DataFrame:
    """``(features, weight)``: about ``most`` documents drawn evenly, and some of every kind that is rarer.

    Every document is measured and counted.  Halving each of the twelve
    features at its median makes at most 4,096 kinds; about ``OF_A_KIND``
    documents of each are taken at least, and each stands for its share of the kind.
    """
    rows = stored(docs.select("doc_id", _features_column().alias("features")), "text-features")
    middles = rows.agg(*[F.percentile_approx(F.col("features")[i], 0.5).alias(f"m{i}") for i in range(12)]).first()
    above = [F.when(F.col("features")[i] > float(middles[i] or 0), "1").otherwise("0") for i in range(12)]
    rows = rows.withColumn("kind", F.concat(*above))
    sizes = rows.groupBy("kind").agg(F.count(F.lit(1)).alias("size"))
    share = F.least(F.lit(1.0), F.greatest(F.lit(OF_A_KIND) / F.col("size"), F.lit(most / max(rows.count(), 1))))
    drawn = rows.join(F.broadcast(sizes), "kind").withColumn("share", share)
    return drawn.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * F.col("share")).select("features", (1 / F.col("share")).alias("weight"))


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 15_000) -> QualityModel:
    """Fit on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Texts labelled 1 are the trusted positives, about ``max_rows`` of them at
    most, drawn by a hash of their id.  The unlabelled text is all of
    ``docs``, whatever their labels: counted by kind, and fitted on weighted
    documents of every kind.  The class prior is estimated as the labels'
    share of 1.  Rows without an id or text are left out.  Without any label
    all texts score one half.
    """
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    marks = labels.where("quality IS NOT NULL").select("doc_id", "quality").join(docs.select("doc_id"), "doc_id")
    shares = marks.groupBy().agg(F.avg((F.col("quality") == 1).cast("double"))).first()
    if shares[0] is None:
        return QualityModel(np.zeros((12, BINS - 1)), np.zeros(12 * BINS + 1), 0.5)
    if not shares[0]:
        raise ValueError("no text is labelled as good")
    trusted = docs.join(_drawn(marks.where("quality = 1"), max_rows).select("doc_id"), "doc_id").select(_features_column().alias("features"))
    unlabelled = _weighed(docs, max_rows).toPandas()
    good = np.stack(trusted.toPandas()["features"].to_numpy())
    return fit_positive_unlabelled(good, np.stack(unlabelled["features"].to_numpy()), min(shares[0], 0.999), unlabelled["weight"].to_numpy())


def quality_score(model: QualityModel) -> Column:
    """The probability that the column ``text``, read whole, is good; null counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_features(t) for t in texts]).reshape(-1, 12)))

    return score(text_of("text"))
