"""Classifiers from confirmed positives and unlabelled texts (non-negative PU learning).

The risk of a linear model f under the logistic loss l is estimated without negatives:

    prior * mean_P l(f) + max(0, mean_U l(-f) - prior * mean_P l(-f))

where P are confirmed positives, U unlabelled texts and `prior` is the share of positives
among all texts. The second term estimates the risk on negatives; it can't be negative, so
the model can't profit from fitting single positives. Decision values are kept within
LIMIT, so a few extreme texts can't outweigh the rest, and the intercept is set last so
that the mean score of the unlabelled texts equals the prior. Scores are probabilities.

Weights are fitted on a bounded sample of rows; every row is scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Expected rows of the two samples that a model is fitted on.
POSITIVE_ROWS, UNLABELLED_ROWS = 8_000, 16_000
LIMIT = 5.0


@dataclass
class Model:
    """Weights of the features, in the order of the matrix columns; intercepts inside and outside the limit."""

    weights: np.ndarray
    bias: float
    inner: float = 0.0

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-LIMIT * np.tanh((features @ self.weights + self.inner) / LIMIT) - self.bias))


def fold(key: Column, folds: int) -> Column:
    """The fold of a row: crc32 of its key as text, modulo `folds`; a NULL key is in fold 0."""
    return F.coalesce(F.crc32(key.cast("string")) % folds, F.lit(0))


@dataclass
class Samples:
    """Rows to fit on, whose column positive tells confirmed positives from unlabelled texts;
    all texts of the training folds; and the share of positives."""

    rows: DataFrame
    texts: DataFrame
    prior: float


def samples(docs: DataFrame, labels: DataFrame, label: str, train: Column) -> Samples:
    """Draw the rows to fit on, by hash of doc_id, from those for which `train` holds.

    The prior is the share of positives among the labelled training rows, kept between
    0.01 and 0.99. Labels that contradict each other for one doc_id count as they come.
    """
    known = labels.where(train & F.col(label).isNotNull()).select("doc_id", label)
    labelled, positives = known.agg(F.count("*"), F.coalesce(F.sum(label), F.lit(0))).first()
    total = docs.count()
    chance = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_003)) / 1_000_003
    texts = docs.select("doc_id", "text").where(train & F.col("text").isNotNull())
    chosen = known.where((F.col(label) == 1) & (chance < POSITIVE_ROWS / max(positives, 1))).select("doc_id").distinct()
    # About POSITIVE_ROWS ids at most, whatever the number of labels.
    confirmed = texts.join(F.broadcast(chosen), "doc_id").select("text", F.lit(True).alias("positive"))
    unlabelled = texts.where(chance < UNLABELLED_ROWS / max(total, 1)).select("text", F.lit(False).alias("positive"))
    prior = min(max(positives / max(labelled, 1), 0.01), 0.99)
    return Samples(confirmed.unionByName(unlabelled), texts, prior)


def fit(features: np.ndarray, positive: np.ndarray, prior: float, ridge: float = 1e-4, steps: int = 600, rising: bool = False) -> Model:
    """Minimise the non-negative risk with Adam. Without positives every text scores `prior`.

    With `rising`, no feature can lower a score.
    """
    p, u = (_with_constant(features, rows) for rows in (positive, ~positive))
    weights = np.zeros(p.shape[1], np.float32)
    if not len(p) or not len(u):
        return Model(weights[1:], float(np.log(prior / (1 - prior))))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        t_p, t_u = np.tanh(p @ weights / LIMIT), np.tanh(u @ weights / LIMIT)
        s_p, s_u = 1 / (1 + np.exp(-LIMIT * t_p)), 1 / (1 + np.exp(-LIMIT * t_u))
        on_p = ((1 - t_p**2) * s_p) @ p / len(p)
        negative_risk = -np.log(1 - s_u).mean() + prior * np.log(1 - s_p).mean()
        negative = ((1 - t_u**2) * s_u) @ u / len(u) - prior * on_p
        if negative_risk >= 0:
            gradient = prior * (((1 - t_p**2) * (s_p - 1)) @ p / len(p)) + negative
        else:  # overfitted: step back until the estimated risk is possible again
            gradient = -negative
        gradient[1:] += ridge * weights[1:]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        rate = 0.1 * (1 - step / steps) + 0.002
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        if rising:
            np.maximum(weights[1:], 0, out=weights[1:])
    return _with_prior(Model(weights[1:], 0.0, float(weights[0])), u[:, 1:], prior)


def _with_constant(features: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The chosen rows as numbers after a column of ones, copied once: they fill much of the driver's memory."""
    matrix = np.ones((np.count_nonzero(rows), features.shape[1] + 1), np.float32)
    matrix[:, 1:] = features[rows]
    return matrix


def _with_prior(model: Model, unlabelled: np.ndarray, prior: float) -> Model:
    """The model with the intercept for which unlabelled texts score `prior` on average."""
    low, high = -20.0, 20.0
    for _ in range(50):
        model.bias = (low + high) / 2
        low, high = (model.bias, high) if model.scores(unlabelled).mean() < prior else (low, model.bias)
    return model


def feature_matrix(rows: DataFrame, features: Callable[[pa.Array], np.ndarray], blocks: Callable) -> tuple[np.ndarray, np.ndarray]:
    """The sample's features, computed by Spark, and which rows are positive."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                packed = np.packbits(features(part.column("text")), axis=1)
                yield pa.record_batch({"positive": part.column("positive"), "bits": [x.tobytes() for x in packed]})

    table = rows.mapInArrow(compute, "positive boolean, bits binary").toArrow()
    width = features(pa.array([""])).shape[1]
    bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint8).reshape(table.num_rows, -(-width // 8))
    positive = np.array(table.column("positive").to_pylist(), bool)
    return np.unpackbits(bits, axis=1)[:, :width], positive


def scorer(spark: SparkSession, model: Model, features: Callable[[pa.Array], np.ndarray], blocks: Callable) -> Callable[[Column], Column]:
    """A function from a text column to its scores. Only the texts are sent to Python."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        parts = blocks(pa.record_batch({"text": text}), "text")
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.scores(features(x.column("text"))) for x in parts)]))

    return score


def score_texts(docs: DataFrame, model: Model, features: Callable[[pa.Array], np.ndarray], blocks: Callable) -> DataFrame:
    """`docs` with `score` in place of text."""
    return docs.withColumn("score", scorer(docs.sparkSession, model, features, blocks)(F.col("text"))).drop("text")
