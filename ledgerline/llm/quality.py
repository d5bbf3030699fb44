"""Quality scores learned from trusted good documents and unlabelled web text.

A text is described by its style: which kinds of characters it is made of, how long its
words are and how much it repeats itself. Each measure is cut into steps, so the linear
model can take any shape in it. The model minimises the non-negative unbiased risk with an
estimated share of good documents. NULL and empty texts are scored like any other: they
have a length of zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import pu_learning
from ledgerline.llm.words import blocks, column_bytes, distinct_per_text, shingles, split_words

THRESHOLD = 0.5
FOLDS, HELD_OUT_FOLD = 3, 1

KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".?", ",;:", "!", "()[]{}\"'`", "|", "-_/\\", "#$%&*@^~+=<>"]
SHARES = np.array([0, 0.001, 0.003, 0.01, 0.03, 0.1, 0.3, 0.6])
WORD_LENGTHS = np.array([2, 3, 4, 5, 6, 7, 9, 12, 20])
WORD_COUNTS = np.array([0, 4, 16, 64, 256, 1024, 4096, 16384])

_KIND = np.full(256, len(KINDS) + 1, np.int64)  # other ASCII
_KIND[128:] = len(KINDS)
for _i, _characters in enumerate(KINDS):
    _KIND[list(_characters.encode())] = _i


def style(text: pa.Array) -> np.ndarray:
    """For each text, a row that marks the step of every measure."""
    data, offsets = column_bytes(text)
    n, length = len(offsets) - 1, np.diff(offsets)
    kinds = len(KINDS) + 2
    owner = np.repeat(np.arange(n) * kinds, length)
    counts = np.bincount(owner + _KIND[data], minlength=n * kinds).reshape(n, kinds)
    words = split_words(data, offsets)
    n_words = np.diff(words.bounds)

    same = np.zeros(len(words.hashes), bool)  # as the word before
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    same[words.bounds[:-1][n_words > 0]] = False
    runs, bounds = shingles(words, 3)
    _, distinct = distinct_per_text(runs, bounds)

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return part / np.maximum(whole, 1)

    repeated = np.bincount(words.text_of_word()[same], minlength=n)
    measures = [(share(counts[:, k], length), SHARES) for k in range(kinds)]
    measures += [
        (share(repeated, n_words), SHARES),
        (share(np.diff(bounds) - np.diff(distinct), np.diff(bounds)), SHARES),
        (share(counts[:, [0, 1, 2, len(KINDS)]].sum(axis=1), n_words), WORD_LENGTHS),
        (n_words, WORD_COUNTS),
    ]
    marks = [np.searchsorted(steps, value)[:, None] == np.arange(len(steps) + 1) for value, steps in measures]
    return np.concatenate(marks, axis=1)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` without text and with score, the probability that the text is good (0 to 1).

    `labels` has doc_id and quality (0 or 1). Rows of the held-out fold are never learned from.
    """
    train = pu_learning.fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD
    chosen = pu_learning.samples(docs, labels, "quality", train)
    features, positive = pu_learning.feature_matrix(chosen.rows, style, blocks)
    model = pu_learning.fit(features, positive, chosen.prior)
    return pu_learning.score_texts(docs, model, style, blocks)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and prediction of every document in `folder`."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return quality_scores(docs.select("doc_id", "text"), labels).select(
        "doc_id",
        (pu_learning.fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
