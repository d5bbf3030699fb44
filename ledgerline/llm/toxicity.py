"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

A text is described by the words and word beginnings it holds, and by which of them it holds
twice or more often: a harmless text may hold an offensive word stem once, by chance. Those
that confirmed toxic texts hold more often than unlabelled ones, beyond chance, become
features of a linear model fitted by non-negative positive-unlabelled learning, in which none
of them can lower a score. NULL and empty texts hold no feature and get the score of a text
without any sign of toxicity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import pu_learning
from ledgerline.llm.words import blocks, column_bytes, split_words

THRESHOLD = 0.3
FOLDS, HELD_OUT_FOLD = 4, 2
#: How many standard errors a sign of toxicity must stand out by, and the least number of
#: confirmed toxic texts that must hold it.
STANDARD_ERRORS, LEAST_TEXTS = 5.0, 3
#: Lengths of word beginnings in bytes, and up to how many times a sign is counted.
BEGINNINGS = (4, 5, 6, 7)
TIMES = 3

_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[65:91] += np.uint64(32)


def signs(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the words and word beginnings of each text, and each text's bounds in them."""
    data, offsets = column_bytes(text)
    words = split_words(data, offsets)
    owner = words.text_of_word()
    found, owners = [words.hashes], [owner]
    if len(words.hashes):
        padded = np.append(data, np.zeros(max(BEGINNINGS), np.uint8))
        ends = offsets[1:][owner]
        packed = np.zeros(len(words.hashes), np.uint64)
        inside = np.ones(len(words.hashes), bool)
        for k in range(max(BEGINNINGS)):
            byte = padded[words.first_byte + k]
            letter = (byte >= 128) | ((byte | 32) >= 97) & ((byte | 32) <= 122)
            inside &= letter & (words.first_byte + k < ends)
            packed |= _FOLDED[byte] << np.uint64(8 * k)
            if k + 1 in BEGINNINGS:
                found.append(packed[inside] | np.uint64((k + 1) << 56))
                owners.append(owner[inside])
    values, owners = np.concatenate(found), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return values[order], np.searchsorted(owners[order], np.arange(len(offsets)))


def _counted(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct signs: the text, the sign and how often the text holds it."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return text[first], values[first], np.diff(np.append(first, len(values)))


def _finder(names: np.ndarray) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to the occurrences of `names` (sorted): the text, and the place in `names`."""

    def cell(values: np.ndarray) -> np.ndarray:
        return (values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(42)).astype(np.int64)

    taken = np.zeros(1 << 22, bool)
    taken[cell(names)] = True

    def find(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        values, bounds = signs(text)
        maybe = np.flatnonzero(taken[cell(values)])  # rules out nearly all words before the exact search
        at = np.minimum(np.searchsorted(names, values[maybe]), len(names) - 1)
        hit = names[at] == values[maybe]
        return np.searchsorted(bounds, maybe[hit], side="right") - 1, at[hit]

    return find


def _signs_of_positives(confirmed: DataFrame) -> pa.Table:
    """Signs that enough confirmed toxic texts hold: sign, times, and p, how many texts hold it so often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                _, values, held = _counted(*signs(part.column("text")))
                for times in range(1, TIMES + 1):
                    names, p = np.unique(values[held >= times], return_counts=True)
                    yield pa.record_batch({"sign": names.view(np.int64), "times": np.full(len(names), times, np.int32), "p": p})

    counts = confirmed.select("text").mapInArrow(count, "sign bigint, times int, p bigint")
    return counts.groupBy("sign", "times").agg(F.sum("p").alias("p")).where(F.col("p") >= LEAST_TEXTS).orderBy("sign", "times").toArrow()


def _texts_with_signs(texts: DataFrame, names: np.ndarray) -> tuple[np.ndarray, int]:
    """How many of all `texts` hold each of `names` once, twice, ... or more often, and the number of texts."""
    shared = texts.sparkSession.sparkContext.broadcast(names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, width = _finder(shared.value), len(shared.value)
        found, n = np.zeros((width, TIMES), np.int64), 0
        for batch in batches:
            for part in blocks(batch, "text"):
                text, at = find(part.column("text"))
                pairs, held = np.unique(text * width + at, return_counts=True)
                np.add.at(found, (pairs % width, np.minimum(held, TIMES) - 1), 1)
                n += part.num_rows
        found = found[:, ::-1].cumsum(axis=1)[:, ::-1].ravel()
        used = np.flatnonzero(found)
        yield pa.record_batch({"cell": np.append(used, -1), "u": np.append(found[used], n)})

    counts = texts.select("text").mapInArrow(count, "cell bigint, u bigint").groupBy("cell").agg(F.sum("u").alias("u")).toArrow()
    found = np.zeros(len(names) * TIMES + 1, np.int64)
    found[counts.column("cell").to_numpy()] = counts.column("u").to_numpy()
    shared.unpersist()
    return found[:-1].reshape(-1, TIMES), int(found[-1])


def _telling_signs(chosen: pu_learning.Samples) -> tuple[np.ndarray, np.ndarray]:
    """Signs, and how often a text must hold each, that positives show more often than unlabelled
    texts, beyond chance, and that at least half of the texts that show them are toxic for.

    Signs come from the sample of confirmed texts; how common they are is counted over all texts.
    """
    confirmed = chosen.rows.where("positive")
    positives, held = confirmed.count(), _signs_of_positives(confirmed)
    sign, times, p = (held.column(c).to_numpy() for c in ("sign", "times", "p"))
    sign = sign.view(np.uint64)
    if not len(sign):
        return sign, times
    names, at = np.unique(sign, return_inverse=True)
    counts, texts = _texts_with_signs(chosen.texts, names)
    u = counts[at, times - 1]
    share = (p + u + 1) / (positives + texts)
    stands_out = (p / positives - u / texts) / np.sqrt(share * (1 / positives + 1 / texts))
    telling = (stands_out >= STANDARD_ERRORS) & (chosen.prior * p / positives >= 0.5 * u / texts)
    return sign[telling], times[telling]


def _presence(telling: np.ndarray, times: np.ndarray):
    """A function from texts to a matrix: which telling signs each text holds often enough."""
    names, column = np.unique(telling, return_inverse=True)

    def presence(text: pa.Array) -> np.ndarray:
        shown = np.zeros((len(text), len(telling)), bool)
        if len(names):
            row, at = _finder(names)(text)
            pairs, held = np.unique(row * len(names) + at, return_counts=True)
            row, at = np.divmod(pairs, len(names))
            for least in np.unique(times):
                asked = np.flatnonzero(times == least)
                place = np.full(len(names), -1)
                place[column[asked]] = asked
                here = np.flatnonzero((held >= least) & (place[at] >= 0))
                shown[row[here], place[at[here]]] = True
        return shown

    return presence


def toxicity_scorer(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """A function from a text column to the probability that each text is toxic, learned from `docs`.

    `labels` has doc_id and toxic (0 or 1). Rows of the held-out fold are never learned from.
    """
    train = pu_learning.fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD
    chosen = pu_learning.samples(docs, labels, "toxic", train)
    presence = _presence(*_telling_signs(chosen))
    features, positive = pu_learning.feature_matrix(chosen.rows, presence, blocks)
    model = pu_learning.fit(features, positive, chosen.prior, rising=True)
    return pu_learning.scorer(docs.sparkSession, model, presence, blocks)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` with score, the probability that the text is toxic (0 to 1), in place of text."""
    return docs.withColumn("score", toxicity_scorer(docs, labels)(F.col("text"))).drop("text")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """`docs` without the documents that score `threshold` or more.

    All columns are kept, whatever their names. Repeated rows share their fate; NULL and empty texts stay.
    """
    return docs.where(toxicity_scorer(docs, labels)(F.col("text")) < threshold)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and prediction of every document in `folder`."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return toxicity_scores(docs.select("doc_id", "text"), labels).select(
        "doc_id",
        (pu_learning.fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
