"""Ranked lexical search: the best documents for each query, by exact integer scores.

A document is a vector of impacts, one for each query term that it holds, and a query a vector of
term weights; the score is their product. Each task searches its part of the documents:

1. Vectors are ordered by length and cut into buckets. By Cauchy-Schwarz, a bucket whose
   longest vector times the query's length is below the query's tenth-best score so far is
   skipped, and with it all later ones.
2. Inside a bucket the query's heaviest coordinates are multiplied exactly and the rest is
   bounded by lengths; documents whose bound stays below the tenth-best score are skipped.
3. The others are scored exactly in integers.

The tasks' best documents are then ranked together. Texts are never shuffled. Queries are
taken in blocks of bounded size, each compared with all documents.

Terms are runs of ASCII letters and digits (A-Z folded) and characters outside ASCII. NULL and
empty texts have no terms: such documents are never found and such queries find nothing.
Repeated rows are documents of their own; exactly repeated queries are answered once. A
document without doc_id is ranked after those with equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import blocks, column_bytes, split_words

FOUND = 10
#: Query text searched in one pass over the documents; more queries take several.
QUERY_BYTES = 16 << 20
BUCKET_DOCS, HEAVIEST = 256, 4
#: Share of a document's length that counts when its terms are weighed, in percent.
BY_LENGTH = 75
#: Bounds are computed in floating point, so they are raised by more than its error.
SLACK = 1 + 1e-9


@dataclass
class Queries:
    """Some queries: their distinct terms, and each query's terms (as positions there) with repeats."""

    names: pa.ChunkedArray
    terms: np.ndarray
    columns: list[np.ndarray]
    repeats: list[np.ndarray]


@dataclass
class Corpus:
    """Documents with terms, all their terms with repeats, and each query term's weight."""

    documents: int
    terms: int
    weights: np.ndarray


def _collected(queries: DataFrame) -> Queries:
    table = queries.toArrow().combine_chunks()
    hashes, bounds = np.zeros(0, np.uint64), np.zeros(1, np.int64)
    if table.num_rows:
        words = split_words(*column_bytes(table.column("text").combine_chunks()))
        hashes, bounds = words.hashes, words.bounds
    terms, ids = np.unique(hashes, return_inverse=True)
    held = [np.unique(ids[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return Queries(table.column("item_id"), terms, [c for c, _ in held], [n for _, n in held])


@dataclass
class Vectors:
    """Query terms of some documents: row by row, how often each holds which, and its number of terms."""

    row: np.ndarray
    term: np.ndarray
    tf: np.ndarray
    size: np.ndarray


def _vectors(text: pa.Array, terms: np.ndarray) -> Vectors:
    words = split_words(*column_bytes(text))
    at = np.minimum(np.searchsorted(terms, words.hashes), max(len(terms) - 1, 0))
    hit = np.flatnonzero(terms[at] == words.hashes) if len(terms) else np.zeros(0, np.int64)
    cells, tf = np.unique(words.text_of_word()[hit] * max(len(terms), 1) + at[hit], return_counts=True)
    return Vectors(cells // max(len(terms), 1), cells % max(len(terms), 1), tf, np.diff(words.bounds))


def _corpus(docs: DataFrame, shared, n_terms: int) -> Corpus:
    """Count documents, terms and the documents that hold each query term, in one pass."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, total = np.zeros(n_terms, np.int64), 0, 0
        for batch in batches:
            for part in blocks(batch, "text"):
                found = _vectors(part.column("text"), shared.value.terms)
                holding += np.bincount(found.term, minlength=n_terms)
                documents += int((found.size > 0).sum())
                total += int(found.size.sum())
        used = np.flatnonzero(holding)
        yield pa.record_batch({"term": np.append(used, [-2, -1]), "n": np.append(holding[used], [documents, total])})

    sums = dict(docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect())
    documents, total = sums.pop(-2, 0), sums.pop(-1, 0)
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * sums.get(i, 0) + 1))) for i in range(n_terms)], np.int64)
    return Corpus(documents, total, weights)


class Searched:
    """The best documents that a task has found so far for every query."""

    def __init__(self, queries: Queries, corpus: Corpus, found: int, bucket: int):
        self.columns, self.found, self.corpus, self.bucket = queries.columns, found, corpus, bucket
        self.n_terms = len(queries.terms)
        self.factors = [corpus.weights[c] * n for c, n in zip(queries.columns, queries.repeats, strict=True)]
        self.scores = [np.zeros(0, np.int64) for _ in self.columns]
        self.ids = [np.zeros(0, np.int64) for _ in self.columns]

    def add(self, doc_ids: np.ndarray, vectors: Vectors) -> None:
        """Search some more documents."""
        if not len(vectors.row):
            return
        m = 100 - BY_LENGTH + BY_LENGTH * vectors.size * self.corpus.documents // self.corpus.terms
        impact = 1_000_000_000 * vectors.tf // (1000 * vectors.tf + 8 * m[vectors.row])
        square = np.bincount(vectors.row, impact.astype(float) ** 2, len(doc_ids))
        order = np.argsort(-square, kind="stable")
        order = order[: np.count_nonzero(square)]
        longest = np.sqrt(square[order[:: self.bucket]])
        start = np.searchsorted(vectors.row, np.arange(len(doc_ids) + 1))
        by_term = np.argsort(vectors.term, kind="stable")
        postings = np.searchsorted(vectors.term[by_term], np.arange(self.n_terms + 1))
        partial, used, factor = np.zeros(len(doc_ids)), np.zeros(len(doc_ids)), np.zeros(self.n_terms, np.int64)
        for q, (columns, factors) in enumerate(zip(self.columns, self.factors, strict=True)):
            if not factors.any():
                continue
            length = np.sqrt((factors.astype(float) ** 2).sum())
            if longest[0] * length * SLACK < self.least(q):
                continue
            heavy = np.argsort(-factors, kind="stable")[:HEAVIEST]
            partial[:], used[:] = 0, 0
            for j in heavy:
                at = by_term[postings[columns[j]] : postings[columns[j] + 1]]
                partial[vectors.row[at]] += float(factors[j]) * impact[at]
                used[vectors.row[at]] += impact[at].astype(float) ** 2
            rest = np.sqrt((np.delete(factors, heavy).astype(float) ** 2).sum())
            bound = (partial + rest * np.sqrt(np.maximum(square - used, 0) + 1e-9 * square)) * SLACK
            factor[columns] = factors
            first, width = 0, self.bucket
            while first < len(order) and longest[first // self.bucket] * length * SLACK >= self.least(q):
                docs = order[first : first + width]
                docs = docs[bound[docs] >= self.least(q)]
                if len(docs):
                    n = start[docs + 1] - start[docs]
                    ends = np.cumsum(n)
                    cells = np.repeat(start[docs] - ends + n, n) + np.arange(ends[-1])
                    self._keep(q, doc_ids[docs], np.add.reduceat(factor[vectors.term[cells]] * impact[cells], ends - n))
                first += width
                width *= 2  # by now the tenth-best score hardly rises
            factor[columns] = 0

    def least(self, q: int) -> int:
        """The score that a document must reach to be among the best: above 0 in any case."""
        return int(self.scores[q][-1]) if len(self.scores[q]) == self.found else 1

    def _keep(self, q: int, ids: np.ndarray, scores: np.ndarray) -> None:
        new = scores >= self.least(q)
        scores, ids = np.concatenate([self.scores[q], scores[new]]), np.concatenate([self.ids[q], ids[new]])
        best = np.lexsort((ids, -scores))[: self.found]
        self.scores[q], self.ids[q] = scores[best], ids[best]


def search(docs: DataFrame, queries: DataFrame, found: int = FOUND) -> DataFrame:
    """The `found` best documents of `docs` (doc_id bigint, text) for each of `queries` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; equal scores are in order of doc_id.
    """
    spark = docs.sparkSession
    queries = queries.select("item_id", "text").where("text is not null").distinct()
    kind = queries.schema["item_id"].dataType.simpleString()
    size = queries.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = max(1, -(-size // QUERY_BYTES))
    last_id, bucket = np.iinfo(np.int64).max, BUCKET_DOCS

    def searched(k: int) -> DataFrame:
        part = _collected(queries.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k))
        shared = spark.sparkContext.broadcast(part)
        corpus = spark.sparkContext.broadcast(_corpus(docs, shared, len(part.terms)))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Searched(shared.value, corpus.value, found, bucket)
            for batch in batches:
                for texts in blocks(batch, "text"):
                    ids = texts.column("doc_id").fill_null(last_id).to_numpy()
                    best.add(ids, _vectors(texts.column("text"), shared.value.terms))
            at = np.repeat(np.arange(len(best.ids)), [len(x) for x in best.ids])
            ids = np.concatenate([np.zeros(0, np.int64), *best.ids])
            yield pa.record_batch(
                {
                    "query": pa.array(at + (k << 32)),
                    "item_id": shared.value.names.take(pa.array(at)).combine_chunks(),
                    "doc_id": pa.array(ids, mask=ids == last_id),
                    "score": np.concatenate([np.zeros(0, np.int64), *best.scores]),
                }
            )

        return docs.select("doc_id", "text").mapInArrow(find, f"query bigint, item_id {kind}, doc_id bigint, score bigint")

    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionAll, map(searched, range(passes))).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= found).select("item_id", "rank", "doc_id", "score")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item in `folder`."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return search(docs, benchmark)
