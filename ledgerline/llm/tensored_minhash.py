"""Near-duplicate documents by MinHash tables whose keys pair two small hash collections.

1. A document is its set of distinct two-word shingles. Equal sets are compared once.
2. Two collections of `COLLECTION` short MinHash keys describe a set. Every key of the one
   is paired with every key of the other, so 48 MinHash values fill 144 tables. Two sets
   with similarity 0.8 meet in no table with a chance of about 1e-5, and far less above.
3. Where sets meet, two bits of each of the 48 values rule out pairs that can't be similar
   (a similar pair is lost with a chance of about 1e-6). The others connect sets to groups.
4. Inside every group the full shingle sets decide which documents are linked.

No pairs are stored, only one row per set and comparison block. A bucket or group that is
too large for one task is cut into chunks, and every two chunks meet in a task of their own.

Words are runs of characters other than ASCII white space, A-Z folded. A text of one word has
that word as its only shingle. NULL texts and texts without words are linked with nothing,
not even with each other. Rows that repeat a doc_id count as documents of that id. A row
without doc_id takes the least id it is linked with, or none.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.tables import whole_groups, written
from ledgerline.llm.words import NOT_BLANK, Words, blocks, column_bytes, distinct_per_text, mix, shingles, split_words

SHINGLE_WORDS = 2
#: Two sets are linked if 100 * shared shingles >= PERCENT * shingles of either.
PERCENT = 80
#: Keys of each collection, and MinHash values of each key.
COLLECTION, KEY_VALUES = 12, 2
VALUES = 2 * COLLECTION * KEY_VALUES
#: Sets of a bucket, and shingles of a group, that one task compares at once.
BUCKET_SETS, GROUP_SHINGLES = 16_384, 2_000_000

_SEEDS = np.random.default_rng(23).integers(1, 2**32, VALUES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_LOW_BITS = np.uint64(0x5555555555555555)


def fewest_equal(miss: float = 1e-6) -> int:
    """How many of the two-bit values must agree, so that a linked pair fails with a chance below `miss`."""
    agree = PERCENT / 100 + (1 - PERCENT / 100) / 4  # different values agree in two bits by chance
    below, n = 0.0, 0
    while (below := below + comb(VALUES, n) * agree**n * (1 - agree) ** (VALUES - n)) < miss:
        n += 1
    return n


def _shingle_sets(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words: Words = split_words(*column_bytes(text), NOT_BLANK)
    return distinct_per_text(*shingles(words, SHINGLE_WORDS))


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text its set's fingerprint and size, both key collections and the two-bit values."""
    for batch in batches:
        for part in blocks(batch, "text"):
            values, bounds = _shingle_sets(part.column("text"))
            sizes = np.diff(bounds)
            filled = sizes > 0
            starts = bounds[:-1][filled]
            prints = np.zeros(len(sizes), np.uint64)
            minima = np.zeros((len(starts), VALUES), np.uint64)
            if len(starts):
                prints[filled] = np.add.reduceat(mix(values), starts)
                low = (values >> np.uint64(32)).astype(np.uint32)
                for j, seed in enumerate(_SEEDS):
                    minima[:, j] = np.minimum.reduceat((low ^ seed) * seed, starts)
            pairs = minima[:, 0::2] << np.uint64(32) | minima[:, 1::2]
            keys = mix(pairs + np.arange(1, VALUES // 2 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            two_bits = (mix(minima) >> np.uint64(62)).reshape(-1, 2, VALUES // 2)
            packed = np.zeros((len(sizes), 2), np.uint64)
            packed[filled] = (two_bits << np.arange(0, VALUES, 2, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)
            ends = np.concatenate([[0], np.cumsum(filled * COLLECTION)]).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": part.column("doc_id"),
                    "text_id": part.column("text_id"),
                    "set_id": pa.array(prints.view(np.int64), mask=~filled),
                    "n_shingles": sizes,
                    "left": pa.ListArray.from_arrays(ends, keys[:, :COLLECTION].ravel().view(np.int64)),
                    "right": pa.ListArray.from_arrays(ends, keys[:, COLLECTION:].ravel().view(np.int64)),
                    "bits_0": packed[:, 0].view(np.int64),
                    "bits_1": packed[:, 1].view(np.int64),
                }
            )


def _meeting(chunks: Column, of: Column) -> Column:
    """One row for every block in which the chunk of `of` meets a chunk of its bucket, itself included."""
    mine = F.pmod(F.xxhash64(of), chunks)
    return F.explode(F.transform(F.sequence(F.lit(0).cast("long"), chunks - 1), lambda k: F.least(k, mine) * chunks + F.greatest(k, mine)))


def _connected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that connect the sets of each bucket which may be similar.

    Every round, one set of each bucket is compared with those that nothing has reached yet:
    a reached one if there is any, so its own neighbours are found before a new group starts.
    """
    least = fewest_equal()
    for table in whole_groups(batches, ["key", "block"]):
        sets = table.column("set_id").to_numpy()
        bits = [table.column(c).to_numpy().view(np.uint64) for c in ("bits_0", "bits_1")]
        key, block = table.column("key").to_numpy(), table.column("block").to_numpy()
        bucket = np.cumsum(np.concatenate([[True], (key[1:] != key[:-1]) | (block[1:] != block[:-1])])) - 1
        turn = np.arange(len(sets)) + len(sets)  # reached sets move ahead of all others
        rows, found = np.arange(len(sets)), []
        while len(rows):
            first = np.flatnonzero(np.concatenate([[True], bucket[rows[1:]] != bucket[rows[:-1]]]))
            size = np.diff(np.append(first, len(rows)))
            chosen = np.minimum.reduceat(turn[rows], first) % len(sets)
            pivot = np.repeat(chosen, size)
            new = (turn[rows] >= len(sets)) & (rows != pivot)
            a, b = pivot[new], rows[new]
            differ = np.zeros(len(a), np.uint8)
            for part in bits:
                x = part[a] ^ part[b]
                differ += np.bitwise_count((x | x >> np.uint64(1)) & _LOW_BITS)
            near = VALUES - differ.astype(np.int64) >= least
            found.append((sets[a[near]], sets[b[near]]))
            turn[b[near]] -= len(sets)
            rest = rows != pivot
            waiting = np.add.reduceat((rest & (turn[rows] >= len(sets))).astype(np.int64), first) > 0
            rows = rows[rest & np.repeat(waiting, size)]
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        yield pa.record_batch({"a": a, "b": b})


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each set of a group's block, the set that its links lead to there, by full shingle sets."""
    for table in whole_groups(batches, ["root", "block"]):
        root, block = table.column("root").to_numpy(), table.column("block").to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], (root[1:] != root[:-1]) | (block[1:] != block[:-1]), [True]]))
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            group = table.slice(start, stop - start)
            group = group.take(np.unique(group.column("set_id").to_numpy(), return_index=True)[1])  # repeated rows once
            sets, shingles_of = [], []
            for batch in group.to_batches():
                for part in blocks(batch, "text"):
                    values, bounds = _shingle_sets(part.column("text"))
                    shingles_of += np.split(values, bounds[1:-1])
                    sets.append(part.column("set_id").to_numpy())
            sets = np.concatenate(sets)
            yield pa.record_batch({"a": sets, "b": sets[linked_sets(shingles_of)]})


def linked_sets(members: list[np.ndarray]) -> np.ndarray:
    """For each set of distinct values, an index that all sets connected with it by links share."""
    size = np.array([len(m) for m in members])
    order = np.argsort(size, kind="stable")
    size = size[order]
    bounds = np.concatenate([[0], np.cumsum(size)])
    names, ids = np.unique(np.concatenate([members[i] for i in order]), return_inverse=True)
    held, lead = np.zeros(len(names), np.int64), np.arange(len(order))
    for i in range(len(order) - 1):
        stop = int(np.searchsorted(size * PERCENT, size[i] * 100, side="right"))  # larger sets can't be linked
        if not (lead[i + 1 : stop] != lead[i]).any():
            continue
        held[ids[bounds[i] : bounds[i + 1]]] = 1
        shared = np.add.reduceat(held[ids[bounds[i + 1] : bounds[stop]]], bounds[i + 1 : stop] - bounds[i + 1])
        held[ids[bounds[i] : bounds[i + 1]]] = 0
        linked = np.flatnonzero(100 * shared >= PERCENT * (size[i] + size[i + 1 : stop] - shared)) + i + 1
        joined = np.unique(lead[np.append(linked, i)])
        if len(joined) > 1:
            lead[np.isin(lead, joined)] = joined[0]
    result = np.empty(len(order), np.int64)
    result[order] = order[lead]
    return result


def duplicate_components(docs: DataFrame) -> DataFrame:
    """Component of every document of `docs` (doc_id bigint, text string; others are ignored).

    Returns, per input row: doc_id, n_shingles (distinct ones), component_id (the least doc_id
    that a chain of links reaches, its own included) and kept (it is that document).
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    sketches = written(
        docs.mapInArrow(
            _sketched,
            "doc_id bigint, text_id bigint, set_id bigint, n_shingles bigint, left array<bigint>, right array<bigint>, bits_0 bigint, bits_1 bigint",
        ),
        "sketches",
    )
    # The least id names all documents of a set, and one of their texts is compared for all.
    alike = [F.first(c).alias(c) for c in ("n_shingles", "left", "right", "bits_0", "bits_1")]
    sets = sketches.where("set_id is not null").groupBy("set_id")
    sets = written(sets.agg(F.min("doc_id").alias("first_doc"), F.min(F.struct("doc_id", "text_id")).alias("text_of"), *alike), "sets")

    keys = sets.select("set_id", "right", F.explode("left").alias("one")).select("set_id", "one", F.explode("right").alias("other"))
    keys = keys.select("set_id", F.col("one").bitwiseXOR(F.col("other")).alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = keys.join(shared, "key").join(sets.select("set_id", "bits_0", "bits_1"), "set_id")
    met = met.select("key", "set_id", "bits_0", "bits_1", _meeting(F.ceil(F.col("n") / BUCKET_SETS), F.col("set_id")).alias("block"))
    edges = met.repartition("key", "block").sortWithinPartitions("key", "block").mapInArrow(_connected, "a bigint, b bigint")
    groups = written(
        connected_components(edges).withColumnRenamed("node", "set_id").join(sets.select("set_id", "text_of", "n_shingles"), "set_id"),
        "groups",
    )

    chunks = groups.groupBy("root").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("chunks"))
    texts = docs.withColumn("text_of", F.struct("doc_id", "text_id")).join(groups.join(chunks, "root"), "text_of")
    texts = texts.select("root", "set_id", "text", _meeting(F.col("chunks"), F.col("set_id")).alias("block"))
    links = texts.repartition("root", "block").sortWithinPartitions("root", "block").mapInArrow(_verified, "a bigint, b bigint")
    linked = connected_components(links).withColumnRenamed("node", "set_id")

    named = written(linked.join(sets.select("set_id", "first_doc"), "set_id"), "linked")
    least = named.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    component = sets.select("set_id", "first_doc").join(named.join(least, "root").select("set_id", "component_id"), "set_id", "left")
    component = component.select("set_id", F.coalesce("component_id", "first_doc").alias("component_id"))
    result = sketches.select("doc_id", "set_id", "n_shingles").join(component, "set_id", "left")
    component_id = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return result.select("doc_id", "n_shingles", component_id.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document in `folder`."""
    return duplicate_components(spark.read.parquet(f"{folder}/documents.parquet"))
