"""Token sequences in a shuffled training order, as fixed-stride binary shards.

Texts are encoded, ended by the vocabulary's free id and cut into sequences. A keyed
Feistel permutation gives every sequence its slot in the whole training run: it maps the
numbers below a power of four onto themselves, and a result beyond the last sequence is
permuted again until it falls inside (cycle-walking). No slot is stored or drawn, so any
reader can compute where a sequence went. Sequences then move once, to the shard of their
slot, where record k of a shard starts at byte k * stride: a run stopped at slot s goes on
there with one seek.

A NULL text gives no sequence, an empty one a sequence of the end id alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import written
from ledgerline.llm.tokens import Tokenizer, shared_vocabulary
from ledgerline.llm.words import blocks, column_bytes, mix
from ledgerline.session import scratch_dir

SEQUENCE_TOKENS = 512
SEQUENCES_PER_SHARD = 65_536
ROUNDS = 6


def permute(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """A permutation of 0 .. count - 1 that depends on `key`, applied to `numbers`."""
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % 2**64))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        out[walking] = (left << shift) | right
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


def _sequences(vocabulary, length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(vocabulary.value)
        for batch in batches:
            for part in blocks(batch, "text"):
                ids, bounds = tokenizer.texts(*column_bytes(part.column("text")))
                sizes = np.diff(bounds) + 1
                starts = np.cumsum(sizes) - sizes
                flat = np.full(sizes.sum(), tokenizer.end, np.uint16)
                flat[np.arange(len(ids)) + np.repeat(np.arange(len(sizes)), sizes - 1)] = ids
                count = -(-sizes // length)
                text = np.repeat(np.arange(len(sizes)), count)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
                first = starts[text] + piece * length
                last = np.minimum(first + length, (starts + sizes)[text])
                offsets = (np.append(first, last[-1:]) * 2).astype(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id").take(pa.array(text)),
                        "piece": pa.array(piece.astype(np.int32)),
                        "tokens": pa.Array.from_buffers(pa.binary(), len(text), [None, pa.py_buffer(offsets), pa.py_buffer(flat)]),
                    }
                )

    return cut


def placed_sequences(docs: DataFrame, key: int = 0, length: int = SEQUENCE_TOKENS, per_shard: int = SEQUENCES_PER_SHARD, vocabulary: str | None = None) -> DataFrame:
    """All sequences of `docs` with their places in the training order, not yet moved there.

    Returns doc_id, piece (0, 1, ... within the document), tokens (16-bit little-endian ids),
    slot (0 to the number of sequences - 1), shard and record (place within the shard).
    """
    spark = docs.sparkSession
    cut = _sequences(shared_vocabulary(spark, vocabulary), length)
    rows = docs.select("doc_id", "text").where(F.col("text").isNotNull()).mapInArrow(cut, "doc_id bigint, piece int, tokens binary")
    # The stored ids number the sequences of each task; one row per task turns them into one series.
    rows = written(rows.withColumn("id", F.monotonically_increasing_id()), "sequences", compression="zstd")
    tasks = rows.groupBy(F.shiftrightunsigned("id", 33).alias("task")).count().orderBy("task").collect()
    counts = np.array([t["count"] for t in tasks], np.int64)
    total = int(counts.sum())
    first = np.zeros(tasks[-1]["task"] + 1 if tasks else 1, np.int64)
    first[[t["task"] for t in tasks]] = np.cumsum(counts) - counts
    shared = spark.sparkContext.broadcast(first)

    @F.pandas_udf("long")
    def slot(ids: pd.Series) -> pd.Series:
        ids = ids.to_numpy()
        return pd.Series(permute(shared.value[ids >> 33] + (ids & ((1 << 33) - 1)), total, key))

    placed = rows.withColumn("slot", slot("id")).drop("id")
    return placed.withColumns({"shard": F.floor(F.col("slot") / per_shard).cast("int"), "record": (F.col("slot") % per_shard).cast("int")})


def stride(length: int = SEQUENCE_TOKENS) -> int:
    """Bytes of a record: the ids, filled up with zero bytes, and a line end."""
    return 2 * length + 1


def write_shards(sequences: DataFrame, folder: str, length: int = SEQUENCE_TOKENS) -> None:
    """Write each shard as one file folder/shard=<n>/part-*.txt of fixed-stride records.

    Spark's own writer commits whole shards, on any storage it can reach.
    """
    record = F.rpad(F.col("tokens"), F.lit(2 * length), F.lit(b"\0")).cast("string").alias("record")
    shards = sequences.repartitionByRange("shard").sortWithinPartitions("shard", "slot")
    shards.select(record, "shard").write.partitionBy("shard").text(folder)


def check_shards(sequences: DataFrame, folder: str, length: int = SEQUENCE_TOKENS) -> None:
    """Raise an error unless each shard in `folder` is one file with room for exactly its `sequences`.

    Only the files' sizes are read, not their contents.
    """
    files = sequences.sparkSession.read.format("binaryFile").load(folder)
    shard = F.regexp_extract("path", r"^.*/shard=(\d+)/", 1).cast("int")
    found = sorted(map(tuple, files.select(shard, "length").collect()))
    counts = sequences.groupBy("shard").count().collect()
    if found != sorted((r["shard"], r["count"] * stride(length)) for r in counts):
        raise RuntimeError(f"The shards in {folder} do not hold the sequences written to them")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token sequences of all documents in `folder` as shards, to a new folder of the
    shared checkpoint directory, and return them with their places there, once the files' sizes are checked."""
    sequences = placed_sequences(spark.read.parquet(f"{folder}/documents.parquet"))
    shards = scratch_dir(spark, "shards")
    write_shards(sequences, shards)
    check_shards(sequences, shards)
    return sequences
