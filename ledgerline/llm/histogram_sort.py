"""Shards of near-equal bytes by histogram sort: find the splitters first, exchange once.

Documents are sorted by a 64-bit key: a fingerprint of the text above one of the doc_id,
so equal texts lie together and yet a text that fills a third of the data can be split.
Tasks count the exact bytes and rows below candidate boundaries; the driver narrows the
candidates, round by round, until each shard boundary is within `TOLERANCE` of its ideal
place. Only then do the documents move, once, to their range. The counts also give every
range its first slot, so slots are gapless without ranking a whole shard in one task.

A NULL text has no bytes. Every document weighs one byte more than its text. Rows that
repeat both doc_id and text have the same key and stay together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import written

SHARDS = 16
#: How far a shard's boundary may lie from its ideal place, as a part of a shard.
TOLERANCE = 0.005
#: Shards are sorted in ranges of about this many bytes, four at least.
RANGE_BYTES = 512 << 20
PROBES = 15
DOC_BITS = 24

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def _key():
    text = F.shiftleft(F.shiftrightunsigned(F.xxhash64("text"), DOC_BITS), DOC_BITS)
    return text.bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit((1 << DOC_BITS) - 1)))


def _size():
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def _counts(keyed: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows below each probe."""
    shared = keyed.sparkSession.sparkContext.broadcast(probes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = shared.value
        size, rows = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(edges, batch.column("key").to_numpy(), side="right")
            np.add.at(size, at, batch.column("size").to_numpy())
            rows += np.bincount(at, minlength=len(rows))
        used = np.flatnonzero(rows)
        yield pa.record_batch({"bin": used, "size": size[used], "n": rows[used]})

    found = keyed.mapInArrow(count, "bin bigint, size bigint, n bigint").groupBy("bin").agg(F.sum("size"), F.sum("n")).collect()
    size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
    for b, s, n in found:
        size[b], rows[b] = s, n
    shared.unpersist()
    return np.cumsum(size)[:-1], np.cumsum(rows)[:-1]


def find_splitters(keyed: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray, int]:
    """Splitters of `keyed` (key, size: bigint), rows below each, and ranges per shard.

    A row belongs to the range whose splitters enclose its key, the lower one included.
    """
    total, rows = keyed.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    per_shard = max(4, -(-total // (shards * RANGE_BYTES)))
    ranges = shards * per_shard
    ideal = total * np.arange(1, ranges) / ranges
    # Boundaries inside a shard only balance tasks; a quarter of a range is close enough.
    allowed = np.where(np.arange(1, ranges) % per_shard == 0, tolerance * total / shards, total / ranges / 4)
    low, high = np.full(len(ideal), LOWEST, object), np.full(len(ideal), HIGHEST, object)
    low_bytes, high_bytes = np.zeros(len(ideal)), np.full(len(ideal), float(total))
    low_rows, high_rows = np.zeros(len(ideal), np.int64), np.full(len(ideal), rows)
    while True:
        near_low = ideal - low_bytes <= high_bytes - ideal
        off = np.where(near_low, ideal - low_bytes, high_bytes - ideal)
        open_ = np.flatnonzero((off > allowed) & (high_rows - low_rows > 1) & (high - low > 1))
        if not len(open_):
            break
        probes = set()
        for i in open_:
            width = high[i] - low[i]
            # Boundaries between texts are tried before those that split the copies of one text.
            unit = 1 << DOC_BITS if width > 1 << (DOC_BITS + 1) else 1
            inner = {low[i] + width * k // (PROBES + 1) for k in range(1, PROBES + 1)}
            probes |= {p for x in inner if low[i] < (p := x // unit * unit) < high[i]}
        probes = np.array(sorted(probes), np.int64)
        size, below = _counts(keyed, probes)
        for i in open_:
            inside = np.flatnonzero((probes > low[i]) & (probes < high[i]))
            cut = inside[0] + int(np.searchsorted(size[inside], ideal[i], side="right"))
            if cut > inside[0]:
                low[i], low_bytes[i], low_rows[i] = int(probes[cut - 1]), size[cut - 1], below[cut - 1]
            if cut <= inside[-1]:
                high[i], high_bytes[i], high_rows[i] = int(probes[cut]), size[cut], below[cut]
    splitters = np.where(near_low, low, high).astype(np.int64)
    return splitters, np.where(near_low, low_rows, high_rows), per_shard


def shard_documents(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """`docs` with shard (0 to shards - 1) and slot (0, 1, ... within the shard, in key order).

    Columns of `docs` named shard or slot are replaced. An empty table gives an empty result.
    """
    keyed = written(docs.select(_key().alias("key"), _size().alias("size")), "keys")
    splitters, below, per_shard = find_splitters(keyed, shards, tolerance)
    below = np.concatenate([[0], below])
    first = below - np.repeat(below[::per_shard], per_shard)
    shared = docs.sparkSession.sparkContext.broadcast((splitters, first))

    @F.pandas_udf("range int, first long")
    def place(key: pd.Series) -> pd.DataFrame:
        edges, firsts = shared.value
        at = np.searchsorted(edges, key.to_numpy(), side="right")
        return pd.DataFrame({"range": at.astype(np.int32), "first": firsts[at]})

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]).alias("row"), F.col("doc_id").alias("id"), _key().alias("key"))
    rows = rows.withColumn("place", place("key")).select("row", "id", "key", "place.*")
    within = Window.partitionBy("range").orderBy("key", "id")
    return rows.withColumn("slot", F.col("first") + F.row_number().over(within) - 1).select(
        "row.*", F.floor(F.col("range") / per_shard).cast("int").alias("shard"), "slot"
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document in `folder` to its shard, and list what the shards hold: each
    document's shard and slot, with the size and checksum of the text stored there."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    stored = written(shard_documents(docs), "shards", partition_by="shard")
    return stored.select(
        "doc_id",
        _size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
