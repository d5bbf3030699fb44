"""Intermediate tables and grouped streams shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.session import scratch_dir


def written(df: DataFrame, name: str, compression: str | None = None, partition_by: str | None = None) -> DataFrame:
    """Write `df` to a new folder of the shared checkpoint directory and read it back.

    Later steps then start from stored rows: nothing is computed twice, and a
    lost executor costs only the tasks it was running.
    """
    folder = scratch_dir(df.sparkSession, name)
    df.write.parquet(folder, compression=compression, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no group of equal `keys` is cut in two.

    Rows must arrive sorted by `keys`. At most one batch and one group are held.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch.slice(batch.num_rows - 1)
        same = np.ones(batch.num_rows, bool)
        for key in keys:
            same &= batch.column(key).to_numpy(zero_copy_only=False) == last.column(key)[0].as_py()
        start = int(np.argmax(same))  # first row of the group that may go on in the next batch
        if start or (held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys)):
            if start:
                held.append(batch.slice(0, start))
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def bytes_column(rows: np.ndarray) -> pa.Array:
    """A binary column with one value per row of a two-dimensional array."""
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])
