"""Joins against dimension tables with a checked broadcast.

A dimension is broadcast only after a bounded count proves it holds at most
``max_rows`` rows; otherwise the join is left to the planner, which shuffles
both sides (and adaptive execution may still switch to a broadcast once it
has measured the real sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast without a shuffle: a few hundred thousand narrow
# rows fit comfortably in every executor's memory.
BROADCAST_MAX_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_hint(rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> str:
    """The hint for joining a table of ``rows`` rows: broadcast it if small, else sort and merge.

    For tables that the planner takes for smaller than they are, such as rows made by
    ``explode``: without a hint it would gather them on the driver to broadcast them.
    """
    return "broadcast" if rows <= max_rows else "merge"


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``fact`` to ``dim``, broadcasting ``dim`` only when its size is proven small."""
    if fits_broadcast(dim, max_rows):
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)
