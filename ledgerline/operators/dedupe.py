"""One row per key for tables whose repeated keys are exact copies.

Rows sharing an order header's or line's key are exact copies, so keeping
each distinct row of the *needed columns* (key included) is the same as
de-duplicating whole rows, while the scan still reads only those columns.
The rows are hash-partitioned by ``sales_order_id`` before the DISTINCT, so
the DISTINCT is a hash aggregate that needs no further exchange, and a later
join on the order id reuses the same partitioning.

``keep_once`` is for whole rows that are stored afterwards: it moves the keys, and
of the rows only those whose key occurs more than once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import fits_broadcast
from ledgerline.session import checkpoint_root

# Repeated keys (a few numbers each) that are sent to all tasks.
REPEATED_MAX_ROWS = 1_000_000


def _distinct(df: DataFrame, keys: list[str], columns: list[str] | None) -> DataFrame:
    cols = list(columns) if columns else list(df.columns)
    cols = [k for k in keys if k not in cols] + cols
    return df.select(*cols).repartition("sales_order_id").distinct()


def distinct_orders(headers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Order headers (the given columns, all by default) with repeated rows kept once."""
    return _distinct(headers, ["sales_order_id"], columns)


def distinct_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Order lines (the given columns, all by default) with repeated rows kept once."""
    return _distinct(lines, ["sales_order_id", "sales_order_detail_id"], columns)


def keep_once(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with rows that are equal in every column kept once.

    Rows whose ``keys`` no other row holds stay where they are. ``df`` is read several times.
    """
    checkpoint_root(df.sparkSession)
    counted = df.groupBy(*keys).agg(F.count("*").alias("rows")).where("rows > 1")
    repeated = counted.select(*[F.col(k).alias(f"repeated_{k}") for k in keys]).checkpoint()
    if not fits_broadcast(repeated, REPEATED_MAX_ROWS):
        return df.distinct()
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"repeated_{k}")) for k in keys])
    repeated = F.broadcast(repeated)
    return df.join(repeated, same, "left_anti").unionByName(df.join(repeated, same, "left_semi").distinct())
