"""Append batches of rows to several keyed tables at once, or not at all.

A store is a folder. Its keys are recorded there when it is created, and every batch is
checked against them and the rows already stored. An accepted batch is written to a folder
of its own and becomes visible, in all tables, when one row is added to the store's log:

    <root>/keys                      recorded keys of each table
    <root>/batches/<batch>/<table>   rows of one batch
    <root>/accepted                  log of the batches that readers see
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.joins import join_dimension
from ledgerline.plans.publish import new_version
from ledgerline.session import checkpoint_root

Keys = dict[str, list[list[str]]]


def create_store(spark: SparkSession, root: str, keys: Keys) -> None:
    """Start an empty store whose tables (the names in ``keys``) have these unique, non-NULL keys."""
    rows = [(table, columns) for table, listed in keys.items() for columns in listed]
    recorded = spark.createDataFrame(rows, "table_name string, key_columns array<string>")
    recorded.coalesce(1).write.json(f"{root}/keys")
    spark.createDataFrame([], "batch string").write.json(f"{root}/accepted")


def recorded_keys(spark: SparkSession, root: str) -> Keys:
    keys: Keys = {}
    for row in spark.read.schema("table_name string, key_columns array<string>").json(f"{root}/keys").collect():
        keys.setdefault(row["table_name"], []).append(row["key_columns"])
    return keys


@dataclass(frozen=True)
class StoreView:
    """The batches accepted when the view was opened; all its tables hold exactly these."""

    spark: SparkSession
    root: str
    batches: tuple[str, ...]

    def table(self, name: str) -> DataFrame | None:
        """The stored rows of one table; None before the first batch."""
        return self.spark.read.parquet(*[f"{self.root}/batches/{b}/{name}" for b in self.batches]) if self.batches else None


def open_store(spark: SparkSession, root: str) -> StoreView:
    accepted = spark.read.schema("batch string").json(f"{root}/accepted").collect()
    return StoreView(spark, root, tuple(sorted(r[0] for r in accepted)))


def read_stored(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The rows of all accepted batches of one ``table``; None before the first one."""
    return open_store(spark, root).table(table)


def _shared_values(new: DataFrame, stored: DataFrame | None, columns: list[str]) -> DataFrame:
    """The values of ``columns`` that more than one row holds, at least one of them in ``new``.

    Rows are first compared by a number that stands for the value, so long texts are not moved.
    Only rows whose number meets another one are compared by the value itself.
    """
    text = any(kind == "string" for name, kind in new.dtypes if name in columns)
    names = {"__value": F.xxhash64(*columns)} if text else {f"__value_{i}": F.col(c) for i, c in enumerate(columns)}

    def named(rows: DataFrame) -> DataFrame:
        return rows.select(*columns).dropna().withColumns(names)

    met = named(new).groupBy(*names).agg(F.count("*").alias("__n")).where("__n > 1").select(*names)
    if stored is not None:
        met = met.unionByName(join_dimension(named(stored).select(*names), named(new).select(*names), list(names), "left_semi"))
    met = met.distinct().checkpoint()
    rows = join_dimension(named(new), met, list(names), "left_semi").select(*columns, F.lit(True).alias("__new"))
    if stored is not None:
        rows = rows.unionByName(join_dimension(named(stored), met, list(names), "left_semi").select(*columns, F.lit(False).alias("__new")))
    return rows.groupBy(*columns).agg(F.count("*").alias("__n"), F.bool_or("__new").alias("__new")).where("__n > 1 and __new").select(*columns)


def rows_breaking_keys(new: DataFrame, stored: DataFrame | None, keys: list[list[str]]) -> DataFrame:
    """The rows of ``new`` with a key that is NULL or held by another row, new or stored."""
    checkpoint_root(new.sparkSession)
    wanted = sorted({c for columns in keys for c in columns})
    rows, broken = new.select(*wanted), F.lit(False)
    for i, columns in enumerate(keys):
        shared = _shared_values(new, stored, columns).withColumn(f"shared_{i}", F.lit(True))
        rows = join_dimension(rows, shared, columns, "left")
        broken = reduce(lambda a, c: a | F.col(c).isNull(), columns, broken | F.col(f"shared_{i}").isNotNull())
    return rows.where(broken).select(*wanted)


def append_batch(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> tuple[dict[str, int], int]:
    """Add a batch to all tables of the store unless a row breaks a recorded key.

    Returns the batch's rows per table and the number of rows that break a key; the batch
    was accepted if that is 0. A refused batch stays invisible and later ones ignore it.
    """
    batch, keys = new_version(), recorded_keys(spark, root)
    counts, stored = [], open_store(spark, root)
    for name, df in tables.items():
        path = f"{root}/batches/{batch}/{name}"
        df.write.parquet(path, compression="zstd")
        new = spark.read.schema(df.schema).parquet(path)
        broken = rows_breaking_keys(new, stored.table(name), keys[name])
        counts.append(new.agg(F.lit(name).alias("table_name"), F.count("*").alias("n"), F.lit(0).alias("broken")))
        counts.append(broken.agg(F.lit(name).alias("table_name"), F.lit(0).alias("n"), F.count("*").alias("broken")))
    found = reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(F.sum("n"), F.sum("broken")).collect()
    violations = sum(r[2] for r in found)
    if not violations:
        spark.createDataFrame([(batch,)], "batch string").coalesce(1).write.mode("append").json(f"{root}/accepted")
    return {r[0]: r[1] for r in found}, violations


ORDER_KEYS: Keys = {
    "orders": [["sales_order_id"], ["rowguid"]],
    "lines": [["sales_order_id", "sales_order_detail_id"], ["rowguid"]],
}


def append_orders_by_year(spark: SparkSession, root: str, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Append orders and their lines to a new store at ``root``, one calendar year after the other.

    ``headers`` and ``lines`` hold no exact repeats. Lines without an order and orders without
    a date are in no batch. Returns per year the batch's rows, its violations, whether it was
    accepted, and the rows stored afterwards.
    """
    create_store(spark, root, ORDER_KEYS)
    headers = headers.withColumn("order_year", F.year("order_date")).where("order_year is not null")
    years = headers.select("sales_order_id", "order_year").distinct()
    # Stored by year once, so each batch reads only its own rows.
    incoming = {}
    for name, rows in [("orders", headers), ("lines", lines.join(years, "sales_order_id"))]:
        rows.write.partitionBy("order_year").parquet(f"{root}/incoming/{name}", compression="zstd")
        incoming[name] = spark.read.schema(rows.schema).parquet(f"{root}/incoming/{name}")
    stored, result = {"orders": 0, "lines": 0}, []
    for year in sorted(r[0] for r in years.select("order_year").distinct().collect()):
        batch = {name: rows.where(F.col("order_year") == year).drop("order_year") for name, rows in incoming.items()}
        sizes, violations = append_batch(spark, root, batch)
        if not violations:
            stored = {name: stored[name] + sizes[name] for name in stored}
        result.append((year, sizes["orders"], sizes["lines"], violations, not violations, stored["orders"], stored["lines"]))
    return spark.createDataFrame(
        result,
        "order_year int, order_rows bigint, line_rows bigint, violations bigint, accepted boolean, "
        "orders_stored bigint, lines_stored bigint",
    )
