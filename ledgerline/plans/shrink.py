"""A smaller but complete snapshot: a random share of the orders with all that belongs to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.dedupe import distinct_lines, distinct_orders
from ledgerline.operators.sampling import first_by_digest
from ledgerline.sources.schema import SNAPSHOT_TABLES
from ledgerline.sources.snapshot import read_table, table_path

DEFAULT_SHARE, DEFAULT_SEED = 0.5, 42


def shrink_snapshot(spark: SparkSession, folder: str, target: str, share: float = DEFAULT_SHARE, seed=DEFAULT_SEED) -> DataFrame:
    """Write a snapshot with ``share`` of the orders of ``folder`` to the new folder ``target``.

    Kept are the orders that come first by seeded digest, every line of theirs, the customers they
    name, and the catalogue. Exact repeats are written once, values are unchanged. Returns per
    table its source_rows and kept_rows (repeats counted once) and the sum of the kept keys.
    """
    tables = {spec.name: read_table(spark, folder, spec.name).distinct() for spec in SNAPSHOT_TABLES}
    # Repeats are sought within each order id, so the joins below need not move the rows again.
    tables["order_headers"] = distinct_orders(read_table(spark, folder, "order_headers"))
    tables["order_lines"] = distinct_lines(read_table(spark, folder, "order_lines"))
    ids = read_table(spark, folder, "order_headers").select("sales_order_id").distinct()
    chosen = first_by_digest(ids, int(ids.count() * share), "sales_order_id", seed)
    headers = tables["order_headers"].join(chosen, "sales_order_id", "left_semi")
    headers.write.parquet(table_path(target, "order_headers"))
    headers = read_table(spark, target, "order_headers")
    ids, customers = headers.select("sales_order_id").distinct(), headers.select("customer_id").distinct()
    kept = tables | {
        "order_lines": tables["order_lines"].join(ids, "sales_order_id", "left_semi"),
        "customer_accounts": tables["customer_accounts"].join(customers, "customer_id", "left_semi"),
    }
    counts = []
    for name, rows in kept.items():
        if name != "order_headers":
            rows.select(*tables[name].columns).write.parquet(table_path(target, name))
        stored = read_table(spark, target, name)
        key_sum = F.coalesce(F.sum(F.col(stored.columns[0]).cast("decimal(19,0)")), F.lit(0)).cast("decimal(38,0)")
        sizes = tables[name].agg(F.count("*").alias("source_rows")), stored.agg(F.count("*").alias("kept_rows"), key_sum.alias("key_sum"))
        counts.append(sizes[0].join(sizes[1]).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts)


_SOURCES = [spec.name for spec in SNAPSHOT_TABLES]
_KEPT = {
    "order_headers": "sales_order_id IN (FROM chosen)",
    "order_lines": "sales_order_id IN (FROM chosen)",
    "customer_accounts": "customer_id IN (SELECT customer_id FROM order_headers WHERE sales_order_id IN (FROM chosen))",
}

# Reference SQL (DuckDB): source and kept rows of every table at the default share and seed.
SHRINK_SNAPSHOT_SQL = f"""
WITH ranked AS (
  SELECT sales_order_id, row_number() OVER (ORDER BY md5('{DEFAULT_SEED}:' || CAST(sales_order_id AS VARCHAR)) DESC, sales_order_id) AS place,
         count(*) OVER () AS n FROM (SELECT DISTINCT sales_order_id FROM order_headers)),
chosen AS (SELECT sales_order_id FROM ranked WHERE place <= floor(n * {DEFAULT_SHARE}))
""" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS source_rows, count(*) FILTER (WHERE {_KEPT.get(t, 'true')}) AS kept_rows, "
    f"CAST(COALESCE(sum({spec.column_names[0]}) FILTER (WHERE {_KEPT.get(t, 'true')}), 0) AS DECIMAL(38, 0)) AS key_sum "
    f"FROM (SELECT DISTINCT * FROM {t})"
    for t, spec in zip(_SOURCES, SNAPSHOT_TABLES, strict=True)
)
