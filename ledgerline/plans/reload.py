"""Replace a stored table load by load while its primary key stays in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.constraints import key_violation_count
from ledgerline.plans import typed, warehouse
from ledgerline.sources import catalog

#: Stored table -> name and columns of its primary key.
PRIMARY_KEYS = {
    "order_headers": ("pk_order_headers", ["sales_order_id"]),
    "order_lines": ("pk_order_lines", ["sales_order_id", "sales_order_detail_id"]),
}
WITH_COMPUTED_COLUMNS = {"order_headers": typed.typed_headers, "order_lines": typed.typed_lines}


def load_under_key(spark: SparkSession, rows: DataFrame, table: str, key: tuple[str, list[str]], location: str) -> tuple[int, bool, int, bool]:
    """Replace ``table`` by ``rows`` unless they break a recorded key.

    Returns the rows whose ``key`` is NULL or shared, whether the load was accepted, the rows
    stored afterwards and whether the key is recorded then.
    """
    name, columns = key
    violations = key_violation_count(rows, [F.col(c) for c in columns], True).first()["violations"]
    try:
        catalog.replace_table(spark, rows, table, location)
        accepted = True
    except catalog.KeyViolation:
        accepted = False
    return violations, accepted, spark.table(table).count(), name in catalog.declared_constraints(spark, table)


def reload_keyed_orders(spark: SparkSession, raw: dict[str, DataFrame], distinct: dict[str, DataFrame], namespace: str, location: str) -> DataFrame:
    """Put six loads into each order table: clean rows, more columns, repeats (with and without
    the key recorded), clean rows again with the key recorded anew, and repeats once more.

    ``raw`` and ``distinct`` hold the tables with and without exact repeats; both are read
    several times. Returns one row per table and load.
    """
    catalog.create_namespace(spark, namespace, location)
    result = []
    for name, key in PRIMARY_KEYS.items():
        table, folder = f"{namespace}.{name}", f"{location}/{name}"
        catalog.drop_tables(spark, [table])
        clean, wider = distinct[name], WITH_COMPUTED_COLUMNS[name](distinct[name])
        for number, rows in enumerate([clean, wider, raw[name], raw[name], clean, raw[name]], 1):
            if number == 4:
                catalog.drop_constraints(spark, table)
            violations, accepted, stored, keyed = load_under_key(spark, rows, table, key, folder)
            if number in (1, 5):
                keyed = warehouse.add_primary_key(spark, table, *key).first()["accepted"]
            result.append((name, number, violations, accepted, stored, keyed))
    return spark.createDataFrame(
        result, "table_name string, load_no int, violations bigint, accepted boolean, rows_stored bigint, keyed boolean"
    )


def _loads_sql(table: str, columns: list[str]) -> str:
    key = ", ".join(columns)
    broken = " OR ".join([f"count(*) OVER (PARTITION BY {key}) > 1", *[f"{c} IS NULL" for c in columns]])
    return f"""
    SELECT '{table}' AS table_name, load_no, v AS violations, ok AS accepted, CASE WHEN load_no IN (4) THEN n ELSE d END AS rows_stored,
           load_no <> 4 AS keyed
    FROM (SELECT load_no, n, d, CASE WHEN load_no IN (1, 2, 5) THEN 0 ELSE broken END AS v,
                 load_no IN (1, 2, 4, 5) OR broken = 0 AS ok
          FROM (SELECT count(*) AS n, count(*) FILTER (WHERE b) AS broken FROM (SELECT {broken} AS b FROM {table})),
               (SELECT count(*) AS d FROM (SELECT DISTINCT * FROM {table})),
               (SELECT unnest([1, 2, 3, 4, 5, 6]) AS load_no))"""


# Reference SQL (DuckDB): what the six loads must give where equal keys are only held by exact repeats.
RELOAD_KEYED_ORDERS_SQL = "\nUNION ALL".join(_loads_sql(table, columns) for table, (_, columns) in PRIMARY_KEYS.items())
