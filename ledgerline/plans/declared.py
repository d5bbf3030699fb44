"""Tables stored under their declared types, lengths, ranges and required columns.

The catalog table has VARCHAR(n) columns, so Spark itself checks lengths on any INSERT. It would cut
blanks at the end of an over-long value to make it fit, though, and checks neither ranges nor
required columns. ``append_declared`` therefore tests every rule while the rows are written: one
broken row fails the write and none is added.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.constraints import any_rule_broken
from ledgerline.plans.enlarged_checks import any_rule_sql
from ledgerline.plans.typed import conform
from ledgerline.sources import catalog
from ledgerline.sources.schema import ORDER_HEADERS, ORDER_LINES, TableSpec

BROKEN_RULE = "breaks a declared rule"
#: What a refused write says: our own check, or the table's check of lengths, which may come first.
REFUSALS = (BROKEN_RULE, "EXCEED_LIMIT_LENGTH")


def create_declared(spark: SparkSession, spec: TableSpec, table: str, location: str) -> None:
    """Create the empty ``table`` with the columns that ``spec`` declares, in a new folder."""
    columns = [
        f"`{name}` {f'VARCHAR({spec.max_length[name]})' if name in spec.max_length else dtype.simpleString()}" for name, dtype in spec.columns
    ]
    catalog.drop_tables(spark, [table])
    spark.sql(f"CREATE TABLE {catalog.quote(table)} ({', '.join(columns)}) USING parquet LOCATION '{location}/{catalog.new_version()}'")


def append_declared(spark: SparkSession, rows: DataFrame, spec: TableSpec, table: str) -> None:
    """Append ``rows`` unless one breaks a declared rule; then the write fails and nothing is added."""
    message = F.lit(f"{table}: a row {BROKEN_RULE}")
    checked = conform(rows, spec).where(F.when(any_rule_broken(spec), F.raise_error(message).cast("boolean")).otherwise(True))
    checked.write.insertInto(table)


def store_declared(spark: SparkSession, rows: DataFrame, spec: TableSpec, namespace: str, location: str) -> tuple[str, int, int, int, bool | None]:
    """Store the valid ``rows`` as table ``spec.name``, the others as ``<name>_set_aside``.

    Then tries to add the rows set aside. Returns the table's name, source rows, rows set
    aside, stored rows, and whether that last write was refused (None without such rows).
    """
    table = f"{namespace}.{spec.name}"
    create_declared(spark, spec, table, f"{location}/{spec.name}")
    append_declared(spark, rows.where(~any_rule_broken(spec)), spec, table)
    aside = catalog.replace_table(spark, rows.where(any_rule_broken(spec)), f"{table}_set_aside", f"{location}/{spec.name}_set_aside")
    n_aside, refused = aside.count(), None
    if n_aside:
        try:
            append_declared(spark, aside, spec, table)
            refused = False
        except PySparkException as error:
            if not any(reason in str(error) for reason in REFUSALS):
                raise
            refused = True
    return spec.name, rows.count(), n_aside, spark.table(table).count(), refused


def store_declared_orders(spark: SparkSession, headers: DataFrame, lines: DataFrame, namespace: str, location: str) -> DataFrame:
    """Store both order tables (without exact repeats) under their declared rules."""
    catalog.create_namespace(spark, namespace, location)
    result = [store_declared(spark, rows, spec, namespace, location) for rows, spec in [(headers, ORDER_HEADERS), (lines, ORDER_LINES)]]
    return spark.createDataFrame(result, "table_name string, source_rows bigint, set_aside_rows bigint, stored_rows bigint, refused boolean")


def _stored_sql(spec: TableSpec) -> str:
    return (
        f"SELECT '{spec.name}' AS table_name, count(*) AS source_rows, count(*) FILTER (WHERE b) AS set_aside_rows, "
        f"count(*) FILTER (WHERE NOT b) AS stored_rows, CASE WHEN count(*) FILTER (WHERE b) > 0 THEN true END AS refused "
        f"FROM (SELECT COALESCE({any_rule_sql(spec)}, false) AS b FROM (SELECT DISTINCT * FROM {spec.name}))"
    )


# Reference SQL (DuckDB): rows with and without a broken column rule.
STORE_DECLARED_ORDERS_SQL = reduce(lambda a, b: f"{a}\nUNION ALL\n{b}", map(_stored_sql, [ORDER_HEADERS, ORDER_LINES]))
