"""Bring a stored star up to date with the source rows changed since its last load.

Only changed orders, changed lines and the rows that belong to them are joined. New star
rows are added as new files; a table is rewritten only if a row it already holds changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.joins import join_dimension
from ledgerline.plans import star, star_versions, warehouse
from ledgerline.sources import catalog

TABLE_KEYS = {
    "dim.date": "date_key",
    "dim.customer": "customer_id",
    "dim.product": "product_id",
    "dim.sales_territory": "territory_id",
    "fact.sales": "sales_order_detail_id",
}


def before(rows: DataFrame, since: str) -> DataFrame:
    """Rows last modified before ``since`` or at no known time."""
    return rows.where((F.col("modified_date") < F.lit(since)) | F.col("modified_date").isNull())


def changed(rows: DataFrame, since: str) -> DataFrame:
    return rows.where(F.col("modified_date") >= F.lit(since))


def of_orders(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The ``rows`` whose order is in ``chosen``; few ids go to the rows, not the other way round."""
    ids = chosen.select("sales_order_id").distinct()
    return join_dimension(rows, ids, "sales_order_id", "left_semi")


def changed_star_rows(tables: dict[str, DataFrame], since: str, dates: DataFrame) -> dict[str, DataFrame]:
    """The star rows that source rows changed at or after ``since`` lead to.

    A fact row is among them when its order, its line or both changed. ``dates`` is the
    stored date dimension: the days between it and new orders belong to the result.
    Products are few and take names from three tables, so all of them are given.
    """
    headers, lines = tables["order_headers"], tables["order_lines"]
    new_headers, new_lines = changed(headers, since), changed(lines, since)
    # Rows of unchanged orders are left out where they are read, before anything is shuffled.
    by_order = star.star_fact(new_headers, of_orders(lines, new_headers))
    by_line = star.star_fact(of_orders(before(headers, since), new_lines), new_lines)
    known = dates.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    known = known.select(F.explode(F.array("lo", "hi")).alias("order_date"))
    known = known.select(F.col("order_date").cast(headers.schema["order_date"].dataType))
    return {
        "dim.date": star.dim_date(changed(headers, since).select("order_date").unionByName(known)),
        "dim.customer": star.dim_customer(changed(tables["customer_accounts"], since)),
        "dim.product": star.dim_product(
            tables["products"], tables["product_subcategories"], tables["product_categories"]
        ),
        "dim.sales_territory": star.dim_territory(changed(tables["sales_territories"], since)),
        "fact.sales": by_order.unionByName(by_line),
    }


def merge_rows(spark: SparkSession, table: str, rows: DataFrame, key: str, location: str, scratch: str) -> int:
    """Add ``rows`` to ``table``, replacing stored rows of the same key; return how many keys are new.

    Rows that are stored already change nothing, so a merge can be repeated.
    """
    stored = spark.table(table)
    columns = stored.columns
    rows.select(*columns).write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    # Only stored rows with a changed key are compared, so the stored table need not be shuffled.
    touched = stored.join(rows.select(key), key, "left_semi")
    known = touched.select(F.col(key).alias("known_key"), F.struct(*columns).alias("known"))
    merged = rows.join(known, F.col(key) == F.col("known_key"), "left")
    merged = merged.where(~F.struct(*columns).eqNullSafe(F.col("known")))
    merged.select(*columns, F.col("known_key").isNull().alias("is_new")).write.parquet(f"{scratch}/fresh")
    fresh = spark.read.parquet(f"{scratch}/fresh")
    added, replaced = fresh.agg(F.count_if("is_new"), F.count_if(~F.col("is_new"))).first()
    fresh = fresh.select(*columns)
    if replaced:
        kept = stored.join(fresh.select(key), key, "left_anti").select(*columns)
        catalog.replace_table(spark, kept.unionByName(fresh), table, location)
    elif added:
        fresh.write.insertInto(table)
    return added


def update_star(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    since: str,
    location: str,
    fact_namespace: str = "fact",
    dim_namespace: str = "dim",
    versions: str | None = None,
) -> DataFrame:
    """Apply the rows of ``tables`` changed at or after ``since`` to the stored star.

    The star's keys stay declared and their violations are counted anew, as in
    ``warehouse.build_star``. ``location`` takes the new files of rewritten tables and must be
    a folder of this run. Returns table_name, rows_before, rows_added and rows_after.

    With ``versions``, the folder of the star's versions, an update that was stopped halfway is
    undone first, and readers see this one only once it has finished (see ``star_versions``).
    """
    if versions:
        star_versions.restore_star(spark, versions, f"{location}/restored", fact_namespace, dim_namespace)
    names = {n: warehouse.qualify(n, fact_namespace, dim_namespace) for n in TABLE_KEYS}
    rows_before = {n: spark.table(t).count() for n, t in names.items()}
    fresh = changed_star_rows(tables, since, spark.table(names["dim.date"]))
    # Violations do not stop an update: the keys are declared again below.
    catalog.drop_constraints(spark, names["fact.sales"])
    added = {
        n: merge_rows(spark, t, fresh[n], TABLE_KEYS[n], f"{location}/{t}", f"{location}/changes/{n}")
        for n, t in names.items()
    }
    warehouse.declare_star_keys(spark, fact_namespace, dim_namespace)
    if versions:
        star_versions.record_star(spark, versions, fact_namespace, dim_namespace)
    parts = [
        spark.table(t).agg(F.count("*").alias("rows_after")).select(
            F.lit(n).alias("table_name"),
            F.lit(rows_before[n]).cast("bigint").alias("rows_before"),
            F.lit(added[n]).cast("bigint").alias("rows_added"),
            "rows_after",
        )
        for n, t in names.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB): star rows of the source rows modified before a time, and of all.
def update_star_sql(since: str) -> str:
    sources = ["order_headers", "order_lines", "customer_accounts", "products", "sales_territories"]
    earlier = ",\n".join(f"old_{t} AS (SELECT * FROM {t} WHERE modified_date < TIMESTAMP '{since}')" for t in sources)
    counted = {
        "fact.sales": "(SELECT count(DISTINCT l.sales_order_detail_id) FROM {0}order_lines l SEMI JOIN {0}order_headers h USING (sales_order_id))",
        "dim.date": "(SELECT date_diff('day', min(order_date)::DATE, max(order_date)::DATE) + 1 FROM {0}order_headers)",
        "dim.customer": "(SELECT count(*) FROM {0}customer_accounts)",
        "dim.product": "(SELECT count(*) FROM {0}products)",
        "dim.sales_territory": "(SELECT count(*) FROM {0}sales_territories)",
    }
    rows = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, {c.format('old_')} AS b, {c.format('')} AS a" for t, c in counted.items())
    return f"WITH {earlier}\nSELECT table_name, b AS rows_before, a - b AS rows_added, a AS rows_after FROM ({rows})"


DEFAULT_SINCE = "2020-01-01 00:00:00"
UPDATE_STAR_SQL = update_star_sql(DEFAULT_SINCE)
REPORT_DURING_STAR_UPDATE_SQL = star_versions.report_during_star_update_sql(DEFAULT_SINCE)
