"""The fact stored three ways, lookups through sorted key copies, and what reads cost.

* unordered: the fact as produced;
* clustered: every column, ordered by order date key then customer;
* covering: only the report's columns, ordered by order date key then product.

The category report gives the same answer on each; the sorted layouts let a
date-range read skip files whose key range misses the range.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import order_number
from ledgerline.operators import layout as L
from ledgerline.operators.scalars import one_row
from ledgerline.plans.publish import kept_copy
from ledgerline.plans.reports import DEFAULT_HI, DEFAULT_LO, sales_by_category
from ledgerline.plans.star import STAR_FACT_SQL, star_fact
from ledgerline.sources import catalog

CLUSTER_KEYS = ["order_date_key", "customer_id"]
COVERING_KEYS = ["order_date_key", "product_id"]
YEAR = "order_year"
COVERING_INCLUDE = ["sales_amount", "order_qty"]

FACT_PRIMARY_KEY = ("pk_sales", "PRIMARY KEY (sales_order_detail_id)")


def layout_frame(fact: DataFrame, layout: str, num_files: int | None = None) -> DataFrame:
    """``fact`` arranged as the named layout, ready to be written."""
    if layout == "unordered":
        return fact
    if layout == "clustered":
        return L.clustered(fact, CLUSTER_KEYS, num_files, tiebreak=["sales_order_detail_id"])
    if layout == "covering":
        return L.clustered(
            L.covering(fact, COVERING_KEYS, COVERING_INCLUDE),
            COVERING_KEYS,
            num_files,
            tiebreak=COVERING_INCLUDE,
        )
    raise ValueError(f"unknown layout {layout}")


def store_layout(
    spark: SparkSession,
    fact: DataFrame,
    layout: str,
    table: str,
    location: str,
    num_files: int | None = None,
) -> DataFrame:
    """Write ``fact`` in the named layout as table ``table`` and refresh its statistics."""
    stored = catalog.replace_table(spark, layout_frame(fact, layout, num_files), table, location)
    keys = CLUSTER_KEYS if layout == "clustered" else COVERING_KEYS
    catalog.analyze_columns(spark, table, keys)
    return stored


def drop_layout(spark: SparkSession, table: str) -> None:
    """Drop a stored layout from the catalog; queries go back to the unordered table."""
    catalog.drop_tables(spark, [table])


def compare_layouts(
    spark: SparkSession,
    fact: DataFrame,
    products: DataFrame,
    namespace: str,
    location: str,
    lo: int,
    hi: int,
    num_files: int | None = None,
) -> DataFrame:
    """Run the category report on the three layouts; report agreement and rows read.

    The clustered and covering tables are dropped from the catalog afterwards
    and the primary key is declared again on the unordered fact.
    """
    tables = {name: f"{namespace}.fact_{name}" for name in ("unordered", "clustered", "covering")}
    stored = _store_layouts(spark, fact, tables, location, num_files)
    reports = {name: sales_by_category(df, products, lo, hi) for name, df in stored.items()}
    base = reports["unordered"]
    rows = []
    for name, report in reports.items():
        summary = report.agg(
            F.count(F.lit(1)).alias("result_rows"),
            F.sum("total_sales").cast("decimal(38,4)").alias("total_sales"),
            F.coalesce(F.sum("sales_count"), F.lit(0)).cast("bigint").alias("sales_count"),
        )
        differ = report.exceptAll(base).unionByName(base.exceptAll(report))
        same = differ.agg((F.count(F.lit(1)) == 0).alias("same_answer"))
        read = L.measured_scan(report, tables[name])["rows_read"]
        rows.append(
            one_row(summary, same).select(F.lit(name).alias("layout"), "*", F.lit(read).cast("bigint").alias("rows_read"))
        )
    result = spark.createDataFrame(
        [r.asDict() for r in reduce(DataFrame.unionByName, rows).collect()],
        "layout string, result_rows bigint, total_sales decimal(38,4), sales_count bigint, "
        "same_answer boolean, rows_read bigint",
    )
    for name in ("clustered", "covering"):
        drop_layout(spark, tables[name])
    catalog.record_constraint(spark, tables["unordered"], *FACT_PRIMARY_KEY)
    return result


def layout_read_costs(
    spark: SparkSession,
    fact: DataFrame,
    products: DataFrame,
    namespace: str,
    location: str,
    lo: int,
    hi: int,
    num_files: int | None = None,
) -> DataFrame:
    """Files and rows that the category report for a date range reads from each stored layout.

    One row per layout: files_total and rows_total of the table, files_read and
    rows_read as measured while the report ran, and rows_matching, the rows in range.
    """
    tables = {name: f"{namespace}.fact_{name}" for name in ("unordered", "clustered", "covering")}
    rows = []
    for name, stored in _store_layouts(spark, fact, tables, location, num_files).items():
        total = stored.agg(F.count(F.lit(1)), F.count_if(F.col("order_date_key").between(lo, hi))).first()
        read = L.measured_scan(sales_by_category(stored, products, lo, hi), tables[name])
        rows.append((name, len(stored.inputFiles()), read["files_read"], total[0], read["rows_read"], total[1]))
    return spark.createDataFrame(
        rows,
        "layout string, files_total bigint, files_read bigint, rows_total bigint, rows_read bigint, rows_matching bigint",
    )


def _store_layouts(spark, fact, tables, location, num_files) -> dict[str, DataFrame]:
    """Store the fact in every layout of ``tables``; the sorted ones are made from the stored unordered one."""
    stored = {}
    catalog.drop_constraints(spark, tables["unordered"])
    for name, table in tables.items():
        source = stored.get("unordered", fact)
        stored[name] = store_layout(spark, source, name, table, f"{location.rstrip('/')}/{name}", num_files)
    return stored


def rows_by_key(table: DataFrame, copy_root: str, key: str, value, copy_key=None, num_files: int | None = None) -> DataFrame:
    """Distinct rows of the stored ``table`` whose ``key`` equals ``value``, via a lookup copy.

    The copy tells which files hold a key value; only those that hold this one are read. It is
    sorted by key, written under ``copy_root`` at the first call, and again once the
    table's files change. ``copy_key`` computes the key if it is no column.
    """
    key_expr = copy_key if copy_key is not None else F.col(key)
    copy = _locators(table, copy_root, key_expr, key, num_files)
    # Repeated rows are exact copies: only the matching rows are de-duplicated.
    return L.located_rows(table, copy, key_expr, key, value).distinct()


def _locators(table: DataFrame, root: str, key_expr, key: str, num_files: int | None) -> DataFrame:
    path = f"{root.rstrip('/')}/files_by_{key}-{L.source_version(table)}"
    return kept_copy(table.sparkSession, path, lambda: L.clustered(L.locators(table, key_expr, key), [key], num_files, ["file"]))


def fact_by_year(headers: DataFrame, lines: DataFrame, root: str, lo: int, hi: int) -> DataFrame:
    """The fact rows of the years that the date keys ``lo`` to ``hi`` lie in, from a clustered copy.

    The copy is kept in a folder for each year under ``root``, in date-key and customer order, until
    the files of the order tables change. Other years' files are not even listed for reading.
    """

    def build() -> DataFrame:
        fact = star_fact(headers, lines)
        return layout_frame(fact.withColumn(YEAR, _year(F.col("order_date_key"))), "clustered")

    path = f"{root.rstrip('/')}/fact_by_year-{L.source_version(headers)}-{L.source_version(lines)}"
    stored = kept_copy(headers.sparkSession, path, build, partition_by=YEAR)
    return stored.where(F.col(YEAR).between(lo // 10_000, hi // 10_000)).drop(YEAR)


def _year(date_key: Column) -> Column:
    return F.floor(date_key / 10_000).cast("int")


def order_by_number(headers: DataFrame, copy_root: str, number: str) -> DataFrame:
    """The order whose order number ('SO' + id) equals ``number`` exactly."""
    found = rows_by_key(headers, copy_root, "sales_order_number", number, copy_key=order_number())
    return found.select("*", order_number().alias("sales_order_number"))


def orders_by_rowguid(headers: DataFrame, copy_root: str, guid: str) -> DataFrame:
    """Orders whose row GUID equals ``guid`` ignoring letter case (blanks still count)."""
    return rows_by_key(headers, copy_root, "rowguid_key", guid.lower(), copy_key=F.lower(F.col("rowguid")))


def compare_lookups(headers: DataFrame, lines: DataFrame, copy_root: str, customer_id: int, sales_person_id: int, number: str, guid: str, product_id: int) -> DataFrame:
    """Run the five lookups on stored tables with and without their copies.

    Returns per lookup its matching_rows, whether a filter over the whole table gives the same
    rows (same_answer), the table's files (files_total), those that hold a match
    (files_matching) and those that the lookup opened (files_read), as its scan counted them.
    """
    lookups = [
        ("orders_by_customer", headers, rows_by_key(headers, copy_root, "customer_id", customer_id), F.col("customer_id") == customer_id),
        ("orders_by_sales_person", headers, rows_by_key(headers, copy_root, "sales_person_id", sales_person_id), F.col("sales_person_id") == sales_person_id),
        ("order_by_number", headers, order_by_number(headers, copy_root, number).drop("sales_order_number"), order_number() == number),
        ("order_by_rowguid", headers, orders_by_rowguid(headers, copy_root, guid), F.lower("rowguid") == guid.lower()),
        ("lines_by_product", lines, rows_by_key(lines, copy_root, "product_id", product_id), F.col("product_id") == product_id),
    ]
    result = []
    for name, table, found, wanted in lookups:
        filtered = table.where(wanted)
        same = found.exceptAll(filtered.distinct()).isEmpty() and filtered.distinct().exceptAll(found).isEmpty()
        holding = filtered.select("_metadata.file_path").distinct().count()
        result.append((name, found.count(), same, len(table.inputFiles()), holding, L.measured_scan(found)["files_read"]))
    return table.sparkSession.createDataFrame(
        result, "lookup string, matching_rows bigint, same_answer boolean, files_total bigint, files_matching bigint, files_read bigint"
    )


# ----------------------------------------------------------- reference SQL (DuckDB)

ORDERS_BY_CUSTOMER_SQL = "SELECT DISTINCT * FROM order_headers WHERE customer_id = 11000"
ORDERS_BY_SALES_PERSON_SQL = "SELECT DISTINCT * FROM order_headers WHERE sales_person_id = 505"
ORDER_BY_NUMBER_SQL = """
SELECT DISTINCT *, 'SO' || CAST(sales_order_id AS VARCHAR) AS sales_order_number
FROM order_headers WHERE 'SO' || CAST(sales_order_id AS VARCHAR) = 'SO100000'
"""
LINES_BY_PRODUCT_SQL = "SELECT DISTINCT * FROM order_lines WHERE product_id = 877"
ORDER_BY_ROWGUID_SQL = """
SELECT DISTINCT * FROM order_headers
WHERE lower(rowguid) = (SELECT lower(rowguid) FROM order_headers ORDER BY sales_order_id LIMIT 1)
"""

COVERING_FACT_COPY_SQL = f"""
SELECT order_date_key, product_id, sales_amount, order_qty FROM ({STAR_FACT_SQL})
"""

SCAN_COST_SQL = f"""
SELECT count(*) AS segments_total,
       count(*) FILTER (WHERE hi >= {DEFAULT_LO} AND lo <= {DEFAULT_HI}) AS segments_touched,
       CAST(sum(n) AS BIGINT) AS rows_total,
       CAST(COALESCE(sum(n) FILTER (WHERE hi >= {DEFAULT_LO} AND lo <= {DEFAULT_HI}), 0) AS BIGINT)
           AS rows_touched,
       CAST(sum(m) AS BIGINT) AS rows_matching
FROM (SELECT order_date_key // 100 AS segment, min(order_date_key) AS lo, max(order_date_key) AS hi,
             count(*) AS n,
             count(*) FILTER (WHERE order_date_key BETWEEN {DEFAULT_LO} AND {DEFAULT_HI}) AS m
      FROM ({STAR_FACT_SQL}) GROUP BY 1)
"""
