"""The sales star: a line-grain fact and four dimensions.

The fact joins each order line to its order header to pick up the order's
date key, customer and territory; lines whose order is missing drop out,
lines naming unknown products stay (the product foreign-key check reports
them). The dimensions are thin conformed copies of the catalogue tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import date_key, date_key_window, line_total, sales_amount
from ledgerline.operators.dedupe import distinct_lines, distinct_orders

FACT_COLUMNS = [
    "sales_order_detail_id",
    "sales_order_id",
    "order_date_key",
    "customer_id",
    "territory_id",
    "product_id",
    "order_qty",
    "sales_amount",
]


def star_fact(
    headers: DataFrame,
    lines: DataFrame,
    date_keys: tuple[int, int] | None = None,
    deduplicate: bool = True,
    columns: list[str] | None = None,
) -> DataFrame:
    """One row per order line that has an order, with the order's keys and the line's amount.

    Both inputs are de-duplicated on their keys with the order id as the
    shuffle key, so the join reuses that partitioning: one exchange per table.
    With ``date_keys`` = (lo, hi) only orders whose date key is in that range
    are kept, filtered in the header scan before anything is shuffled.
    ``deduplicate=False`` is for tables whose keys are already unique (such as
    enlarged tables); when those are bucketed by order id the join then reads
    them co-partitioned, with no shuffle at all. ``columns`` limits the fact to
    the columns a caller needs, so unused header columns are not even read.
    """
    columns = list(columns or FACT_COLUMNS)
    if date_keys is not None:
        start, end = date_key_window(*date_keys)
        headers = headers.where((F.col("order_date") >= start) & (F.col("order_date") < end))
    header_cols = ["sales_order_id", "order_date"] + [
        c for c in ("customer_id", "territory_id") if c in columns
    ]
    line_cols = [
        "sales_order_id",
        "sales_order_detail_id",
        "product_id",
        "order_qty",
        "unit_price",
        "unit_price_discount",
    ]
    if deduplicate:
        headers = distinct_orders(headers, header_cols)
        lines = distinct_lines(lines, line_cols)
    orders = headers.select(
        "sales_order_id",
        date_key("order_date").alias("order_date_key"),
        *header_cols[2:],
    )
    order_lines = lines.select(
        "sales_order_detail_id",
        "sales_order_id",
        "product_id",
        "order_qty",
        sales_amount(line_total()).alias("sales_amount"),
    )
    return order_lines.join(orders, "sales_order_id", "inner").select(*columns)


def dim_product(
    products: DataFrame, subcategories: DataFrame, categories: DataFrame
) -> DataFrame:
    """One row per product with its subcategory and category names, kept exactly as stored.

    The catalogue tables are joined without hints: the planner broadcasts them
    only when their file-size estimate is under its broadcast threshold.
    """
    sub = subcategories.select(
        "product_subcategory_id", "product_category_id", F.col("name").alias("subcategory")
    )
    cat = categories.select("product_category_id", F.col("name").alias("category"))
    sub_cat = sub.join(cat, "product_category_id", "left")
    return (
        products.select("product_id", "name", "product_subcategory_id")
        .join(sub_cat, "product_subcategory_id", "left")
        .select("product_id", "name", "subcategory", "category")
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    """One row per customer account: id, display name as stored, type and home territory."""
    return customers.select(
        "customer_id", F.col("display_name").alias("name"), "customer_type", "territory_id"
    )


def dim_territory(territories: DataFrame) -> DataFrame:
    """One row per sales territory with its country and region group."""
    return territories.select(
        "territory_id",
        F.col("name").alias("territory"),
        F.col("country_region_code").alias("country"),
        F.col("territory_group").alias("region"),
    )


def dim_date(headers: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last order date, both included.

    The day list is generated from the two bounds, so its size follows the
    time span of the orders, not their number.
    """
    bounds = headers.agg(
        F.to_date(F.min("order_date")).alias("lo"), F.to_date(F.max("order_date")).alias("hi")
    )
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select(
        date_key("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
    )


# Reference SQL (DuckDB) over the raw tables, used to test the Spark plans.
def star_fact_sql(headers: str = "order_headers", lines: str = "order_lines") -> str:
    """The fact over any header and line relations (table names or parenthesised queries)."""
    return f"""
SELECT l.sales_order_detail_id, l.sales_order_id,
       CAST(year(h.order_date) * 10000 + month(h.order_date) * 100 + day(h.order_date) AS INTEGER)
           AS order_date_key,
       h.customer_id, h.territory_id, l.product_id, l.order_qty,
       CAST(round(COALESCE(CAST(round(l.unit_price * (1 - l.unit_price_discount), 6)
                                AS DECIMAL(38, 6)) * l.order_qty, 0), 4) AS DECIMAL(19, 4))
           AS sales_amount
FROM (SELECT DISTINCT * FROM {lines}) AS l
JOIN (SELECT DISTINCT * FROM {headers}) AS h ON l.sales_order_id = h.sales_order_id
"""


STAR_FACT_SQL = star_fact_sql()

DIM_PRODUCT_SQL = """
SELECT p.product_id, p.name, s.name AS subcategory, c.name AS category
FROM products AS p
LEFT JOIN product_subcategories AS s ON p.product_subcategory_id = s.product_subcategory_id
LEFT JOIN product_categories AS c ON s.product_category_id = c.product_category_id
"""

DIM_CUSTOMER_SQL = """
SELECT customer_id, display_name AS name, customer_type, territory_id FROM customer_accounts
"""

DIM_TERRITORY_SQL = """
SELECT territory_id, name AS territory, country_region_code AS country, territory_group AS region
FROM sales_territories
"""

DIM_DATE_SQL = """
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
       CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day
FROM (SELECT unnest(generate_series(CAST(min(order_date) AS DATE), CAST(max(order_date) AS DATE),
                                    INTERVAL 1 DAY)) AS d
      FROM order_headers)
"""
