"""Validation of the raw order tables and of the star's keys.

Row-level checks list each offending row or key value; the summary jobs
count violations per rule so that a publish step can refuse bad data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import order_number
from ledgerline.operators import constraints as C
from ledgerline.operators.dedupe import distinct_lines, distinct_orders
from ledgerline.operators.joins import join_dimension
from ledgerline.plans.star import DIM_DATE_SQL, STAR_FACT_SQL
from ledgerline.sources.schema import ORDER_HEADERS, ORDER_LINES

# Names of the star's declared keys: (constraint, fact column, dimension column).
STAR_FOREIGN_KEYS = [
    ("fk_sales_date", "order_date_key", "date_key"),
    ("fk_sales_customer", "customer_id", "customer_id"),
    ("fk_sales_product", "product_id", "product_id"),
    ("fk_sales_territory", "territory_id", "territory_id"),
]
STAR_PRIMARY_KEY = "pk_sales"


def check_header_columns(headers: DataFrame) -> DataFrame:
    """(sales_order_id, column_name, rule) for every declared header column rule broken."""
    return C.column_rule_breaks(headers, ORDER_HEADERS, ["sales_order_id"])


def check_line_columns(lines: DataFrame) -> DataFrame:
    """(sales_order_detail_id, column_name, rule) for every declared line column rule broken."""
    return C.column_rule_breaks(lines, ORDER_LINES, ["sales_order_detail_id"])


def check_header_primary_key(headers: DataFrame) -> DataFrame:
    """Order ids that are NULL or held by more than one header row."""
    return C.primary_key_breaks(headers, ["sales_order_id"]).select(
        "sales_order_id", "occurrences", "reason"
    )


def check_line_primary_key(lines: DataFrame) -> DataFrame:
    """(order id, line id) keys with a NULL part or held by more than one line row."""
    return C.primary_key_breaks(lines, ["sales_order_id", "sales_order_detail_id"]).select(
        "sales_order_id", "sales_order_detail_id", "occurrences", "reason"
    )


def check_header_unique_keys(headers: DataFrame) -> DataFrame:
    """rowguid and order-number values held by more than one header row."""
    return C.unique_breaks(headers, F.col("rowguid"), "rowguid").unionByName(
        C.unique_breaks(headers, order_number("sales_order_id"), "sales_order_number")
    )


def check_line_unique_rowguid(lines: DataFrame) -> DataFrame:
    """Line rowguid values held by more than one line row."""
    return (
        C.unique_breaks(lines, F.col("rowguid"), "rowguid")
        .select(F.col("key_value").alias("rowguid"), "occurrences")
    )


def _key_rule(df: DataFrame, table: str, rule: str, keys, null_breaks: bool) -> DataFrame:
    return C.key_violation_count(df, keys, null_breaks).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule_name"), "violations"
    )


def _rule_counts(df: DataFrame, spec) -> DataFrame:
    return C.column_rule_counts(df, spec).select(
        F.lit(spec.name).alias("table_name"), "rule_name", "violations"
    )


def validate_order_tables(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Violations per declared rule of both raw tables; rules with none show 0."""
    parts = [
        _rule_counts(headers, ORDER_HEADERS),
        C.id_and_number_violations(headers).selectExpr(
            "stack(2, 'order_headers', 'primary_key', primary_key, "
            "'order_headers', 'unique:sales_order_number', unique_number) "
            "AS (table_name, rule_name, violations)"
        ),
        _key_rule(headers, "order_headers", "unique:rowguid", [F.col("rowguid")], False),
        _rule_counts(lines, ORDER_LINES),
        _key_rule(
            lines,
            "order_lines",
            "primary_key",
            [F.col("sales_order_id"), F.col("sales_order_detail_id")],
            True,
        ),
        _key_rule(lines, "order_lines", "unique:rowguid", [F.col("rowguid")], False),
    ]
    return reduce(DataFrame.unionByName, parts)


def orphan_order_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct order lines whose order id matches no order header."""
    return (
        distinct_lines(lines, ["sales_order_detail_id", "sales_order_id", "product_id", "order_qty"])
        .join(headers.select("sales_order_id"), "sales_order_id", "left_anti")
        .select("sales_order_detail_id", "sales_order_id", "product_id", "order_qty")
    )


def orders_without_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct order headers that have no order line."""
    return (
        distinct_orders(headers, ["sales_order_id", "order_date", "status", "customer_id"])
        .join(lines.select("sales_order_id"), "sales_order_id", "left_anti")
        .select("sales_order_id", "order_date", "status", "customer_id")
    )


def lines_with_unknown_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct order lines whose product id matches no product."""
    cols = ["sales_order_detail_id", "sales_order_id", "product_id", "order_qty", "unit_price"]
    return join_dimension(
        distinct_lines(lines, cols), products.select("product_id"), "product_id", "left_anti"
    ).select(*cols)


def check_fact_foreign_keys(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_territory: DataFrame,
) -> DataFrame:
    """One row per fact row and foreign key whose non-NULL value has no dimension row."""
    dims = {
        "fk_sales_date": dim_date,
        "fk_sales_customer": dim_customer,
        "fk_sales_product": dim_product,
        "fk_sales_territory": dim_territory,
    }
    keys = [(name, fact_col, dims[name], dim_col) for name, fact_col, dim_col in STAR_FOREIGN_KEYS]
    return C.foreign_key_breaks(fact, keys, "sales_order_detail_id")


def validate_star_keys(fact: DataFrame, fk_breaks: DataFrame) -> DataFrame:
    """Violations of the fact's primary key and four foreign keys; always five rows."""
    spark = fact.sparkSession
    pk = C.key_violation_count(fact, [F.col("sales_order_detail_id")], True).select(
        F.lit(STAR_PRIMARY_KEY).alias("constraint_name"), "violations"
    )
    names = spark.createDataFrame([(n,) for n, _, _ in STAR_FOREIGN_KEYS], "constraint_name string")
    counts = fk_breaks.groupBy("constraint_name").agg(F.count(F.lit(1)).alias("violations"))
    fks = names.join(counts, "constraint_name", "left").select(
        "constraint_name", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")
    )
    return pk.unionByName(fks)


# ----------------------------------------------------------- reference SQL (DuckDB)


def _breaks_sql(spec, key: str) -> str:
    parts = [
        f"SELECT DISTINCT {key}, '{c}' AS column_name, 'not_null' AS rule FROM {spec.name} WHERE {c} IS NULL"
        for c in spec.required
    ]
    parts += [
        f"SELECT DISTINCT {key}, '{c}', 'max_length' FROM {spec.name} WHERE length({c}) > {n}"
        for c, n in spec.max_length.items()
    ]
    parts += [
        f"SELECT DISTINCT {key}, '{c}', 'range' FROM {spec.name} WHERE {c} NOT BETWEEN {lo} AND {hi}"
        for c, (lo, hi) in spec.value_range.items()
    ]
    return "\nUNION\n".join(parts)


CHECK_HEADER_COLUMNS_SQL = _breaks_sql(ORDER_HEADERS, "sales_order_id")
CHECK_LINE_COLUMNS_SQL = _breaks_sql(ORDER_LINES, "sales_order_detail_id")

CHECK_HEADER_PRIMARY_KEY_SQL = """
SELECT sales_order_id, count(*) AS occurrences,
       CASE WHEN sales_order_id IS NULL THEN 'null' ELSE 'repeated' END AS reason
FROM order_headers GROUP BY sales_order_id
HAVING sales_order_id IS NULL OR count(*) > 1
"""

CHECK_LINE_PRIMARY_KEY_SQL = """
SELECT sales_order_id, sales_order_detail_id, count(*) AS occurrences,
       CASE WHEN sales_order_id IS NULL OR sales_order_detail_id IS NULL THEN 'null'
            ELSE 'repeated' END AS reason
FROM order_lines GROUP BY sales_order_id, sales_order_detail_id
HAVING sales_order_id IS NULL OR sales_order_detail_id IS NULL OR count(*) > 1
"""

CHECK_HEADER_UNIQUE_KEYS_SQL = """
SELECT 'rowguid' AS key_name, rowguid AS key_value, count(*) AS occurrences
FROM order_headers GROUP BY rowguid HAVING count(*) > 1
UNION ALL
SELECT 'sales_order_number', COALESCE('SO' || CAST(sales_order_id AS VARCHAR), '*** ERROR ***'),
       count(*)
FROM order_headers GROUP BY 2 HAVING count(*) > 1
"""

CHECK_LINE_UNIQUE_ROWGUID_SQL = """
SELECT rowguid, count(*) AS occurrences FROM order_lines GROUP BY rowguid HAVING count(*) > 1
"""


def _counts_sql(spec) -> list[str]:
    parts = [
        f"SELECT '{spec.name}' AS table_name, 'not_null:{c}' AS rule_name, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {spec.name}"
        for c in spec.required
    ]
    parts += [
        f"SELECT '{spec.name}', 'max_length:{c}', count(*) FILTER (WHERE length({c}) > {n}) FROM {spec.name}"
        for c, n in spec.max_length.items()
    ]
    parts += [
        f"SELECT '{spec.name}', 'range:{c}', count(*) FILTER (WHERE {c} NOT BETWEEN {lo} AND {hi}) "
        f"FROM {spec.name}"
        for c, (lo, hi) in spec.value_range.items()
    ]
    return parts


def _key_sql(table: str, rule: str, key: str, null_breaks: bool) -> str:
    cond = f"n > 1 OR {null_breaks} AND ({' OR '.join(k + ' IS NULL' for k in key.split(', '))})"
    return (
        f"SELECT '{table}', '{rule}', CAST(COALESCE(sum(n) FILTER (WHERE {cond}), 0) AS BIGINT) "
        f"FROM (SELECT {key}, count(*) AS n FROM {table} GROUP BY {key})"
    )


VALIDATE_ORDER_TABLES_SQL = "\nUNION ALL\n".join(
    _counts_sql(ORDER_HEADERS)
    + [
        _key_sql("order_headers", "primary_key", "sales_order_id", True),
        _key_sql("order_headers", "unique:rowguid", "rowguid", False),
        "SELECT 'order_headers', 'unique:sales_order_number', "
        "CAST(COALESCE(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM (SELECT count(*) AS n "
        "FROM order_headers GROUP BY COALESCE('SO' || CAST(sales_order_id AS VARCHAR), '*** ERROR ***'))",
    ]
    + _counts_sql(ORDER_LINES)
    + [
        _key_sql("order_lines", "primary_key", "sales_order_id, sales_order_detail_id", True),
        _key_sql("order_lines", "unique:rowguid", "rowguid", False),
    ]
)

ORPHAN_ORDER_LINES_SQL = """
SELECT DISTINCT sales_order_detail_id, sales_order_id, product_id, order_qty
FROM order_lines AS l
WHERE NOT EXISTS (SELECT 1 FROM order_headers AS h WHERE h.sales_order_id = l.sales_order_id)
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT DISTINCT sales_order_id, order_date, status, customer_id
FROM order_headers AS h
WHERE NOT EXISTS (SELECT 1 FROM order_lines AS l WHERE l.sales_order_id = h.sales_order_id)
"""

LINES_WITH_UNKNOWN_PRODUCTS_SQL = """
SELECT DISTINCT sales_order_detail_id, sales_order_id, product_id, order_qty, unit_price
FROM order_lines AS l
WHERE NOT EXISTS (SELECT 1 FROM products AS p WHERE p.product_id = l.product_id)
"""


def _fk_sql(name: str, column: str, dim_sql: str, dim_column: str) -> str:
    return (
        f"SELECT sales_order_detail_id, '{name}' AS constraint_name, "
        f"CAST({column} AS BIGINT) AS key_value FROM ({STAR_FACT_SQL}) AS f "
        f"WHERE {column} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM ({dim_sql}) AS d WHERE d.{dim_column} = f.{column})"
    )


CHECK_FACT_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    [
        _fk_sql("fk_sales_date", "order_date_key", DIM_DATE_SQL, "date_key"),
        _fk_sql("fk_sales_customer", "customer_id", "SELECT customer_id FROM customer_accounts", "customer_id"),
        _fk_sql("fk_sales_product", "product_id", "SELECT product_id FROM products", "product_id"),
        _fk_sql("fk_sales_territory", "territory_id", "SELECT territory_id FROM sales_territories", "territory_id"),
    ]
)

VALIDATE_STAR_KEYS_SQL = f"""
SELECT 'pk_sales' AS constraint_name,
       CAST(COALESCE(sum(n) FILTER (WHERE n > 1 OR sales_order_detail_id IS NULL), 0) AS BIGINT)
           AS violations
FROM (SELECT sales_order_detail_id, count(*) AS n FROM ({STAR_FACT_SQL}) GROUP BY 1)
UNION ALL
SELECT c.name, CAST(count(b.constraint_name) AS BIGINT)
FROM (VALUES ('fk_sales_date'), ('fk_sales_customer'), ('fk_sales_product'), ('fk_sales_territory'))
     AS c(name)
LEFT JOIN ({CHECK_FACT_FOREIGN_KEYS_SQL}) AS b ON b.constraint_name = c.name
GROUP BY c.name
"""
