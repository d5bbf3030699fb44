"""Catalog-level jobs: build the star as tables, declare checked keys, refresh end to end."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.constraints import key_violation_count
from ledgerline.operators.keys import partitions_for
from ledgerline.plans import reports, star, validation
from ledgerline.plans.enlarge import ENLARGE_ORDER_LINES_SQL, ENLARGE_ORDERS_SQL, plan_enlargement
from ledgerline.sources import catalog
from ledgerline.sources.schema import SNAPSHOT_TABLES
from ledgerline.sources.snapshot import load_snapshot

STAR_TABLES = {
    "fact.sales": "fact",
    "dim.date": "date",
    "dim.customer": "customer",
    "dim.product": "product",
    "dim.sales_territory": "territory",
}


def star_frames(tables: dict[str, DataFrame], unique_orders: bool = False) -> dict[str, DataFrame]:
    """The five star tables computed from snapshot tables (raw or enlarged).

    ``unique_orders`` says the order tables hold no repeated rows (as enlarged
    tables do), so the fact joins them without de-duplicating first.
    """
    headers, lines = tables["order_headers"], tables["order_lines"]
    return {
        "fact.sales": star.star_fact(headers, lines, deduplicate=not unique_orders),
        "dim.date": star.dim_date(headers),
        "dim.customer": star.dim_customer(tables["customer_accounts"]),
        "dim.product": star.dim_product(
            tables["products"], tables["product_subcategories"], tables["product_categories"]
        ),
        "dim.sales_territory": star.dim_territory(tables["sales_territories"]),
    }


def qualify(name: str, fact_ns: str, dim_ns: str) -> str:
    ns, table = name.split(".")
    return f"{fact_ns if ns == 'fact' else dim_ns}.{table}"


def declare_star_keys(spark: SparkSession, fact_namespace: str = "fact", dim_namespace: str = "dim") -> None:
    """Record the stored star's keys with its fact table, and how many rows break each."""
    stored = {n: spark.table(qualify(n, fact_namespace, dim_namespace)) for n in STAR_TABLES}
    fact_table = qualify("fact.sales", fact_namespace, dim_namespace)
    catalog.record_constraint(spark, fact_table, "pk_sales", "PRIMARY KEY (sales_order_detail_id)")
    dims = {
        "fk_sales_date": "dim.date",
        "fk_sales_customer": "dim.customer",
        "fk_sales_product": "dim.product",
        "fk_sales_territory": "dim.sales_territory",
    }
    for fk, fact_col, dim_col in validation.STAR_FOREIGN_KEYS:
        target = qualify(dims[fk], fact_namespace, dim_namespace)
        catalog.record_constraint(
            spark, fact_table, fk, f"FOREIGN KEY ({fact_col}) REFERENCES {target} ({dim_col})"
        )
    breaks = validation.check_fact_foreign_keys(
        stored["fact.sales"],
        stored["dim.date"],
        stored["dim.customer"],
        stored["dim.product"],
        stored["dim.sales_territory"],
    )
    for row in validation.validate_star_keys(stored["fact.sales"], breaks).collect():
        catalog.record_violations(spark, fact_table, row["constraint_name"], row["violations"])


def build_star(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    location: str,
    fact_namespace: str = "fact",
    dim_namespace: str = "dim",
    unique_orders: bool = False,
) -> DataFrame:
    """Write the fact and four dimensions as tables, replacing earlier ones, and declare keys.

    Key violations do not stop the build: they are counted (as
    ``validate_star_keys`` does) and recorded on the fact table next to the
    declared keys. Returns table_name and row_count per written table.
    """
    catalog.create_namespace(spark, fact_namespace, f"{location.rstrip('/')}/{fact_namespace}")
    catalog.create_namespace(spark, dim_namespace, f"{location.rstrip('/')}/{dim_namespace}")
    # Keys are declared anew below, whatever the rows hold.
    catalog.drop_constraints(spark, qualify("fact.sales", fact_namespace, dim_namespace))
    frames = star_frames(tables, unique_orders)
    written = {}
    for name, df in frames.items():
        target = qualify(name, fact_namespace, dim_namespace)
        written[name] = catalog.replace_table(
            spark, df, target, f"{location.rstrip('/')}/{target.replace('.', '/')}"
        )
    declare_star_keys(spark, fact_namespace, dim_namespace)
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in written.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def add_primary_key(
    spark: SparkSession, table: str, constraint_name: str, columns: list[str]
) -> DataFrame:
    """Declare a primary key on ``table`` only if its rows already satisfy it.

    Counts rows whose key is NULL or shared with another row; the key is
    recorded with the table only when that count is 0, otherwise the table is
    left unchanged. Returns table_name, constraint_name, violations, accepted.
    """
    df = spark.table(table)
    violations = key_violation_count(df, [F.col(c) for c in columns], True).first()["violations"]
    accepted = violations == 0
    if accepted:
        catalog.record_constraint(
            spark, table, constraint_name, f"PRIMARY KEY ({', '.join(columns)})"
        )
    return spark.createDataFrame(
        [(table.split(".")[-1], constraint_name, int(violations), accepted)],
        "table_name string, constraint_name string, violations bigint, accepted boolean",
    )


def refresh_star_and_report(
    spark: SparkSession,
    snapshot_folder: str,
    location: str,
    offsets: list[int],
    seed,
    lo: int = reports.DEFAULT_LO,
    hi: int = reports.DEFAULT_HI,
    namespace: str = "sales",
) -> DataFrame:
    """Load the snapshot, enlarge orders and lines, build the star from them and report.

    The enlarged tables are written as ``<namespace>.order_headers_enlarged``
    and ``<namespace>.order_lines_enlarged``; the report is written as table
    ``report.sales_by_category`` and returned ordered by total sales, largest
    first.
    """
    root = location.rstrip("/")
    load_snapshot(spark, snapshot_folder, namespace, f"{root}/{namespace}").collect()
    tables = {
        name: spark.table(f"{namespace}.{name}")
        for name in (
            "order_headers",
            "order_lines",
            "products",
            "product_subcategories",
            "product_categories",
            "customer_accounts",
            "sales_territories",
        )
    }
    e = plan_enlargement(tables["order_headers"], tables["order_lines"], offsets, seed)
    # The enlarged tables are written once, both bucketed by order id: the star's
    # fact joins them co-partitioned, and they need no de-duplication.
    source_lines = tables["order_lines"].count()
    buckets = partitions_for(spark, source_lines * (1 + e.k))
    tables["order_headers"] = catalog.replace_table(
        spark, e.enlarged_headers(), f"{namespace}.order_headers_enlarged",
        f"{root}/{namespace}/order_headers_enlarged", "sales_order_id", buckets,
    )
    tables["order_lines"] = catalog.replace_table(
        spark, e.enlarged_lines(), f"{namespace}.order_lines_enlarged",
        f"{root}/{namespace}/order_lines_enlarged", "sales_order_id", buckets,
    )
    build_star(spark, tables, root, "fact", "dim", unique_orders=True).collect()
    report = reports.sales_by_category(spark.table("fact.sales"), spark.table("dim.product"), lo, hi)
    catalog.create_namespace(spark, "report", f"{root}/report")
    catalog.replace_table(spark, report, "report.sales_by_category", f"{root}/report/sales_by_category")
    return spark.table("report.sales_by_category").orderBy(
        F.col("total_sales").desc_nulls_last(), "category", "subcategory"
    )


# Reference SQL (DuckDB): the category report over the star built from the enlarged tables.
REFRESH_STAR_AND_REPORT_SQL = reports.sales_by_category_sql(
    star.star_fact_sql(
        f"(SELECT * EXCLUDE (sales_order_number, total_due) FROM ({ENLARGE_ORDERS_SQL}))",
        f"(SELECT * EXCLUDE (line_total) FROM ({ENLARGE_ORDER_LINES_SQL}))",
    )
)


def copy_table(
    spark: SparkSession, df: DataFrame, spec, table: str, location: str
) -> DataFrame:
    """Copy rows into ``table`` keeping their ids and GUIDs: the declared stored columns only.

    Computed columns are left out; readers derive them again (``typed_headers``,
    ``typed_lines``).
    """
    from ledgerline.plans.typed import conform

    return catalog.replace_table(spark, conform(df, spec), table, location)


def append_rows(
    spark: SparkSession,
    df: DataFrame,
    spec,
    table: str,
    id_column: str,
    order_by: list[str],
) -> DataFrame:
    """Append ``df`` to ``table`` with new consecutive ids after the table's highest id.

    ``df`` carries every stored column except ``id_column``; ids are given in
    order of ``order_by`` (a total order), like an identity column filled by an
    ordered insert. The new rows are added as new files next to the table's
    files; nothing already stored is rewritten. Rows that break a key recorded on
    the table raise ``catalog.KeyViolation`` and none is added.
    """
    from ledgerline.operators.keys import assign_consecutive_ids
    from ledgerline.plans.typed import conform

    current = spark.table(table)
    top = current.agg(F.max(id_column)).first()[0] or 0
    numbered = assign_consecutive_ids(df, order_by, id_column, int(top))
    numbered = conform(numbered, spec)
    catalog.check_keys(spark, table, current.select(*numbered.columns).unionByName(numbered), numbered)
    numbered.write.insertInto(table)
    return spark.table(table)


def add_constraint(
    spark: SparkSession,
    table: str,
    name: str,
    kind: str,
    columns: list[str],
    references: tuple[str, list[str]] | None = None,
) -> DataFrame:
    """Declare a primary key, unique key or foreign key only if the stored rows satisfy it.

    ``kind`` is 'primary_key', 'unique' or 'foreign_key' (with ``references`` =
    (table, columns)). Returns table_name, constraint_name, violations, accepted.
    """
    df = spark.table(table)
    if kind == "primary_key":
        return add_primary_key(spark, table, name, columns)
    if kind == "unique":
        violations = key_violation_count(df, [F.col(c) for c in columns], False).first()[0]
        definition = f"UNIQUE ({', '.join(columns)})"
    elif kind == "foreign_key":
        ref_table, ref_cols = references
        ref = spark.table(ref_table).select(
            *[F.col(r).alias(c) for r, c in zip(ref_cols, columns)]
        )
        present = df.select(*columns).dropna()
        violations = present.join(ref, columns, "left_anti").count()
        definition = (
            f"FOREIGN KEY ({', '.join(columns)}) REFERENCES {ref_table} ({', '.join(ref_cols)})"
        )
    else:
        raise ValueError(f"unknown constraint kind {kind}")
    accepted = violations == 0
    if accepted:
        catalog.record_constraint(spark, table, name, definition)
    return spark.createDataFrame(
        [(table.split(".")[-1], name, int(violations), accepted)],
        "table_name string, constraint_name string, violations bigint, accepted boolean",
    )


def drop_star(spark: SparkSession, fact_namespace: str = "fact", dim_namespace: str = "dim") -> DataFrame:
    """Tear the star down: its foreign keys, the fact, the four dimensions, then both namespaces.

    Every step is skipped when already done, so a teardown can be repeated.
    Namespaces are dropped without CASCADE: one still holding other tables
    stays. Table files are left where they are.

    Returns one row per object in the order of the teardown: drop_order,
    object_type, object_name, row_count (of tables, before) and dropped, true
    when the object existed before and is gone afterwards.
    """
    fact_table = f"{fact_namespace}.sales"
    tables = {n: qualify(n, fact_namespace, dim_namespace) for n in STAR_TABLES}
    namespaces = {"fact": fact_namespace, "dim": dim_namespace}
    there = set(catalog.declared_constraints(spark, fact_table)) if spark.catalog.tableExists(fact_table) else set()
    rows = [("constraint", fk, None, fk in there) for fk, _, _ in validation.STAR_FOREIGN_KEYS]
    for name, table in tables.items():
        exists = spark.catalog.tableExists(table)
        rows.append(("table", name, spark.table(table).count() if exists else None, exists))
    existed = {name: spark.catalog.databaseExists(ns) for name, ns in namespaces.items()}
    if spark.catalog.tableExists(fact_table):
        for fk, _, _ in validation.STAR_FOREIGN_KEYS:
            catalog.drop_constraint(spark, fact_table, fk, if_exists=True)
    names = [qualify(n, fact_namespace, dim_namespace) for n in STAR_TABLES]
    catalog.drop_tables(spark, names)
    for ns in (fact_namespace, dim_namespace):
        if spark.catalog.databaseExists(ns) and not spark.catalog.listTables(ns):
            catalog.drop_namespace(spark, ns)
    rows += [("namespace", n, None, existed[n] and not spark.catalog.databaseExists(ns)) for n, ns in namespaces.items()]
    return spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows, 1)],
        "drop_order int, object_type string, object_name string, row_count bigint, dropped boolean",
    )


def _count_sql(label: str, relation: str, extra: str = "") -> str:
    return f"SELECT '{label}' AS table_name, CAST(count(*) AS BIGINT) AS row_count{extra} FROM {relation}"


# Declared stored column counts of the snapshot tables, in load order.
SNAPSHOT_COLUMN_COUNTS = {spec.name: len(spec.columns) for spec in SNAPSHOT_TABLES}

LOAD_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    _count_sql(t, t, f", CAST({n} AS INTEGER) AS column_count")
    for t, n in SNAPSHOT_COLUMN_COUNTS.items()
)

BUILD_STAR_SQL = "\nUNION ALL\n".join(
    [
        _count_sql("fact.sales", f"({star.STAR_FACT_SQL})"),
        _count_sql("dim.date", f"({star.DIM_DATE_SQL})"),
        _count_sql("dim.customer", f"({star.DIM_CUSTOMER_SQL})"),
        _count_sql("dim.product", f"({star.DIM_PRODUCT_SQL})"),
        _count_sql("dim.sales_territory", f"({star.DIM_TERRITORY_SQL})"),
    ]
)


def _pk_sql(table: str, name: str, key: str) -> str:
    nulls = " OR ".join(f"{k} IS NULL" for k in key.split(", "))
    return (
        f"SELECT '{table}' AS table_name, '{name}' AS constraint_name, v AS violations, "
        f"v = 0 AS accepted FROM (SELECT CAST(COALESCE(sum(n) FILTER (WHERE n > 1 OR {nulls}), 0) "
        f"AS BIGINT) AS v FROM (SELECT {key}, count(*) AS n FROM {table} GROUP BY {key}))"
    )


ADD_PRIMARY_KEY_CONSTRAINT_SQL = (
    _pk_sql("order_headers", "pk_order_headers", "sales_order_id")
    + "\nUNION ALL\n"
    + _pk_sql("order_lines", "pk_order_lines", "sales_order_id, sales_order_detail_id")
)
