"""Runnable jobs: each takes a SparkSession and a snapshot folder and returns a DataFrame.

A snapshot folder holds one Parquet file per table (``order_headers.parquet``,
``order_lines.parquet``, ``products.parquet`` and so on). Jobs that write
tables or layouts put them in a fresh folder under the shared checkpoint
folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import layout as layout_ops
from ledgerline.operators.dedupe import distinct_lines, distinct_orders, keep_once
from ledgerline.operators.sampling import draw_offsets, offsets_list, sample_n
from ledgerline.plans import (
    batches,
    checksums,
    declared,
    enlarge,
    enlarged_checks,
    layouts,
    publish,
    reload,
    reports,
    shrink,
    star,
    star_update,
    star_versions,
    statistics,
    typed,
    valid_orders,
    validation,
    warehouse,
)
from ledgerline.session import lasting_dir, scratch_dir
from ledgerline.sources import catalog, snapshot
from ledgerline.sources.snapshot import read_table

SEED = enlarge.DEFAULT_SEED

# Key columns the order tables are looked up by; their statistics are kept current.
INDEXED_COLUMNS = {
    "order_headers": ["sales_order_id", "customer_id", "sales_person_id", "rowguid"],
    "order_lines": ["sales_order_id", "sales_order_detail_id", "product_id", "rowguid"],
}


# Where the enlarged tables are published; readers find the newest version there.
PUBLISHED = "published_enlargement"


def _fact(
    spark: SparkSession,
    folder: str,
    date_keys: tuple[int, int] | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    return star.star_fact(
        read_table(spark, folder, "order_headers"),
        read_table(spark, folder, "order_lines"),
        date_keys,
        columns=columns,
    )


# Fact columns each report reads.
CATEGORY_REPORT_COLUMNS = ["order_date_key", "product_id", "sales_amount"]
REGION_REPORT_COLUMNS = ["order_date_key", "product_id", "territory_id", "sales_amount", "order_qty"]
QUARTER_REPORT_COLUMNS = ["order_date_key", "territory_id", "sales_amount", "order_qty"]


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_product(
        read_table(spark, folder, "products"),
        read_table(spark, folder, "product_subcategories"),
        read_table(spark, folder, "product_categories"),
    )


# ---------------------------------------------------------------- star schema


def star_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The line-grain sales fact."""
    return _fact(spark, folder)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension with subcategory and category names."""
    return _products(spark, folder)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension."""
    return star.dim_customer(read_table(spark, folder, "customer_accounts"))


def dim_territory(spark: SparkSession, folder: str) -> DataFrame:
    """Sales territory dimension."""
    return star.dim_territory(read_table(spark, folder, "sales_territories"))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension spanning the order dates."""
    return star.dim_date(read_table(spark, folder, "order_headers"))


# -------------------------------------------------------------------- reports


def sales_by_category(
    spark: SparkSession, folder: str, lo: int = reports.DEFAULT_LO, hi: int = reports.DEFAULT_HI
) -> DataFrame:
    """Sales total and row count per product category and subcategory in a date-key range."""
    return reports.sales_by_category(
        _fact(spark, folder, (lo, hi), CATEGORY_REPORT_COLUMNS), _products(spark, folder), lo, hi
    )


def sales_by_category_folded(
    spark: SparkSession, folder: str, lo: int = reports.DEFAULT_LO, hi: int = reports.DEFAULT_HI
) -> DataFrame:
    """The category report with names compared ignoring case and trailing blanks."""
    return reports.sales_by_category_folded(
        _fact(spark, folder, (lo, hi), CATEGORY_REPORT_COLUMNS), _products(spark, folder), lo, hi
    )


def sales_by_region_category(
    spark: SparkSession, folder: str, lo: int = reports.DEFAULT_LO, hi: int = reports.DEFAULT_HI
) -> DataFrame:
    """Sales, quantity and row count per territory group and product category."""
    territories = star.dim_territory(read_table(spark, folder, "sales_territories"))
    return reports.sales_by_region_category(
        _fact(spark, folder, (lo, hi), REGION_REPORT_COLUMNS),
        _products(spark, folder),
        territories,
        lo,
        hi,
    )


def sales_by_quarter_region(
    spark: SparkSession, folder: str, lo: int = reports.DEFAULT_LO, hi: int = reports.DEFAULT_HI
) -> DataFrame:
    """Sales, quantity and row count per year, quarter and territory region group."""
    headers = read_table(spark, folder, "order_headers")
    return reports.sales_by_quarter_region(
        _fact(spark, folder, (lo, hi), QUARTER_REPORT_COLUMNS),
        star.dim_date(headers),
        star.dim_territory(read_table(spark, folder, "sales_territories")),
        lo,
        hi,
    )


# ----------------------------------------------------------- typed tables


def typed_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order headers conformed to the declared schema, with order number and total due."""
    return typed.typed_headers(spark.read.parquet(snapshot.table_path(folder, "order_headers")))


def typed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order lines conformed to the declared schema, with line total."""
    return typed.typed_lines(spark.read.parquet(snapshot.table_path(folder, "order_lines")))


# ----------------------------------------------------------------- validation


def check_header_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Header rows breaking a declared column rule, one row per (order, column, rule)."""
    return validation.check_header_columns(read_table(spark, folder, "order_headers"))


def check_line_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Line rows breaking a declared column rule, one row per (line, column, rule)."""
    return validation.check_line_columns(read_table(spark, folder, "order_lines"))


def check_header_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids that are NULL or repeated in the raw headers."""
    return validation.check_header_primary_key(read_table(spark, folder, "order_headers"))


def check_line_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """(order id, line id) keys with a NULL part or repeated in the raw lines."""
    return validation.check_line_primary_key(read_table(spark, folder, "order_lines"))


def check_header_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated rowguid and order-number values in the raw headers."""
    return validation.check_header_unique_keys(read_table(spark, folder, "order_headers"))


def check_line_unique_rowguid(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated rowguid values in the raw lines."""
    return validation.check_line_unique_rowguid(read_table(spark, folder, "order_lines"))


def validate_order_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts for every declared rule of the raw order tables."""
    return validation.validate_order_tables(
        read_table(spark, folder, "order_headers"), read_table(spark, folder, "order_lines")
    )


def orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose order is missing."""
    return validation.orphan_order_lines(
        read_table(spark, folder, "order_headers"), read_table(spark, folder, "order_lines")
    )


def orders_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that have no line."""
    return validation.orders_without_lines(
        read_table(spark, folder, "order_headers"), read_table(spark, folder, "order_lines")
    )


def lines_with_unknown_products(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines naming a product that does not exist."""
    return validation.lines_with_unknown_products(
        read_table(spark, folder, "order_lines"), read_table(spark, folder, "products")
    )


def _fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The fact's key columns, stored once for the checks that read them several times."""
    columns = ["sales_order_detail_id", *[c for _, c, _ in validation.STAR_FOREIGN_KEYS]]
    return _stored(spark, _fact(spark, folder, columns=columns), "fact_keys")


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = scratch_dir(spark, name)
    df.write.parquet(path, compression="zstd")
    return spark.read.parquet(path)


def _foreign_key_breaks(spark: SparkSession, folder: str, fact_keys: DataFrame) -> DataFrame:
    return validation.check_fact_foreign_keys(
        fact_keys,
        star.dim_date(read_table(spark, folder, "order_headers")),
        star.dim_customer(read_table(spark, folder, "customer_accounts")),
        _products(spark, folder),
        star.dim_territory(read_table(spark, folder, "sales_territories")),
    )


def check_fact_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose date, customer, product or territory key has no dimension row."""
    return _foreign_key_breaks(spark, folder, _fact_keys(spark, folder))


def validate_star_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the fact's primary key and four foreign keys."""
    keys = _fact_keys(spark, folder)
    return validation.validate_star_keys(keys, _foreign_key_breaks(spark, folder, keys))


# ---------------------------------------------------------------- enlargement


def default_offsets(spark: SparkSession, seed=SEED) -> list[int]:
    """The day offsets of the default enlargement: four seeded draws of ten below 1000."""
    return offsets_list(draw_offsets(spark, seed))


def _enlargement(spark: SparkSession, folder: str, with_lines: bool, seed=SEED):
    headers = read_table(spark, folder, "order_headers")
    lines = read_table(spark, folder, "order_lines") if with_lines else None
    return enlarge.plan_enlargement(headers, lines, default_offsets(spark, seed), seed)


def shift_order_dates(spark: SparkSession, folder: str, days: int = 365) -> DataFrame:
    """Every order's four dates moved by ``days`` days."""
    return enlarge.shift_order_dates(read_table(spark, folder, "order_headers"), days)


def assign_order_ids(spark: SparkSession, folder: str, start_after: int = 0) -> DataFrame:
    """New consecutive order ids in order of order date."""
    return enlarge.assign_order_ids(read_table(spark, folder, "order_headers"), start_after)


def row_guids(spark: SparkSession, folder: str, seed=SEED, table: str = "header") -> DataFrame:
    """Repeatable GUIDs for the order ids."""
    return enlarge.row_guids(read_table(spark, folder, "order_headers"), seed, table)


def sample_orders(spark: SparkSession, folder: str, n: int = 1000, seed=SEED) -> DataFrame:
    """Exactly n distinct orders chosen uniformly without replacement for a seed."""
    return sample_n(read_table(spark, folder, "order_headers"), n, "sales_order_id", seed)


def order_key_map(spark: SparkSession, folder: str) -> DataFrame:
    """New order id -> (source order id, day offset) for the default enlargement."""
    return _enlargement(spark, folder, False).key_map


def clone_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Only the cloned headers of the default enlargement."""
    return _enlargement(spark, folder, False).clone_headers()


def clone_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Only the cloned lines of the default enlargement."""
    return _enlargement(spark, folder, True).clone_lines()


def monthly_order_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of order date: orders, lines, summed subtotal and line total."""
    return checksums.monthly_order_checksums(
        read_table(spark, folder, "order_headers"), read_table(spark, folder, "order_lines")
    )


def enlarged_monthly_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly checksums of the enlarged header and line tables."""
    return checksums.enlarged_monthly_checksums(_enlargement(spark, folder, True))


def enlargement_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Write the default enlargement once, then check that the written tables kept its promises."""
    e = _enlargement(spark, folder, True)
    _, written = publish.write_version(
        spark,
        scratch_dir(spark, "enlargement_audit"),
        {
            enlarged_checks.HEADERS_TABLE: e.enlarged_headers(),
            enlarged_checks.LINES_TABLE: e.enlarged_lines(),
        },
    )
    return checksums.enlargement_audit(
        e, written[enlarged_checks.HEADERS_TABLE], written[enlarged_checks.LINES_TABLE]
    )


def enlarge_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write the enlarged header table (and the key map for the lines); return the table."""
    e = _enlargement(spark, folder, False)
    _, written = publish.write_version(
        spark,
        scratch_dir(spark, "enlarge_orders"),
        {"order_headers_enlarged": e.enlarged_headers(), "order_key_map": e.key_map},
    )
    return written["order_headers_enlarged"]


def enlarge_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the enlarged line table with the enlarged headers as one version and publish
    the pair if its checks pass; return the written line table either way."""
    e = _enlargement(spark, folder, True)
    _, written, _ = publish.publish_version(
        spark,
        lasting_dir(spark, PUBLISHED),
        {
            enlarged_checks.HEADERS_TABLE: e.enlarged_headers(),
            enlarged_checks.LINES_TABLE: e.enlarged_lines(),
        },
        enlarged_checks.enlarged_table_checks,
    )
    return written[enlarged_checks.LINES_TABLE]


def publish_enlarged(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the enlarged tables together, only if their key and column checks pass."""
    e = _enlargement(spark, folder, True)
    return publish.publish(
        spark,
        root or lasting_dir(spark, PUBLISHED),
        {
            enlarged_checks.HEADERS_TABLE: e.enlarged_headers(),
            enlarged_checks.LINES_TABLE: e.enlarged_lines(),
        },
        enlarged_checks.enlarged_table_checks,
    )


def _distinct_order_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Headers and lines with exact repeats removed, stored because their readers scan them repeatedly."""
    headers = keep_once(read_table(spark, folder, "order_headers"), ["sales_order_id"])
    lines = keep_once(read_table(spark, folder, "order_lines"), ["sales_order_id", "sales_order_detail_id"])
    return _stored(spark, headers, "distinct_headers"), _stored(spark, lines, "distinct_lines")


def publish_valid_enlarged(spark: SparkSession, folder: str, root: str | None = None, seed=SEED) -> DataFrame:
    """Set aside orders that break a rule, enlarge and publish the rest, count what readers see."""
    headers, lines = _distinct_order_tables(spark, folder)
    broken = _stored(spark, valid_orders.broken_orders(headers, lines), "broken_orders")
    return valid_orders.publish_valid_enlarged(
        spark, root or lasting_dir(spark, PUBLISHED), headers, lines, broken, default_offsets(spark, seed), seed
    )


def report_during_publish(spark: SparkSession, folder: str, seed=SEED) -> DataFrame:
    """Monthly checksums that readers see who opened the enlarged tables before and after a new version."""
    headers, lines = _distinct_order_tables(spark, folder)
    broken = _stored(spark, valid_orders.broken_orders(headers, lines), "broken_orders")
    return valid_orders.report_during_publish(spark, scratch_dir(spark, "published_while_read"), headers, lines, broken, seed)


def reload_keyed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored order tables again and again under their primary keys."""
    raw = {name: read_table(spark, folder, name) for name in reload.PRIMARY_KEYS}
    distinct = dict(zip(raw, _distinct_order_tables(spark, folder), strict=True))
    return reload.reload_keyed_orders(spark, raw, distinct, "sales_reloaded", scratch_dir(spark, "sales_reloaded"))


def store_declared_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Store the order tables under their declared types and rules; set aside the rows that break them."""
    namespace = "sales_declared"
    return declared.store_declared_orders(spark, *_distinct_order_tables(spark, folder), namespace, scratch_dir(spark, namespace))


def append_orders_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Append orders with their lines year by year; a year that breaks a key is refused whole."""
    return batches.append_orders_by_year(spark, scratch_dir(spark, "orders_by_year"), *_distinct_order_tables(spark, folder))


# -------------------------------------------------------- catalog and layouts


def load_snapshot(
    spark: SparkSession,
    folder: str,
    namespace: str = "sales",
    location: str | None = None,
    replace: bool = True,
) -> DataFrame:
    """Load every snapshot table into a catalog namespace at a location."""
    location = location or scratch_dir(spark, f"snapshot_{namespace}")
    result = snapshot.load_snapshot(spark, folder, namespace, location, replace)
    for name, cols in INDEXED_COLUMNS.items():
        catalog.analyze_columns(spark, f"{namespace}.{name}", cols)
    return result


def shrink_snapshot(spark: SparkSession, folder: str, share: float = shrink.DEFAULT_SHARE, seed=shrink.DEFAULT_SEED) -> DataFrame:
    """Write a smaller, complete snapshot with a random share of the orders; report what was kept."""
    return shrink.shrink_snapshot(spark, folder, scratch_dir(spark, "small_snapshot"), share, seed)


def build_star(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Write the star's fact and four dimensions as tables fact.sales and dim.*."""
    tables = snapshot.read_snapshot(spark, folder)
    return warehouse.build_star(spark, tables, location or scratch_dir(spark, "star"))


def update_star(spark: SparkSession, folder: str, since: str = star_update.DEFAULT_SINCE) -> DataFrame:
    """Build the star from rows modified before ``since``, then apply the later ones to it."""
    tables, location = snapshot.read_snapshot(spark, folder), scratch_dir(spark, "updated_star")
    namespaces = ("updated_fact", "updated_dim")
    earlier = {name: star_update.before(rows, since) for name, rows in tables.items()}
    warehouse.build_star(spark, earlier, location, *namespaces)
    return star_update.update_star(spark, tables, since, location, *namespaces)


def report_during_star_update(spark: SparkSession, folder: str, since: str = star_update.DEFAULT_SINCE) -> DataFrame:
    """The category report of readers who opened the star before it was updated, and of those who open it afterwards."""
    tables, location = snapshot.read_snapshot(spark, folder), scratch_dir(spark, "star_versions")
    namespaces, versions = ("versioned_fact", "versioned_dim"), f"{location}/versions"
    earlier = {name: star_update.before(rows, since) for name, rows in tables.items()}
    warehouse.build_star(spark, earlier, location, *namespaces)
    opened = star_versions.record_star(spark, versions, *namespaces)
    star_update.update_star(spark, tables, since, location, *namespaces, versions)
    return star_versions.compare_reports(opened, star_versions.open_star(spark, versions))


def add_primary_key_constraint(spark: SparkSession, folder: str) -> DataFrame:
    """Declare the order tables' primary keys only where the loaded rows satisfy them."""
    namespace = "sales_keys"
    for table in ("order_headers", "order_lines"):
        catalog.drop_constraints(spark, f"{namespace}.{table}")
    snapshot.load_snapshot(spark, folder, namespace, scratch_dir(spark, namespace)).collect()
    results = []
    for table, name, cols in [
        ("order_headers", "pk_order_headers", ["sales_order_id"]),
        ("order_lines", "pk_order_lines", ["sales_order_id", "sales_order_detail_id"]),
    ]:
        qualified = f"{namespace}.{table}"
        results.append(warehouse.add_primary_key(spark, qualified, name, cols))
    return results[0].unionByName(results[1])


def cluster_fact(spark: SparkSession, folder: str, num_files: int | None = None) -> DataFrame:
    """Store the fact ordered by order date key then customer; return the stored rows."""
    namespace = "fact_layouts"
    location = scratch_dir(spark, namespace)
    catalog.create_namespace(spark, namespace, location)
    return layouts.store_layout(
        spark, _fact(spark, folder), "clustered", f"{namespace}.fact_clustered",
        f"{location}/clustered", num_files,
    )


def covering_fact_copy(spark: SparkSession, folder: str, num_files: int | None = None) -> DataFrame:
    """Store the report's columns of the fact ordered by date key and product."""
    namespace = "fact_layouts"
    location = scratch_dir(spark, namespace)
    catalog.create_namespace(spark, namespace, location)
    return layouts.store_layout(
        spark, _fact(spark, folder), "covering", f"{namespace}.fact_covering",
        f"{location}/covering", num_files,
    )


def _clustered_fact(spark: SparkSession, folder: str, lo: int, hi: int) -> DataFrame:
    """The fact's years around a date-key range, from a copy in date-key and customer order."""
    headers, lines = (read_table(spark, folder, name) for name in ("order_headers", "order_lines"))
    return layouts.fact_by_year(headers, lines, lasting_dir(spark, "clustered"), lo, hi)


def customer_order_summary(
    spark: SparkSession, folder: str, lo: int = reports.DEFAULT_LO, hi: int = reports.DEFAULT_HI
) -> DataFrame:
    """Orders, order lines and sales per customer, from the clustered fact."""
    return reports.customer_order_summary(_clustered_fact(spark, folder, lo, hi), lo, hi)


def sales_by_category_monthly(
    spark: SparkSession, folder: str, lo: int = reports.DEFAULT_LO, hi: int = reports.DEFAULT_HI
) -> DataFrame:
    """The category report per calendar month, from the clustered fact."""
    return reports.sales_by_category_monthly(_clustered_fact(spark, folder, lo, hi), _products(spark, folder), lo, hi)


def drop_star(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star from the snapshot, tear it down again and report what was dropped."""
    build_star(spark, folder).collect()
    return warehouse.drop_star(spark)


def compare_layouts(
    spark: SparkSession, folder: str, lo: int = reports.DEFAULT_LO, hi: int = reports.DEFAULT_HI
) -> DataFrame:
    """The category report on the unordered, clustered and covering fact: agreement and rows read."""
    namespace = "fact_compare"
    location = scratch_dir(spark, namespace)
    catalog.create_namespace(spark, namespace, location)
    return layouts.compare_layouts(
        spark, _fact(spark, folder), _products(spark, folder), namespace, location, lo, hi
    )


def file_scan_cost(
    spark: SparkSession, folder: str, lo: int = 20130101, hi: int = 20130131
) -> DataFrame:
    """Files and rows a one-month date-range read takes from each stored layout of the fact."""
    namespace = "fact_scan_cost"
    location = scratch_dir(spark, namespace)
    catalog.create_namespace(spark, namespace, location)
    return layouts.layout_read_costs(
        spark, _fact(spark, folder), _products(spark, folder), namespace, location, lo, hi
    )


def scan_cost(
    spark: SparkSession, folder: str, lo: int = reports.DEFAULT_LO, hi: int = reports.DEFAULT_HI
) -> DataFrame:
    """Segments and rows a date-key range read touches when the fact is cut by month."""
    return layout_ops.scan_cost(
        _fact(spark, folder), "order_date_key", lo, hi, F.floor(F.col("order_date_key") / 100)
    )


def column_stats(spark: SparkSession, folder: str, namespace: str = "sales_stats") -> DataFrame:
    """Rows, NULLs, min, max and approximate distinct count of the indexed key columns.

    The order tables are loaded into ``namespace`` and their column statistics
    refreshed there (so the optimizer keeps them with the tables); the profile
    is computed from the loaded tables in one aggregation pass each.
    """
    location = scratch_dir(spark, namespace)
    catalog.create_namespace(spark, namespace, location)
    parts = []
    for name, cols in INDEXED_COLUMNS.items():
        table = f"{namespace}.{name}"
        loaded = catalog.replace_table(spark, read_table(spark, folder, name), table, f"{location}/{name}")
        catalog.analyze_columns(spark, table, cols)
        parts.append(layout_ops.column_profile(loaded, name, cols))
    return parts[0].unionByName(parts[1])


def column_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """100-bucket equi-height histogram of the fact's order date key."""
    return layout_ops.equi_height_histogram(_fact(spark, folder), "order_date_key", 100)


def estimate_range_rows(spark: SparkSession, folder: str, later: int = 20200101) -> DataFrame:
    """Estimate each year's fact rows from stored statistics, after a load and after an append."""
    namespace = "fact_estimates"
    location = scratch_dir(spark, namespace)
    catalog.create_namespace(spark, namespace, location)
    fact = _stored(spark, _fact(spark, folder), "estimated_fact")
    return statistics.estimate_range_rows(spark, fact, f"{namespace}.sales", f"{location}/sales", later)


def orders_by_customer(spark: SparkSession, folder: str, customer_id: int = 11000) -> DataFrame:
    """All orders of one customer, through a lookup copy sorted by customer."""
    return layouts.rows_by_key(
        read_table(spark, folder, "order_headers"),
        lasting_dir(spark, "lookup"),
        "customer_id",
        customer_id,
    )


def orders_by_sales_person(spark: SparkSession, folder: str, sales_person_id: int = 505) -> DataFrame:
    """All orders of one sales person, through a lookup copy sorted by sales person."""
    return layouts.rows_by_key(
        read_table(spark, folder, "order_headers"),
        lasting_dir(spark, "lookup"),
        "sales_person_id",
        sales_person_id,
    )


def order_by_number(spark: SparkSession, folder: str, number: str = "SO100000") -> DataFrame:
    """The order with this order number, through a lookup copy keyed by order number."""
    return layouts.order_by_number(
        read_table(spark, folder, "order_headers"), lasting_dir(spark, "lookup"), number
    )


def order_by_rowguid(spark: SparkSession, folder: str, guid: str | None = None) -> DataFrame:
    """Orders with this row GUID, ignoring letter case, through a lookup copy keyed by GUID.

    Without a GUID, looks up the lower-cased GUID of the lowest order id.
    """
    headers = read_table(spark, folder, "order_headers")
    if guid is None:
        guid = headers.orderBy("sales_order_id").select(F.lower("rowguid")).first()[0]
    return layouts.orders_by_rowguid(headers, lasting_dir(spark, "lookup"), guid)


def lines_by_product(spark: SparkSession, folder: str, product_id: int = 877) -> DataFrame:
    """All order lines of one product, through a lookup copy sorted by product."""
    return layouts.rows_by_key(
        read_table(spark, folder, "order_lines"), lasting_dir(spark, "lookup"), "product_id", product_id
    )


def compare_lookups(
    spark: SparkSession,
    folder: str,
    customer_id: int = 11000,
    sales_person_id: int = 505,
    number: str = "SO100000",
    product_id: int = 877,
) -> DataFrame:
    """The five lookups with and without their copies: agreement and files opened.

    Both tables are stored anew in order of their ids, so each file holds a range of them.
    The row GUID looked up is that of the lowest order id.
    """
    tables = {"order_headers": distinct_orders, "order_lines": distinct_lines}
    stored = {}
    for name, distinct in tables.items():
        keys = INDEXED_COLUMNS[name][: 1 + (name == "order_lines")]
        ordered = layout_ops.clustered(distinct(read_table(spark, folder, name)), keys)
        stored[name] = _stored(spark, ordered, f"searched_{name}")
    headers, lines = stored.values()
    first = headers.agg(F.min(F.struct("sales_order_id", "rowguid")).alias("first")).first()["first"]
    guid = first["rowguid"] if first else ""
    root = scratch_dir(spark, "compared_lookups")
    return layouts.compare_lookups(headers, lines, root, customer_id, sales_person_id, number, guid, product_id)


def refresh_star_and_report(
    spark: SparkSession,
    folder: str,
    seed=SEED,
    lo: int = reports.DEFAULT_LO,
    hi: int = reports.DEFAULT_HI,
) -> DataFrame:
    """Load, enlarge, build the star from the enlarged tables and report sales by category."""
    return warehouse.refresh_star_and_report(
        spark, folder, scratch_dir(spark, "refresh"), default_offsets(spark, seed), seed, lo, hi
    )
