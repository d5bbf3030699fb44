"""Versions of the stored star: five tables that belong together, whatever a load is doing.

The catalog's star tables change one after the other while the star is built or updated. A
version lists the files that each of the five had when a load had finished, and one row in a log,
written last, makes it the newest. Files are never changed or removed, so:

* readers that open a version see the same star until they open another one;
* a load that was stopped halfway leaves the newest version as it was, and ``restore_star``
  puts the catalog's tables back to it.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import reports, star, warehouse
from ledgerline.plans.publish import latest_published, log_version, new_version, version_path
from ledgerline.sources import catalog


@dataclass(frozen=True)
class StarVersion:
    """One finished load of the star."""

    spark: SparkSession
    root: str
    version: str

    def files(self, name: str) -> list[str]:
        """The files of star table ``name`` (as in ``warehouse.STAR_TABLES``)."""
        listed = self.spark.read.parquet(version_path(self.root, self.version, "files"))
        return [r["file"] for r in listed.where(F.col("table_name") == name).select("file").collect()]

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(*map(unquote, self.files(name)))


def record_star(spark: SparkSession, root: str, fact_namespace: str = "fact", dim_namespace: str = "dim") -> StarVersion:
    """Log the catalog's star tables as they are now as the newest version under ``root``."""
    tables = {n: warehouse.qualify(n, fact_namespace, dim_namespace) for n in warehouse.STAR_TABLES}
    files = [(n, f) for n, t in tables.items() for f in _files(spark, t)]
    version = new_version()
    listed = spark.createDataFrame(files, "table_name string, file string")
    listed.write.mode("errorifexists").parquet(version_path(root, version, "files"))
    log_version(spark, root, version)
    return StarVersion(spark, root, version)


def _files(spark: SparkSession, table: str) -> list[str]:
    spark.catalog.refreshTable(table)
    return spark.table(table).inputFiles()


def open_star(spark: SparkSession, root: str) -> StarVersion:
    """The newest version of the star, for readers that need more than one of its tables."""
    version = latest_published(spark, root)
    if version is None:
        raise FileNotFoundError(f"no finished load of the star under {root}")
    return StarVersion(spark, root, version)


def restore_star(spark: SparkSession, root: str, location: str, fact_namespace: str = "fact", dim_namespace: str = "dim") -> list[str]:
    """Put the catalog's star tables back to the newest version; returns the names of those that differed.

    Only they are written again, to new folders under ``location``. The star's keys are then declared anew.
    """
    newest = open_star(spark, root)
    tables = {n: warehouse.qualify(n, fact_namespace, dim_namespace) for n in warehouse.STAR_TABLES}
    changed = [n for n, t in tables.items() if not spark.catalog.tableExists(t) or set(_files(spark, t)) != set(newest.files(n))]
    if changed:
        catalog.drop_constraints(spark, tables["fact.sales"])
        for name in changed:
            catalog.replace_table(spark, newest.table(name), tables[name], f"{location.rstrip('/')}/{tables[name]}")
        warehouse.declare_star_keys(spark, fact_namespace, dim_namespace)
        record_star(spark, root, fact_namespace, dim_namespace)
    return changed


def compare_reports(opened: StarVersion, latest: StarVersion, lo: int = reports.DEFAULT_LO, hi: int = reports.DEFAULT_HI) -> DataFrame:
    """The category report from two versions of the star, side by side.

    Returns category, subcategory, and total_sales and sales_count of each version (opened_*,
    latest_*), which are NULL where a version has no sales of that kind.
    """
    found = []
    for prefix, version in (("opened", opened), ("latest", latest)):
        report = reports.sales_by_category(version.table("fact.sales"), version.table("dim.product"), lo, hi)
        found.append(report.select("category", "subcategory", *[F.col(c).alias(f"{prefix}_{c.split('_')[1]}") for c in ("total_sales", "sales_count")]))
    a, b = (df.alias(x) for df, x in zip(found, "ab", strict=True))
    same = F.col("a.category").eqNullSafe(F.col("b.category")) & F.col("a.subcategory").eqNullSafe(F.col("b.subcategory"))
    return a.join(b, same, "full").select(
        F.coalesce("a.category", "b.category").alias("category"),
        F.coalesce("a.subcategory", "b.subcategory").alias("subcategory"),
        *[F.col(f"{p}_{c}") for p in ("opened", "latest") for c in ("sales", "count")],
    )


# Reference SQL (DuckDB): the report over the rows modified before a time, and over all rows.
def report_during_star_update_sql(since: str) -> str:
    sources = ["order_headers", "order_lines", "products", "product_subcategories", "product_categories"]
    earlier = ", ".join(f"{t} AS (SELECT * FROM main.{t} WHERE modified_date < TIMESTAMP '{since}')" for t in sources)
    report = reports.sales_by_category_sql(star.STAR_FACT_SQL)
    return f"""
SELECT COALESCE(a.category, b.category) AS category, COALESCE(a.subcategory, b.subcategory) AS subcategory,
       a.total_sales AS opened_sales, a.sales_count AS opened_count, b.total_sales AS latest_sales, b.sales_count AS latest_count
FROM (WITH {earlier} {report}) AS a
FULL JOIN ({report}) AS b
ON a.category IS NOT DISTINCT FROM b.category AND a.subcategory IS NOT DISTINCT FROM b.subcategory
"""
