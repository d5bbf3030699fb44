"""Key histograms stored with a table and renewed by each write, for estimates without reading rows.

Every write adds a histogram of the rows it wrote, so an append looks at its own rows only; an estimate
adds the histograms up. A histogram names `BUCKETS` key values at most, equally many rows
apart, with the rows that hold each and the rows between it and the one before. A key
value with many rows is always named, and so counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources import catalog

BUCKETS = 400
STATISTICS = "ledgerline.statistics"


def key_histogram(rows: DataFrame, key: str, buckets: int = BUCKETS) -> DataFrame:
    """(key_name, previous, bound, rows_between, rows_at) for an integer ``key``; NULL keys are left out."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).cast("long").alias("value")).agg(F.count("*").alias("n"))
    shares = [i / buckets for i in range(buckets + 1)]
    found = rows.agg(F.percentile_approx(F.col(key).cast("long"), shares, 100 * buckets)).first()[0] or []
    bounds = F.array(*[F.lit(b) for b in sorted(set(found))]).cast("array<bigint>")
    below = F.size(F.filter(bounds, lambda b: b < F.col("value")))
    # The largest bound is the largest key, so every value has a bound at or above it.
    placed = counts.withColumn("bound", F.get(bounds, below)).withColumn("previous", F.when(below > 0, F.get(bounds, below - 1)))
    at = F.col("value") == F.col("bound")
    return placed.groupBy("previous", "bound").agg(
        F.coalesce(F.sum(F.when(~at, F.col("n"))), F.lit(0)).alias("rows_between"), F.coalesce(F.sum(F.when(at, F.col("n"))), F.lit(0)).alias("rows_at")
    ).select(F.lit(key).alias("key_name"), "*")


def write_with_statistics(spark: SparkSession, rows: DataFrame, table: str, location: str, key: str) -> None:
    """Replace ``table`` by ``rows`` and start its statistics on ``key`` anew."""
    stored = catalog.replace_table(spark, rows, table, location)
    folder = f"{location}/statistics-{catalog.new_version()}"
    key_histogram(stored, key).coalesce(1).write.parquet(folder)
    spark.sql(f"ALTER TABLE {catalog.quote(table)} SET TBLPROPERTIES ('{STATISTICS}' = '{folder}')")


def append_with_statistics(spark: SparkSession, rows: DataFrame, table: str, key: str) -> None:
    """Append ``rows`` (read twice, so they should be stored) to ``table`` and add their histogram to its statistics."""
    folder = catalog.table_properties(spark, table)[STATISTICS]
    rows.select(*spark.table(table).columns).write.insertInto(table)
    key_histogram(rows, key).coalesce(1).write.mode("append").parquet(folder)


def stored_histogram(spark: SparkSession, table: str, key: str) -> DataFrame:
    return spark.read.parquet(catalog.table_properties(spark, table)[STATISTICS]).where(F.col("key_name") == key)


def estimated_rows(lo: Column, hi: Column) -> Column:
    """Rows with a key from ``lo`` to ``hi``, summed over histogram rows; keys between two bounds count as evenly spread."""
    first, last = F.coalesce(F.col("previous") + 1, F.col("bound")), F.col("bound") - 1
    inside = F.greatest(F.lit(0), F.least(hi, last) - F.greatest(lo, first) + 1) / F.greatest(F.lit(1), last - first + 1)
    total = F.sum(F.when(F.col("bound").between(lo, hi), F.col("rows_at")).otherwise(0) + F.col("rows_between") * inside)
    return F.coalesce(F.round(total), F.lit(0)).cast("long")


def estimate_range_rows(spark: SparkSession, fact: DataFrame, table: str, location: str, later: int) -> DataFrame:
    """Store the ``fact`` rows before date key ``later``, then append the others; estimate every year's rows after each write.

    ``fact`` should be stored. Returns stage, order_year, actual_rows and estimated_rows.
    """
    key = "order_date_key"
    years = fact.select(F.floor(F.col(key) / 10_000).cast("int").alias("order_year")).where("order_year is not null").distinct()
    result = []
    for stage in ("loaded", "appended"):
        if stage == "loaded":
            write_with_statistics(spark, fact.where(F.col(key) < later), table, location, key)
        else:
            append_with_statistics(spark, fact.where(F.col(key) >= later), table, key)
        lo, hi = F.col("order_year") * 10_000 + 101, F.col("order_year") * 10_000 + 1231
        # A few hundred histogram rows meet each year.
        estimates = years.join(F.broadcast(stored_histogram(spark, table, key)), F.lit(True), "left").groupBy("order_year").agg(estimated_rows(lo, hi).alias("estimated"))
        actual = spark.table(table).groupBy(F.floor(F.col(key) / 10_000).cast("int").alias("order_year")).agg(F.count("*").alias("actual"))
        rows = estimates.join(actual, "order_year", "left").select("order_year", F.coalesce("actual", F.lit(0)), "estimated")
        result += [(stage, *row) for row in rows.collect()]  # one row a year
    return spark.createDataFrame(result, "stage string, order_year int, actual_rows bigint, estimated_rows bigint")
