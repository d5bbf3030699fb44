"""Storage layouts that let date-range and key lookups skip data.

Parquet tables have no indexes. A layout is a copy of the data arranged so
that Spark can skip most of it: rows range-partitioned and sorted on the
lookup key, so every file (and row group) covers a narrow, ascending key
range and its footer min/max statistics let the reader skip it. A layout
never changes a query's answer.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _files(spark: SparkSession, num_files: int | None) -> int:
    return num_files or int(spark.conf.get("spark.sql.shuffle.partitions"))


def clustered(
    df: DataFrame, keys: list[str], num_files: int | None = None, tiebreak: list[str] | None = None
) -> DataFrame:
    """``df`` range-partitioned on ``keys`` and sorted inside each partition.

    Written out, partition i becomes a file whose key range lies after that of
    partition i - 1 (ranges meet at most at a boundary value). ``tiebreak``
    columns (a unique row key) extend the sort so that range bounds can fall
    inside one heavily repeated key value: a hot key is spread over several
    files instead of landing in one task.
    """
    n = _files(df.sparkSession, num_files)
    order = list(keys) + [c for c in (tiebreak or []) if c not in keys]
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order)


def write_clustered(
    df: DataFrame,
    keys: list[str],
    path: str,
    num_files: int | None = None,
    tiebreak: list[str] | None = None,
) -> None:
    """Store ``df`` ordered by ``keys`` as Parquet files in the new folder ``path``."""
    clustered(df, keys, num_files, tiebreak).write.mode("errorifexists").parquet(path)


def covering(df: DataFrame, keys: list[str], include: list[str]) -> DataFrame:
    """Only the key and carried columns: everything a query needs, nothing more."""
    return df.select(*keys, *[c for c in include if c not in keys])


def locators(df: DataFrame, key: Column, key_name: str) -> DataFrame:
    """(key, file, first_row, last_row): which files of ``df`` hold a key value, and between which rows.

    The data of a secondary lookup, NULL keys left out. A value that fills a third of the table
    takes one row for each file.
    """
    rows = df.select(key.alias(key_name), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return rows.where(F.col(key_name).isNotNull()).groupBy(key_name, "file").agg(F.min("row").alias("first_row"), F.max("row").alias("last_row"))


def located_rows(table: DataFrame, copy: DataFrame, key: Column, key_name: str, value) -> DataFrame:
    """Rows of ``table`` whose ``key`` equals ``value``; only files that hold one are opened.

    The equality filter is pushed into the scan of the sorted ``copy`` of locators, so that is
    a small read too. What it returns, file names, is bounded by the number of the table's files.
    """
    found = copy.where(F.col(key_name) == F.lit(value)).select("file").distinct().collect()
    spark = table.sparkSession
    if not found:
        return spark.createDataFrame([], table.schema)
    rows = spark.read.schema(table.schema).parquet(*[unquote(r["file"]) for r in found])
    return rows.where(key == F.lit(value))


def source_version(df: DataFrame) -> str:
    """A name for the files ``df`` reads that changes when a file is added, removed or rewritten.

    Files are listed, not read.
    """
    listed = df.sparkSession.read.format("binaryFile").load([unquote(f) for f in df.inputFiles()])
    row = listed.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h")).first()
    return f"{row['n']}-{(row['h'] or 0) & (2**64 - 1):016x}"


def segment_ranges(df: DataFrame, key: str, segment: Column) -> DataFrame:
    """Per segment: smallest and largest key and row count."""
    return df.groupBy(segment.alias("segment")).agg(
        F.min(key).alias("lo"), F.max(key).alias("hi"), F.count(F.lit(1)).alias("rows")
    )


def scan_cost(df: DataFrame, key: str, lo: int, hi: int, segment: Column) -> DataFrame:
    """What a read of lo <= key <= hi must touch when ``df`` is cut into segments.

    A segment is touched when its key range overlaps [lo, hi]. One row:
    segments_total, segments_touched, rows_total, rows_touched, rows_matching.
    """
    per_segment = df.groupBy(segment.alias("segment")).agg(
        F.min(key).alias("lo"),
        F.max(key).alias("hi"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(key).between(lo, hi)).alias("matching"),
    )
    touched = (F.col("hi") >= lo) & (F.col("lo") <= hi)
    return per_segment.agg(
        F.count(F.lit(1)).alias("segments_total"),
        F.count_if(touched).alias("segments_touched"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows_total"),
        F.coalesce(F.sum(F.when(touched, F.col("rows"))), F.lit(0)).cast("bigint").alias("rows_touched"),
        F.coalesce(F.sum("matching"), F.lit(0)).cast("bigint").alias("rows_matching"),
    )


def measured_scan(report: DataFrame, table: str | None = None) -> dict[str, int]:
    """Run ``report`` and return what its scans of catalog table ``table`` (by default, all its scans)
    read: files and rows.

    The figures are the metrics of the executed plan's scan. Adaptive execution
    is off while the report runs, so the plan seen here is the one that ran.
    """
    spark = report.sparkSession
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        measured = report.groupBy().count() if table is None else report.select("*")
        measured.collect()
        leaves = measured._jdf.queryExecution().executedPlan().collectLeaves()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    read = {"files_read": 0, "rows_read": 0}
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.nodeName().startswith("Scan parquet") and leaf.nodeName().endswith(table or ""):
            read["files_read"] += leaf.metrics().apply("numFiles").value()
            read["rows_read"] += leaf.metrics().apply("numOutputRows").value()
    return read


def column_profile(df: DataFrame, table_name: str, columns: list[str], rsd: float = 0.01) -> DataFrame:
    """Per column: row_count, null_count, min_value, max_value (as text), distinct_count.

    One aggregation pass; the distinct count is a HyperLogLog++ estimate with
    relative standard deviation ``rsd``.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"n{i}"),
            F.min(c).cast("string").alias(f"lo{i}"),
            F.max(c).cast("string").alias(f"hi{i}"),
            F.approx_count_distinct(c, rsd).alias(f"d{i}"),
        ]
    stack = ", ".join(f"'{c}', n{i}, lo{i}, hi{i}, d{i}" for i, c in enumerate(columns))
    return df.agg(*aggs).selectExpr(
        f"'{table_name}' AS table_name",
        "rows AS row_count",
        f"stack({len(columns)}, {stack}) AS (column_name, null_count, min_value, max_value, distinct_count)",
    ).select(
        "table_name",
        "column_name",
        "row_count",
        F.col("null_count").cast("bigint"),
        "min_value",
        "max_value",
        F.col("distinct_count").cast("bigint"),
    )


def equi_height_histogram(df: DataFrame, key: str, buckets: int = 100, accuracy: int = 100_000) -> DataFrame:
    """Upper bound of each of ``buckets`` equal-count buckets of ``key``.

    Approximate quantiles from one aggregation pass (rank error about
    1 / accuracy); the last bucket's bound is the exact maximum.
    """
    probs = [q / buckets for q in range(1, buckets)]
    bounds = df.agg(
        F.percentile_approx(key, probs, accuracy).alias("b"), F.max(key).alias("top")
    )
    return bounds.select(
        F.posexplode(F.concat("b", F.array("top"))).alias("pos", "upper_key")
    ).select((F.col("pos") + 1).cast("int").alias("bucket"), F.col("upper_key").cast("int"))
