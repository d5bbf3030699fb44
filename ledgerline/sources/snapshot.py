"""Read snapshot tables with their declared schema and load them into a catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources import catalog
from ledgerline.sources.schema import SNAPSHOT_TABLES, SPECS, TableSpec


class SchemaMismatch(ValueError):
    """A snapshot file's columns or their types differ from the declared ones."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_file_schema(df: DataFrame, spec: TableSpec, path: str) -> None:
    """Raise SchemaMismatch unless the file has exactly the declared columns with their types."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in spec.columns:
        if name not in found:
            problems.append(f"missing column {name}")
        elif found[name] != dtype:
            problems.append(f"{name} is {found[name].simpleString()}, declared {dtype.simpleString()}")
    problems += [f"undeclared column {name}" for name in found if name not in spec.column_names]
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one snapshot table as declared: its columns, in order, with their types."""
    spec = SPECS[name]
    path = table_path(folder, name)
    df = spark.read.parquet(path)
    check_file_schema(df, spec, path)
    return df.select(*spec.column_names)


def read_snapshot(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    """Read the named snapshot tables (all of them by default), checking every schema."""
    names = names or [spec.name for spec in SNAPSHOT_TABLES]
    return {name: read_table(spark, folder, name) for name in names}


def load_snapshot(
    spark: SparkSession,
    folder: str,
    namespace: str,
    location: str,
    replace: bool = True,
) -> DataFrame:
    """Load every snapshot table into ``namespace`` stored under ``location``.

    All files are checked against their declared schema before any table is
    written, so a bad file leaves the namespace as it was. Rows are copied as
    they are (repeats, orphans and odd text included). Each table is replaced
    as a whole (written to a new folder under ``location/<table>``, then the
    catalog entry is switched), so loading twice never doubles rows; tables of
    the namespace that the snapshot does not name are left alone. With
    ``replace`` false an existing table is an error.

    Returns one row per table: table_name, row_count, column_count.
    """
    frames = read_snapshot(spark, folder)
    catalog.create_namespace(spark, namespace, location)
    if not replace:
        present = [s.name for s in SNAPSHOT_TABLES if spark.catalog.tableExists(f"{namespace}.{s.name}")]
        if present:
            raise FileExistsError(f"{namespace} already holds {', '.join(present)}")
    for spec in SNAPSHOT_TABLES:
        catalog.replace_table(
            spark, frames[spec.name], f"{namespace}.{spec.name}", f"{location.rstrip('/')}/{spec.name}"
        )
    parts = [
        spark.table(f"{namespace}.{spec.name}")
        .groupBy()
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            F.lit(spec.name).alias("table_name"),
            "row_count",
            F.lit(len(spec.columns)).cast("int").alias("column_count"),
        )
        for spec in SNAPSHOT_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)
