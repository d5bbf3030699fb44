"""Publish several tables together, only after their checks pass.

Each run writes every table under a new version folder
``<root>/versions/<version>/<table>``; nothing is ever added to an older
version. The checks then read the written tables back. Only when every
check finds 0 violations is one row appended to the publish log
``<root>/published`` -- the last write of the run. Readers open the newest
version named in the log, so they see both tables of one version or the
previous published pair, never a half-written or failed one. A reader of several
tables opens the version once and takes them all from it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version() -> str:
    """A version name that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, version: str, table: str) -> str:
    return f"{root.rstrip('/')}/versions/{version}/{table}"


def write_version(
    spark: SparkSession, root: str, tables: dict[str, DataFrame], version: str | None = None
) -> tuple[str, dict[str, DataFrame]]:
    """Write each table under a fresh version; return the version and the tables read back."""
    version = version or new_version()
    written = {}
    for name, df in tables.items():
        path = version_path(root, version, name)
        df.write.mode("errorifexists").parquet(path, compression="zstd")
        written[name] = spark.read.parquet(path)
    return version, written


def publish(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    checks: Callable[[dict[str, DataFrame]], DataFrame],
) -> DataFrame:
    """Write ``tables`` as a new version, check them, and publish only if all checks pass.

    ``checks`` gets the written tables and returns rows of (table_name,
    check_name, violations). Returns those rows with ``published``.
    """
    return publish_version(spark, root, tables, checks)[2]


def publish_version(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    checks: Callable[[dict[str, DataFrame]], DataFrame],
) -> tuple[str, dict[str, DataFrame], DataFrame]:
    """As ``publish``, also returning the version written and its tables read back."""
    version, written = write_version(spark, root, tables)
    found = checks(written)
    results = spark.createDataFrame(found.collect(), found.schema)  # one row per check
    published = results.where(F.col("violations") != 0).isEmpty()
    if published:
        log_version(spark, root, version)
    return version, written, results.withColumn("published", F.lit(published))


def log_version(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` the newest one under ``root``."""
    log = spark.createDataFrame([(version, int(time.time()))], "version string, published_at bigint")
    log.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/published")


def kept_copy(spark: SparkSession, root: str, build: Callable[[], DataFrame], partition_by: str | None = None) -> DataFrame:
    """The table kept under ``root``: built and stored at the first call, only read at later ones.

    Readers find it once it is stored whole, so a stopped build is simply done again.
    """
    version = latest_published(spark, root)
    if version is None:
        version = new_version()
        build().write.parquet(version_path(root, version, "copy"), partitionBy=partition_by)
        log_version(spark, root, version)
    return spark.read.parquet(version_path(root, version, "copy"))


def latest_published(spark: SparkSession, root: str) -> str | None:
    """The newest published version under ``root``, or None if nothing was published."""
    try:
        log = spark.read.schema("version string, published_at bigint").json(
            f"{root.rstrip('/')}/published"
        )
        row = log.agg(F.max("version")).first()
    except Exception as exc:  # no log yet: nothing was ever published
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return row[0] if row else None


@dataclass(frozen=True)
class PublishedVersion:
    """One published version: all tables read through it belong together, whatever is published later."""

    spark: SparkSession
    root: str
    version: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(version_path(self.root, self.version, name))


def open_published(spark: SparkSession, root: str) -> PublishedVersion:
    """The newest published version, for readers that need more than one of its tables."""
    version = latest_published(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return PublishedVersion(spark, root, version)


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one ``table`` from the newest published version."""
    return open_published(spark, root).table(table)
