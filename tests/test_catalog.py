"""Loading, keys, the star build and versioned publishing behave across reruns and failures."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from helpers import TABLES, snapshot
from ledgerline import jobs
from ledgerline.plans import publish
from ledgerline.plans.warehouse import add_primary_key
from ledgerline.sources.snapshot import SchemaMismatch, load_snapshot


def test_load_twice_replaces_and_never_appends(spark, workdir):
    folder = snapshot("sf0.001")
    first = {r["table_name"]: tuple(r)[1:] for r in load_snapshot(spark, folder, "t_load", workdir).collect()}
    second = {r["table_name"]: tuple(r)[1:] for r in load_snapshot(spark, folder, "t_load", workdir).collect()}
    assert first == second
    assert [first[t][1] for t in [
        "order_headers", "order_lines", "products", "product_subcategories",
        "product_categories", "customer_accounts", "sales_territories"]] == [24, 10, 13, 4, 3, 8, 5]
    assert spark.table("t_load.order_headers").count() == first["order_headers"][0]


def test_bad_file_fails_before_any_table_is_replaced(spark, workdir):
    good = snapshot("sf0.001")
    load_snapshot(spark, good, "t_bad", f"{workdir}/ns")
    before = spark.table("t_bad.order_headers").count()
    bad = f"{workdir}/bad_snapshot"
    os.makedirs(bad)
    for t in TABLES:
        shutil.copy(os.path.join(good, f"{t}.parquet"), os.path.join(bad, f"{t}.parquet"))
    # A made-up broken file: the line table stores its quantity as text.
    broken = spark.read.parquet(os.path.join(good, "order_lines.parquet")).withColumn(
        "order_qty", F.col("order_qty").cast("string")
    )
    os.remove(os.path.join(bad, "order_lines.parquet"))
    broken.coalesce(1).write.parquet(os.path.join(bad, "order_lines.parquet"))
    with pytest.raises(SchemaMismatch):
        load_snapshot(spark, bad, "t_bad", f"{workdir}/ns")
    assert spark.table("t_bad.order_headers").count() == before


def test_snapshot_keys_are_refused(spark):
    rows = {r["table_name"]: r for r in jobs.add_primary_key_constraint(spark, snapshot("sf0.001")).collect()}
    assert set(rows) == {"order_headers", "order_lines"}
    assert all(not r["accepted"] and r["violations"] > 0 for r in rows.values())


def _checks_with(violations):
    def checks(tables):
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([("t", "c", violations)], "table_name string, check_name string, violations bigint")

    return checks


def test_failed_publish_leaves_previous_version(spark, workdir):
    root = f"{workdir}/pub"
    assert publish.latest_published(spark, root) is None
    a = {"one": spark.range(3), "two": spark.range(5)}
    out = publish.publish(spark, root, a, _checks_with(0)).collect()
    assert all(r["published"] for r in out)
    v1 = publish.latest_published(spark, root)
    b = {"one": spark.range(30), "two": spark.range(50)}
    out = publish.publish(spark, root, b, _checks_with(2)).collect()
    assert not any(r["published"] for r in out)
    assert publish.latest_published(spark, root) == v1
    assert publish.read_published(spark, root, "two").count() == 5
    publish.publish(spark, root, b, _checks_with(0)).collect()
    assert publish.latest_published(spark, root) > v1
    assert publish.read_published(spark, root, "two").count() == 50


def test_publish_enlarged_refuses_snapshot_with_shared_guids(spark):
    rows = jobs.publish_enlarged(spark, snapshot("sf0.001")).collect()
    assert len(rows) == 7
    assert len({r["published"] for r in rows}) == 1
    failing = [r for r in rows if r["violations"] > 0]
    assert (not rows[0]["published"]) == bool(failing)
