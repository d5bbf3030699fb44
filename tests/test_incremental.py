"""Appending in batches, setting aside broken orders and updating a stored star."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import same_rows, snapshot, spark_rows
from ledgerline import jobs
from ledgerline.plans import batches, star_update, warehouse
from ledgerline.plans.enlarge import plan_enlargement
from ledgerline.sources.snapshot import read_snapshot, read_table

KEYS = {"orders": [["id"], ["guid"]], "lines": [["id", "line"]]}


def batch(spark, orders, lines):
    return {
        "orders": spark.createDataFrame(orders, "id int, guid string"),
        "lines": spark.createDataFrame(lines, "id int, line int"),
    }


def test_batch_with_a_broken_key_changes_no_table(spark, workdir):
    root = f"{workdir}/store"
    batches.create_store(spark, root, KEYS)
    assert batches.read_stored(spark, root, "orders") is None
    assert batches.append_batch(spark, root, batch(spark, [(1, "a"), (2, "b")], [(1, 1), (1, 2)])) == ({"orders": 2, "lines": 2}, 0)
    # Id and GUID are both taken: one row, counted once. Two new lines share a key, one has none.
    refused = batch(spark, [(1, "b"), (3, "c")], [(3, 1), (3, 1), (3, None), (3, 2)])
    assert batches.append_batch(spark, root, refused) == ({"orders": 2, "lines": 4}, 4)
    # The refused rows do not stand in the way of a later batch.
    assert batches.append_batch(spark, root, batch(spark, [(3, "c")], []))[1] == 0
    assert sorted(spark_rows(batches.read_stored(spark, root, "orders"))) == [(1, "a"), (2, "b"), (3, "c")]
    assert sorted(spark_rows(batches.read_stored(spark, root, "lines"))) == [(1, 1), (1, 2)]


def test_stored_texts_are_not_moved_to_check_a_batch(spark, workdir, monkeypatch):
    root, join, joined = f"{workdir}/store", batches.join_dimension, []
    batches.create_store(spark, root, KEYS)
    assert batches.append_batch(spark, root, batch(spark, [(1, "a"), (2, "b")], []))[1] == 0
    monkeypatch.setattr(batches, "join_dimension", lambda fact, dim, *more: joined.append((fact.columns, dim.columns)) or join(fact, dim, *more))
    assert batches.append_batch(spark, root, batch(spark, [(3, "b"), (4, "c")], []))[1] == 1
    # Whole new keys are only compared with the few values found to be shared.
    assert not any("guid" in dim and "guid" in fact and "id" not in fact for fact, dim in joined)


def years_one_by_one(headers, lines):
    """The same result by plain loops over collected rows."""
    stored, sizes, result = set(), {"order": 0, "line": 0}, []
    for year in sorted({h.order_date.year for h in headers}):
        orders = [h for h in headers if h.order_date.year == year]
        ids = {h.sales_order_id for h in orders}
        own = [li for li in lines if li.sales_order_id in ids]
        # Every row as its two keys, each named for its table.
        rows = [(("order", h.sales_order_id), ("order guid", h.rowguid)) for h in orders]
        rows += [(("line", li.sales_order_id, li.sales_order_detail_id), ("line guid", li.rowguid)) for li in own]
        held = Counter(key for row in rows for key in row)
        broken = sum(any(held[key] > 1 or key in stored for key in row) for row in rows)
        if not broken:
            stored |= set(held)
            sizes = {"order": sizes["order"] + len(orders), "line": sizes["line"] + len(own)}
        result.append((year, len(orders), len(own), broken, not broken, sizes["order"], sizes["line"]))
    return result


def test_orders_by_year_match_plain_loops(spark):
    folder = snapshot("sf0.01")
    headers = read_table(spark, folder, "order_headers").distinct().collect()
    lines = read_table(spark, folder, "order_lines").distinct().collect()
    got = [tuple(r) for r in jobs.append_orders_by_year(spark, folder).collect()]
    assert sorted(got) == years_one_by_one(headers, lines)


def test_updated_star_equals_a_new_one_and_a_second_update_changes_nothing(spark, workdir):
    folder, since = snapshot("sf0.001"), "2016-01-01 00:00:00"
    jobs.update_star(spark, folder, since).collect()
    tables = read_snapshot(spark, folder)
    names = {n: warehouse.qualify(n, "updated_fact", "updated_dim") for n in warehouse.STAR_TABLES}
    want = {n: spark_rows(df) for n, df in warehouse.star_frames(tables).items()}
    for name, table in names.items():
        assert same_rows(spark_rows(spark.table(table)), want[name]), name
    again = star_update.update_star(spark, tables, since, f"{workdir}/again", "updated_fact", "updated_dim").collect()
    assert all(r["rows_added"] == 0 and r["rows_before"] == r["rows_after"] for r in again)
    # Made up for the test: a customer already in the star gets another name.
    accounts = tables["customer_accounts"]
    one = accounts.agg(F.min("customer_id")).first()[0]
    here = F.col("customer_id") == one
    renamed = accounts.withColumns({
        "display_name": F.when(here, "renamed").otherwise(F.col("display_name")),
        "modified_date": F.when(here, F.lit("2022-01-01").cast("timestamp_ntz")).otherwise(F.col("modified_date")),
    })
    star_update.update_star(spark, tables | {"customer_accounts": renamed}, since, f"{workdir}/renamed", "updated_fact", "updated_dim").collect()
    customers = spark.table(names["dim.customer"])
    assert customers.where(here).first()["name"] == "renamed"
    assert customers.count() == len(want["dim.customer"])
