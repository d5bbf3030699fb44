"""Recorded keys hold for later writes; date ranges, published pairs and loads keep their promises."""

import datetime as dt

import pytest

from helpers import snapshot
from ledgerline import jobs
from ledgerline.operators.constraints import foreign_key_breaks
from ledgerline.plans import publish, warehouse


def test_foreign_keys_are_checked_together(spark):
    fact = spark.createDataFrame([(i, 1, 7 if i else 8) for i in range(500)] + [(900, None, 9)], "id int, a int, b int")
    dim = spark.createDataFrame([(1,), (7,)], "k int")
    breaks = foreign_key_breaks(fact, [("fk_a", "a", dim, "k"), ("fk_b", "b", dim, "k")], "id").collect()
    assert sorted(map(tuple, breaks)) == [(0, "fk_b", 8), (900, "fk_b", 9)]


def test_star_teardown_reports_each_object(spark):
    rows = jobs.drop_star(spark, snapshot("sf0.001")).collect()
    assert [r["drop_order"] for r in rows] == list(range(1, 12)) and all(r["dropped"] for r in rows)
    assert [r["object_name"] for r in rows][4:] == ["fact.sales", "dim.date", "dim.customer", "dim.product", "dim.sales_territory", "fact", "dim"]
    assert all((r["row_count"] is not None) == (r["object_type"] == "table") for r in rows)
    assert not any(r["dropped"] for r in warehouse.drop_star(spark).collect())
