"""Estimates from stored histograms stay within 1% of the rows counted."""

from math import ceil

import pytest

from helpers import snapshot
from ledgerline import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_estimates_per_year(spark, folder):
    rows = jobs.estimate_range_rows(spark, snapshot(folder)).collect()
    for stage in ("loaded", "appended"):
        mine = [r for r in rows if r["stage"] == stage]
        total = sum(r["actual_rows"] for r in mine)
        assert all(abs(r["actual_rows"] - r["estimated_rows"]) <= ceil(total / 100) for r in mine)
    assert total == jobs.star_fact(spark, snapshot(folder)).count()
    assert {r["order_year"] for r in rows if r["stage"] == "loaded"} == {r["order_year"] for r in mine}
