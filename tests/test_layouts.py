"""Layouts never change answers, sorted layouts read less, estimates stay within bounds."""

import bisect
import os

from pyspark.sql import functions as F

from helpers import snapshot
from ledgerline import jobs
from ledgerline.operators import layout as L
from ledgerline.plans.star import star_fact
from ledgerline.sources.snapshot import read_table


def _fact(spark, name="sf0.01"):
    folder = snapshot(name)
    return star_fact(read_table(spark, folder, "order_headers"), read_table(spark, folder, "order_lines"))


def test_layouts_agree(spark):
    rows = {r["layout"]: r for r in jobs.compare_layouts(spark, snapshot("sf0.01")).collect()}
    assert set(rows) == {"unordered", "clustered", "covering"}
    base = rows["unordered"]
    fact_rows = _fact(spark).count()
    for r in rows.values():
        assert r["same_answer"]
        assert (r["result_rows"], r["total_sales"], r["sales_count"]) == (
            base["result_rows"],
            base["total_sales"],
            base["sales_count"],
        )
        assert 0 < r["rows_read"] <= fact_rows


def test_scans_report_what_they_read(spark, workdir):
    rows = {r["layout"]: r for r in jobs.file_scan_cost(spark, snapshot("sf0.01")).collect()}
    total = _fact(spark).count()
    for r in rows.values():
        assert r["rows_total"] == total and r["rows_matching"] <= r["rows_read"] <= total
        assert 0 < r["files_read"] <= r["files_total"]
    assert rows["clustered"]["rows_read"] < total
    # A sorted file with many row groups: the reader skips most of them.
    fact = _fact(spark).coalesce(1).sortWithinPartitions("order_date_key")
    fact.write.option("parquet.block.size", 65536).option("path", f"{workdir}/one").mode("overwrite").saveAsTable("one_sorted_file")
    report = spark.table("one_sorted_file").where("order_date_key between 20150301 and 20150331")
    read = L.measured_scan(report, "one_sorted_file")
    assert read["files_read"] == 1 and report.count() <= read["rows_read"] < total / 2


def test_sorted_files_hold_ascending_ranges(spark, workdir):
    fact, clustered = _fact(spark), f"{workdir}/c"
    L.write_clustered(fact, ["order_date_key", "customer_id"], path=clustered, num_files=8)
    # The sorted files hold ascending key ranges that meet at most at a boundary.
    ranges = sorted(
        (r["lo"], r["hi"])
        for r in L.segment_ranges(spark.read.parquet(clustered), "order_date_key",
                                  F.col("_metadata.file_path")).collect()
    )
    for (lo1, hi1), (lo2, _) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2


def test_histogram_rank_error_within_one_percent(spark):
    fact = _fact(spark)
    keys = sorted(r[0] for r in fact.select("order_date_key").collect())
    n = len(keys)
    hist = sorted((r["bucket"], r["upper_key"]) for r in jobs.column_histogram(spark, snapshot("sf0.01")).collect())
    assert [b for b, _ in hist] == list(range(1, 101))
    uppers = [u for _, u in hist]
    assert uppers == sorted(uppers) and uppers[-1] == keys[-1]
    present = set(keys)
    for q, u in hist:
        assert u in present
        below = bisect.bisect_left(keys, u)
        upto = bisect.bisect_right(keys, u)
        assert below <= q * n / 100 + 0.01 * n
        assert upto >= q * n / 100 - 0.01 * n


def test_column_stats_match_exact_values(spark):
    folder = snapshot("odd")
    got = {(r["table_name"], r["column_name"]): r for r in jobs.column_stats(spark, folder).collect()}
    assert len(got) == 8
    for (table, column), r in got.items():
        df = read_table(spark, folder, table)
        exact = df.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col(column).isNull()).alias("nulls"),
            F.min(column).cast("string").alias("lo"),
            F.max(column).cast("string").alias("hi"),
            F.countDistinct(column).alias("d"),
        ).first()
        assert (r["row_count"], r["null_count"], r["min_value"], r["max_value"]) == tuple(exact)[:4]
        assert abs(r["distinct_count"] - exact["d"]) <= 0.05 * exact["d"]


def test_lookup_equals_filter(spark):
    folder = snapshot("odd")
    lines = read_table(spark, folder, "order_lines")
    got = jobs.lines_by_product(spark, folder, 877)
    want = lines.where("product_id = 877").distinct()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert jobs.orders_by_customer(spark, folder, -1).count() == 0


def test_rowguid_lookup_ignores_case_but_not_blanks(spark):
    folder = snapshot("odd")
    headers = read_table(spark, folder, "order_headers")
    guid = headers.orderBy("sales_order_id").first()["rowguid"]
    upper = jobs.order_by_rowguid(spark, folder, guid.upper()).collect()
    lower = jobs.order_by_rowguid(spark, folder, guid.lower()).collect()
    assert upper and sorted(map(tuple, upper)) == sorted(map(tuple, lower))
    assert jobs.order_by_rowguid(spark, folder, guid + " ").count() == 0


def test_order_number_lookup_is_exact(spark):
    folder = snapshot("odd")
    assert jobs.order_by_number(spark, folder, "SO100000").count() == 1
    assert jobs.order_by_number(spark, folder, "so100000").count() == 0
    assert jobs.order_by_number(spark, folder, "SO0100000").count() == 0


def test_lookup_copies_are_reused_until_the_table_changes(spark, workdir):
    from ledgerline.plans import layouts

    headers = read_table(spark, snapshot("sf0.001"), "order_headers")
    customer = headers.select("customer_id").first()[0]
    headers.write.parquet(f"{workdir}/t")
    table = spark.read.parquet(f"{workdir}/t")
    first = layouts.rows_by_key(table, f"{workdir}/copies", "customer_id", customer)
    n = first.count()
    assert n > 0 and "EqualTo(customer_id" in first._jdf.queryExecution().toString()
    layouts.rows_by_key(table, f"{workdir}/copies", "customer_id", customer)
    assert len(os.listdir(f"{workdir}/copies")) == 1
    new = headers.where(F.col("customer_id") == customer).withColumn("sales_order_id", F.col("sales_order_id") + 10_000_000)
    new.write.mode("append").parquet(f"{workdir}/t")
    assert layouts.rows_by_key(spark.read.parquet(f"{workdir}/t"), f"{workdir}/copies", "customer_id", customer).count() == 2 * n


def test_lookups_open_only_files_with_matches(spark):
    rows = {r["lookup"]: r for r in jobs.compare_lookups(spark, snapshot("sf0.001")).collect()}
    assert len(rows) == 5 and all(r["same_answer"] and r["files_read"] <= r["files_matching"] <= r["files_total"] for r in rows.values())
    assert rows["order_by_rowguid"]["matching_rows"] >= 1 and rows["order_by_rowguid"]["files_read"] < rows["order_by_rowguid"]["files_total"]
    assert rows["lines_by_product"]["files_read"] > 1
    none = jobs.compare_lookups(spark, snapshot("odd"), -1, -1, "SO", -1).collect()
    assert [r["files_read"] for r in none if not r["matching_rows"]] == [0] * 4
