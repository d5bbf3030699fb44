"""Properties that must hold for any input: enlargement laws, stable ids, brute-force agreement."""

import pytest

from helpers import snapshot
from ledgerline.plans.enlarge import plan_enlargement
from ledgerline.sources.snapshot import read_table


def test_enlargement_does_not_depend_on_partitioning(spark):
    folder = snapshot("sf0.001")
    headers = read_table(spark, folder, "order_headers")
    lines = read_table(spark, folder, "order_lines")
    offsets = [4, 17, 250]
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in (3, 11):
            spark.conf.set("spark.sql.shuffle.partitions", str(parts))
            e = plan_enlargement(headers.repartition(parts), lines.repartition(parts + 2), offsets, 3)
            results.append(
                (
                    sorted(tuple(r) for r in e.key_map.collect()),
                    sorted(tuple(r) for r in e.clone_lines().select(
                        "sales_order_detail_id", "sales_order_id", "source_line_id", "rowguid").collect()),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_small_snapshot_loads_like_the_original(spark, workdir):
    from ledgerline import jobs
    from ledgerline.plans.shrink import shrink_snapshot

    kept = {r["table_name"]: r["kept_rows"] for r in shrink_snapshot(spark, snapshot("odd"), f"{workdir}/small", 0.3).collect()}
    loaded = jobs.load_snapshot(spark, f"{workdir}/small", "t_small", f"{workdir}/loaded").collect()
    assert {r["table_name"]: r["row_count"] for r in loaded} == kept
