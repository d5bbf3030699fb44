"""The physical plans have the shape the jobs rely on at scale."""

import contextlib
import io

from helpers import snapshot
from ledgerline import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_report_pushes_range_into_scan_and_uses_no_python(spark):
    plan = _plan(jobs.sales_by_category(spark, snapshot("sf0.001")))
    assert "PushedFilters" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_fact_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.sales_by_category(spark, snapshot("sf0.001")))
    assert "comment" not in plan and "carrier_tracking_number" not in plan


def test_id_numbering_uses_no_single_task_window_over_rows(spark):
    df = jobs.assign_order_ids(spark, snapshot("sf0.001"))
    plan = _plan(df)
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_report_date_range_reaches_the_header_scan(spark):
    plan = _plan(jobs.sales_by_category(spark, snapshot("sf0.001"), 20150101, 20151231))
    assert "GreaterThanOrEqual(order_date,2015-01-01T00:00)" in plan
    assert "LessThan(order_date,2016-01-01T00:00)" in plan


def test_enlargement_joins_do_not_sort_the_key_map(spark):
    from ledgerline.plans.enlarge import plan_enlargement
    from ledgerline.sources.snapshot import read_table

    folder = snapshot("sf0.001")
    e = plan_enlargement(
        read_table(spark, folder, "order_headers"), read_table(spark, folder, "order_lines"), [1, 2], 7
    )
    plan = _plan(e.clone_headers())
    assert "ShuffledHashJoin" in plan or "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_many_clones_are_not_gathered_to_be_broadcast(spark):
    from ledgerline.plans.enlarge import plan_enlargement
    from ledgerline.sources.schema import HEADER_COLUMNS, LINE_COLUMNS, ORDER_HEADERS, ORDER_LINES

    def rows(n, spec, columns):
        made = {"sales_order_id": "id", "sales_order_detail_id": "id", "order_date": "timestamp_ntz'2024-01-01'"}
        kinds = {f.name: f.dataType.simpleString() for f in spec.schema}
        return spark.range(n).selectExpr(*[f"CAST({made.get(c, 'NULL')} AS {kinds[c]}) AS {c}" for c in columns])

    headers, lines = rows(5100, ORDER_HEADERS, HEADER_COLUMNS), rows(5100, ORDER_LINES, LINE_COLUMNS)
    e = plan_enlargement(headers, lines, list(range(1, 41)), 7)  # 204,000 clones
    for clones in (e.clone_headers(), e.clone_lines()):
        assert "SortMergeJoin" in _plan(clones)
        assert clones.count() == 5100 * 40


def test_shrinking_picks_orders_by_their_ids_alone(spark, workdir, monkeypatch):
    from ledgerline.plans import shrink

    plans, pick = [], shrink.first_by_digest
    monkeypatch.setattr(shrink, "first_by_digest", lambda df, *more: plans.append(_plan(df)) or pick(df, *more))
    shrink.shrink_snapshot(spark, snapshot("sf0.001"), f"{workdir}/small")
    assert plans and "sales_order_id" in plans[0] and "comment" not in plans[0]


def test_removing_repeats_moves_only_rows_with_repeated_keys(spark):
    from ledgerline.operators.dedupe import keep_once

    # Made-up rows: an exact repeat, a key with two texts, NULL keys with and without a repeat.
    rows = [(1, 1, "a"), (1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (2, 1, "d"), (None, 1, "e"), (None, 1, "e"), (None, 2, None)]
    once = keep_once(spark.createDataFrame(rows, "id int, line int, text string"), ["id", "line"])
    plan = _plan(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(set(rows), key=str)
    # Rows are exchanged once, for the DISTINCT after the semi join.
    assert plan.count("hashpartitioning(") == 1 and "LeftSemi" in plan and "LeftAnti" in plan


def test_repeated_guids_are_found_without_moving_guids(spark):
    from ledgerline.operators.constraints import key_violation_count, near_repeats

    rows = [(1, "a"), (2, "b"), (3, "a"), (4, None), (5, None), (6, "c")]  # made-up GUIDs
    close = near_repeats(spark.createDataFrame(rows, "id int, guid string"), "guid")
    assert "hashpartitioning(" not in _plan(close)
    assert sorted(r.id for r in close.collect()) == [1, 3, 4, 5]
    assert key_violation_count(close, [close.guid], False).first().violations == 4
