"""Small hand-built tables with exact expected answers, including odd rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.columns import line_total, order_number, row_guid, total_due
from ledgerline.operators import constraints as C
from ledgerline.plans.enlarge import plan_enlargement
from ledgerline.plans.validation import check_header_columns
from ledgerline.sources.schema import (
    HEADER_COLUMNS,
    LINE_COLUMNS,
    ORDER_HEADERS,
    ORDER_LINES,
)

T = dt.datetime


def header(order_id, order_date, ship_date=None, comment=None, **over):
    row = {c: None for c in HEADER_COLUMNS}
    row.update(
        sales_order_id=order_id,
        revision_number=0,
        order_date=order_date,
        due_date=order_date + dt.timedelta(days=12) if order_date else T(2024, 1, 13),
        ship_date=ship_date,
        status=5,
        online_order_flag=True,
        customer_id=1,
        bill_to_address_id=1,
        ship_to_address_id=1,
        ship_method_id=1,
        sub_total=Decimal("100.0000"),
        tax_amt=Decimal("8.0000"),
        freight=Decimal("2.5000"),
        comment=comment,
        rowguid=f"00000000-0000-0000-0000-{order_id:012d}",
        modified_date=order_date,
    )
    row.update(over)
    return tuple(row[c] for c in HEADER_COLUMNS)


def line(line_id, order_id, price, discount, qty):
    row = dict(
        sales_order_id=order_id,
        sales_order_detail_id=line_id,
        carrier_tracking_number=None,
        order_qty=qty,
        product_id=1,
        special_offer_id=1,
        unit_price=Decimal(price),
        unit_price_discount=Decimal(discount),
        rowguid=f"11111111-0000-0000-0000-{line_id:012d}",
        modified_date=T(2024, 1, 1),
    )
    return tuple(row[c] for c in LINE_COLUMNS)


@pytest.fixture
def small_orders(spark):
    headers = spark.createDataFrame(
        [
            header(10, T(2024, 2, 27, 13, 45), T(2024, 3, 1), "gift"),
            header(11, T(2024, 2, 29, 13, 45)),
            header(15, T(2024, 2, 29, 13, 45)),  # an order with no lines
            header(11, T(2024, 2, 29, 13, 45)),  # an exact repeated row
        ],
        ORDER_HEADERS.schema,
    )
    lines = spark.createDataFrame(
        [
            line(1, 10, "100", "0.1", 2),
            line(2, 10, "1.2345", "0.0123", 7),
            line(5, 11, "50", "1", 3),
            line(7, 99, "20", "0", 1),  # its order does not exist
            line(5, 11, "50", "1", 3),  # an exact repeated row
        ],
        ORDER_LINES.schema,
    )
    return headers, lines


def test_line_total_rounds_discounted_price_to_six_places(spark, small_orders):
    _, lines = small_orders
    got = dict(
        lines.select("sales_order_detail_id", line_total().alias("t")).distinct().collect()
    )
    assert got == {
        1: Decimal("180.000000"),
        2: Decimal("8.535212"),
        5: Decimal("0.000000"),
        7: Decimal("20.000000"),
    }


def test_order_number_and_total_due_fallbacks(spark):
    df = spark.createDataFrame(
        [(7, Decimal(100), Decimal(8), Decimal("2.5")), (None, Decimal(100), None, Decimal("2.5"))],
        "id bigint, s decimal(19,4), t decimal(19,4), f decimal(19,4)",
    )
    got = df.select(order_number("id"), total_due("s", "t", "f")).collect()
    assert [tuple(r) for r in got] == [
        ("SO7", Decimal("110.5000")),
        ("*** ERROR ***", Decimal("0.0000")),
    ]


def test_row_guid_is_seeded_md5(spark):
    got = spark.range(1, 2).select(row_guid(42, "header", "id")).first()[0]
    assert got == "81e70cf6-420a-355f-8567-d88686f3ee77"


def test_enlargement_with_two_offsets(spark, small_orders):
    headers, lines = small_orders
    e = plan_enlargement(headers, lines, [0, 2], seed=42)
    clones = {
        r["sales_order_id"]: r
        for r in e.clone_headers().collect()
    }
    assert sorted(clones) == [16, 17, 18, 19, 20, 21]
    expect = {
        16: ("10", 0, T(2024, 2, 27, 13, 45), T(2024, 3, 1)),
        17: ("11", 0, T(2024, 2, 29, 13, 45), None),
        18: ("15", 0, T(2024, 2, 29, 13, 45), None),
        19: ("10", 2, T(2024, 2, 29, 13, 45), T(2024, 3, 3)),
        20: ("11", 2, T(2024, 3, 2, 13, 45), None),
        21: ("15", 2, T(2024, 3, 2, 13, 45), None),
    }
    for new_id, (comment, offset, order_date, ship_date) in expect.items():
        r = clones[new_id]
        assert (r["comment"], r["day_offset"], r["order_date"], r["ship_date"]) == (
            comment,
            offset,
            order_date,
            ship_date,
        )
    new_lines = {
        r["sales_order_detail_id"]: (r["sales_order_id"], r["source_line_id"])
        for r in e.clone_lines().collect()
    }
    assert new_lines == {8: (16, 1), 9: (19, 1), 10: (16, 2), 11: (19, 2), 12: (17, 5), 13: (20, 5)}
    assert e.enlarged_headers().count() == 9
    assert e.enlarged_lines().count() == 10
    originals = e.enlarged_lines().where("sales_order_detail_id <= 7")
    assert sorted(r[0] for r in originals.select("sales_order_detail_id").collect()) == [1, 2, 5, 7]


def test_primary_and_unique_key_breaks(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (2, None), (3, None)], "a bigint, b bigint")
    pk = {(r["a"], r["b"]): (r["occurrences"], r["reason"]) for r in C.primary_key_breaks(df, ["a", "b"]).collect()}
    assert pk == {(1, 1): (2, "repeated"), (2, None): (1, "null"), (3, None): (1, "null")}
    uq = {r["key_value"]: r["occurrences"] for r in C.unique_breaks(df, F.col("b"), "b").collect()}
    assert uq == {1: 2, None: 2}
    assert C.key_violation_count(df, [F.col("a"), F.col("b")], True).first()[0] == 4
    assert C.key_violation_count(df, [F.col("b")], False).first()[0] == 4


def test_column_rules_catch_planted_breaks(spark):
    rows = [
        header(1, T(2024, 1, 1), credit_card_approval_code="X" * 16),
        header(2, T(2024, 1, 1), status=256),
        header(3, None, modified_date=T(2024, 1, 1)),
        header(4, T(2024, 1, 1), comment="é" * 128),  # 128 code points: allowed
        header(5, T(2024, 1, 1), comment="😀" * 129),  # 129 code points: too long
    ]
    df = spark.createDataFrame(rows, ORDER_HEADERS.schema)
    got = {tuple(r) for r in check_header_columns(df).collect()}
    assert got == {
        (1, "credit_card_approval_code", "max_length"),
        (2, "status", "range"),
        (3, "order_date", "not_null"),
        (5, "comment", "max_length"),
    }


def test_id_and_order_number_checks_share_one_grouping(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "sales_order_id bigint")
    row = C.id_and_number_violations(df).first()
    assert (row["primary_key"], row["unique_number"]) == (4, 4)
    one_null = spark.createDataFrame([(1,), (None,), (3,)], "sales_order_id bigint")
    row = C.id_and_number_violations(one_null).first()
    assert (row["primary_key"], row["unique_number"]) == (1, 0)
    # Brute force on the number text: the same count as grouping the text itself.
    assert C.key_violation_count(df, [order_number("sales_order_id")], False).first()[0] == 4
