"""Declared schemas of the sales snapshot tables.

Each table is fixed before loading: column names, order, types and the
column rules (required columns, declared text lengths, value ranges) that the
validation jobs enforce. Nothing is inferred from the files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(19, 4)
LINE_TOTAL = DecimalType(38, 6)
ID = LongType()
TS = TimestampNTZType()
TEXT = StringType()


@dataclass(frozen=True)
class TableSpec:
    """A declared table: stored columns plus the rules a loaded row must obey."""

    name: str
    columns: tuple[tuple[str, DataType], ...]
    primary_key: tuple[str, ...]
    required: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    value_range: dict[str, tuple[int, int]] = field(default_factory=dict)
    unique: tuple[tuple[str, ...], ...] = ()

    @property
    def schema(self) -> StructType:
        """Column names and types. Every field is nullable: NOT NULL is a rule the
        validation jobs check, since Parquet files do not enforce it."""
        return StructType([StructField(c, t, True) for c, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


ORDER_HEADERS = TableSpec(
    name="order_headers",
    columns=(
        ("sales_order_id", ID),
        ("revision_number", ShortType()),
        ("order_date", TS),
        ("due_date", TS),
        ("ship_date", TS),
        ("status", ShortType()),
        ("online_order_flag", BooleanType()),
        ("purchase_order_number", TEXT),
        ("account_number", TEXT),
        ("customer_id", ID),
        ("sales_person_id", ID),
        ("territory_id", ID),
        ("bill_to_address_id", ID),
        ("ship_to_address_id", ID),
        ("ship_method_id", ID),
        ("credit_card_id", ID),
        ("credit_card_approval_code", TEXT),
        ("currency_rate_id", ID),
        ("sub_total", MONEY),
        ("tax_amt", MONEY),
        ("freight", MONEY),
        ("comment", TEXT),
        ("rowguid", TEXT),
        ("modified_date", TS),
    ),
    primary_key=("sales_order_id",),
    # Columns declared NOT NULL on the order header.
    required=(
        "sales_order_id",
        "revision_number",
        "order_date",
        "due_date",
        "status",
        "online_order_flag",
        "customer_id",
        "bill_to_address_id",
        "ship_to_address_id",
        "ship_method_id",
        "sub_total",
        "tax_amt",
        "freight",
        "rowguid",
        "modified_date",
    ),
    # Declared text lengths, in characters.
    max_length={"credit_card_approval_code": 15, "comment": 128},
    # One-byte unsigned counters.
    value_range={"revision_number": (0, 255), "status": (0, 255)},
    unique=(("rowguid",), ("sales_order_number",)),
)

ORDER_LINES = TableSpec(
    name="order_lines",
    columns=(
        ("sales_order_id", ID),
        ("sales_order_detail_id", ID),
        ("carrier_tracking_number", TEXT),
        ("order_qty", ShortType()),
        ("product_id", ID),
        ("special_offer_id", ID),
        ("unit_price", MONEY),
        ("unit_price_discount", MONEY),
        ("rowguid", TEXT),
        ("modified_date", TS),
    ),
    primary_key=("sales_order_id", "sales_order_detail_id"),
    # Columns declared NOT NULL on the order line.
    required=(
        "sales_order_id",
        "sales_order_detail_id",
        "order_qty",
        "product_id",
        "special_offer_id",
        "unit_price",
        "unit_price_discount",
        "rowguid",
        "modified_date",
    ),
    max_length={"carrier_tracking_number": 25},
    unique=(("rowguid",),),
)

CUSTOMER_ACCOUNTS = TableSpec(
    name="customer_accounts",
    columns=(
        ("customer_id", ID),
        ("person_id", ID),
        ("store_id", ID),
        ("territory_id", ID),
        ("account_number", TEXT),
        ("display_name", TEXT),
        ("customer_type", TEXT),
        ("modified_date", TS),
    ),
    primary_key=("customer_id",),
)

PRODUCTS = TableSpec(
    name="products",
    columns=(
        ("product_id", ID),
        ("name", TEXT),
        ("product_number", TEXT),
        ("make_flag", BooleanType()),
        ("color", TEXT),
        ("standard_cost", MONEY),
        ("list_price", MONEY),
        ("size", TEXT),
        ("weight", DecimalType(8, 2)),
        ("product_subcategory_id", ID),
        ("sell_start_date", TS),
        ("sell_end_date", TS),
        ("modified_date", TS),
    ),
    primary_key=("product_id",),
)

PRODUCT_SUBCATEGORIES = TableSpec(
    name="product_subcategories",
    columns=(
        ("product_subcategory_id", ID),
        ("product_category_id", ID),
        ("name", TEXT),
        ("modified_date", TS),
    ),
    primary_key=("product_subcategory_id",),
)

PRODUCT_CATEGORIES = TableSpec(
    name="product_categories",
    columns=(
        ("product_category_id", ID),
        ("name", TEXT),
        ("modified_date", TS),
    ),
    primary_key=("product_category_id",),
)

SALES_TERRITORIES = TableSpec(
    name="sales_territories",
    columns=(
        ("territory_id", ID),
        ("name", TEXT),
        ("country_region_code", TEXT),
        ("territory_group", TEXT),
        ("modified_date", TS),
    ),
    primary_key=("territory_id",),
)

# The tables of a sales snapshot, in load order.
SNAPSHOT_TABLES: tuple[TableSpec, ...] = (
    ORDER_HEADERS,
    ORDER_LINES,
    PRODUCTS,
    PRODUCT_SUBCATEGORIES,
    PRODUCT_CATEGORIES,
    CUSTOMER_ACCOUNTS,
    SALES_TERRITORIES,
)

SPECS = {spec.name: spec for spec in SNAPSHOT_TABLES}

HEADER_COLUMNS = ORDER_HEADERS.column_names
LINE_COLUMNS = ORDER_LINES.column_names
