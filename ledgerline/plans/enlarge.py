"""Enlarge the order header and line tables with date-shifted clones.

For every source order and every drawn day offset d there is one clone: its
four dates move d days (time of day kept), its comment becomes the source
order id, and it gets a new order id and a new row GUID. Every line of a
source order is repeated under each clone of that order with a new line id
and GUID; its own modified date is not shifted. Originals are kept unchanged,
so the tables grow by a factor of 1 + K, and a rerun rebuilds from the source
instead of compounding.

Id assignment at scale:

* New order ids follow (shifted order date, offset, source id). Only three
  narrow columns per clone are range-sorted and numbered
  (``assign_consecutive_ids``); the wide clone rows are produced after the last
  shuffle by joining the source orders to that narrow key map.
* New line ids follow (source line id, new order id). Every line that has an
  order has exactly K clones, and an order's clone ids rise with the offset,
  so a line's clone id is ``max_line + (rank - 1) * K + offset position``:
  only the source lines (not the K-fold clones) are ranked.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import row_guid, shift_days
from ledgerline.operators.dedupe import distinct_lines, distinct_orders
from ledgerline.operators.joins import join_hint
from ledgerline.operators.keys import assign_consecutive_ids
from ledgerline.plans.typed import typed_headers, typed_lines
from ledgerline.sources.schema import HEADER_COLUMNS, LINE_COLUMNS

# Header dates that move with a clone; a line's modified date does not.
SHIFTED_DATES = ["order_date", "due_date", "ship_date", "modified_date"]

# Table names mixed into the seeded GUIDs of cloned rows.
HEADER_GUID_TABLE = "header"
LINE_GUID_TABLE = "detail"


def shift_order_dates(headers: DataFrame, days: int) -> DataFrame:
    """Each distinct order with its four dates moved ``days`` days, time of day kept."""
    return distinct_orders(headers, ["sales_order_id", *SHIFTED_DATES]).select(
        "sales_order_id", *[shift_days(c, days).alias(c) for c in SHIFTED_DATES]
    )


def assign_order_ids(headers: DataFrame, start_after: int = 0) -> DataFrame:
    """New consecutive ids start_after + 1, ... in order of order_date, ties by order id."""
    orders = distinct_orders(headers, ["sales_order_id", "order_date"])
    return assign_consecutive_ids(
        orders, ["order_date", "sales_order_id"], "new_order_id", start_after
    ).select("sales_order_id", "order_date", "new_order_id")


def row_guids(headers: DataFrame, seed, table: str = HEADER_GUID_TABLE) -> DataFrame:
    """A repeatable GUID for each distinct order id."""
    return (
        headers.select("sales_order_id")
        .distinct()
        .select("sales_order_id", row_guid(seed, table, "sales_order_id").alias("rowguid"))
    )


def _max_and_count(df: DataFrame, column: str) -> tuple[int, int]:
    """The largest ``column`` value (0 if none) and the row count, in one pass."""
    row = df.agg(F.max(column), F.count(F.lit(1))).first()
    return (int(row[0]) if row[0] is not None else 0), int(row[1])


@dataclass
class Enlargement:
    """The pieces of one enlargement, planned once and shared by the jobs.

    ``key_map`` (new_order_id, source_order_id, day_offset) is checkpointed, so
    the ids it carries never change between the header and line jobs. It carries
    ``clone_join``, the join hint that suits the number of clones.
    """

    source_headers: DataFrame
    source_lines: DataFrame | None
    offsets: list[int]
    seed: object
    key_map: DataFrame
    max_order_id: int
    raw_headers: DataFrame | None = None
    raw_lines: DataFrame | None = None
    clone_join: str = "merge"
    _memo: dict = field(default_factory=dict, repr=False)

    def _once(self, name, build):
        # Clone lines are numbered through an eager checkpoint; plan each piece once.
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @property
    def k(self) -> int:
        return len(self.offsets)

    def offset_position(self, day_offset: str = "day_offset"):
        """0-based rank of a clone's day offset among the drawn offsets.

        For one source order the new ids rise with the offset (the shifted
        date does), so this is also the clone's rank among its order's clones.
        """
        offsets = F.array(*[F.lit(d) for d in self.offsets])
        return F.array_position(offsets, F.col(day_offset)) - 1

    def clone_headers(self) -> DataFrame:
        """The cloned headers only, with source_order_id and day_offset."""
        return self._once("clone_headers", self._clone_headers)

    def _clone_headers(self) -> DataFrame:
        src, km = self.source_headers, self.key_map
        joined = src.join(km, src["sales_order_id"] == km["source_order_id"])
        new_id = km["new_order_id"]
        override = {
            "sales_order_id": new_id,
            "comment": km["source_order_id"].cast("string"),
            "rowguid": row_guid(self.seed, HEADER_GUID_TABLE, new_id),
            **{c: shift_days(src[c], km["day_offset"]) for c in SHIFTED_DATES},
        }
        return joined.select(
            *[override.get(c, src[c]).alias(c) for c in HEADER_COLUMNS],
            km["source_order_id"],
            km["day_offset"].cast("int").alias("day_offset"),
        )

    def clone_lines(self) -> DataFrame:
        """The cloned lines only, with source_line_id.

        Lines of orders that do not exist are not cloned.
        """
        return self._once("clone_lines", self._clone_lines)

    def _clone_lines(self) -> DataFrame:
        if self.source_lines is None:
            raise ValueError("this enlargement was planned without order lines")
        src = self.source_lines
        max_line, raw_count = _max_and_count(self.raw_lines, "sales_order_detail_id")
        # Only lines whose order exists are cloned; rank them by line id (M rows, not M x K).
        orders = self.raw_headers.select("sales_order_id")
        with_order = src.join(orders, "sales_order_id", "left_semi")
        ranked = assign_consecutive_ids(
            with_order, ["sales_order_detail_id"], "line_rank", rows_hint=raw_count
        )
        km = self.key_map
        joined = ranked.join(
            km, ranked["sales_order_id"] == km["source_order_id"]
        )
        new_line = (
            F.lit(max_line).cast("long")
            + (ranked["line_rank"] - 1) * F.lit(self.k)
            + self.offset_position()
            + 1
        )
        override = {
            "sales_order_id": km["new_order_id"],
            "sales_order_detail_id": new_line,
            "rowguid": row_guid(self.seed, LINE_GUID_TABLE, new_line),
        }
        return joined.select(
            *[override.get(c, ranked[c]).alias(c) for c in LINE_COLUMNS],
            ranked["sales_order_detail_id"].alias("source_line_id"),
        )

    def enlarged_headers(self) -> DataFrame:
        """Originals unchanged plus clones, with order number and total due."""
        clones = self.clone_headers().select(*HEADER_COLUMNS)
        return typed_headers(self.source_headers.select(*HEADER_COLUMNS).unionByName(clones))

    def enlarged_lines(self) -> DataFrame:
        """Every source line plus its clones, with line total."""
        if self.source_lines is None:
            raise ValueError("this enlargement was planned without order lines")
        clones = self.clone_lines().select(*LINE_COLUMNS)
        return typed_lines(self.source_lines.select(*LINE_COLUMNS).unionByName(clones))


def plan_enlargement(
    headers: DataFrame, lines: DataFrame | None, offsets: list[int], seed, dedupe: bool = True
) -> Enlargement:
    """Draw the key map for ``offsets`` and return the enlargement's pieces.

    New order ids run consecutively from max(source id) + 1 in order of the
    shifted order date, then the offset, then the source id. Set ``dedupe`` to False if
    neither table holds exact repeats.
    """
    offsets = sorted(set(int(d) for d in offsets))
    once = distinct_orders if dedupe else DataFrame.select
    src_headers = once(headers, HEADER_COLUMNS)
    src_lines = lines
    if lines is not None:
        src_lines = distinct_lines(lines, LINE_COLUMNS) if dedupe else lines.select(LINE_COLUMNS)
    # Repeated rows do not change a maximum, so read it from the raw table without de-duplicating.
    max_order, raw_count = _max_and_count(headers, "sales_order_id")
    # Only the id and order date are needed to number the clones: de-duplicate just those.
    keys = once(headers, ["sales_order_id", "order_date"]).select(
        F.col("sales_order_id").alias("source_order_id"),
        "order_date",
        F.explode(F.array(*[F.lit(d) for d in offsets])).alias("day_offset"),
    ).select(
        "source_order_id",
        F.col("day_offset").cast("int").alias("day_offset"),
        shift_days("order_date", F.col("day_offset")).alias("shifted_order_date"),
    )
    clones = raw_count * len(offsets)
    key_map = assign_consecutive_ids(
        keys,
        ["shifted_order_date", "day_offset", "source_order_id"],
        "new_order_id",
        max_order,
        rows_hint=clones,
    ).select("new_order_id", "source_order_id", "day_offset")
    how = join_hint(clones)
    return Enlargement(
        src_headers, src_lines, offsets, seed, key_map.hint(how), max_order, headers, lines, how
    )


# ----------------------------------------------------------- reference SQL (DuckDB)

# Seed of the default enlargement and of the repeatable samples.
DEFAULT_SEED = 42


def _guid_sql(table: str, id_sql: str, seed=DEFAULT_SEED) -> str:
    h = f"md5('{seed}:{table}:' || CAST({id_sql} AS VARCHAR))"
    return (
        f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' "
        f"|| substr({h}, 17, 4) || '-' || substr({h}, 21, 12)"
    )


DRAW_OFFSETS_SQL = f"""
SELECT DISTINCT number AS day_offset FROM (
  SELECT n.number, row_number() OVER (
           PARTITION BY d.draw
           ORDER BY md5('{DEFAULT_SEED}:' || CAST(d.draw AS VARCHAR) || ':' || CAST(n.number AS VARCHAR)) DESC,
                    n.number) AS pick
  FROM range(1000) AS n(number), range(4) AS d(draw))
WHERE pick <= 10
"""

ORDER_KEY_MAP_SQL = f"""
SELECT CAST(m.mx + row_number() OVER (
         ORDER BY s.order_date + to_days(CAST(o.day_offset AS INTEGER)), o.day_offset, s.sales_order_id)
       AS BIGINT) AS new_order_id,
       s.sales_order_id AS source_order_id, CAST(o.day_offset AS INTEGER) AS day_offset
FROM (SELECT DISTINCT * FROM order_headers) AS s,
     ({DRAW_OFFSETS_SQL}) AS o,
     (SELECT max(sales_order_id) AS mx FROM order_headers) AS m
"""

CLONE_HEADERS_SQL = f"""
SELECT k.new_order_id AS sales_order_id, s.revision_number,
       s.order_date + to_days(k.day_offset) AS order_date,
       s.due_date + to_days(k.day_offset) AS due_date,
       s.ship_date + to_days(k.day_offset) AS ship_date,
       s.status, s.online_order_flag, s.purchase_order_number, s.account_number, s.customer_id,
       s.sales_person_id, s.territory_id, s.bill_to_address_id, s.ship_to_address_id,
       s.ship_method_id, s.credit_card_id, s.credit_card_approval_code, s.currency_rate_id,
       s.sub_total, s.tax_amt, s.freight, CAST(s.sales_order_id AS VARCHAR) AS comment,
       {_guid_sql('header', 'k.new_order_id')} AS rowguid,
       s.modified_date + to_days(k.day_offset) AS modified_date,
       k.source_order_id, k.day_offset
FROM ({ORDER_KEY_MAP_SQL}) AS k
JOIN (SELECT DISTINCT * FROM order_headers) AS s ON s.sales_order_id = k.source_order_id
"""

CLONE_LINES_SQL = f"""
SELECT sales_order_id, sales_order_detail_id, carrier_tracking_number, order_qty, product_id,
       special_offer_id, unit_price, unit_price_discount,
       {_guid_sql('detail', 'sales_order_detail_id')} AS rowguid, modified_date, source_line_id
FROM (
  SELECT k.new_order_id AS sales_order_id,
         CAST(m.mx + row_number() OVER (ORDER BY l.sales_order_detail_id, k.new_order_id) AS BIGINT)
             AS sales_order_detail_id,
         l.carrier_tracking_number, l.order_qty, l.product_id, l.special_offer_id, l.unit_price,
         l.unit_price_discount, l.modified_date, l.sales_order_detail_id AS source_line_id
  FROM (SELECT DISTINCT * FROM order_lines) AS l
  JOIN ({ORDER_KEY_MAP_SQL}) AS k ON l.sales_order_id = k.source_order_id,
       (SELECT max(sales_order_detail_id) AS mx FROM order_lines) AS m)
"""

ENLARGE_ORDERS_SQL = f"""
SELECT *, COALESCE('SO' || CAST(sales_order_id AS VARCHAR), '*** ERROR ***') AS sales_order_number,
       CAST(COALESCE(sub_total + tax_amt + freight, 0) AS DECIMAL(19, 4)) AS total_due
FROM (SELECT DISTINCT * FROM order_headers
      UNION ALL
      SELECT * EXCLUDE (source_order_id, day_offset) FROM ({CLONE_HEADERS_SQL}))
"""

ENLARGE_ORDER_LINES_SQL = f"""
SELECT *, CAST(COALESCE(CAST(round(unit_price * (1 - unit_price_discount), 6) AS DECIMAL(38, 6))
                        * order_qty, 0) AS DECIMAL(38, 6)) AS line_total
FROM (SELECT DISTINCT * FROM order_lines
      UNION ALL
      SELECT * EXCLUDE (source_line_id) FROM ({CLONE_LINES_SQL}))
"""

SHIFT_ORDER_DATES_SQL = """
SELECT DISTINCT sales_order_id, order_date + to_days(365) AS order_date,
       due_date + to_days(365) AS due_date, ship_date + to_days(365) AS ship_date,
       modified_date + to_days(365) AS modified_date
FROM order_headers
"""

ASSIGN_ORDER_IDS_SQL = """
SELECT sales_order_id, order_date,
       CAST(row_number() OVER (ORDER BY order_date, sales_order_id) AS BIGINT) AS new_order_id
FROM (SELECT DISTINCT sales_order_id, order_date FROM order_headers)
"""

ROW_GUIDS_SQL = f"""
SELECT sales_order_id, {_guid_sql('header', 'sales_order_id')} AS rowguid
FROM (SELECT DISTINCT sales_order_id FROM order_headers)
"""

SAMPLE_ORDERS_SQL = f"""
SELECT * FROM (SELECT DISTINCT * FROM order_headers)
ORDER BY md5('{DEFAULT_SEED}:' || CAST(sales_order_id AS VARCHAR)) DESC, sales_order_id
LIMIT 1000
"""
