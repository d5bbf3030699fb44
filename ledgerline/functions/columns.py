"""Computed columns and scalar helpers, as native Spark column expressions.

All of them stay inside whole-stage code generation: no Python UDFs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.sources.schema import LINE_TOTAL, MONEY

# Shown instead of an order number when the order id is missing.
ORDER_NUMBER_ERROR = "*** ERROR ***"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_number(order_id="sales_order_id") -> Column:
    """'SO' followed by the order id in plain decimal; '*** ERROR ***' for a NULL id."""
    return F.coalesce(
        F.concat(F.lit("SO"), _col(order_id).cast("string")), F.lit(ORDER_NUMBER_ERROR)
    )


def total_due(sub_total="sub_total", tax_amt="tax_amt", freight="freight") -> Column:
    """Sub-total plus tax plus freight; 0 when that sum is NULL (any part NULL)."""
    total = _col(sub_total) + _col(tax_amt) + _col(freight)
    return F.coalesce(total.cast(MONEY), F.lit(0).cast(MONEY))


def line_total(
    unit_price="unit_price", discount="unit_price_discount", qty="order_qty"
) -> Column:
    """Price x (1 - discount) rounded half up to 6 places, times quantity; 0 if NULL.

    The discounted price is fixed at six decimals before multiplying so the
    result does not depend on how an engine widens intermediate decimals.
    """
    unit_net = F.round(_col(unit_price) * (F.lit(1) - _col(discount)), 6).cast(LINE_TOTAL)
    total = (unit_net * _col(qty)).cast(LINE_TOTAL)
    return F.coalesce(total, F.lit(0).cast(LINE_TOTAL))


def sales_amount(total: Column) -> Column:
    """A line total rounded half up to four decimals, as money."""
    return F.round(total, 4).cast(MONEY)


def date_key(ts="order_date") -> Column:
    """Integer yyyymmdd key of a timestamp's calendar date (time ignored)."""
    c = _col(ts)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def date_key_window(lo: int, hi: int) -> tuple[Column, Column]:
    """Timestamps [start, end) covering exactly the days with lo <= date key <= hi.

    A date key names a whole day, so the key range is the same as this
    timestamp range; unlike the computed key, a plain timestamp comparison is
    pushed into the Parquet scan and can skip row groups. The bounds need not
    be real dates: the range starts on the first day whose key reaches ``lo``
    and ends before the first day whose key exceeds ``hi``.
    """
    return tuple(F.lit(_first_day(key)).cast("timestamp_ntz") for key in (lo, hi + 1))


def _first_day(key: int) -> str:
    """The first calendar day whose yyyymmdd key is at least ``key``."""
    low, high = 1, date.max.toordinal()
    while low < high:
        middle = (low + high) // 2
        day = date.fromordinal(middle)
        if day.year * 10000 + day.month * 100 + day.day < key:
            low = middle + 1
        else:
            high = middle
    return date.fromordinal(low).isoformat()


def month_start(ts="order_date") -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def shift_days(ts, days) -> Column:
    """Move a timestamp by a whole number of days, keeping the time of day; NULL stays NULL.

    Timestamps carry no zone, so a day is exactly 24 hours and the shift is an
    interval addition (plain microsecond arithmetic, no calendar lookups).
    """
    n = F.lit(days) if isinstance(days, int) else _col(days)
    return _col(ts) + F.make_dt_interval(days=n.cast("int"))


def seeded_digest(*parts) -> Column:
    """Lower-case md5 hex digest of the parts joined with ':' (numbers in plain decimal)."""
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    return F.md5(F.concat_ws(":", *[c.cast("string") for c in cols]))


def row_guid(seed, table: str, row_id) -> Column:
    """Repeatable GUID: md5 of '<seed>:<table>:<id>' cut into 8-4-4-4-12 groups.

    Not a version-4 UUID; the same seed, table and id always give the same GUID.
    """
    h = seeded_digest(seed, table, _col(row_id))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def fold_name(c) -> Column:
    """A name compared ignoring case and trailing blanks: lower case, trailing blanks removed."""
    return F.lower(F.rtrim(_col(c)))


def char_length(c) -> Column:
    """Length in Unicode code points, blanks included."""
    return F.char_length(_col(c))
