"""Column rules that decide which register-log lines take part in training.

A line is kept when it belongs to a transaction, names an item, is not a
register marker and is a sale line.  All tests are exact text tests: the
marker prefix is a literal prefix (never a LIKE pattern, where ``_`` would be a
wildcard) and the sale type is compared as text, so ``-1.0`` and `` -1`` are
not sale lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Item codes starting with this prefix are register markers (void, subtotal,
# coupon, deposit return), not products.
MARKER_PREFIX = "__"
# transType text of a sale line.
SALE_TYPE = "-1"
# Terminal state that can follow the last item of every transaction.
END_STATE = "#END#"

# Reasons a line is set aside, in the order they are tested; the first wins.
REJECT_REASONS = ("null_transaction", "null_item", "marker_item", "not_sale_line")


def kept_line(
    transaction: str = "transactID",
    item: str = "itemID",
    trans_type: str = "transType",
    marker_prefix: str = MARKER_PREFIX,
    sale_type: str = SALE_TYPE,
) -> Column:
    """True for a sale line of a real item inside a transaction, else false (never null)."""
    return (
        F.col(transaction).isNotNull()
        & F.col(item).isNotNull()
        & ~F.col(item).startswith(marker_prefix)
        & F.coalesce(F.col(trans_type) == F.lit(sale_type), F.lit(False))
    )


def reject_reason(
    transaction: str = "transactID",
    item: str = "itemID",
    trans_type: str = "transType",
    marker_prefix: str = MARKER_PREFIX,
    sale_type: str = SALE_TYPE,
) -> Column:
    """The first check a line fails (one of ``REJECT_REASONS``), or null for a kept line."""
    null_transaction, null_item, marker_item, not_sale_line = REJECT_REASONS
    return (
        F.when(F.col(transaction).isNull(), F.lit(null_transaction))
        .when(F.col(item).isNull(), F.lit(null_item))
        .when(F.col(item).startswith(marker_prefix), F.lit(marker_item))
        .when(~F.coalesce(F.col(trans_type) == F.lit(sale_type), F.lit(False)), F.lit(not_sale_line))
    )


def register_of(file_name: str = "file_name") -> Column:
    """Register code in a log file name ``tlog_YYYYMMDD_rNNNNN.psv`` (``rNNNNN``), or null."""
    code = F.regexp_extract(F.col(file_name), r"_(r\d+)\.", 1)
    return F.when(code != "", code)


def delivery_day(file_name: str = "file_name") -> Column:
    """Delivery date encoded in a log file name ``tlog_YYYYMMDD_rNNNNN.psv``."""
    digits = F.regexp_extract(F.col(file_name), r"(\d{8})", 1)
    return F.when(digits != "", F.to_date(digits, "yyyyMMdd"))


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock_to_instant(ts: Column) -> Column:
    """A time-zone-free scan time as the instant with the same digits in UTC.

    Event-time operators (watermarks, windows) need instants; reading wall
    clock as UTC keeps hour windows on wall-clock hours in any session zone.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), ts))


def instant_to_wall_clock(ts: Column) -> Column:
    """Inverse of ``wall_clock_to_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch())
