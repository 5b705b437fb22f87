"""Parsing of the raw text fields found in landed order files and sales sheets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses accepted by the quality rules of the orders pipeline, exactly as written there.
ALLOWED_STATUSES = (
    "PAYMENT_REVIEW",
    "PROCESSING",
    "CLOSED",
    "SUSPECTED_FRAUD",
    "PENDING",
    "CANCELLED",
    "PENDING_PAYMENT",
    "COMPLETE",
)

_EDGE_SPACE = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_id(c) -> Column:
    """Text id to a 64-bit integer after trimming white space; null when it does not convert."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "").try_cast("bigint")


def date_prefix(c) -> Column:
    """The date held in the first ten characters (``yyyy-MM-dd``); null when invalid.

    Order dates arrive as ``2021-03-04 00:00:00.0`` and sometimes without the
    space before the time, so only the date prefix is trusted.
    """
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")


def failed_rule(order_id, customer_id, status, allowed=ALLOWED_STATUSES) -> Column:
    """The first quality rule that an order line fails, or null: both ids must be above 0 and the
    status exactly one of those allowed."""
    def bad(c: Column) -> Column:
        return c.isNull() | (c <= 0)

    known = F.coalesce(_col(status).isin(list(allowed)), F.lit(False))
    return F.when(bad(_col(order_id)), "bad_order_id").when(bad(_col(customer_id)), "bad_customer_id").when(~known, "bad_status")


def utc_date(c) -> Column:
    """The UTC day of a time, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / 86_400_000_000).cast("int"))


def parse_amount(c, precision: int = 12, scale: int = 2) -> Column:
    """Money text such as ``1,234.50`` to a decimal; null when empty or not a number."""
    return F.regexp_replace(_col(c), ",", "").try_cast(f"decimal({precision},{scale})")


def parse_sales_time(c) -> Column:
    """Sales-sheet order time, written ``M/d/yyyy H:mm``; null when null or invalid."""
    return F.try_to_timestamp(_col(c), F.lit("M/d/yyyy H:mm"))


def count_fields(line, sep: str = ",") -> Column:
    """Number of ``sep``-separated fields in a text line, ignoring separators inside
    double quotes (a doubled quote inside quotes is a literal quote). Null stays null."""
    # A doubled quote ends one quoted part and begins the next: both vanish.
    unquoted = F.regexp_replace(_col(line), r'"[^"]*"', "")
    return F.size(F.split(unquoted, sep, -1))
