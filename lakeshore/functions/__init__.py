"""Column expressions shared by the jobs. All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from lakeshore.functions.parse import (
    ALLOWED_STATUSES,
    count_fields,
    date_prefix,
    failed_rule,
    parse_amount,
    parse_id,
    parse_sales_time,
    utc_date,
)
from lakeshore.functions.names import sanitize_name

__all__ = [
    "ALLOWED_STATUSES",
    "count_fields",
    "date_prefix",
    "failed_rule",
    "parse_amount",
    "parse_id",
    "parse_sales_time",
    "sanitize_name",
    "utc_date",
]
