"""Reports and quality rules over the raw order feed.

The order feed holds one row per data line of a landed order file, every field
as raw text. These jobs type the ids and dates with the shared parsing rules in
:mod:`lakeshore.functions` and aggregate or filter on them. All aggregates are
plain ``groupBy``/``agg`` calls, so Spark combines partial aggregates on the
map side before the shuffle and a hot customer or status never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import ALLOWED_STATUSES, date_prefix, failed_rule, parse_amount, parse_id
from lakeshore.sources.tables import read_table


def typed_order_lines(feed: DataFrame) -> DataFrame:
    """Order lines with 64-bit ids and raw date and status text."""
    return feed.select(
        "source_file",
        "line_no",
        parse_id("order_id").alias("order_id"),
        "order_date",
        parse_id("order_customer_id").alias("customer_id"),
        "order_status",
    )


def quality_checked(feed: DataFrame, allowed=ALLOWED_STATUSES, carry=()) -> DataFrame:
    """Each line with typed ids, ``accepted`` and the first failing rule as ``reason``; the columns
    named in ``carry`` come along."""
    oid = parse_id("order_id")
    cid = parse_id("order_customer_id")
    reason = failed_rule(oid, cid, "order_status", allowed)
    return feed.select(
        "source_file",
        "line_no",
        oid.alias("order_id"),
        cid.alias("customer_id"),
        "order_status",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        *carry,
    )


# ---------------------------------------------------------------- jobs


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of order-feed lines; Spark answers from Parquet footers' row counts."""
    return read_table(spark, data_dir, "order_feed").agg(F.count(F.lit(1)).alias("row_count"))


COUNT_ROWS_SQL = "SELECT count(*) AS row_count FROM order_feed"


def min_max_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest order amount; unparseable amounts are ignored."""
    amount = parse_amount("order_amount")
    return read_table(spark, data_dir, "order_feed").agg(
        F.min(amount).alias("min_amount"), F.max(amount).alias("max_amount")
    )


MIN_MAX_AMOUNT_SQL = """
SELECT min(a) AS min_amount, max(a) AS max_amount
FROM (SELECT TRY_CAST(replace(order_amount, ',', '') AS DECIMAL(12,2)) AS a FROM order_feed)
"""


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with an order id per exact status text (null status is its own group)."""
    return (
        read_table(spark, data_dir, "order_feed")
        .groupBy("order_status")
        .agg(F.count("order_id").alias("num_orders"))
    )


GROUP_COUNT_SQL = "SELECT order_status, count(order_id) AS num_orders FROM order_feed GROUP BY ALL"


def group_by_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per customer, status and order year, grouping by every non-aggregate column."""
    feed = read_table(spark, data_dir, "order_feed").select(
        parse_id("order_customer_id").alias("customer_id"),
        "order_status",
        F.year(date_prefix("order_date")).alias("order_year"),
        "order_id",
    )
    feed.createOrReplaceTempView("order_lines_typed")
    return feed.sparkSession.sql(
        "SELECT customer_id, order_status, order_year, count(order_id) AS num_lines "
        "FROM order_lines_typed GROUP BY ALL"
    )


GROUP_BY_ALL_SQL = """
SELECT TRY_CAST(trim(order_customer_id) AS BIGINT) AS customer_id, order_status,
       CAST(year(TRY_CAST(try_strptime(substr(order_date, 1, 10), '%Y-%m-%d') AS DATE)) AS INTEGER) AS order_year,
       count(order_id) AS num_lines
FROM order_feed GROUP BY ALL
"""


def filter_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line split into accepted and rejected, with the first failing rule."""
    return quality_checked(read_table(spark, data_dir, "order_feed"))


FILTER_QUALITY_SQL = """
WITH t AS (
  SELECT source_file, line_no,
         TRY_CAST(trim(order_id) AS BIGINT) AS order_id,
         TRY_CAST(trim(order_customer_id) AS BIGINT) AS customer_id, order_status
  FROM order_feed),
r AS (
  SELECT *, CASE WHEN order_id IS NULL OR order_id <= 0 THEN 'bad_order_id'
                 WHEN customer_id IS NULL OR customer_id <= 0 THEN 'bad_customer_id'
                 WHEN order_status IS NULL OR order_status NOT IN ('PAYMENT_REVIEW','PROCESSING','CLOSED',
                      'SUSPECTED_FRAUD','PENDING','CANCELLED','PENDING_PAYMENT','COMPLETE') THEN 'bad_status'
            END AS reason
  FROM t)
SELECT source_file, line_no, order_id, customer_id, order_status, reason IS NULL AS accepted, reason FROM r
"""


def filter_date(spark: SparkSession, data_dir: str, status: str = "CLOSED", bound: str = "2021-06-01") -> DataFrame:
    """Lines of one exact status whose order date is before ``bound``; bad dates drop out."""
    feed = read_table(spark, data_dir, "order_feed")
    return feed.where(
        (F.col("order_status") == status) & (date_prefix("order_date") < F.lit(bound).cast("date"))
    ).select("source_file", "line_no", "order_id", "order_date", "order_customer_id", "order_status")


FILTER_DATE_SQL = """
SELECT source_file, line_no, order_id, order_date, order_customer_id, order_status FROM order_feed
WHERE order_status = 'CLOSED'
  AND TRY_CAST(try_strptime(substr(order_date, 1, 10), '%Y-%m-%d') AS DATE) < DATE '2021-06-01'
"""


def limit_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` order-feed rows for a quick look; the limit is pushed into the scan."""
    return read_table(spark, data_dir, "order_feed").limit(n)

