"""Reports that follow orders and files over time: returning customers and files sent twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.parse import ALLOWED_STATUSES, date_prefix, parse_id
from lakeshore.sources.tables import read_table

FIELDS = ["order_id", "order_date", "order_customer_id", "order_status", "order_amount"]


def first_landings(listing: DataFrame) -> DataFrame:
    """When each listed file first landed."""
    return listing.groupBy(F.col("file_path").alias("source_file")).agg(F.min("landed_at").alias("landed_at"))


def resent_order_files(feed: DataFrame, listing: DataFrame) -> DataFrame:
    """Order files whose lines all equal those of another file, and the file that landed first.

    Each line is reduced to a digest of its number and fields, and a file to the sum of its
    lines' digests, which Spark adds up before the shuffle, so a very large file is never
    gathered in one task. Null and empty fields have different digests. Files missing from
    the listing count as landed last; equal times go by path."""
    fields = F.to_json(F.struct("line_no", *FIELDS))
    digest = F.sha2(fields, 256)
    parts = [F.conv(F.substring(digest, 1 + 15 * k, 15), 16, 10).cast("decimal(38,0)") for k in range(3)]
    distinct = feed.select("source_file", "line_no", *FIELDS).distinct()
    files = distinct.groupBy("source_file").agg(F.count("*").alias("lines"), *[F.sum(p).alias(f"sum{k}") for k, p in enumerate(parts)])
    placed = files.join(first_landings(listing), "source_file", "left").withColumn(
        "rank", F.struct(F.col("landed_at").isNull().alias("unlisted"), "landed_at", "source_file")
    )
    same = ["lines", "sum0", "sum1", "sum2"]
    originals = placed.groupBy(*same).agg(F.min("rank").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = placed.join(originals, same).where(F.col("source_file") != F.col("first.source_file"))
    return copies.select("source_file", F.col("first.source_file").alias("original_file"), "lines")


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order files that were delivered again whole, so that their lines aren't counted twice."""
    return resent_order_files(read_table(spark, data_dir, "order_feed"), read_table(spark, data_dir, "landed_files"))


RESENT_FILES_SQL = """
WITH files AS (
    SELECT source_file, count(*) AS lines,
           list((line_no, order_id, order_date, order_customer_id, order_status, order_amount)::VARCHAR ORDER BY line_no) AS content
    FROM (SELECT DISTINCT * FROM order_feed) GROUP BY source_file
), landed AS (SELECT file_path, min(landed_at) AS landed_at FROM landed_files GROUP BY file_path),
placed AS (
    SELECT source_file, lines, first_value(source_file) OVER (PARTITION BY content ORDER BY landed_at NULLS LAST, source_file) AS original_file
    FROM files LEFT JOIN landed ON file_path = source_file
)
SELECT source_file, original_file, lines FROM placed WHERE source_file <> original_file
"""


def customer_cohorts(feed: DataFrame, listing: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again, by months since.

    Files are taken in landing order. An order's date comes from its first accepted line,
    its customer from the last one. Both are minima or maxima that Spark combines before
    the shuffle, so a customer with a tenth of all orders is no hot key."""
    order, customer = parse_id("order_id"), parse_id("order_customer_id")
    accepted = feed.where((order > 0) & (customer > 0) & F.col("order_status").isin(*ALLOWED_STATUSES))
    lines = accepted.join(first_landings(listing), "source_file", "left").select(
        order.alias("id"), customer.alias("customer"), date_prefix("order_date").alias("date"),
        F.struct(F.col("landed_at").isNull().alias("unlisted"), "landed_at", "source_file", "line_no").alias("place"),
    )
    orders = lines.groupBy("id").agg(F.min(F.struct("place", "date")).alias("first"), F.max(F.struct("place", "customer")).alias("last"))
    months = orders.where("first.date IS NOT NULL").select(
        F.col("last.customer").alias("customer"), F.trunc("first.date", "month").alias("month")
    ).distinct()
    cohorts = months.groupBy("customer").agg(F.min("month").alias("cohort_month"))
    later = months.join(cohorts, "customer").select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_later"))
    counts = later.groupBy("cohort_month", "months_later").agg(F.count("*").alias("customers"))
    size = counts.where("months_later = 0").select("cohort_month", F.col("customers").alias("size"))
    return counts.join(size, "cohort_month").select("cohort_month", "months_later", "customers", (F.col("customers") / F.col("size")).alias("share"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returning customers by the month of their first order."""
    return customer_cohorts(read_table(spark, data_dir, "order_feed"), read_table(spark, data_dir, "landed_files"))


COHORT_RETENTION_SQL = """
WITH landed AS (SELECT file_path, min(landed_at) AS landed_at FROM landed_files GROUP BY file_path),
lines AS (
    SELECT TRY_CAST(trim(order_id) AS BIGINT) AS id, TRY_CAST(trim(order_customer_id) AS BIGINT) AS customer,
           TRY_CAST(try_strptime(substr(order_date, 1, 10), '%Y-%m-%d') AS DATE) AS date, landed_at, source_file, line_no
    FROM order_feed LEFT JOIN landed ON file_path = source_file
    WHERE order_status IN ('PAYMENT_REVIEW', 'PROCESSING', 'CLOSED', 'SUSPECTED_FRAUD', 'PENDING', 'CANCELLED', 'PENDING_PAYMENT', 'COMPLETE')
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at NULLS LAST, source_file, line_no) AS k,
           row_number() OVER (PARTITION BY id ORDER BY landed_at DESC NULLS FIRST, source_file DESC, line_no DESC) AS back
    FROM lines WHERE id > 0 AND customer > 0
), orders AS (
    SELECT id, max(date) FILTER (k = 1) AS date, max(customer) FILTER (back = 1) AS customer FROM placed GROUP BY id
), months AS (SELECT DISTINCT customer, date_trunc('month', date)::DATE AS month FROM orders WHERE date IS NOT NULL),
cohorts AS (SELECT customer, month, min(month) OVER (PARTITION BY customer) AS cohort_month FROM months),
counts AS (
    SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_later, count(*) AS customers FROM cohorts GROUP BY ALL
)
SELECT cohort_month, months_later, customers,
       customers / max(customers) FILTER (months_later = 0) OVER (PARTITION BY cohort_month) AS share
FROM counts
"""
