"""How well order files are delivered: how late they land, and what has to be rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import date_prefix, failed_rule, parse_id, utc_date
from lakeshore.plans.order_cohorts import first_landings
from lakeshore.sources.tables import read_table

RULES = ["bad_order_id", "bad_customer_id", "bad_status"]


def landing_days(listing: DataFrame) -> DataFrame:
    """``source_file`` and ``landed``, the UTC day that it first landed on."""
    return first_landings(listing).select("source_file", utc_date("landed_at").alias("landed"))


def delivery_delays(feed: DataFrame, listing: DataFrame) -> DataFrame:
    """For each month of landing: files, lines, and the days from an order's date to the landing
    of its line (mean, median, 95th percentile and most).

    Lines without a valid date, and files without a landing time, are left out."""
    lines = feed.join(landing_days(listing), "source_file").withColumn("delay", F.datediff("landed", date_prefix("order_date")))
    return lines.where("delay IS NOT NULL").groupBy(F.trunc("landed", "month").alias("month")).agg(
        F.count_distinct("source_file").alias("files"),
        F.count("*").alias("lines"),
        F.avg("delay").alias("mean_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").cast("int").alias("median_days"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY delay)").cast("int").alias("p95_days"),
        F.max("delay").alias("max_days"),
    )


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delays of the landed order files by month."""
    return delivery_delays(read_table(spark, data_dir, "order_feed"), read_table(spark, data_dir, "landed_files"))


LATE_FILES_SQL = """
WITH files AS (SELECT file_path AS source_file, CAST(min(landed_at) AS DATE) AS landed FROM landed_files GROUP BY 1),
lines AS (
  SELECT source_file, date_trunc('month', landed) AS month,
         landed - CAST(try_strptime(substr(order_date, 1, 10), '%Y-%m-%d') AS DATE) AS delay
  FROM order_feed JOIN files USING (source_file) WHERE regexp_full_match(substr(order_date, 1, 10), '\\d{4}-\\d\\d-\\d\\d')),
months AS (SELECT month, count(DISTINCT source_file) AS files, list_sort(list(delay)) AS delays FROM lines WHERE delay IS NOT NULL GROUP BY month)
SELECT CAST(month AS DATE) AS month, files, len(delays) AS lines, list_avg(delays) AS mean_days, delays[(len(delays) + 1) // 2] AS median_days,
       delays[(95 * len(delays) + 99) // 100] AS p95_days, delays[-1] AS max_days
FROM months
"""


def rejects_by_run(feed: DataFrame, listing: DataFrame) -> DataFrame:
    """For each daily run and rule: lines that the rule rejects, all lines of the run, and the share.

    Files without a landing time form a run without a date. A line counts for the first rule
    that it fails; rules that reject nothing are there too."""
    rule = failed_rule(parse_id("order_id"), parse_id("order_customer_id"), "order_status")
    lines = feed.join(landing_days(listing), "source_file", "left").select(F.col("landed").alias("run_date"), rule.alias("rule"))
    runs = lines.groupBy("run_date").agg(F.count("*").alias("run_lines"), *[F.count_if(F.coalesce(F.col("rule") == r, F.lit(False))).alias(r) for r in RULES])
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("lines")) for r in RULES])).alias("each")
    return runs.select("run_date", "run_lines", each).select(
        "run_date", "each.reason", F.col("each.lines").alias("rejected_lines"), "run_lines", (F.col("each.lines") / F.col("run_lines")).alias("share")
    )


def silver_rejects_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected order lines of each daily run by rule."""
    return rejects_by_run(read_table(spark, data_dir, "order_feed"), read_table(spark, data_dir, "landed_files"))


SILVER_REJECTS_SUMMARY_SQL = """
WITH files AS (SELECT file_path, CAST(min(landed_at) AS DATE) AS run_date FROM landed_files GROUP BY 1),
lines AS (
  SELECT run_date, CASE WHEN coalesce(TRY_CAST(trim(order_id) AS BIGINT), 0) <= 0 THEN 'bad_order_id'
                        WHEN coalesce(TRY_CAST(trim(order_customer_id) AS BIGINT), 0) <= 0 THEN 'bad_customer_id'
                        WHEN coalesce(order_status, '') NOT IN ('PAYMENT_REVIEW','PROCESSING','CLOSED','SUSPECTED_FRAUD','PENDING',
                                                                'CANCELLED','PENDING_PAYMENT','COMPLETE') THEN 'bad_status' END AS rule
  FROM order_feed LEFT JOIN files ON file_path = source_file),
runs AS (SELECT run_date, count(*) AS run_lines FROM lines GROUP BY 1),
rules AS (SELECT unnest(['bad_order_id', 'bad_customer_id', 'bad_status']) AS reason)
SELECT r.run_date, reason, count(rule) AS rejected_lines, run_lines, count(rule) / run_lines AS share
FROM runs r CROSS JOIN rules LEFT JOIN lines l ON l.run_date IS NOT DISTINCT FROM r.run_date AND rule = reason
GROUP BY r.run_date, reason, run_lines
"""
