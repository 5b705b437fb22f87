"""How orders move from one status to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions import failed_rule, parse_id
from lakeshore.plans.order_cohorts import FIELDS, first_landings
from lakeshore.sources.tables import read_table

MICROS_PER_DAY = 86_400_000_000


def status_moves(feed: DataFrame, listing: DataFrame) -> DataFrame:
    """``from_status``, ``to_status``, how often orders made that move, and its mean time in days.

    Accepted lines are taken in order of landing; lines of files without a landing time come
    last. Lines that are equal in all order columns count at the first only, so files that are
    delivered again change nothing. An order's first status is entered from null."""
    order, status = parse_id("order_id"), F.col("order_status")
    accepted = feed.where(failed_rule(order, parse_id("order_customer_id"), status).isNull()).join(first_landings(listing), "source_file", "left")
    place = F.struct(F.col("landed_at").isNull().alias("unlisted"), "landed_at", "source_file", "line_no")
    lines = accepted.groupBy(*FIELDS).agg(F.min(place).alias("place")).select(order.alias("order"), status.alias("status"), "place")

    # An order has few lines, so no window is large.
    in_order = Window.partitionBy("order").orderBy("place")
    entries = lines.withColumn("before", F.lag("status").over(in_order)).where("before IS NULL OR before <> status")
    landed = F.unix_micros("place.landed_at")
    moves = entries.select(
        F.col("before").alias("from_status"), F.col("status").alias("to_status"), ((landed - F.lag(landed).over(in_order)) / MICROS_PER_DAY).alias("days")
    )
    return moves.groupBy("from_status", "to_status").agg(F.count("*").alias("moves"), F.avg("days").alias("mean_days"))


def order_status_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status moves over all landed order files."""
    return status_moves(read_table(spark, data_dir, "order_feed"), read_table(spark, data_dir, "landed_files"))


ORDER_STATUS_MOVES_SQL = """
WITH files AS (SELECT file_path AS source_file, min(landed_at) AS landed_at FROM landed_files GROUP BY 1),
lines AS (
  SELECT TRY_CAST(trim(order_id) AS BIGINT) AS id, order_status AS status, landed_at, source_file, line_no,
         row_number() OVER (PARTITION BY order_id, order_date, order_customer_id, order_status, order_amount
                            ORDER BY landed_at NULLS LAST, source_file, line_no) AS copy
  FROM order_feed LEFT JOIN files USING (source_file)
  WHERE TRY_CAST(trim(order_id) AS BIGINT) > 0 AND TRY_CAST(trim(order_customer_id) AS BIGINT) > 0
    AND order_status IN ('PAYMENT_REVIEW','PROCESSING','CLOSED','SUSPECTED_FRAUD','PENDING','CANCELLED','PENDING_PAYMENT','COMPLETE')),
steps AS (SELECT *, lag(status) OVER w AS before FROM lines WHERE copy = 1
          WINDOW w AS (PARTITION BY id ORDER BY landed_at NULLS LAST, source_file, line_no)),
entries AS (SELECT *, lag(landed_at) OVER w AS entered FROM steps WHERE before IS NULL OR before <> status
            WINDOW w AS (PARTITION BY id ORDER BY landed_at NULLS LAST, source_file, line_no))
SELECT before AS from_status, status AS to_status, count(*) AS moves, avg(epoch_us(landed_at) - epoch_us(entered)) / 86400000000 AS mean_days
FROM entries GROUP BY before, status
"""
