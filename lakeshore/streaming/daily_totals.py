"""Daily item counts and spend per customer over arriving order documents.

The arrival time is the event time. A day's totals stay in the stream's state until the
watermark has passed the day, so the state holds a few days, however long the stream runs.
Each micro-batch stores the totals it changed in a results table, numbered by its batch id:
a repeated batch changes nothing, and days that no later arrival has closed are there too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.operators.upserts import UpsertTable
from lakeshore.plans.landed_files import ORDER_DOC_SCHEMA
from lakeshore.session import state_settings

ARRIVED_DOC_SCHEMA = f"{ORDER_DOC_SCHEMA}, received_at timestamp"
DAILY_SCHEMA = "customer_id bigint, day date, products_purchased bigint, amount_spent double"

SECONDS_PER_DAY = 86_400


def daily_totals(docs: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Per customer and UTC day of arrival: items with an id, and the sum of subtotals.

    Documents without line items add nothing. One that arrives out of order is added to its
    day unless that day ended more than ``lateness`` before the latest arrival so far."""
    items = docs.withWatermark("received_at", lateness).select("customer_id", "received_at", F.explode("line_items").alias("item"))
    totals = items.groupBy("customer_id", F.window("received_at", "1 day")).agg(
        F.count("item.order_item_id").alias("products_purchased"),
        F.sum(F.col("item.order_item_subtotal").cast("double")).alias("amount_spent"),
    )
    # Windows start at UTC midnight whatever the session's time zone is.
    day = F.date_from_unix_date((F.unix_seconds("window.start") / SECONDS_PER_DAY).cast("int"))
    return totals.select("customer_id", day.alias("day"), "products_purchased", "amount_spent")


def daily_table(spark: SparkSession, root: str) -> UpsertTable:
    """The results table below ``root``."""
    return UpsertTable(spark, root, ["customer_id", "day"], DAILY_SCHEMA)


def start_daily_totals(docs: DataFrame, results_root: str, checkpoint: str, lateness: str = "3 days") -> StreamingQuery:
    """Add all documents that have arrived since the last start to the results table."""
    results = daily_table(docs.sparkSession, results_root)
    writer = daily_totals(docs, lateness).writeStream.outputMode("update").foreachBatch(results.write)
    with state_settings(docs.sparkSession):
        return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_daily_totals(spark: SparkSession, results_root: str) -> DataFrame:
    """The current totals, one row per customer and day."""
    return daily_table(spark, results_root).read().withColumn("amount_spent", F.col("amount_spent").cast("float"))
