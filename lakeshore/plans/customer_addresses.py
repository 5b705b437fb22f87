"""The history of customers' addresses, from their order documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions import utc_date
from lakeshore.sources.tables import read_table

ADDRESS = ["city", "state", "pincode"]


def address_periods(docs: DataFrame) -> DataFrame:
    """One row per customer and period with one address, ``valid_from`` and ``valid_to`` included.

    A day's address is that of its last document; it stays until a later day brings another.
    The same order with the same address counts when it first came, so documents that are
    delivered again change nothing."""
    orders = docs.groupBy("customer_id", "order_id", *ADDRESS).agg(F.min("received_at").alias("received_at"))
    daily = orders.groupBy("customer_id", utc_date("received_at").alias("day")).agg(F.max(F.struct("received_at", "order_id", *ADDRESS)).alias("last"))
    # A customer has at most one row for each day here.
    in_order = Window.partitionBy("customer_id").orderBy("day")
    daily = daily.select("customer_id", "day", F.struct(*[f"last.{c}" for c in ADDRESS]).alias("address"))
    before = F.lag("address").over(in_order)
    changed = daily.withColumn("before", before).where(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("address")))
    until = F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), F.lit("9999-12-31").cast("date"))
    return changed.select("customer_id", "address.*", F.col("day").alias("valid_from"), until.alias("valid_to"))


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address periods of all customers."""
    return address_periods(read_table(spark, data_dir, "order_docs"))


CUSTOMER_ADDRESS_HISTORY_SQL = """
WITH orders AS (SELECT customer_id, order_id, city, state, pincode, min(received_at) AS came FROM order_docs GROUP BY ALL),
ranked AS (
  SELECT *, CAST(came AS DATE) AS day,
         row_number() OVER (PARTITION BY customer_id, CAST(came AS DATE) ORDER BY came DESC, order_id DESC, city DESC NULLS LAST,
                            state DESC NULLS LAST, pincode DESC NULLS LAST) AS n
  FROM orders),
days AS (SELECT *, {'c': city, 's': state, 'p': pincode} AS address, lag(day) OVER w AS earlier, lag({'c': city, 's': state, 'p': pincode}) OVER w AS before
         FROM ranked WHERE n = 1 WINDOW w AS (PARTITION BY customer_id ORDER BY day)),
changes AS (SELECT * FROM days WHERE earlier IS NULL OR before IS DISTINCT FROM address)
SELECT customer_id, city, state, pincode, day AS valid_from,
       coalesce(lead(day) OVER (PARTITION BY customer_id ORDER BY day) - 1, DATE '9999-12-31') AS valid_to
FROM changes
"""
