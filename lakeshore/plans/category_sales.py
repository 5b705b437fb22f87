"""Sales per product category, published as a managed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import utc_date
from lakeshore.operators.sinks import table_profile
from lakeshore.plans.landing_reports import parse_product_lines
from lakeshore.session import new_work_dir
from lakeshore.sources.tables import read_table


def product_categories(lines: DataFrame) -> DataFrame:
    """Each product's category: that of its last line, by file, then line number."""
    parsed = parse_product_lines(lines).where("product_id IS NOT NULL")
    last = parsed.groupBy("product_id").agg(F.max(F.struct("source_file", "line_no", "category_id")).alias("last"))
    return last.select("product_id", F.col("last.category_id").alias("category_id"))


def monthly_category_revenue(docs: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Orders, items and revenue per category and UTC month of the order's first arrival.

    Equal items of an order are one item, so documents delivered again don't count twice.
    Items of unknown products, or of products without a category, form the null category."""
    months = docs.groupBy("order_id").agg(F.trunc(utc_date(F.min("received_at")), "month").alias("month"))
    items = docs.select("order_id", F.inline("line_items")).distinct()
    categories = product_categories(product_lines)
    placed = items.join(months, "order_id").join(categories, items["order_item_product_id"] == categories["product_id"], "left")
    # One row per order first: a hot category is then only counted, not gathered.
    per_order = placed.groupBy("category_id", "month", "order_id").agg(
        F.count("*").alias("items"), F.sum(F.col("order_item_subtotal").cast("double")).alias("revenue")
    )
    return per_order.groupBy("category_id", "month").agg(
        F.count("*").alias("orders"), F.sum("items").alias("items"), F.sum("revenue").alias("revenue")
    )


def publish(report: DataFrame, table: str) -> DataFrame:
    """Save ``report`` as the managed table ``table``, replacing its rows if it exists, and
    return its layout: files, bytes, rows and partition columns."""
    spark = report.sparkSession
    report.write.mode("overwrite").saveAsTable(table)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    return table_profile(spark, location)


def category_revenue(spark: SparkSession, data_dir: str, table: str = "category_revenue") -> DataFrame:
    """The published report, read back by name.

    Its database lies in this run's work folder, so that runs don't meet in the warehouse."""
    folder = new_work_dir(spark, "retail_reports")
    database = folder.rsplit("/", 1)[1].replace("-", "_")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}'")
    report = monthly_category_revenue(read_table(spark, data_dir, "order_docs"), read_table(spark, data_dir, "product_lines"))
    publish(report, f"{database}.{table}")
    return spark.table(f"{database}.{table}")


CATEGORY_REVENUE_SQL = """
WITH items AS (SELECT DISTINCT order_id, unnest(line_items) AS item FROM order_docs),
months AS (SELECT order_id, CAST(date_trunc('month', min(received_at)) AS DATE) AS month FROM order_docs GROUP BY order_id),
products AS (
    SELECT TRY_CAST(trim(split_part(line, ',', 1), ' "') AS BIGINT) AS product_id,
           arg_max_null(TRY_CAST(trim(split_part(line, ',', 2), ' "') AS BIGINT), (source_file, line_no)) AS category_id
    FROM product_lines WHERE line <> '' GROUP BY 1
)
SELECT category_id, month, count(DISTINCT order_id) AS orders, count(*) AS items,
       sum(CAST(item.order_item_subtotal AS DOUBLE)) AS revenue
FROM items JOIN months USING (order_id) LEFT JOIN products ON item.order_item_product_id = product_id
GROUP BY category_id, month
"""
