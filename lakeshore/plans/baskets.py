"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.sources.tables import read_table

# Products of one order that are paired in one place; larger orders are dealt out in blocks.
BLOCK_PRODUCTS = 1000


def order_products(docs: DataFrame) -> DataFrame:
    """The distinct products of each order, over all documents that tell of it."""
    items = docs.select("order_id", F.explode("line_items.order_item_product_id").alias("product_id"))
    return items.where("order_id IS NOT NULL AND product_id IS NOT NULL").distinct()


def product_pairs(baskets: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """``low``, ``high`` and ``orders_together`` of every two products that share an order.

    An order of very many products is split into blocks, and every two blocks meet under a
    key of their own, so that no task pairs up a whole large order. Each pair of an order
    meets once, and Spark adds up equal pairs before the shuffle."""
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count("*") / block_products).cast("int").alias("blocks"))
    dealt = baskets.join(sizes, "order_id").withColumn("block", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
    every_block = F.explode(F.expr("sequence(0, blocks - 1)"))
    lows = dealt.select("order_id", F.col("block").alias("i"), every_block.alias("j"), F.col("product_id").alias("low"))
    highs = dealt.select("order_id", every_block.alias("i"), F.col("block").alias("j"), F.col("product_id").alias("high"))
    met = lows.join(highs, ["order_id", "i", "j"]).where("low < high")
    return met.groupBy("low", "high").agg(F.count("*").alias("orders_together"))


def companions(baskets: DataFrame, places: int = 10) -> DataFrame:
    """For each product, the ``places`` others that most orders hold with it; of equal
    counts, the smaller id comes first."""
    pairs = product_pairs(baskets)
    ways = F.array(F.struct(F.col("low").alias("product_id"), F.col("high").alias("also_bought_id")),
                   F.struct(F.col("high").alias("product_id"), F.col("low").alias("also_bought_id")))
    both = pairs.select(F.inline(ways), "orders_together")
    # Spark applies the limit on places before the shuffle too, so a best-seller is no hot key.
    order = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "also_bought_id")
    placed = both.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places)
    return placed.select("product_id", "place", "also_bought_id", "orders_together")


def also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products most often bought with each product."""
    return companions(order_products(read_table(spark, data_dir, "order_docs")), places=10)


ALSO_BOUGHT_SQL = """
WITH items AS (SELECT order_id, unnest(line_items).order_item_product_id AS product_id FROM order_docs),
baskets AS (SELECT DISTINCT * FROM items WHERE product_id IS NOT NULL),
pairs AS (
    SELECT a.product_id, b.product_id AS also_bought_id, count(*) AS orders_together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, also_bought_id) AS INTEGER) AS place,
       also_bought_id, orders_together
FROM pairs QUALIFY place <= 10
"""
