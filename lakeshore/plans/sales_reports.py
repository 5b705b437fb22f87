"""Window analytics over the sales sheet.

Ordered windows that would run in one task (a global order) or in one task per
product line (one line holds about a third of the rows) go through
:func:`lakeshore.operators.ordered_scan.ordered_scan`. Ranks, per-line maxima and
"latest row per key" are rewritten as aggregates joined back, which Spark
combines partially on the map side, so hot product lines or customers never end
up whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import parse_sales_time
from lakeshore.operators.ordered_scan import ordered_scan, quartile_of
from lakeshore.sources.tables import read_table

SALES_COLUMNS = [
    "ordernumber",
    "orderlinenumber",
    "quantityordered",
    "priceeach",
    "sales",
    "orderdate",
    "status",
    "productline",
    "productcode",
    "customername",
    "country",
    "dealsize",
]


def sales_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales sheet with ``order_time`` parsed from ``orderdate``."""
    return read_table(spark, data_dir, "sales_orders").withColumn("order_time", parse_sales_time("orderdate"))


def _tie_breakers(exclude: set[str]) -> list[Column]:
    """Every remaining column ascending, nulls first, so the order is total up to equal rows."""
    return [F.col(c).asc_nulls_first() for c in SALES_COLUMNS if c not in exclude]


def _newest_first() -> list[Column]:
    return [F.col("order_time").desc_nulls_last(), F.col("ordernumber").asc_nulls_first(),
            F.col("orderlinenumber").asc_nulls_first()] + _tie_breakers({"ordernumber", "orderlinenumber"})


def _oldest_first() -> list[Column]:
    return [F.col("order_time").asc_nulls_first(), F.col("ordernumber").asc_nulls_first(),
            F.col("orderlinenumber").asc_nulls_first()] + _tie_breakers({"ordernumber", "orderlinenumber"})


# ---------------------------------------------------------------- simple scans


def point_lookup(spark: SparkSession, data_dir: str, v: float = 1170.0) -> DataFrame:
    """Sales lines whose amount equals ``v``; the equality is pushed into the Parquet scan."""
    return read_table(spark, data_dir, "sales_orders").where(F.col("sales") == F.lit(v))


POINT_LOOKUP_SQL = "SELECT * FROM sales_orders WHERE sales = 1170.0"


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct non-null order numbers."""
    return read_table(spark, data_dir, "sales_orders").agg(
        F.count_distinct("ordernumber").alias("distinct_orders")
    )


COUNT_DISTINCT_SQL = "SELECT count(DISTINCT ordernumber) AS distinct_orders FROM sales_orders"


# ---------------------------------------------------------------- ordered windows


def row_number_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all sales lines newest first across the whole table."""
    scanned = ordered_scan(sales_with_time(spark, data_dir), _newest_first(), row_number="rn")
    return scanned.select("ordernumber", "orderlinenumber", "productline", "order_time", "sales", "rn")


def row_number_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the sales lines of each product line newest first."""
    scanned = ordered_scan(
        sales_with_time(spark, data_dir), _newest_first(), ["productline"], row_number="rn"
    )
    return scanned.select("productline", "ordernumber", "orderlinenumber", "order_time", "sales", "rn")


def ntile_global(spark: SparkSession, data_dir: str, tiles: int = 4) -> DataFrame:
    """Split all sales lines into ``tiles`` equal-sized groups by amount, largest first."""
    sales = read_table(spark, data_dir, "sales_orders")
    order = [F.col("sales").desc_nulls_last()] + [
        F.col("ordernumber").asc_nulls_first(), F.col("orderlinenumber").asc_nulls_first()
    ] + _tie_breakers({"sales", "ordernumber", "orderlinenumber"})
    scanned = ordered_scan(sales, order, row_number="rn")
    total = sales.count()
    return scanned.select(
        "ordernumber", "orderlinenumber", "sales",
        quartile_of(F.col("rn"), F.lit(total), tiles).alias("quartile"),
    )


def lag_lead_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous and next sales amount in time order across the whole table."""
    scanned = ordered_scan(
        sales_with_time(spark, data_dir), _oldest_first(), lag_of="sales",
        prev_name="prev_sales", next_name="next_sales",
    )
    return scanned.select("ordernumber", "orderlinenumber", "order_time", "sales", "prev_sales", "next_sales")


def lag_lead_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous and next sales amount within each product line, in time order."""
    scanned = ordered_scan(
        sales_with_time(spark, data_dir), _oldest_first(), ["productline"], lag_of="sales",
        prev_name="prev_sales", next_name="next_sales",
    )
    return scanned.select(
        "productline", "ordernumber", "orderlinenumber", "order_time", "sales", "prev_sales", "next_sales"
    )


def running_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-by-row cumulative total and mean of sales over the whole table in time order."""
    scanned = ordered_scan(sales_with_time(spark, data_dir), _oldest_first(), running_sums=["sales"])
    return scanned.select(
        "ordernumber", "orderlinenumber", "order_time", "sales",
        F.col("cum_sales").alias("cum_sum"),
        (F.col("cum_sales") / F.col("cum_sales_count")).alias("cum_avg"),
    )


def running_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total and mean within each product line, newest first, with tied
    times sharing one value (the default ``RANGE`` frame).

    Rows are first aggregated per (product line, time), so the scan runs over
    distinct times only; the running values are then joined back to the rows.
    """
    sales = sales_with_time(spark, data_dir)
    per_time = sales.groupBy("productline", "order_time").agg(
        F.sum("sales").alias("t_sum"), F.count("sales").alias("t_cnt")
    )
    scanned = ordered_scan(
        per_time, [F.col("order_time").desc_nulls_last()], ["productline"], running_sums=["t_sum", "t_cnt"]
    ).select(
        "productline", "order_time",
        F.col("cum_t_sum").alias("running_sum"),
        (F.col("cum_t_sum") / F.col("cum_t_cnt")).alias("running_avg"),
    )
    joined = sales.join(
        scanned,
        (sales.productline == scanned.productline) & sales.order_time.eqNullSafe(scanned.order_time),
    )
    return joined.select(
        sales.productline, "ordernumber", "orderlinenumber", sales.order_time, "sales", "running_sum", "running_avg"
    )


def first_last_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product line, the first sales amount in time order (lowest among the
    earliest ties) and the greatest amount among the current row's time ties."""
    sales = sales_with_time(spark, data_dir)
    first = sales.groupBy(F.col("productline").alias("f_line")).agg(
        F.min(F.struct("order_time", "sales"))["sales"].alias("first_sales")
    )
    ties = sales.groupBy(F.col("productline").alias("t_line"), F.col("order_time").alias("t_time")).agg(
        F.max("sales").alias("last_tied_sales")
    )
    joined = sales.join(first, F.col("productline") == F.col("f_line")).join(
        ties,
        (F.col("productline") == F.col("t_line")) & F.col("order_time").eqNullSafe(F.col("t_time")),
    )
    return joined.select(
        "productline", "ordernumber", "orderlinenumber", "order_time", "sales",
        "first_sales", "last_tied_sales",
    )


def first_last_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over the whole table in time order: the first row's sales and the row's own.

    The first row is a single aggregate (a struct minimum, nulls first, partial
    on the map side); its one value is then attached to every row."""
    sales = sales_with_time(spark, data_dir)
    order_fields = ["order_time", "ordernumber", "orderlinenumber"] + [
        c for c in SALES_COLUMNS if c not in {"ordernumber", "orderlinenumber"}
    ]
    first_row = sales.agg(F.min(F.struct(*order_fields)).alias("r")).first()
    first_sales = first_row["r"]["sales"] if first_row["r"] is not None else None
    return sales.select(
        "ordernumber", "orderlinenumber", "order_time", "sales",
        F.lit(first_sales).cast("double").alias("first_sales"),
        F.col("sales").alias("last_sales"),
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most recent sales line, as one struct-minimum aggregate.

    The sort key is encoded so that an ascending struct minimum picks the row
    first in: time descending (nulls last), order number descending, line number
    ascending, then the remaining columns ascending."""
    sales = sales_with_time(spark, data_dir)
    rest = [c for c in SALES_COLUMNS if c not in {"ordernumber", "orderlinenumber", "customername"}]
    key = F.struct(
        F.col("order_time").isNull().alias("k0"),
        (-F.unix_micros("order_time")).alias("k1"),
        (-F.col("ordernumber")).alias("k2"),
        F.col("orderlinenumber").alias("k3"),
        *[F.col(c).alias(f"r_{c}") for c in rest],
        F.col("ordernumber").alias("v_ordernumber"),
        F.col("order_time").alias("v_order_time"),
    )
    best = sales.groupBy("customername").agg(F.min(key).alias("b"))
    return best.select(
        "customername",
        F.col("b.v_ordernumber").alias("ordernumber"),
        F.col("b.k3").alias("orderlinenumber"),
        F.col("b.v_order_time").alias("order_time"),
        F.col("b.r_productline").alias("productline"),
        F.col("b.r_sales").alias("sales"),
    )


# ---------------------------------------------------------------- ranks


def _value_counts(sales: DataFrame) -> DataFrame:
    return sales.groupBy("productline", "sales").agg(F.count(F.lit(1)).alias("n"))


def rank_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank within each product line by sales descending, with gaps after ties.

    rank = 1 + rows with strictly greater sales in the line; computed over the
    distinct (line, amount) counts and joined back, so no window holds a whole
    product line."""
    sales = read_table(spark, data_dir, "sales_orders")
    counts = _value_counts(sales)
    ranked = ordered_scan(
        counts, [F.col("sales").desc_nulls_last()], ["productline"], running_sums=["n"]
    ).select("productline", "sales", (F.col("cum_n") - F.col("n") + 1).cast("int").alias("sales_rank"))
    joined = sales.join(
        ranked, (sales.productline == ranked.productline) & sales.sales.eqNullSafe(ranked.sales)
    )
    return joined.select(sales.productline, "ordernumber", "orderlinenumber", sales.sales, "sales_rank")


def dense_rank_productline(spark: SparkSession, data_dir: str, keep: str = "Model Trains") -> DataFrame:
    """Dense rank by sales within one product line.

    The rank is the row number over distinct amounts. Ranks never cross product
    lines, so the others are left out by the scan."""
    sales = read_table(spark, data_dir, "sales_orders").where(F.col("productline") == keep)
    distinct_values = _value_counts(sales)
    ranked = ordered_scan(
        distinct_values, [F.col("sales").desc_nulls_last()], ["productline"], row_number="dr"
    ).select("productline", "sales", F.col("dr").cast("int").alias("sales_dense_rank"))
    joined = sales.join(
        ranked, (sales.productline == ranked.productline) & sales.sales.eqNullSafe(ranked.sales)
    )
    return joined.select(sales.productline, "ordernumber", "orderlinenumber", sales.sales, "sales_dense_rank")

