"""Ordered windows that stay parallel for global and skewed orders.

``Window.orderBy(...)`` without ``partitionBy`` moves every row into one task,
and ``Window.partitionBy(k)`` puts all rows of a hot key (a third of the table,
say) into one task. :func:`ordered_scan` gives the same values from Spark's own
window functions over smaller pieces:

1. the rows are dealt to ranges by (segment keys, order keys), so a hot segment
   spreads over many ranges, and the windows run within each range and segment;
2. a segment that several ranges share has one summary row in each: rows, sums,
   first and last value. Only such segments are kept, so there are at most two
   summary rows for each range, whatever the size of the table;
3. what comes before and after each range is added from these summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import checkpoint_root

_RANGE, _ROW, _PREVIOUS, _NEXT = "__range", "__row", "__previous", "__next"


def _windows_by_range(df: DataFrame, order_by: list[Column], partition_by: list[str], lag_of: str | None, sums: list[str], ranges: int) -> DataFrame:
    """``df`` with its range and the window values within it. Checkpointed, as ranges are drawn anew each time."""
    checkpoint_root(df.sparkSession)
    dealt = df.repartitionByRange(ranges, *[F.col(c).asc_nulls_first() for c in partition_by], *order_by)
    order = Window.partitionBy(_RANGE, *partition_by).orderBy(*order_by)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = {_ROW: F.row_number().over(order).cast("long")}
    if lag_of:
        values |= {_PREVIOUS: F.lag(lag_of).over(order), _NEXT: F.lead(lag_of).over(order)}
    for c in sums:
        values |= {f"__sum_{c}": F.coalesce(F.sum(F.col(c).cast("double")).over(so_far), F.lit(0.0)), f"__count_{c}": F.count(c).over(so_far)}
    return dealt.withColumn(_RANGE, F.spark_partition_id()).select("*", *[v.alias(k) for k, v in values.items()]).checkpoint()


def _around_ranges(local: DataFrame, partition_by: list[str], lag_of: str | None, sums: list[str]) -> DataFrame:
    """For each range of a segment that has several: what comes before it, and the next value after it."""
    totals = [F.max(_ROW).alias("rows")]
    if lag_of:
        totals += [F.min_by(lag_of, _ROW).alias("first"), F.max_by(lag_of, _ROW).alias("last")]
    for c in sums:
        totals += [F.max_by(f"__{kind}_{c}", _ROW).alias(f"{kind}_{c}") for kind in ("sum", "count")]
    # A segment has one row for each of its ranges here, however many rows the table has.
    segment = Window.partitionBy(*partition_by)
    order = segment.orderBy(_RANGE)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    found = [F.col("rows").alias("own_rows"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before")]
    if lag_of:
        found += [F.lag("last").over(order).alias("value_before"), F.lead("first").over(order).alias("value_after")]
    for c in sums:
        found += [F.coalesce(F.sum(f"{kind}_{c}").over(before), F.lit(0)).alias(f"{kind}_{c}_before") for kind in ("sum", "count")]
    keys = [F.col(c).alias(f"__in_{c}") for c in partition_by]
    parts = local.groupBy(_RANGE, *partition_by).agg(*totals).select(F.col(_RANGE).alias("of_range"), *keys, *found, F.count("*").over(segment).alias("ranges"))
    return parts.where("ranges > 1").checkpoint()


def ordered_scan(
    df: DataFrame,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
    *,
    row_number: str | None = None,
    lag_of: str | None = None,
    prev_name: str = "prev_value",
    next_name: str = "next_value",
    running_sums: Sequence[str] = (),
    running_prefix: str = "cum_",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add window values over ``order_by`` within ``partition_by`` segments.

    * ``row_number``: name of a 1-based row number column (``bigint``);
    * ``lag_of``: column of any type whose previous and next values become
      ``prev_name`` and ``next_name`` (null at segment ends);
    * ``running_sums``: columns whose cumulative sum (``double``, nulls skipped)
      and non-null count (``bigint``) become ``<prefix><col>`` and
      ``<prefix><col>_count`` over the rows frame up to the current row.

    ``order_by`` must make the order total up to rows that are interchangeable.
    Nulls in ``partition_by`` are one segment.
    """
    partition_by, sums = list(partition_by), list(running_sums)
    ranges = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    local = _windows_by_range(df, list(order_by), partition_by, lag_of, sums, ranges)
    around = _around_ranges(local, partition_by, lag_of, sums)
    same = F.col(_RANGE) == F.col("of_range")
    for c in partition_by:
        same &= F.col(c).eqNullSafe(F.col(f"__in_{c}"))
    # At most two rows for each range.
    joined = local.join(F.broadcast(around), same, "left")

    found = []
    if row_number:
        found.append((F.col(_ROW) + F.coalesce("rows_before", F.lit(0))).alias(row_number))
    if lag_of:
        # Rows of segments within one range have no summary, and keep their own values.
        found.append(F.when((F.col(_ROW) == 1) & F.col("own_rows").isNotNull(), F.col("value_before")).otherwise(F.col(_PREVIOUS)).alias(prev_name))
        found.append(F.when(F.col(_ROW) == F.col("own_rows"), F.col("value_after")).otherwise(F.col(_NEXT)).alias(next_name))
    for c in sums:
        found.append((F.col(f"__sum_{c}") + F.coalesce(f"sum_{c}_before", F.lit(0.0))).alias(f"{running_prefix}{c}"))
        found.append((F.col(f"__count_{c}") + F.coalesce(f"count_{c}_before", F.lit(0))).alias(f"{running_prefix}{c}_count"))
    return joined.select(*[local[c] for c in df.columns], *found)


def quartile_of(rn: Column, total: Column, tiles: int = 4) -> Column:
    """``ntile`` from a 1-based row number and the row total: the first
    ``total % tiles`` tiles hold one row more than the rest."""
    base = F.floor(total / tiles)
    rem = total - base * tiles
    big = base + 1
    cut = rem * big
    return (
        F.when(rn <= cut, F.floor((rn - 1) / big) + 1)
        .otherwise(rem + F.floor((rn - cut - 1) / F.greatest(base, F.lit(1))) + 1)
        .cast("int")
    )
