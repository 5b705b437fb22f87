"""Scan-based and aggregate-based windows equal Spark's built-in window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeshore.operators.ordered_scan import ordered_scan
from lakeshore.plans import sales_reports as S


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def sales(spark, sf001):
    return S.sales_with_time(spark, sf001)


def test_row_numbers(spark, sf001, sales):
    cols = ["ordernumber", "orderlinenumber", "productline", "order_time", "sales"]
    ref = sales.select(*cols, F.row_number().over(Window.orderBy(*S._newest_first())).alias("rn"))
    _same(S.row_number_global(spark, sf001), ref.select(*cols, "rn"))
    w = Window.partitionBy("productline").orderBy(*S._newest_first())
    ref = sales.select("productline", "order_time", "sales", F.row_number().over(w).alias("rn"))
    _same(S.row_number_partitioned(spark, sf001).select("productline", "order_time", "sales", "rn"), ref)


def test_lag_lead(spark, sf001, sales):
    w = Window.orderBy(*S._oldest_first())
    cols = ["ordernumber", "orderlinenumber", "order_time", "sales"]
    ref = sales.select(*cols, F.lag("sales").over(w).alias("prev_sales"), F.lead("sales").over(w).alias("next_sales"))
    _same(S.lag_lead_global(spark, sf001), ref)
    wp = Window.partitionBy("productline").orderBy(*S._oldest_first())
    ref = sales.select("productline", *cols, F.lag("sales").over(wp).alias("prev_sales"),
                       F.lead("sales").over(wp).alias("next_sales"))
    _same(S.lag_lead_partitioned(spark, sf001), ref)


def test_running(spark, sf001, sales):
    w = Window.orderBy(*S._oldest_first()).rowsBetween(Window.unboundedPreceding, 0)
    ref = sales.select("ordernumber", "orderlinenumber", "order_time", "sales",
                       F.round(F.sum("sales").over(w), 4).alias("cum_sum"))
    got = S.running_rows(spark, sf001).select("ordernumber", "orderlinenumber", "order_time", "sales",
                                             F.round("cum_sum", 4).alias("cum_sum"))
    _same(got, ref)
    wr = Window.partitionBy("productline").orderBy(F.col("order_time").desc_nulls_last())
    ref = sales.select("productline", "order_time", "sales", F.round(F.sum("sales").over(wr), 4).alias("s"),
                       F.round(F.avg("sales").over(wr), 4).alias("a"))
    got = S.running_range(spark, sf001).select("productline", "order_time", "sales",
                                              F.round("running_sum", 4).alias("s"), F.round("running_avg", 4).alias("a"))
    _same(got, ref)


def test_ranks_and_tiles(spark, sf001, sales):
    w = Window.partitionBy("productline").orderBy(F.col("sales").desc())
    ref = sales.select("productline", "ordernumber", "orderlinenumber", "sales", F.rank().over(w).alias("sales_rank"))
    _same(S.rank_sales(spark, sf001), ref)
    ref = sales.select("productline", "ordernumber", "orderlinenumber", "sales",
                       F.dense_rank().over(w).alias("sales_dense_rank")).where("productline = 'Model Trains'")
    _same(S.dense_rank_productline(spark, sf001), ref)
    order = [F.col("sales").desc_nulls_last(), F.col("ordernumber"), F.col("orderlinenumber")] + S._tie_breakers(
        {"sales", "ordernumber", "orderlinenumber"})
    ref = sales.select("ordernumber", "orderlinenumber", "sales", F.ntile(4).over(Window.orderBy(*order)).alias("quartile"))
    _same(S.ntile_global(spark, sf001), ref)


def test_first_last(spark, sf001, sales):
    w = Window.partitionBy("productline").orderBy(F.col("order_time").asc_nulls_first(), F.col("sales"))
    wt = Window.partitionBy("productline", "order_time")
    ref = sales.select("productline", "ordernumber", "orderlinenumber", "order_time", "sales",
                       F.first("sales").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
                       .alias("first_sales"),
                       F.max("sales").over(wt).alias("last_tied_sales"))
    _same(S.first_last_range(spark, sf001), ref)
    wg = Window.orderBy(*S._oldest_first()).rowsBetween(Window.unboundedPreceding, 0)
    ref = sales.select("ordernumber", "orderlinenumber", "order_time", "sales",
                       F.first("sales").over(wg).alias("first_sales"), F.col("sales").alias("last_sales"))
    _same(S.first_last_rows(spark, sf001), ref)


def test_latest_per_key(spark, sf001, sales):
    w = Window.partitionBy("customername").orderBy(
        F.col("order_time").desc_nulls_last(), F.col("ordernumber").desc(), F.col("orderlinenumber"),
        *S._tie_breakers({"ordernumber", "orderlinenumber", "customername"}))
    ref = sales.select("*", F.row_number().over(w).alias("rn")).where("rn = 1").select(
        "customername", "ordernumber", "orderlinenumber", "order_time", "productline", "sales")
    _same(S.latest_per_key(spark, sf001), ref)


def test_large_integers_with_nulls_stay_exact(spark):
    big = 1 << 60
    rows = [(k, big + k if k % 4 else None, (big + k // 50) if k >= 50 else None) for k in range(200)]
    df = spark.createDataFrame(rows, "k long, id long, seg long")
    got = ordered_scan(df, [F.col("k").asc()], ["seg"], row_number="rn", lag_of="id", num_partitions=7).collect()
    by_key = {r.k: r for r in got}
    assert len(got) == 200
    for k, value, seg in rows:
        row = by_key[k]
        assert (row.id, row.seg, row.rn) == (value, seg, k % 50 + 1)
        assert row.prev_value == (rows[k - 1][1] if k % 50 else None)
        assert row.next_value == (rows[k + 1][1] if k % 50 < 49 else None)


@pytest.mark.parametrize("kind", ["date", "timestamp", "decimal(20,3)", "string", "boolean", "array<int>"])
def test_previous_and_next_values_of_any_type(spark, kind):
    value = {"date": "date_add(date'2021-01-01', k)", "timestamp": "timestamp_seconds(k * 0.25)", "array<int>": "array(k)", "boolean": "k % 3 = 0"}.get(kind, f"cast(k * 1.5 AS {kind})")
    df = spark.range(60).selectExpr("cast(id AS int) AS k", "cast(nullif(id div 25, 1) AS int) AS seg").selectExpr("k", "seg", f"nullif({value}, NULL) AS v", "k % 7 = 0 AS gone")
    df = df.withColumn("v", F.when(~F.col("gone"), F.col("v"))).drop("gone")
    assert df.schema["v"].dataType.simpleString() == kind
    got = ordered_scan(df, [F.col("k").desc()], ["seg"], lag_of="v", num_partitions=6)
    w = Window.partitionBy("seg").orderBy(F.col("k").desc())
    want = df.select("*", F.lag("v").over(w).alias("prev_value"), F.lead("v").over(w).alias("next_value"))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_no_task_reads_a_whole_segment(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    df = spark.range(1000).selectExpr("id", "0 AS seg").repartition(4)
    got = ordered_scan(df, [F.col("id")], ["seg"], row_number="rn", running_sums=["id"], num_partitions=8)
    sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    spark.conf.set(setting, "true")
    assert max(sizes) < 700
    assert got.where("rn <> id + 1 OR cum_id <> id * (id + 1) / 2 OR cum_id_count <> rn").count() == 0
