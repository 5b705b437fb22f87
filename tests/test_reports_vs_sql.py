"""Reports compared with reference SQL run by DuckDB over the same tables (sf0.01)."""

import pytest

from lakeshore.plans import (
    category_sales,
    order_reports,
)
from lakeshore.sources.tables import read_table


def test_any_rows_of_the_feed_for_a_look(spark, sf001):
    feed = read_table(spark, sf001, "order_feed")
    for n in (0, 10, 10**9):
        some = order_reports.limit_rows(spark, sf001, n)
        assert some.columns == feed.columns
        assert some.exceptAll(feed).count() == 0 and some.count() == min(n, feed.count())


def test_published_table_is_managed_and_replaced(spark, tmp_path):
    spark.sql(f"CREATE DATABASE published LOCATION '{tmp_path}'")
    for n in (5, 3):
        layout = category_sales.publish(spark.range(n).toDF("n"), "published.numbers").first()
    assert spark.table("published.numbers").count() == layout.num_rows == 3
    kind = spark.sql("DESCRIBE TABLE EXTENDED published.numbers").where("col_name = 'Type'").first()["data_type"]
    assert kind == "MANAGED"
