"""Values of jobs whose results are written tables, estimates or parsed text."""

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import landing_reports

FEED_SQL = "SELECT source_file, line_no, order_id, order_date, order_customer_id, order_status, order_amount FROM order_feed"

SPEND_SQL = """
SELECT customer_id, count(li.order_item_id) AS items, sum(CAST(li.order_item_subtotal AS DOUBLE)) AS spend
FROM (SELECT customer_id, unnest(line_items) AS li FROM order_docs) GROUP BY customer_id
"""


def test_product_lines_keep_empty_text_and_quotes(spark):
    # Made-up product lines for the test.
    lines = spark.createDataFrame([
        ("p.csv", 1, '1,2,"Big, ""red"" ball", ,9.50,http://img.test/1'),
        ("p.csv", 2, "2,x,Cap,,,http://img.test/2"),
        ("p.csv", 3, '3,4,Net,"",1.25'),
        ("p.csv", 4, ""),
    ], "source_file string, line_no int, line string")
    got = [tuple(r)[2:] for r in landing_reports.parse_product_lines(lines).withColumn("price", F.col("price").cast("string"))
           .orderBy("line_no").collect()]
    assert got == [
        (1, 2, 'Big, "red" ball', " ", "9.50", "http://img.test/1"),
        (2, None, "Cap", "", None, "http://img.test/2"),
        (3, 4, "Net", "", "1.25", None),
    ]


def test_file_report_takes_the_latest_listing(spark):
    # Made-up storage listing for the test; one field is very long.
    long_field = '"' + "a,b" * 50_000 + '"'
    listing = spark.createDataFrame([
        ("a.csv", "2024-01-01", 10, "x,y"), ("a.csv", "2024-01-02", 20, f"x,{long_field},z"),
        ("b.tsv", "2024-01-01", 5, "x,y\tz"), ("c.csv", "2024-01-01", 0, None),
    ], "file_path string, landed_at string, file_size long, first_line string")
    rows = landing_reports.file_metadata_report(listing, ["a.csv", "d.csv"]).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("a.csv", True, 20, 3), ("b.tsv", True, 5, 2), ("c.csv", False, 0, None), ("d.csv", False, None, None)]
