"""Daily totals over document files that arrive between two starts of the stream."""

import json
import os

from lakeshore.session import new_work_dir
from lakeshore.streaming import daily_totals as DT


def put(folder, name, mtime, *docs):
    """Write one made-up delivery; each document is (customer, arrival, subtotals)."""
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as fh:
        for customer, arrival, subtotals in docs:
            items = subtotals and [{"order_item_id": 1, "order_item_subtotal": s} for s in subtotals]
            fh.write(json.dumps({"customer_id": customer, "received_at": arrival, "line_items": items}) + "\n")
    os.utime(f"{folder}/{name}", (mtime, mtime))


def test_a_repeated_batch_changes_nothing(spark):
    table = DT.daily_table(spark, new_work_dir(spark, "t_daily_replay"))
    rows = spark.sql("SELECT 1L AS customer_id, DATE'2024-03-01' AS day, 2L AS products_purchased, 3D AS amount_spent")
    table.write(rows, 0)
    table.write(rows, 0)
    assert [tuple(r)[2:] for r in table.read().collect()] == [(2, 3.0)]
