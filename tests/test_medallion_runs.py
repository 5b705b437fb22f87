"""Run semantics of the layered orders job on small hand-built order lines."""

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lakeshore.functions import utc_date
from lakeshore.plans.medallion import OrdersLakehouse, assign_daily_runs, feed_line_reader, order_files, silver_rejects
from lakeshore.session import new_work_dir

# made-up order lines for the test: two files on day 1, one on day 2 that
# changes order 1's status, a repeated line, and rejected lines
LINES = [
    ("landing/orders/a.csv", 2, "1", "2021-01-01 00:00:00.0", "10", "PENDING", None),
    ("landing/orders/a.csv", 3, "2", "2021-01-01 00:00:00.0", "11", "CLOSED", None),
    ("landing/orders/a.csv", 4, "2", "2021-01-01 00:00:00.0", "11", "CLOSED", None),
    ("landing/orders/b.csv", 2, "0", "2021-01-01 00:00:00.0", "12", "CLOSED", None),
    ("landing/orders/b.csv", 3, "3", "2021-01-0100:00:00.0", "12", "CANCELED", None),
    ("landing/orders/c.csv", 2, " 1", "2021-01-05 00:00:00.0", "10", "COMPLETE", "1,234.50"),
    ("landing/orders/c.csv", 3, "4", None, "13", "PENDING", "5.00"),
]
LISTING = [
    ("landing/orders/a.csv", dt.datetime(2021, 1, 2, 5)),
    ("landing/orders/b.csv", dt.datetime(2021, 1, 2, 6)),
    ("landing/orders/b.csv", dt.datetime(2021, 1, 2, 6)),
    ("landing/orders/c.csv", dt.datetime(2021, 1, 3, 7)),
]


def _house(spark):
    feed = spark.createDataFrame(LINES, "source_file string, line_no int, order_id string, order_date string, "
                                        "order_customer_id string, order_status string, order_amount string")
    files = spark.createDataFrame(LISTING, "file_path string, landed_at timestamp").groupBy("file_path").agg(
        F.min("landed_at").alias("landed_at"))
    return OrdersLakehouse(spark, new_work_dir(spark, "t_medallion"), feed_line_reader(feed)), files


def _gold(house):
    return sorted(tuple(r) for r in house.gold_table().collect())


def test_single_run_and_rerun(spark):
    house, files = _house(spark)
    house.run(files.withColumn("run", F.lit(1)))
    assert house.bronze().count() == 7
    assert sorted((r.order_id, r.order_status, str(r.order_date)) for r in house.silver_table().collect()) == [
        (1, "COMPLETE", "2021-01-01"), (2, "CLOSED", "2021-01-01"), (4, "PENDING", "None")]
    assert house.bronze().where("order_amount IS NOT NULL").count() == 2
    before = _gold(house)
    house.run(files.withColumn("run", F.lit(1)))
    assert house.bronze().count() == 7
    assert _gold(house) == before


def test_daily_runs_equal_one_run_and_record_changes(spark):
    daily, files = _house(spark)
    daily.run(assign_daily_runs(files))
    once, files1 = _house(spark)
    once.run(files1.withColumn("run", F.lit(1)))
    assert _gold(daily) == _gold(once)
    changes = sorted((r.order_id, r._change_type, r._commit_version, r.order_status)
                     for r in daily.changes().collect())
    assert changes == [(1, "insert", 1, "PENDING"), (1, "update_postimage", 2, "COMPLETE"),
                       (1, "update_preimage", 2, "PENDING"), (2, "insert", 1, "CLOSED"), (4, "insert", 2, "PENDING")]


def test_runs_one_by_one_equal_a_catch_up(spark):
    stepwise, files = _house(spark)
    runs = assign_daily_runs(files)
    stepwise.run(runs.where("run = 1"))
    stepwise.run(runs.where("run <= 2"))
    catch_up, files2 = _house(spark)
    catch_up.run(assign_daily_runs(files2))
    assert _gold(stepwise) == _gold(catch_up)
    key = lambda h: sorted((r.order_id, r._change_type, r._commit_version) for r in h.changes().collect())
    assert key(stepwise) == key(catch_up)


def test_a_late_file_adds_to_the_changes_of_its_day(spark):
    house, files = _house(spark)
    runs = assign_daily_runs(files)
    house.run(runs.where("file_path LIKE '%/a.csv'"))
    first = house.changes().count()
    house.run(runs.where("run = 1").unionByName(runs.where("run = 2").withColumn("run", F.lit(1))))
    assert first == 2
    assert sorted((r.order_id, r._change_type) for r in house.changes().collect()) == [
        (1, "insert"), (1, "update_postimage"), (1, "update_preimage"), (2, "insert"), (4, "insert")]


def test_restart_after_stop_between_bronze_and_gold(spark):
    house, files = _house(spark)
    runs = assign_daily_runs(files)
    house.load(runs)  # stopped here: bronze written, silver and gold not
    house.run(runs)
    reference, files2 = _house(spark)
    reference.run(assign_daily_runs(files2))
    assert _gold(house) == _gold(reference)
    assert house.bronze().count() == 7


def test_unlisted_files_come_last_in_one_run_and_in_daily_runs(spark):
    # Made-up lines: the listing lacks the first file, which the second one's order is in as well.
    lines = [("a.csv", 2, "1", "2021-01-01 00:00:00.0", "10", "PENDING", None), ("b.csv", 2, "1", "2021-01-02 00:00:00.0", "20", "CLOSED", None)]
    feed = spark.createDataFrame(lines, "source_file string, line_no int, order_id string, order_date string, order_customer_id string, order_status string, order_amount string")
    listing = spark.createDataFrame([("b.csv", dt.datetime(2021, 1, 3))], "file_path string, landed_at timestamp")
    found = []
    for daily in (False, True):
        house = OrdersLakehouse(spark, new_work_dir(spark, "t_unlisted"), feed_line_reader(feed))
        runs = assign_daily_runs(order_files(feed, listing))
        for day in (1, 2) if daily else (2,):
            house.run(runs.where(F.col("run") <= day) if daily else runs.withColumn("run", F.lit(1)))
        found.append((_gold(house), str(house.silver_table().first().order_date)))
    assert found == [([(10, "PENDING", 2021, 1)], "2021-01-02")] * 2


def test_days_are_utc_in_any_session(spark):
    files = spark.sql("SELECT 'a' AS file_path, timestamp_seconds(1609556400) AS landed_at UNION ALL SELECT 'b', timestamp_seconds(1609574400)")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert {(r.file_path, r.run) for r in assign_daily_runs(files).collect()} == {("a", 1), ("b", 1)}
        assert {str(r.day) for r in files.select(utc_date("landed_at").alias("day")).collect()} == {"2021-01-02"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_rejects_are_found_without_reading_accepted_lines(spark, monkeypatch):
    # Made-up lines: two are accepted, the others fail one rule each.
    ids = [("1", "10"), (None, "10"), ("0", "10"), ("x", "10"), ("2", None), ("2", "-1")]
    lines = [("a.csv", n, *pair, "CLOSED") for n, pair in enumerate(ids)]
    lines += [("a.csv", 10 + n, "3", "10", status) for n, status in enumerate(["PENDING", "closed", "CLOSED ", "", None, "7"])]
    feed = spark.createDataFrame(lines, "source_file string, line_no int, order_id string, order_customer_id string, order_status string")
    house = OrdersLakehouse(spark, new_work_dir(spark, "t_rejects"), feed_line_reader(feed))
    house.load(spark.createDataFrame([("a.csv", None, 1)], "file_path string, landed_at timestamp, run int"))
    written, write = {}, DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *args: (written.update({path: self._df}), write(self, path, *args)))
    house.merge_silver()
    scan = written[f"{house.quarantine}/after_load=0"]._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert "order_status_folder" in scan.partitionFilters().mkString()
    assert house.bronze().count() == len(lines)
    assert sorted((r.line_no, r.reason) for r in house.rejected().collect()) == [
        (1, "bad_order_id"), (2, "bad_order_id"), (3, "bad_order_id"), (4, "bad_customer_id"), (5, "bad_customer_id"),
        (11, "bad_status"), (12, "bad_status"), (13, "bad_status"), (14, "bad_status"), (15, "bad_status")]
    assert sorted(r.order_id for r in house.silver_table().collect()) == [1, 3]


def test_rejects_keep_their_texts_and_need_no_second_look_at_the_feed(spark, tmp_path):
    # Made-up lines: one comes twice, one has no number and is left out, and the last is accepted.
    day = "2021-01-01 00:00:00.0"
    rejects = [("a.csv", 2, "0", day, " 7 ", "CLOSED", "1,234.5"), ("a.csv", 3, "007", None, "x", "CLOSED", "12.50"),
               ("b.csv", 2, "5", day, "+6", "closed ", "-0.00"), ("b.csv", 2, "5", day, "+6", "closed ", "-0.00"),
               ("b.csv", 3, None, "", "9", None, None), ("b.csv", 4, "", day, None, "", "free")]
    lines = [*rejects, ("a.csv", None, "0", day, "7", "CLOSED", None), ("a.csv", 9, "1", day, "7", "CLOSED", "1.00")]
    raw = "order_id string, order_date string, order_customer_id string, order_status string, order_amount string"
    spark.createDataFrame(lines, f"source_file string, line_no int, {raw}").write.parquet(f"{tmp_path}/order_feed.parquet")
    spark.createDataFrame([("a.csv", dt.datetime(2021, 1, 2, 5))], "file_path string, landed_at timestamp").write.parquet(f"{tmp_path}/landed_files.parquet")
    found = silver_rejects(spark, str(tmp_path))
    assert all("/quarantine/" in path for path in found.inputFiles())
    rows = found.collect()
    assert Counter(tuple(r)[1:-1] for r in rows) == Counter(rejects)
    assert {(r.source_file, r.line_no, str(r.run_date), r.reason) for r in rows} == {
        ("a.csv", 2, "2021-01-02", "bad_order_id"), ("a.csv", 3, "2021-01-02", "bad_customer_id"),
        ("b.csv", 2, "None", "bad_status"), ("b.csv", 3, "None", "bad_order_id"), ("b.csv", 4, "None", "bad_order_id")}
