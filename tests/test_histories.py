"""Periods, moves and stays on small made-up rows with odd cases."""

import datetime as dt
from lakeshore.plans.customer_addresses import address_periods
from lakeshore.plans.order_moves import status_moves
from lakeshore.plans.staff_months import monthly_turnover


def day(text):
    return dt.date.fromisoformat(text)


def test_an_earlier_address_can_return_and_redelivery_changes_nothing(spark):
    rows = [
        (1, 7, "Oslo", "N", 1, "2021-01-01 10:00"), (2, 7, "Rome", None, 2, "2021-01-01 11:00"),
        (3, 7, "Oslo", "N", 1, "2021-01-05 09:00"), (2, 7, "Rome", None, 2, "2021-03-01 00:00"),
        (4, 7, "Oslo", "N", 1, "2021-01-06 00:00"), (5, 8, None, None, None, "2021-02-01 00:00"), (6, 8, None, None, None, "2021-02-02 00:00"),
    ]
    docs = spark.createDataFrame(rows, "order_id long, customer_id long, city string, state string, pincode long, at string").selectExpr("*", "timestamp(at) AS received_at")
    found = sorted((r.customer_id, r.city, r.valid_from, r.valid_to) for r in address_periods(docs).collect())
    end = day("9999-12-31")
    assert found == [(7, "Oslo", day("2021-01-05"), end), (7, "Rome", day("2021-01-01"), day("2021-01-04")), (8, None, day("2021-02-01"), end)]


def test_moves_skip_repeats_and_unknown_landings(spark):
    def line(source, number, order, status):
        return (source, number, order, "2021-01-01", "5", status, None)

    feed = spark.createDataFrame(
        [line("a", 2, "1", "PENDING"), line("a", 3, " 1", "PENDING"), line("b", 2, "1", "CLOSED"), line("c", 2, "1", "PENDING"), line("lost", 2, "1", "COMPLETE"), line("b", 3, "0", "CLOSED")],
        "source_file string, line_no int, order_id string, order_date string, order_customer_id string, order_status string, order_amount string",
    )
    times = [("a", dt.datetime(2021, 1, 1)), ("a", dt.datetime(2021, 1, 9)), ("b", dt.datetime(2021, 1, 2, 12)), ("c", dt.datetime(2021, 1, 4))]
    listing = spark.createDataFrame(times, "file_path string, landed_at timestamp")
    found = {(r.from_status, r.to_status): (r.moves, r.mean_days) for r in status_moves(feed, listing).collect()}
    # The second PENDING of file c equals the first line, so it doesn't count.
    assert found == {(None, "PENDING"): (1, None), ("PENDING", "CLOSED"): (1, 1.5), ("CLOSED", "COMPLETE"): (1, None)}


def test_stays_that_touch_are_one(spark):
    rows = [
        (1, 10, "2022-01-01", "2022-02-28"), (1, 10, "2022-03-01", "2022-04-01"), (1, 10, "2022-01-15", "2022-01-20"),
        (2, 10, "2022-03-02", None), (3, 10, "2022-02-02", "2022-02-27"), (4, 10, "1/2/2022", None), (5, 20, "2022-06-01", "9999-12-31"),
    ]
    history = spark.createDataFrame(rows, "employee_id long, department_id long, valid_from string, valid_to string")
    found = sorted((r.department_id, r.month.month, r.headcount, r.joiners, r.leavers) for r in monthly_turnover(history, "2022-05-31").collect())
    assert found == [(10, 1, 1, 1, 0), (10, 2, 1, 0, 0), (10, 3, 1, 0, 0), (10, 4, 2, 1, 0), (10, 5, 1, 0, 1)]
