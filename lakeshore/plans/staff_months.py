"""Monthly headcount, joiners and leavers of departments, from the staff history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.session import avoid_union_partition_zip
from lakeshore.sources.tables import read_table


def month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def monthly_turnover(history: DataFrame, until: str) -> DataFrame:
    """One row per department and month up to ``until`` in which anybody was there, came or went.

    ``history`` has ``employee_id``, ``department_id``, ``valid_from`` and ``valid_to`` (null for open
    rows). Who counts is decided on a month's first day. Rows whose dates aren't written
    ``yyyy-MM-dd`` are left out. An employee's rows in one department may overlap."""
    last = month_number(F.to_date(F.lit(until)))
    start, end = (F.when(F.col(c).rlike(r"^\d{4}-\d\d-\d\d$"), F.try_to_date(c, "yyyy-MM-dd")) for c in ("valid_from", "valid_to"))
    rows = history.select("department_id", "employee_id", start.alias("start"), end.alias("end"), F.col("valid_to").isNull().alias("open"))
    first = month_number(F.col("start")) + (F.dayofmonth("start") > 1).cast("int")
    spans = rows.where("start IS NOT NULL AND (open OR end IS NOT NULL)").select(
        "department_id", "employee_id", first.alias("first"), F.least(F.when(F.col("open"), last).otherwise(month_number(F.col("end"))), last).alias("last")
    ).where("first <= last")

    # Rows that overlap or follow each other are one stay. An employee has few of them.
    stays = Window.partitionBy("department_id", "employee_id").orderBy("first", "last")
    reached = F.max("last").over(stays.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")).withColumn("stay", F.sum("new").over(stays))
    spans = spans.groupBy("department_id", "employee_id", "stay").agg(F.min("first").alias("first"), F.max("last").alias("last"))

    avoid_union_partition_zip(history.sparkSession)
    none = F.lit(0)
    every = spans.groupBy("department_id").agg(F.min("first").alias("first")).select("department_id", F.explode(F.sequence("first", last)).alias("month"), none.alias("came"), none.alias("went"))
    came = spans.groupBy("department_id", F.col("first").alias("month")).agg(F.count("*").alias("came")).withColumn("went", none)
    went = spans.where(F.col("last") < last).groupBy("department_id", (F.col("last") + 1).alias("month")).agg(F.count("*").alias("went")).select("department_id", "month", none.alias("came"), "went")
    months = every.unionAll(came).unionAll(went).groupBy("department_id", "month").agg(F.sum("came").alias("joiners"), F.sum("went").alias("leavers"))
    # A department has one row for each month here.
    so_far = Window.partitionBy("department_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = months.withColumn("headcount", F.sum(F.col("joiners") - F.col("leavers")).over(so_far))
    day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return counted.where("headcount > 0 OR joiners > 0 OR leavers > 0").select("department_id", day.alias("month"), "headcount", "joiners", "leavers")


def staff_turnover(spark: SparkSession, data_dir: str, until: str = "2023-01-01") -> DataFrame:
    """Monthly turnover of all departments."""
    return monthly_turnover(read_table(spark, data_dir, "employee_dim"), until)


STAFF_TURNOVER_SQL = """
WITH rows AS (
  SELECT department_id, employee_id, TRY_CAST(valid_from AS DATE) AS start, valid_to, TRY_CAST(valid_to AS DATE) AS last
  FROM employee_dim WHERE regexp_full_match(valid_from, '\\d{4}-\\d\\d-\\d\\d') AND (valid_to IS NULL OR regexp_full_match(valid_to, '\\d{4}-\\d\\d-\\d\\d'))),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', (SELECT min(start) FROM rows)), DATE '2023-01-01', INTERVAL 1 MONTH)) AS DATE) AS month),
staff AS (SELECT DISTINCT department_id, employee_id, month FROM rows JOIN months ON start <= month AND (valid_to IS NULL OR month <= last)),
later AS (SELECT department_id, employee_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS month FROM staff WHERE month < DATE '2023-01-01')
SELECT coalesce(s.department_id, l.department_id) AS department_id, coalesce(s.month, l.month) AS month, count(s.employee_id) AS headcount,
       count(*) FILTER (WHERE l.employee_id IS NULL) AS joiners, count(*) FILTER (WHERE s.employee_id IS NULL) AS leavers
FROM staff s FULL JOIN later l ON s.department_id = l.department_id AND s.employee_id = l.employee_id AND s.month = l.month
GROUP BY 1, 2
"""
