"""Headcount and payroll below every manager, through all levels of the staff list.

The chain of managers may have any length, so nothing walks it level by level. Every
employee holds a pointer some levels up; each round doubles its reach, and passes what has
been added up so far to the employee that it points at. The rounds grow with the logarithm
of the number of levels, and each works on one row per employee, never on pairs of an
employee and everyone above.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import checkpoint_root
from lakeshore.sources.tables import read_table


def management_circles(reports: DataFrame) -> DataFrame:
    """Employees (``id``) who are their own manager over one or more steps, and the smallest
    id of their ``circle``. ``reports`` has an ``id`` and its ``boss``, who is an ``id`` of staff.

    Whoever reports to someone without a manager drops out as pointers go further up. Of the
    rest, pointers end up on the circles alone."""
    steps, seen = reports.select("id", "boss", F.col("id").alias("low")), None
    while True:
        above = steps.select(F.col("id").alias("boss"), F.col("boss").alias("next"), F.col("low").alias("next_low"))
        steps = steps.join(above, "boss").select("id", F.col("next").alias("boss"), F.least("low", "next_low").alias("low")).checkpoint()
        now = steps.agg(F.count("*"), F.count_distinct("boss"), F.sum(F.col("low").cast("decimal(38,0)"))).first()
        if not now[0] or now == seen:
            break
        seen = now
    return steps.join(steps.select(F.col("boss").alias("id")).distinct(), "id").select("id", F.col("low").alias("circle"))


def branch_totals(staff: DataFrame) -> DataFrame:
    """For each ``id``, the ``people`` and ``pay`` of itself and everyone below.

    ``staff`` has ``id``, ``boss`` (null at the top; no circles) and ``pay``."""
    state = staff.select("id", "boss", F.lit(1).cast("long").alias("people"), "pay").checkpoint()
    while state.where("boss IS NOT NULL").limit(1).count():
        gains = state.where("boss IS NOT NULL").groupBy(F.col("boss").alias("id")).agg(F.sum("people").alias("more"), F.sum("pay").alias("more_pay"))
        # Those at the top meet themselves, so they don't gather under one null key.
        above = state.select(F.col("id").alias("next"), F.col("boss").alias("next_boss"))
        state = state.withColumn("next", F.coalesce("boss", "id")).join(above, "next").join(gains, "id", "left").select(
            "id",
            F.col("next_boss").alias("boss"),
            (F.col("people") + F.coalesce("more", F.lit(0))).alias("people"),
            (F.col("pay") + F.coalesce("more_pay", F.lit(0))).alias("pay"),
        ).checkpoint()
    return state.select("id", "people", "pay")


def team_totals(employees: DataFrame) -> DataFrame:
    """One row per employee whom others report to, directly or through others.

    Nobody counts as part of their own team. Where managers report to each other in a
    circle, each one's team is everyone else in the circle and below it. A manager who isn't
    on the list counts as none; null salaries add nothing. ``employee_id`` must be unique."""
    checkpoint_root(employees.sparkSession)
    staff = employees.select(F.col("employee_id").alias("id"), F.col("manager_id").alias("boss"), F.coalesce(F.col("salary").cast("long"), F.lit(0)).alias("pay"))
    reports = staff.join(staff.select(F.col("id").alias("boss")), "boss", "left_semi").select("id", "boss")
    circles = management_circles(reports).checkpoint()

    # Opened at every member, a circle is a set of branches that are added up again below.
    chains = reports.join(circles, "id", "left_anti")
    branches = branch_totals(staff.select("id", "pay").join(chains, "id", "left"))
    whole = branches.join(circles, "id").groupBy("circle").agg(F.sum("people").alias("all_people"), F.sum("pay").alias("all_pay"))
    around = circles.join(whole, "circle").drop("circle")

    direct = reports.where("id <> boss").groupBy(F.col("boss").alias("id")).agg(F.count("*").alias("direct_reports"))
    own = staff.select("id", F.col("pay").alias("own_pay"))
    return branches.join(direct, "id").join(own, "id").join(around, "id", "left").select(
        F.col("id").alias("employee_id"),
        "direct_reports",
        (F.coalesce("all_people", "people") - 1).alias("team_size"),
        (F.coalesce("all_pay", "pay") - F.col("own_pay")).alias("team_salary"),
    )


def org_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct reports, team size and team payroll of every manager."""
    return team_totals(read_table(spark, data_dir, "employees"))


ORG_ROLLUP_SQL = """
WITH RECURSIVE reports AS (
    SELECT employee_id, manager_id FROM employees WHERE manager_id IN (SELECT employee_id FROM employees)
), team AS (
    SELECT manager_id AS boss, employee_id AS member FROM reports
    UNION
    SELECT manager_id, member FROM team JOIN reports ON boss = employee_id
)
SELECT boss AS employee_id, count(*) FILTER (manager_id = boss) AS direct_reports, count(*) AS team_size,
       CAST(coalesce(sum(salary), 0) AS BIGINT) AS team_salary
FROM team JOIN employees ON member = employee_id WHERE boss <> member GROUP BY boss
"""
