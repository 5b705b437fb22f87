"""Joins, rankings and per-department windows over the staff list.

Departments form a fixed list of a few dozen rows, so joins against it are
broadcast. Per-department values are aggregates joined back (``max``, ``min``)
or segmented scans (:func:`ordered_scan`), so one large department never runs
in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.ordered_scan import ordered_scan
from lakeshore.sources.tables import read_table

# Departments are a fixed reference list (tens of rows); broadcasting it is
# safe at any data volume. Past this many rows we fall back to a shuffle join.
DEPARTMENTS_BROADCAST_ROWS = 100_000


def _departments(spark: SparkSession, data_dir: str) -> DataFrame:
    deps = read_table(spark, data_dir, "departments")
    return F.broadcast(deps) if deps.count() <= DEPARTMENTS_BROADCAST_ROWS else deps


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with their department's name; unknown or null departments drop out."""
    emp = read_table(spark, data_dir, "employees")
    deps = _departments(spark, data_dir)
    return emp.join(deps, "department_id", "inner").select(
        "employee_id", "first_name", "salary", "department_id", "department_name"
    )


JOIN_INNER_SQL = """
SELECT e.employee_id, e.first_name, e.salary, e.department_id, d.department_name
FROM employees e JOIN departments d ON e.department_id = d.department_id
"""


def current_dimension_rows(dim: DataFrame) -> DataFrame:
    """Per key, the dimension row with the latest ``valid_from`` (``yyyy-MM-dd`` text);
    ties go to the greatest name, then the greatest department. One aggregate,
    combined partially before the shuffle."""
    best = dim.groupBy("employee_id").agg(
        F.max(F.struct("valid_from", "employee_name", "department_id", "valid_to")).alias("b")
    )
    return best.select(
        "employee_id",
        F.col("b.employee_name").alias("dim_employee_name"),
        F.col("b.department_id").alias("dim_department_id"),
        F.col("b.valid_from").alias("dim_valid_from"),
        F.col("b.valid_to").alias("dim_valid_to"),
    )


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee with their current dimension row, if any."""
    emp = read_table(spark, data_dir, "employees").select("employee_id", "first_name", "department_id")
    cur = current_dimension_rows(read_table(spark, data_dir, "employee_dim"))
    return emp.join(cur, "employee_id", "left").select(
        "employee_id", "first_name", "department_id",
        "dim_employee_name", "dim_department_id", "dim_valid_from", "dim_valid_to",
    )


JOIN_LEFT_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id
         ORDER BY valid_from DESC NULLS LAST, employee_name DESC NULLS LAST, department_id DESC NULLS LAST,
                  valid_to DESC NULLS LAST) AS rn
  FROM employee_dim)
SELECT e.employee_id, e.first_name, e.department_id, r.employee_name AS dim_employee_name,
       r.department_id AS dim_department_id, r.valid_from AS dim_valid_from, r.valid_to AS dim_valid_to
FROM employees e LEFT JOIN ranked r ON e.employee_id = r.employee_id AND r.rn = 1
"""


def override_salaries(emp: DataFrame, patches: Sequence[tuple[int | None, int]]) -> DataFrame:
    """Set the salary of employees whose department equals a patch's department
    null-safely (a null patch department matches null departments)."""
    salary = F.col("salary")
    expr = None
    for dept, new_salary in patches:
        cond = F.col("department_id").eqNullSafe(F.lit(dept).cast("bigint"))
        expr = F.when(cond, F.lit(new_salary)) if expr is None else expr.when(cond, F.lit(new_salary))
    if expr is not None:
        salary = expr.otherwise(salary)
    return emp.withColumn("salary", salary.cast("int"))


def null_safe_override(
    spark: SparkSession, data_dir: str, patches: Sequence[tuple[int | None, int]] = ((10, 30000), (None, 30000))
) -> DataFrame:
    """Patch the salaries of chosen departments to force ties before ranking."""
    emp = read_table(spark, data_dir, "employees")
    return override_salaries(emp, patches).select("employee_id", "department_id", "salary")


NULL_SAFE_OVERRIDE_SQL = """
SELECT employee_id, department_id,
       CASE WHEN department_id IS NOT DISTINCT FROM 10 THEN 30000
            WHEN department_id IS NULL THEN 30000 ELSE salary END AS salary
FROM employees
"""


def sort_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees by department, highest salary first, then name and id; ``row_pos``
    is the 1-based position in that order, computed with a parallel range sort."""
    emp = read_table(spark, data_dir, "employees").select("employee_id", "department_id", "salary", "first_name")
    order = [
        F.col("department_id").asc_nulls_first(),
        F.col("salary").desc_nulls_last(),
        F.col("first_name").asc_nulls_first(),
        F.col("employee_id").asc_nulls_first(),
    ]
    return ordered_scan(emp, order, row_number="row_pos").select(
        "row_pos", "employee_id", "department_id", "salary", "first_name"
    )


SORT_MULTI_SQL = """
SELECT row_number() OVER (ORDER BY department_id ASC NULLS FIRST, salary DESC NULLS LAST,
                          first_name ASC NULLS FIRST, employee_id ASC NULLS FIRST) AS row_pos,
       employee_id, department_id, salary, first_name
FROM employees
"""


def partition_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee with the highest salary of their department (null is a department)."""
    emp = read_table(spark, data_dir, "employees")
    top = emp.groupBy(F.col("department_id").alias("top_department")).agg(
        F.max("salary").alias("dept_max_salary")
    )
    return emp.join(top, F.col("department_id").eqNullSafe(F.col("top_department")), "left").select(
        "employee_id", "department_id", "salary", "dept_max_salary"
    )


PARTITION_MAX_SQL = """
SELECT employee_id, department_id, salary, max(salary) OVER (PARTITION BY department_id) AS dept_max_salary
FROM employees
"""


def compare_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each employee ``Same as Previous`` when their salary equals the previous
    employee's in the department's salary order, else ``Different``."""
    emp = read_table(spark, data_dir, "employees").select("employee_id", "department_id", "salary")
    order = [F.col("salary").desc_nulls_last(), F.col("employee_id").asc_nulls_first()]
    scanned = ordered_scan(emp, order, ["department_id"], lag_of="salary", prev_name="prev_salary")
    same = F.coalesce(F.col("salary") == F.col("prev_salary"), F.lit(False))
    return scanned.select(
        "employee_id", "department_id", "salary",
        F.when(same, "Same as Previous").otherwise("Different").alias("salary_check"),
    )


COMPARE_PREVIOUS_SQL = """
SELECT employee_id, department_id, salary,
       CASE WHEN salary = lag(salary) OVER (PARTITION BY department_id
                 ORDER BY salary DESC NULLS LAST, employee_id) THEN 'Same as Previous'
            ELSE 'Different' END AS salary_check
FROM employees
"""


def window_over_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department top salary, compared with the previous row's top salary in
    employee-id order: the name shows on all but each department's first row.

    Both windows reduce to per-department aggregates (``max`` salary and ``min``
    employee id) joined back."""
    emp = read_table(spark, data_dir, "employees")
    deps = _departments(spark, data_dir).select("department_id", "department_name")
    part = emp.join(deps, "department_id", "inner")
    per_dept = part.groupBy("department_id").agg(
        F.max("salary").alias("dept_max_salary"), F.min("employee_id").alias("first_employee")
    )
    joined = part.join(per_dept, "department_id")
    shown = F.when(
        (F.col("employee_id") != F.col("first_employee")) & F.col("dept_max_salary").isNotNull(),
        F.col("first_name"),
    )
    return joined.select(
        "employee_id", "department_id", "department_name", "dept_max_salary", shown.alias("shown_name")
    )


WINDOW_OVER_WINDOW_SQL = """
WITH p AS (
  SELECT e.employee_id, e.department_id, d.department_name, e.first_name,
         max(e.salary) OVER (PARTITION BY e.department_id) AS dept_max_salary
  FROM employees e JOIN departments d ON e.department_id = d.department_id)
SELECT employee_id, department_id, department_name, dept_max_salary,
       CASE WHEN dept_max_salary = lag(dept_max_salary) OVER (PARTITION BY department_id ORDER BY employee_id)
            THEN first_name END AS shown_name
FROM p
"""


def top_earners_per_department(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """Each department's employees whose salary ranks at most ``n`` without gaps
    (null salaries rank after all others), ties included, with the department name.

    The dense rank is the row number over the department's distinct salaries,
    which is then joined back to the employees."""
    emp = read_table(spark, data_dir, "employees")
    levels = emp.select("department_id", "salary").distinct()
    ranked = ordered_scan(
        levels, [F.col("salary").desc_nulls_last()], ["department_id"], row_number="salary_rank"
    ).where(F.col("salary_rank") <= n)
    kept = emp.join(
        ranked,
        emp.department_id.eqNullSafe(ranked.department_id) & emp.salary.eqNullSafe(ranked.salary),
    ).select(emp.department_id, "employee_id", "first_name", emp.salary, F.col("salary_rank").cast("int"))
    deps = _departments(spark, data_dir).select("department_id", "department_name")
    return kept.join(deps, "department_id", "left").select(
        "department_id", "department_name", "employee_id", "first_name", "salary", "salary_rank"
    )


TOP_EARNERS_PER_DEPARTMENT_SQL = """
WITH r AS (
  SELECT e.*, CAST(dense_rank() OVER (PARTITION BY department_id ORDER BY salary DESC NULLS LAST) AS INTEGER)
         AS salary_rank
  FROM employees e)
SELECT r.department_id, d.department_name, r.employee_id, r.first_name, r.salary, r.salary_rank
FROM r LEFT JOIN departments d ON r.department_id = d.department_id
WHERE r.salary_rank <= 1
"""


def union_all(spark: SparkSession, data_dir: str, valid_from: str = "2023-01-01") -> DataFrame:
    """The history dimension followed by one new open row per employee, by position,
    keeping every row."""
    dim = read_table(spark, data_dir, "employee_dim").select(
        "employee_id", "employee_name", "department_id", "valid_from", "valid_to"
    )
    fresh = read_table(spark, data_dir, "employees").select(
        "employee_id", F.col("first_name").alias("employee_name"), "department_id",
        F.lit(valid_from).alias("valid_from"), F.lit("9999-12-31").alias("valid_to"),
    )
    return dim.union(fresh)


UNION_ALL_SQL = """
SELECT employee_id, employee_name, department_id, valid_from, valid_to FROM employee_dim
UNION ALL
SELECT employee_id, first_name, department_id, '2023-01-01', '9999-12-31' FROM employees
"""
