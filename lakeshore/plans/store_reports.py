"""Column renaming and name cleanup for spreadsheet exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lakeshore.functions import sanitize_name
from lakeshore.session import new_work_dir
from lakeshore.sources.tables import read_table


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns, matching names case-insensitively; renaming a missing column fails."""
    by_lower = {c.lower(): c for c in df.columns}
    resolved = {}
    for old, new in renames.items():
        actual = by_lower.get(old.lower())
        if actual is None:
            raise ValueError(f"cannot rename missing column {old!r}; columns are {df.columns}")
        resolved[actual] = new
    return df.withColumnsRenamed(resolved)


def clean_column_names(df: DataFrame) -> DataFrame:
    """Apply :func:`sanitize_name` to every column; fail if two cleaned names collide."""
    cleaned = [sanitize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, cleaned):
        key = new.lower()
        if key in seen:
            raise ValueError(f"columns {seen[key]!r} and {original!r} both clean to {new!r}")
        seen[key] = original
    return df.toDF(*cleaned)


def write_clean_table(df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` with safe column names to ``target``, replacing what was there,
    and return the table as read back. Names are checked before anything is written."""
    cleaned = clean_column_names(df)
    cleaned.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)


def store_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store sheet with ``store_key`` as ``store_id`` and ``number_of_employees``
    as ``employee_count``."""
    stores = read_table(spark, data_dir, "store_sheet")
    return rename_columns(stores, {"store_key": "store_id", "number_of_employees": "employee_count"})


RENAME_COLUMNS_SQL = """
SELECT store_key AS store_id, country, state, square_meters, open_date, margin_pct, in_out_qty,
       number_of_employees AS employee_count
FROM store_sheet
"""


def csv_to_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store sheet export as a table with safe column names, overwriting the target."""
    stores = read_table(spark, data_dir, "store_sheet")
    return write_clean_table(stores, new_work_dir(spark, "clean_table") + "/stores")


CSV_TO_CLEAN_TABLE_SQL = "SELECT * FROM store_sheet"
