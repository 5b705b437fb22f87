"""Generated columns for Parquet tables.

A column declared as ``GENERATED ALWAYS AS (expr)`` is kept by recomputing it
from its expression after every insert, update or merge, just before the table
is written."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_generated(df: DataFrame, generated: Mapping[str, str], cast: str = "int") -> DataFrame:
    """Add or refresh each generated column from its SQL expression."""
    return df.withColumns({name: F.expr(expr).cast(cast) for name, expr in generated.items()})
