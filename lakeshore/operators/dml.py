"""Row-level DML for tables stored as plain Parquet.

Parquet has no ``UPDATE`` or ``DELETE``; both become one projection or filter
over the current snapshot, and the result is written as the next snapshot
(:class:`lakeshore.operators.snapshots.SnapshotTable`). Both are narrow
transformations: no shuffle, fully code-generated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(v) -> Column:
    if isinstance(v, Column):
        return v
    return F.lit(v)


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, object]) -> DataFrame:
    """``UPDATE t SET c = v WHERE p``. Every assignment sees the old row; rows where
    the predicate is null or false keep all their values. Column order is kept."""
    hit = F.coalesce(predicate, F.lit(False))
    lowered = {k.lower(): (k, v) for k, v in assignments.items()}
    missing = set(lowered) - {c.lower() for c in df.columns}
    if missing:
        raise ValueError(f"update of unknown columns: {sorted(missing)}")
    cols = []
    for c in df.columns:
        if c.lower() in lowered:
            _, v = lowered[c.lower()]
            cols.append(F.when(hit, _as_col(v)).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """``DELETE FROM t WHERE p``; a row whose predicate is null stays."""
    return df.where(~F.coalesce(predicate, F.lit(False)))
