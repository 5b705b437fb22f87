"""Change data for keyed Parquet tables.

Every write of a keyed table can be described by its change rows: the row plus
``_change_type`` (``insert``, ``delete``, ``update_preimage``,
``update_postimage``), ``_commit_version`` and ``_commit_timestamp``.

A table is kept in buckets of its keys. A version joins the buckets it touches
with what is written to them, once, and stores the result: the new rows, each
with what the version did to it and, if it replaced a row, the old one. So the
same files are the table and its change data. Other buckets stay as they are.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators.merge import latest_per_key
from lakeshore.sources import fs

CHANGE_TYPE = "_change_type"
VERSION = "_commit_version"
TIMESTAMP = "_commit_timestamp"

_BUCKET, _EVENT, _OLD = "_bucket", "_event", "_old"


class ChangeTrackedTable:
    """A table with one row per key below ``root``, every version of which can be read.

    A version counts once all of its files are there, so a write that stopped is simply
    written again. Keys must not be null."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], buckets: int = 16):
        self.spark = spark
        self.rows = f"{root.rstrip('/')}/rows"
        self.keys = list(keys)
        self.buckets = buckets

    def _versions(self) -> list[int]:
        found = [int(m[1]) for n in fs.list_names(self.spark, self.rows) if (m := re.match(rf"^{VERSION}=(\d+)$", n))]
        return sorted(v for v in found if fs.exists(self.spark, f"{self.rows}/{VERSION}={v}/_SUCCESS"))

    @property
    def version(self) -> int:
        return max(self._versions(), default=0)

    def _newest(self, version: int | None) -> dict[str, str]:
        """The folder that holds each bucket as of ``version``."""
        found: dict[str, str] = {}
        for v in self._versions():
            if version is None or v <= version:
                folder = f"{self.rows}/{VERSION}={v}"
                found |= {n: f"{folder}/{n}" for n in fs.list_names(self.spark, folder) if n.startswith(f"{_BUCKET}=")}
        return found

    def _read_buckets(self, version: int | None = None, only: Sequence[int] | None = None) -> DataFrame | None:
        folders = self._newest(version)
        wanted = sorted(folders.values()) if only is None else [folders[n] for b in only if (n := f"{_BUCKET}={b}") in folders]
        if not wanted:
            return None
        rows = self.spark.read.parquet(*wanted).where(f"{_EVENT} IS NULL OR {_EVENT} <> 'delete'")
        return rows.drop(_EVENT, _OLD, TIMESTAMP, _BUCKET)

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of ``version``, by default the latest one."""
        rows = self._read_buckets(version)
        if rows is None:
            raise FileNotFoundError(f"table {self.rows} has no rows as of version {version or self.version}")
        return rows

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _store(self, before: DataFrame | None, given: DataFrame, after: Column, at: dt.datetime | None) -> int:
        """Join ``given`` (its rows are the struct ``new``) with the rows before it (``old``) and store
        ``after``, which is null for deleted rows, as the next version."""
        columns = given.columns
        if before is None:
            before = self.spark.createDataFrame([], given.schema)
        old = before.select(*self.keys, F.struct(*columns).alias("old"))
        joined = old.join(given.select(*self.keys, F.struct(*columns).alias("new")), self.keys, "full_outer").select("old", after.alias("after"))
        values = [c for c in columns if c not in self.keys]
        changed = reduce(lambda x, y: x | y, [~F.col(f"old.{c}").eqNullSafe(F.col(f"after.{c}")) for c in values], F.lit(False))
        event = F.when(F.col("after").isNull(), "delete").when(F.col("old").isNull(), "insert").when(changed, "update")
        stored = joined.withColumn(_EVENT, event).select(
            F.coalesce("after", "old").alias("row"), _EVENT, F.when(F.col(_EVENT) == "update", F.col("old")).alias(_OLD)
        )
        version = self.version + 1
        stored = stored.select("row.*", _EVENT, _OLD, F.lit(at or dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias(TIMESTAMP))
        (stored.withColumn(_BUCKET, self._bucket()).hint("rebalance", _BUCKET)
         .write.mode("overwrite").partitionBy(_BUCKET).parquet(f"{self.rows}/{VERSION}={version}"))
        return version

    def write(self, df: DataFrame, at: dt.datetime | None = None) -> int:
        """Make ``df`` the whole table; returns the new version."""
        return self._store(self._read_buckets(), df, F.col("new"), at)

    def overlay(self, increment: DataFrame, order_by: Sequence[str], at: dt.datetime | None = None) -> int:
        """Lay an increment over the table; returns the new version.

        A null in the increment keeps the value there is, and new keys are added. Of several
        rows with one key, the greatest in ``order_by`` counts. Only buckets that hold
        one of its keys are read and written."""
        given = latest_per_key(increment, self.keys, order_by)
        # At most one row for each bucket.
        touched = sorted(r[0] for r in given.select(self._bucket()).distinct().collect())
        merged = F.struct(*[F.coalesce(f"new.{c}", f"old.{c}").alias(c) for c in given.columns])
        return self._store(self._read_buckets(only=touched), given, merged, at)

    def changes(self) -> DataFrame:
        """The change rows of all versions."""
        folders = [f"{self.rows}/{VERSION}={v}" for v in self._versions()]
        if not folders:
            raise FileNotFoundError("no changes written yet")
        rows = self.spark.read.option("basePath", self.rows).parquet(*folders).where(f"{_EVENT} IS NOT NULL")
        columns = [c for c in rows.columns if c not in (_EVENT, _OLD, TIMESTAMP, _BUCKET, VERSION)]

        def image(kind: str, row: Column) -> Column:
            return F.struct(F.lit(kind).alias("kind"), row.alias("row"))

        new = F.struct(*columns)
        images = F.when(F.col(_EVENT) == "update", F.array(image("update_preimage", F.col(_OLD)), image("update_postimage", new)))
        images = images.when(F.col(_EVENT) == "insert", F.array(image("insert", new))).otherwise(F.array(image("delete", new)))
        return rows.select(F.explode(images).alias("image"), VERSION, TIMESTAMP).select(
            "image.row.*", F.col("image.kind").alias(CHANGE_TYPE), F.col(VERSION).cast("bigint").alias(VERSION), TIMESTAMP
        )


def changes_since(changes: DataFrame, start: int) -> DataFrame:
    """Change rows from version ``start`` on (inclusive); prunes older version folders."""
    return changes.where(F.col(VERSION) >= start)


def snapshot_as_of(changes: DataFrame, keys: Sequence[str], version: int) -> DataFrame:
    """The table as it stood at ``version``, rebuilt from its change rows: per key the
    latest insert or post-image up to the version, unless its latest event is a delete."""
    keys = list(keys)
    cols = [c for c in changes.columns if c not in (CHANGE_TYPE, VERSION, TIMESTAMP)]
    rank = F.when(F.col(CHANGE_TYPE) == "delete", 1).otherwise(0)
    relevant = changes.where((F.col(VERSION) <= version) & (F.col(CHANGE_TYPE) != "update_preimage"))
    latest = relevant.groupBy(*keys).agg(
        F.max(F.struct(F.col(VERSION), rank.alias("__is_delete"), *[F.col(c).alias(f"__v_{c}") for c in cols])).alias("l")
    )
    return latest.where(F.col("l.__is_delete") == 0).select(*[F.col(f"l.__v_{c}").alias(c) for c in cols])


def change_history(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per version: inserted, updated (post-images) and deleted rows, and the row
    count after the version (running inserts minus deletes)."""
    per_version = changes.groupBy(VERSION).agg(
        F.count_if(F.col(CHANGE_TYPE) == "insert").alias("num_inserted"),
        F.count_if(F.col(CHANGE_TYPE) == "update_postimage").alias("num_updated"),
        F.count_if(F.col(CHANGE_TYPE) == "delete").alias("num_deleted"),
    )
    # one row per version: a small table, ordered and summed in one task
    w = Window.orderBy(VERSION).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_version.select(
        F.col(VERSION).cast("bigint").alias("version"),
        F.col("num_inserted").cast("bigint").alias("num_inserted"),
        F.col("num_updated").cast("bigint").alias("num_updated"),
        F.col("num_deleted").cast("bigint").alias("num_deleted"),
        F.sum(F.col("num_inserted") - F.col("num_deleted")).over(w).cast("bigint").alias("num_rows"),
    )
