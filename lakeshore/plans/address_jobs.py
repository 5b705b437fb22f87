"""Keyed upserts and change tracking on the address table.

The address table (one row per id) receives increments in numbered batches.
Within a batch, exact repeats count once and remaining duplicate ids resolve to
the latest ``effective_date``, then the greatest ``name``, then ``address``
(nulls lowest). The merge variants differ only in their column maps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.changes import ChangeTrackedTable, change_history as history_of
from lakeshore.operators.changes import changes_since as since, snapshot_as_of as as_of
from lakeshore.operators.merge import latest_per_key, merge, src, tgt
from lakeshore.operators.snapshots import SnapshotTable
from lakeshore.session import avoid_union_partition_zip, new_work_dir
from lakeshore.sources.tables import read_table

KEYS = ["id"]
WINNER_ORDER = ["effective_date", "name", "address"]
ADDRESS_COLUMNS = ["id", "name", "address", "effective_date"]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _batch(spark: SparkSession, data_dir: str, batch_no: int) -> DataFrame:
    changes = read_table(spark, data_dir, "address_changes")
    return changes.where(F.col("batch_no") == batch_no).drop("batch_no")


def upsert_with_audit(target: DataFrame, source: DataFrame, now: dt.datetime) -> DataFrame:
    """Matched rows take the source name and address (nulls included) and a new
    ``modified_at``; new ids are inserted with both audit times set to ``now``."""
    if "created_at" not in target.columns:
        target = target.withColumns(
            {"created_at": F.lit(None).cast("timestamp"), "modified_at": F.lit(None).cast("timestamp")}
        )
    stamp = F.lit(now).cast("timestamp")
    return merge(
        target,
        source,
        KEYS,
        update={"name": src("name"), "address": src("address"), "modified_at": stamp},
        insert={
            "id": src("id"), "name": src("name"), "address": src("address"),
            "effective_date": src("effective_date"), "created_at": stamp, "modified_at": stamp,
        },
        order_by=WINNER_ORDER,
    )


def merge_upsert(spark: SparkSession, data_dir: str, batch_no: int = 1, now: dt.datetime | None = None) -> DataFrame:
    """Upsert one batch of address changes with audit times and store the result
    as a new table snapshot."""
    table = SnapshotTable(spark, new_work_dir(spark, "merge_upsert"))
    table.write(read_table(spark, data_dir, "addresses"))
    merged = upsert_with_audit(table.read(), _batch(spark, data_dir, batch_no), now or _now())
    table.write(merged)
    return table.read()


def merge_insert_all(spark: SparkSession, data_dir: str, batch_no: int = 2) -> DataFrame:
    """Upsert a batch replacing every target column on a match (``UPDATE SET *``) and
    inserting all source columns by name otherwise (``INSERT *``)."""
    target = read_table(spark, data_dir, "addresses")
    return merge(target, _batch(spark, data_dir, batch_no), KEYS, order_by=WINNER_ORDER)


def merge_mapped(spark: SparkSession, data_dir: str, batch_no: int = 3) -> DataFrame:
    """Upsert with explicit maps: matched columns take the source value unless it is
    null; unmatched rows take the source values as they are."""
    target = read_table(spark, data_dir, "addresses")
    return merge(
        target,
        _batch(spark, data_dir, batch_no),
        KEYS,
        update={c: F.coalesce(src(c), tgt(c)) for c in ["name", "address", "effective_date"]},
        insert={c: src(c) for c in ADDRESS_COLUMNS},
        order_by=WINNER_ORDER,
    )


def _batch_numbers(spark: SparkSession, data_dir: str) -> list[int]:
    # one row per batch number: a handful of values
    rows = read_table(spark, data_dir, "address_changes").select("batch_no").distinct().collect()
    return sorted(r["batch_no"] for r in rows)


def reconcile_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address table with every batch laid over it in order. A null in a batch keeps the
    value before it, so each column ends as its last value that is not null: one aggregate
    over the table and the winners of all batches, however many batches there are."""
    base = read_table(spark, data_dir, "addresses").select(*ADDRESS_COLUMNS, F.lit(0).alias("batch_no"))
    changes = read_table(spark, data_dir, "address_changes").select(*ADDRESS_COLUMNS, "batch_no")
    avoid_union_partition_zip(spark)
    steps = base.unionByName(latest_per_key(changes, ["id", "batch_no"], WINNER_ORDER))
    last = [F.max(F.when(F.col(c).isNotNull(), F.struct("batch_no", c)))[c].alias(c) for c in ADDRESS_COLUMNS[1:]]
    return steps.groupBy("id").agg(*last)


def address_history(spark: SparkSession, data_dir: str) -> ChangeTrackedTable:
    """Version 1 writes the address table; version b+1 overlays batch b, and
    stores the buckets that the batch has keys of, with what changed in them."""
    table = ChangeTrackedTable(spark, new_work_dir(spark, "address_history"), KEYS)
    table.write(read_table(spark, data_dir, "addresses").select(*ADDRESS_COLUMNS))
    changes = read_table(spark, data_dir, "address_changes")
    for b in _batch_numbers(spark, data_dir):
        inc = changes.where(F.col("batch_no") == b).select(*ADDRESS_COLUMNS)
        table.overlay(inc, WINNER_ORDER)
    return table


def change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """All change rows of the address table's versions."""
    return address_history(spark, data_dir).changes().select(
        *ADDRESS_COLUMNS, "_change_type", F.col("_commit_version").cast("bigint"), "_commit_timestamp"
    )


def changes_since(spark: SparkSession, data_dir: str, start: int = 3) -> DataFrame:
    """Change rows from version ``start`` onward."""
    changes = address_history(spark, data_dir).changes()
    return since(changes, start).select(*ADDRESS_COLUMNS, "_change_type", F.col("_commit_version").cast("bigint"))


def snapshot_as_of(spark: SparkSession, data_dir: str, version: int = 3) -> DataFrame:
    """The address table at ``version``, rebuilt from the change rows."""
    return as_of(address_history(spark, data_dir).changes(), KEYS, version).select(*ADDRESS_COLUMNS)


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows inserted, updated and deleted per version, and the row count after it."""
    return history_of(address_history(spark, data_dir).changes(), KEYS)


# Reference SQL. Under the overlay rule each column's value after a batch is its
# last non-null value over the base row and the batch winners so far, which
# states every version's table without iterating.
_ADDRESS_STATES_SQL = """
WITH d AS (SELECT DISTINCT id, name, address, effective_date, batch_no FROM address_changes),
w AS (SELECT *, row_number() OVER (PARTITION BY batch_no, id
        ORDER BY effective_date DESC NULLS LAST, name DESC NULLS LAST, address DESC NULLS LAST) AS rn FROM d),
ev AS (SELECT id, name, address, effective_date, 1 AS version FROM addresses
       UNION ALL SELECT id, name, address, effective_date, batch_no + 1 FROM w WHERE rn = 1),
st AS (
  SELECT id, version,
    last_value(name IGNORE NULLS) OVER (PARTITION BY id ORDER BY version ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS name,
    last_value(address IGNORE NULLS) OVER (PARTITION BY id ORDER BY version ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS address,
    last_value(effective_date IGNORE NULLS) OVER (PARTITION BY id ORDER BY version ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS effective_date
  FROM ev),
ch AS (
  SELECT *, lag(version) OVER (PARTITION BY id ORDER BY version) AS pv,
         lag(name) OVER (PARTITION BY id ORDER BY version) AS pname,
         lag(address) OVER (PARTITION BY id ORDER BY version) AS paddress,
         lag(effective_date) OVER (PARTITION BY id ORDER BY version) AS pdate
  FROM st),
changes AS (
  SELECT id, name, address, effective_date, 'insert' AS _change_type, CAST(version AS BIGINT) AS _commit_version
  FROM ch WHERE pv IS NULL
  UNION ALL
  SELECT id, pname, paddress, pdate, 'update_preimage', version FROM ch
  WHERE pv IS NOT NULL AND (name IS DISTINCT FROM pname OR address IS DISTINCT FROM paddress
                            OR effective_date IS DISTINCT FROM pdate)
  UNION ALL
  SELECT id, name, address, effective_date, 'update_postimage', version FROM ch
  WHERE pv IS NOT NULL AND (name IS DISTINCT FROM pname OR address IS DISTINCT FROM paddress
                            OR effective_date IS DISTINCT FROM pdate))
"""

RECONCILE_INCREMENT_SQL = _ADDRESS_STATES_SQL + """
SELECT id, name, address, effective_date FROM st
QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
"""

SNAPSHOT_AS_OF_SQL = _ADDRESS_STATES_SQL + """
SELECT id, name, address, effective_date FROM st WHERE version <= 3
QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
"""

CHANGES_SINCE_SQL = _ADDRESS_STATES_SQL + """
SELECT * FROM changes WHERE _commit_version >= 3
"""

CHANGE_HISTORY_SQL = _ADDRESS_STATES_SQL + """
, per AS (
  SELECT _commit_version AS version,
         count(*) FILTER (WHERE _change_type = 'insert') AS num_inserted,
         count(*) FILTER (WHERE _change_type = 'update_postimage') AS num_updated,
         CAST(0 AS BIGINT) AS num_deleted
  FROM changes GROUP BY 1)
SELECT CAST(version AS BIGINT) AS version, CAST(num_inserted AS BIGINT) AS num_inserted,
       CAST(num_updated AS BIGINT) AS num_updated, num_deleted,
       CAST(sum(num_inserted - num_deleted) OVER (ORDER BY version) AS BIGINT) AS num_rows
FROM per
"""

_WINNERS_SQL = """
WITH d AS (SELECT DISTINCT id, name, address, effective_date FROM address_changes WHERE batch_no = {batch}),
s AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY id
        ORDER BY effective_date DESC NULLS LAST, name DESC NULLS LAST, address DESC NULLS LAST) = 1)
"""

MERGE_INSERT_ALL_SQL = _WINNERS_SQL.format(batch=2) + """
SELECT coalesce(t.id, s.id) AS id,
       CASE WHEN s.id IS NOT NULL THEN s.name ELSE t.name END AS name,
       CASE WHEN s.id IS NOT NULL THEN s.address ELSE t.address END AS address,
       CASE WHEN s.id IS NOT NULL THEN s.effective_date ELSE t.effective_date END AS effective_date
FROM addresses t FULL OUTER JOIN s ON t.id = s.id
"""

MERGE_MAPPED_SQL = _WINNERS_SQL.format(batch=3) + """
SELECT coalesce(t.id, s.id) AS id,
       CASE WHEN t.id IS NULL THEN s.name ELSE coalesce(s.name, t.name) END AS name,
       CASE WHEN t.id IS NULL THEN s.address ELSE coalesce(s.address, t.address) END AS address,
       CASE WHEN t.id IS NULL THEN s.effective_date ELSE coalesce(s.effective_date, t.effective_date) END
         AS effective_date
FROM addresses t FULL OUTER JOIN s ON t.id = s.id
"""
