"""Layered orders job: landed order files -> bronze -> silver -> gold.

* **Bronze** holds every line of every landed order file exactly once, with
  typed ids, raw date and status text, the source file and the load time,
  partitioned by load and status, with lines that lack a valid id apart. Files are identified by path: the list of
  a load's files is recorded before its rows are written, a load counts only once
  its bronze folder is committed (``_SUCCESS``), and an unfinished load is redone
  from its recorded list, so reruns never load a file twice.
* **Silver** keeps one row per accepted order (both ids above 0, status exactly
  in the allowed list): the order date of its first accepted line, customer and
  status of its last, derived year and month, and created/modified times. Each
  run's upsert is also recorded as change rows (``insert``,
  ``update_preimage``, ``update_postimage``) versioned by run. Rejected lines
  are kept apart with their reason.
* **Gold** counts silver orders per customer, status and order year and is
  rewritten in full.

A *run* is one arrival period (a UTC day in the daily job). When several runs
are pending, all of them are processed in one distributed pass that yields the
same bronze batches, silver versions and change rows as processing them one
after the other: per order, the runs' first and last lines are aggregated by
(order, run) and chained with a per-order window (an order has few runs, so no
window is large), and the busiest customer never lands in one task.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions import ALLOWED_STATUSES, date_prefix, failed_rule, parse_amount, parse_id, utc_date
from lakeshore.operators.ordered_scan import ordered_scan
from lakeshore.operators.snapshots import SnapshotTable, folder_of
from lakeshore.operators.upserts import UpsertTable
from lakeshore.session import avoid_union_partition_zip, new_work_dir
from lakeshore.sources import fs
from lakeshore.sources.tables import read_table

RAW_COLUMNS = ["order_id", "order_date", "order_customer_id", "order_status", "order_amount"]

# The raw columns that bronze converts, and what it calls their values.
TYPED_COLUMNS = {"order_id": "order_id", "order_customer_id": "customer_id", "order_amount": "order_amount"}

BRONZE_COLUMNS = ["order_id", "order_date", "customer_id", "order_status", "order_amount", "filename", "loaded_at"]
SILVER_COLUMNS = [
    "order_id", "order_date", "customer_id", "order_status", "order_year", "order_month", "created_on", "modified_on",
]
SILVER_SCHEMA = (
    "order_id bigint, order_date date, customer_id bigint, order_status string, order_year int, order_month int, "
    "created_on timestamp, modified_on timestamp"
)
GOLD_COLUMNS = ["customer_id", "order_status", "order_year", "num_orders"]

_LOAD_DIR = re.compile(r"^load=(\d+)$")


def feed_line_reader(feed: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Lines of the files in a manifest, taken from a table of already split lines
    (``source_file``, ``line_no`` and the raw order columns)."""

    def read(manifest: DataFrame) -> DataFrame:
        cols = [c for c in RAW_COLUMNS if c in feed.columns]
        lines = feed.select("source_file", "line_no", *cols)
        for c in RAW_COLUMNS:
            if c not in cols:
                lines = lines.withColumn(c, F.lit(None).cast("string"))
        return lines.join(manifest.withColumnRenamed("file_path", "source_file"), "source_file")

    return read


def order_files(feed: DataFrame, listing: DataFrame) -> DataFrame:
    """The files that hold order lines, each with its first landing time (null where the
    storage listing lacks the file)."""
    landed = listing.groupBy("file_path").agg(F.min("landed_at").alias("landed_at"))
    return feed.select(F.col("source_file").alias("file_path")).distinct().join(landed, "file_path", "left")


def assign_daily_runs(files: DataFrame, first_run: int = 1) -> DataFrame:
    """Run number per file: its UTC landing day's rank among the pending days. Files without
    a landing time form the last run.

    The distinct days form a small table (one row per day), numbered in one task."""
    day = utc_date("landed_at")
    days = files.select(day.alias("run_day")).distinct()
    numbered = days.select(
        F.col("run_day").alias("day"), (F.dense_rank().over(Window.orderBy(F.asc_nulls_last("run_day"))) + (first_run - 1)).cast("int").alias("run")
    )
    return files.join(numbered, day.eqNullSafe(F.col("day"))).drop("day")


class OrdersLakehouse:
    """Bronze, silver and gold order tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str, read_lines: Callable[[DataFrame], DataFrame],
                 allowed=ALLOWED_STATUSES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.read_lines = read_lines
        self.allowed = tuple(allowed)
        self.manifests = f"{self.root}/state/manifests"
        self.bronze_root = f"{self.root}/bronze"
        self.quarantine = f"{self.root}/quarantine"
        # A write to silver is numbered by the last bronze load that it merges.
        self.silver = UpsertTable(spark, f"{self.root}/silver", ["order_id"], SILVER_SCHEMA, ["order_status"])
        self.silver_changes = f"{self.root}/silver_changes"
        self.gold = SnapshotTable(spark, f"{self.root}/gold")

    # ------------------------------------------------------------ bronze

    def _loads(self, base: str) -> list[int]:
        return sorted(int(m.group(1)) for n in fs.list_names(self.spark, base) if (m := _LOAD_DIR.match(n)))

    def committed_loads(self) -> list[int]:
        return [k for k in self._loads(self.bronze_root)
                if fs.exists(self.spark, f"{self.bronze_root}/load={k}/_SUCCESS")]

    def loaded_files(self) -> DataFrame:
        """Files of committed loads, from their recorded manifests (pruned by load)."""
        loads = self.committed_loads()
        schema = "file_path string, landed_at timestamp, run int, load int"
        if not loads:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.manifests).where(F.col("load").isin(loads))

    def _write_bronze(self, k: int) -> None:
        manifest = self.spark.read.parquet(f"{self.manifests}/load={k}")
        lines = self.read_lines(manifest)
        load_time = dt.datetime.now(dt.timezone.utc)
        bronze = lines.select(
            parse_id("order_id").alias("order_id"),
            F.col("order_date"),
            parse_id("order_customer_id").alias("customer_id"),
            F.col("order_status"),
            parse_amount("order_amount").alias("order_amount"),
            F.col("source_file").alias("filename"),
            F.lit(load_time).cast("timestamp").alias("loaded_at"),
            F.col("line_no"),
            F.col("landed_at").alias("file_landed_at"),
            F.col("run"),
            *[F.col(c).alias(f"{c}_text") for c in TYPED_COLUMNS],
        )
        # A text is stored only where the typed value doesn't give it back.
        bronze = bronze.withColumns({
            f"{c}_text": F.when(~F.col(f"{c}_text").eqNullSafe(F.col(value).cast("string")), F.col(f"{c}_text"))
            for c, value in TYPED_COLUMNS.items()
        })
        # Lines without valid ids are kept apart from their status's, so that rejects are found without reading accepted lines.
        has_ids = (F.col("order_id") > 0) & (F.col("customer_id") > 0)
        folder = F.when(has_ids, folder_of("order_status")).otherwise("(no valid id)").alias("order_status_folder")
        # Brings a status's lines together, so a load writes few files, and splits hot statuses.
        (bronze.select("*", folder).hint("rebalance", "order_status_folder")
         .write.mode("overwrite").partitionBy("order_status_folder").parquet(f"{self.bronze_root}/load={k}"))

    def load(self, candidates: DataFrame) -> int | None:
        """Load the candidate files (``file_path``, ``landed_at``, ``run``) not loaded yet
        as one bronze load; returns its number, or ``None`` when nothing was new."""
        committed = self.committed_loads()
        for k in self._loads(self.manifests):
            if k not in committed and fs.exists(self.spark, f"{self.manifests}/load={k}/_SUCCESS"):
                self._write_bronze(k)  # finish a load that stopped after recording its files
        fresh = (
            candidates.dropDuplicates(["file_path"])
            .join(self.loaded_files().select("file_path"), "file_path", "left_anti")
            .select("file_path", "landed_at", F.col("run").cast("int"))
        )
        if fresh.limit(1).count() == 0:
            return None
        k = max(self._loads(self.manifests) + self.committed_loads() + [0]) + 1
        # the file list is recorded (and committed) before any row is written
        fresh.write.mode("overwrite").parquet(f"{self.manifests}/load={k}")
        self._write_bronze(k)
        return k

    BRONZE_SCHEMA = T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("order_date", T.StringType()),
            T.StructField("customer_id", T.LongType()),
            T.StructField("order_amount", T.DecimalType(12, 2)),
            T.StructField("filename", T.StringType()),
            T.StructField("loaded_at", T.TimestampType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("file_landed_at", T.TimestampType()),
            T.StructField("run", T.IntegerType()),
            *[T.StructField(f"{c}_text", T.StringType()) for c in TYPED_COLUMNS],
            T.StructField("load", T.IntegerType()),
            T.StructField("order_status", T.StringType()),
            T.StructField("order_status_folder", T.StringType()),
        ]
    )

    def bronze(self, after_load: int = 0) -> DataFrame:
        """Rows of committed loads after ``after_load``; folders of other loads are pruned."""
        return self._bronze_in_folders(after_load).drop("order_status_folder")

    def _bronze_in_folders(self, after_load: int) -> DataFrame:
        loads = [k for k in self.committed_loads() if k > after_load]
        if not loads:
            return self.spark.createDataFrame([], self.BRONZE_SCHEMA)
        return self.spark.read.schema(self.BRONZE_SCHEMA).parquet(self.bronze_root).where(F.col("load").isin(loads))

    # ------------------------------------------------------------ silver

    def merge_silver(self) -> bool:
        """Upsert the bronze loads added since the last merge into silver, run by run.
        Returns whether anything was merged."""
        merged_load = self.silver.latest_version() or 0
        loads = [k for k in self.committed_loads() if k > merged_load]
        if not loads:
            return False
        lines = self._bronze_in_folders(merged_load)
        checked = lines.withColumn("reason", failed_rule("order_id", "customer_id", "order_status", self.allowed))
        # The folders of allowed statuses hold accepted lines only.
        may_fail = ~F.coalesce(F.col("order_status_folder").isin(list(self.allowed)), F.lit(False))
        checked.where(may_fail & F.col("reason").isNotNull()).drop("order_status_folder").write.mode("overwrite").parquet(
            f"{self.quarantine}/after_load={merged_load}"
        )
        accepted = checked.where(F.col("reason").isNull())

        # Files without a landing time come last, as they do in daily runs.
        place = [F.col("file_landed_at").isNull().alias("unlisted"), "file_landed_at", "filename", "line_no"]
        # An order has few lines. They are brought together once, as they are, for its runs and its states.
        per_run = accepted.repartition("order_id").groupBy("order_id", "run").agg(
            F.min(F.struct(*place, "order_date")).alias("first"),
            F.max(F.struct(*place, "customer_id", "order_status")).alias("last"),
            F.max("loaded_at").alias("run_time"),
        )
        events = per_run.select(
            "order_id",
            "run",
            date_prefix("first.order_date").alias("order_date"),
            F.col("last.customer_id").alias("customer_id"),
            F.col("last.order_status").alias("order_status"),
            F.col("run_time"),
            F.lit(None).cast("timestamp").alias("created_on"),
        )
        if merged_load:
            touched = accepted.select("order_id").distinct()
            current = self.silver.read(before=merged_load + 1).join(touched, "order_id", "left_semi").select(
                "order_id",
                F.lit(0).alias("run"),
                "order_date",
                "customer_id",
                "order_status",
                F.col("modified_on").alias("run_time"),
                "created_on",
            )
            events = current.unionByName(events)

        w = Window.partitionBy("order_id").orderBy("run")
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        states = events.select(
            "order_id",
            "run",
            F.first("order_date").over(upto).alias("order_date"),
            "customer_id",
            "order_status",
            F.coalesce(F.first("created_on").over(upto), F.first("run_time").over(upto)).alias("created_on"),
            F.col("run_time").alias("modified_on"),
            F.lag("run").over(w).alias("prev_run"),
            F.lag("customer_id").over(w).alias("prev_customer_id"),
            F.lag("order_status").over(w).alias("prev_order_status"),
            F.row_number().over(w.orderBy(F.col("run").desc())).alias("from_last"),
        )
        # both the silver rows and the change rows come from the per-run states
        states = states.persist(StorageLevel.MEMORY_AND_DISK)
        final = states.where(F.col("from_last") == 1).select(
            "order_id", "order_date", "customer_id", "order_status",
            F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"),
            "created_on", "modified_on",
        )
        changed = ~(
            F.col("customer_id").eqNullSafe(F.col("prev_customer_id"))
            & F.col("order_status").eqNullSafe(F.col("prev_order_status"))
        )
        change_events = (
            F.when(
                F.col("prev_run").isNull(),
                F.array(F.struct(F.lit("insert").alias("t"), F.col("customer_id").alias("c"),
                                 F.col("order_status").alias("s"))),
            ).when(
                changed,
                F.array(
                    F.struct(F.lit("update_preimage").alias("t"), F.col("prev_customer_id").alias("c"),
                             F.col("prev_order_status").alias("s")),
                    F.struct(F.lit("update_postimage").alias("t"), F.col("customer_id").alias("c"),
                             F.col("order_status").alias("s")),
                ),
            )
        )
        changes = states.where(F.col("run") > 0).select(
            "order_id", "order_date", "modified_on", "run", F.explode(change_events).alias("e")
        ).select(
            "order_id", "order_date",
            F.col("e.c").alias("customer_id"), F.col("e.s").alias("order_status"),
            F.col("e.t").alias("_change_type"),
            F.col("run").cast("bigint").alias("_commit_version"),
            F.col("modified_on").alias("_commit_timestamp"),
        )
        # The changes go first: silver's write is what marks the merge as done.
        (changes.hint("rebalance", "_commit_version")
         # Each merge has its own folder: a file that lands on a day already merged adds
         # to that day's changes, and a merge that runs again replaces only its own.
         .write.mode("overwrite").partitionBy("_commit_version").parquet(f"{self.silver_changes}/merge={merged_load}"))
        self.silver.write(final, max(loads))
        states.unpersist()
        return True

    def silver_table(self) -> DataFrame:
        return self.silver.read().select(*SILVER_COLUMNS)

    def changes(self) -> DataFrame:
        return self.spark.read.parquet(self.silver_changes).drop("merge")

    def rejected(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine)

    # ------------------------------------------------------------ gold

    def rebuild_gold(self) -> None:
        silver = self.silver_table()
        gold = silver.groupBy("customer_id", "order_status", "order_year").agg(
            F.count("order_id").cast("int").alias("num_orders")
        )
        self.gold.write(gold)

    def gold_table(self) -> DataFrame:
        return self.gold.read().select(*GOLD_COLUMNS)

    # ------------------------------------------------------------ runs

    def run(self, candidates: DataFrame) -> None:
        """One invocation: load new files, merge every pending run into silver, rebuild gold.
        Safe to repeat and to restart after a stop at any step."""
        self.load(candidates)
        self.merge_silver()
        self.rebuild_gold()


def _lakehouse(spark: SparkSession, data_dir: str, job: str) -> tuple[OrdersLakehouse, DataFrame]:
    feed = read_table(spark, data_dir, "order_feed")
    listing = read_table(spark, data_dir, "landed_files")
    house = OrdersLakehouse(spark, new_work_dir(spark, job), feed_line_reader(feed))
    return house, order_files(feed, listing)


def bronze_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed order file once into bronze; a second run adds nothing."""
    house, files = _lakehouse(spark, data_dir, "bronze_orders_load")
    candidates = files.withColumn("run", F.lit(1))
    house.load(candidates)
    house.load(candidates)
    return house.bronze().select(*BRONZE_COLUMNS)


def silver_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, then the silver table of accepted orders."""
    house, files = _lakehouse(spark, data_dir, "silver_orders_upsert")
    house.load(files.withColumn("run", F.lit(1)))
    house.merge_silver()
    return house.silver_table()


def medallion_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed order files through bronze, silver and gold in one run."""
    house, files = _lakehouse(spark, data_dir, "medallion_gold")
    house.run(files.withColumn("run", F.lit(1)))
    return house.gold_table()


def _daily(spark: SparkSession, data_dir: str, job: str, separate_days: int = 3) -> OrdersLakehouse:
    """The daily job: the backlog of older days in one invocation, which still merges day by
    day, then each of the latest ``separate_days`` in an invocation that finds only its own
    files new."""
    house, files = _lakehouse(spark, data_dir, job)
    runs = assign_daily_runs(files).persist()  # found in the whole feed, and used by every invocation
    last = runs.agg(F.coalesce(F.max("run"), F.lit(0))).first()[0]
    for day in range(max(last - separate_days, 0), last + 1):
        house.run(runs.where(F.col("run") <= day))
    runs.unpersist()
    return house


def medallion_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The layered job in daily runs (one per UTC landing day); gold after the last run."""
    return _daily(spark, data_dir, "medallion_incremental").gold_table()


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver's change rows per daily run."""
    house = _daily(spark, data_dir, "silver_change_feed")
    return house.changes().select(
        "order_id", "order_date", "customer_id", "order_status", "_change_type",
        F.col("_commit_version").cast("bigint"),
    )


def medallion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold counts of a job that stopped between bronze and gold and was restarted, beside
    those of an uninterrupted one; the two must agree in every row."""
    whole, files = _lakehouse(spark, data_dir, "medallion_whole")
    files = files.persist()  # found in the whole feed, and used by every run
    whole.run(files.withColumn("run", F.lit(1)))

    stopped, _ = _lakehouse(spark, data_dir, "medallion_stopped")
    runs = assign_daily_runs(files)
    last = runs.agg(F.coalesce(F.max("run"), F.lit(0))).first()[0]
    stopped.run(runs.where(F.col("run") <= last // 2))
    stopped.load(runs)  # stops here: bronze has lines that silver and gold lack
    restarted = OrdersLakehouse(spark, stopped.root, stopped.read_lines)
    restarted.run(runs)
    files.unpersist()

    keys = ["customer_id", "order_status", "order_year"]
    none = F.lit(None).cast("int")
    avoid_union_partition_zip(spark)
    both = restarted.gold_table().select(*keys, F.col("num_orders").alias("a"), none.alias("b")).unionAll(
        whole.gold_table().select(*keys, none, F.col("num_orders"))
    )
    return both.groupBy(*keys).agg(F.max("a").alias("num_orders_restarted"), F.max("b").alias("num_orders_uninterrupted"))


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order lines that daily runs kept out of silver, as they arrived, with the day of
    the run and the first rule that each line fails. Files missing from the storage listing
    form a run without a day."""
    rejected = _daily(spark, data_dir, "silver_rejects").rejected().where("line_no IS NOT NULL")
    texts = {c: F.coalesce(f"{c}_text", F.col(value).cast("string")) for c, value in TYPED_COLUMNS.items()}
    return rejected.select(
        utc_date("file_landed_at").alias("run_date"), F.col("filename").alias("source_file"), "line_no",
        *[texts.get(c, F.col(c)).alias(c) for c in RAW_COLUMNS], "reason",
    )


SILVER_REJECTS_SQL = """
WITH days AS (SELECT file_path, CAST(min(landed_at) AS DATE) AS run_date FROM landed_files GROUP BY file_path)
SELECT run_date, source_file, line_no, order_id, order_date, order_customer_id, order_status, order_amount,
       CASE WHEN coalesce(TRY_CAST(trim(order_id) AS BIGINT), 0) <= 0 THEN 'bad_order_id'
            WHEN coalesce(TRY_CAST(trim(order_customer_id) AS BIGINT), 0) <= 0 THEN 'bad_customer_id'
            ELSE 'bad_status' END AS reason
FROM order_feed LEFT JOIN days ON file_path = source_file
WHERE coalesce(TRY_CAST(trim(order_id) AS BIGINT), 0) <= 0 OR coalesce(TRY_CAST(trim(order_customer_id) AS BIGINT), 0) <= 0
   OR coalesce(order_status, '') NOT IN ('PAYMENT_REVIEW','PROCESSING','CLOSED','SUSPECTED_FRAUD','PENDING','CANCELLED',
                                         'PENDING_PAYMENT','COMPLETE')
"""


def gold_sorted_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold counts in (customer, status, year) order with their 1-based position."""
    gold = medallion_gold(spark, data_dir)
    order = [F.col(c).asc_nulls_first() for c in ["customer_id", "order_status", "order_year"]]
    return ordered_scan(gold, order, row_number="row_pos").select("row_pos", *GOLD_COLUMNS)


# ---------------------------------------------------------------- reference SQL

_ACCEPTED_LINES_SQL = """
WITH files AS (SELECT file_path, min(landed_at) AS landed_at FROM landed_files GROUP BY 1),
lines AS (
  SELECT f.source_file, f.line_no, coalesce(l.landed_at, CAST('infinity' AS TIMESTAMPTZ)) AS landed_at,
         TRY_CAST(trim(f.order_id) AS BIGINT) AS order_id,
         TRY_CAST(trim(f.order_customer_id) AS BIGINT) AS customer_id,
         f.order_status, f.order_date
  FROM order_feed f LEFT JOIN files l ON f.source_file = l.file_path),
acc AS (
  SELECT * FROM lines WHERE order_id > 0 AND customer_id > 0
    AND order_status IN ('PAYMENT_REVIEW','PROCESSING','CLOSED','SUSPECTED_FRAUD','PENDING','CANCELLED',
                         'PENDING_PAYMENT','COMPLETE')),
silver AS (
  SELECT order_id,
         TRY_CAST(try_strptime(substr(arg_min_null(order_date, (landed_at, source_file, line_no)), 1, 10), '%Y-%m-%d')
                  AS DATE) AS order_date,
         arg_max(customer_id, (landed_at, source_file, line_no)) AS customer_id,
         arg_max(order_status, (landed_at, source_file, line_no)) AS order_status
  FROM acc GROUP BY order_id)
"""

MEDALLION_GOLD_SQL = _ACCEPTED_LINES_SQL + """
SELECT customer_id, order_status, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(count(order_id) AS INTEGER) AS num_orders
FROM silver GROUP BY ALL
"""

MEDALLION_INCREMENTAL_SQL = MEDALLION_GOLD_SQL

SILVER_CHANGE_FEED_SQL = _ACCEPTED_LINES_SQL + """,
days AS (SELECT day, row_number() OVER (ORDER BY day) AS version FROM (SELECT DISTINCT CAST(landed_at AS DATE) AS day FROM lines)),
states AS (
  SELECT order_id, version, arg_max(customer_id, (landed_at, source_file, line_no)) AS customer_id,
         arg_max(order_status, (landed_at, source_file, line_no)) AS order_status
  FROM acc JOIN days ON day = CAST(landed_at AS DATE) GROUP BY order_id, version),
steps AS (
  SELECT *, lag(version) OVER w AS old_version, lag(customer_id) OVER w AS old_customer, lag(order_status) OVER w AS old_status
  FROM states WINDOW w AS (PARTITION BY order_id ORDER BY version)),
updates AS (SELECT * FROM steps WHERE old_version IS NOT NULL AND (customer_id, order_status) <> (old_customer, old_status)),
changes AS (
  SELECT order_id, customer_id, order_status, 'insert' AS _change_type, version FROM steps WHERE old_version IS NULL
  UNION ALL SELECT order_id, old_customer, old_status, 'update_preimage', version FROM updates
  UNION ALL SELECT order_id, customer_id, order_status, 'update_postimage', version FROM updates)
SELECT order_id, order_date, c.customer_id, c.order_status, _change_type, CAST(version AS BIGINT) AS _commit_version
FROM changes c JOIN silver USING (order_id)
"""

MEDALLION_RESTART_SQL = f"""
SELECT customer_id, order_status, order_year, num_orders AS num_orders_restarted, num_orders AS num_orders_uninterrupted
FROM ({MEDALLION_GOLD_SQL})
"""

GOLD_SORTED_READ_SQL = MEDALLION_GOLD_SQL.replace(
    "SELECT customer_id, order_status, CAST(year(order_date) AS INTEGER) AS order_year,",
    ", gold AS (SELECT customer_id, order_status, CAST(year(order_date) AS INTEGER) AS order_year,",
).rstrip() + """)
SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, order_status NULLS FIRST, order_year NULLS FIRST)
       AS row_pos, * FROM gold
"""

BRONZE_ORDERS_LOAD_SQL = """
SELECT TRY_CAST(trim(order_id) AS BIGINT) AS order_id, order_date,
       TRY_CAST(trim(order_customer_id) AS BIGINT) AS customer_id, order_status,
       TRY_CAST(replace(order_amount, ',', '') AS DECIMAL(12,2)) AS order_amount, source_file AS filename
FROM order_feed
"""
