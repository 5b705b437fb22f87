"""Session and work-folder helpers.

Jobs that persist tables write below the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster names shared storage that every
executor can read. Only when that setting is absent (local runs, tests) do we
pick a private temporary folder and register it as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MIN_STATE_PARTITIONS = 8


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "lakeshore") -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution on."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.unionOutputPartitioning", "false")
        .getOrCreate()
    )


def avoid_union_partition_zip(spark: SparkSession) -> None:
    """Turn off reusing the children's hash partitioning for a union's output.

    With it on, a union of two outputs hash-partitioned on the same keys is planned
    as a partition-wise zip, which fails when adaptive execution has coalesced the
    two sides to different partition counts. Jobs that union two such outputs
    (per-key joins or aggregates) call this first."""
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


def keep_file_splits(spark: SparkSession) -> None:
    """Have files cut into the same partitions each time they are read in this session.

    Left to itself, Spark cuts smaller tables by the number of cores it has at the moment,
    which changes when executors are lost or added. Jobs that number rows by their place in
    a partition, and read them more than once, call this first."""
    setting = "spark.sql.files.minPartitionNum"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, spark.sparkContext.defaultParallelism)


@contextmanager
def state_settings(spark: SparkSession) -> Iterator[None]:
    """Settings for starting a stream that keeps state; they are put back once it has started.

    Each micro-batch opens and commits every partition of the state, however few rows it has. So
    there is about one for each core, not ``spark.sql.shuffle.partitions``, which follows the size
    of whole tables. RocksDB keeps the state on the executors' disks, so it may outgrow their memory.
    A checkpoint keeps the settings that it was begun with."""
    shuffles = int(spark.conf.get("spark.sql.shuffle.partitions"))
    settings = {
        "spark.sql.shuffle.partitions": str(min(shuffles, max(spark.sparkContext.defaultParallelism, MIN_STATE_PARTITIONS))),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; set a private one only if unset."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        current = sc.getCheckpointDir()
        if not current and sc.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = current or tempfile.mkdtemp(prefix="lakeshore-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder name for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/lakeshore-work/{job}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    return "/" + path[len("file:"):].lstrip("/") if path.startswith("file:") else path
