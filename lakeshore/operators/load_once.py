"""Idempotent file loads (``COPY INTO``-style) into a Parquet table.

A file is identified by its path. Each load first records the list of files it
will take (``_loads/load=<k>``), then writes their rows into the table's own
``load=<k>`` folder; a load counts once that folder is committed. A rerun skips
recorded files, and a load that stopped after recording its list is finished
from that list, so no file is ever loaded twice or lost.

The list is recorded in groups of bounded size. The driver plans the read of one
group at a time, so a load may take any number of files.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.sources import fs

_LOAD = re.compile(r"^load=(\d+)$")

# About how many files are read by one plan.
GROUP_FILES = 10_000


class LoadOnceTable:
    """A table filled by loads of files, each file at most once."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.records = f"{self.root}/_loads"
        self.data = f"{self.root}/data"
        self.schema = schema

    def _numbers(self, base: str) -> list[int]:
        return sorted(int(m.group(1)) for n in fs.list_names(self.spark, base) if (m := _LOAD.match(n)))

    def committed(self) -> list[int]:
        return [k for k in self._numbers(self.data) if fs.exists(self.spark, f"{self.data}/load={k}/_SUCCESS")]

    def loaded_paths(self) -> DataFrame:
        done = self.committed()
        if not done:
            return self.spark.createDataFrame([], "file_path string")
        return self.spark.read.option("basePath", self.records).parquet(*[f"{self.records}/load={k}" for k in done]).select("file_path")

    def load(self, candidates: DataFrame, read: Callable[[list[str]], DataFrame]) -> int | None:
        """Load candidate files (``file_path``) not loaded before. ``read`` turns a list
        of paths into rows; it is called for one group of files after the other. Returns the load number, or ``None`` if nothing was new."""
        done = self.committed()
        for k in self._numbers(self.records):
            if k not in done and fs.exists(self.spark, f"{self.records}/load={k}/_SUCCESS"):
                self._write(k, read)
        fresh = candidates.select("file_path").distinct().join(self.loaded_paths(), "file_path", "left_anti")
        count = fresh.count()
        if not count:
            return None
        k = max(self._numbers(self.records) + [0]) + 1
        group = F.pmod(F.xxhash64("file_path"), F.lit(-(-count // GROUP_FILES))).cast("int")
        fresh.withColumn("_group", group).write.mode("overwrite").partitionBy("_group").parquet(f"{self.records}/load={k}")
        self._write(k, read)
        return k

    def _write(self, k: int, read: Callable[[list[str]], DataFrame]) -> None:
        for group in [n for n in fs.list_names(self.spark, f"{self.records}/load={k}") if n.startswith("_group=")]:
            target = f"{self.data}/load={k}/{group}"
            if fs.exists(self.spark, f"{target}/_SUCCESS"):
                continue  # done before the load was stopped
            rows = read([r["file_path"] for r in self.spark.read.parquet(f"{self.records}/load={k}/{group}").collect()])
            if self.schema is not None:
                rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
            rows.write.mode("overwrite").parquet(target)
        fs.write_text(self.spark, f"{self.data}/load={k}/_SUCCESS", "")

    def read(self) -> DataFrame:
        done = self.committed()
        if not done:
            if self.schema is None:
                raise FileNotFoundError("nothing loaded")
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.option("mergeSchema", True).option("basePath", self.data).parquet(*[f"{self.data}/load={k}" for k in done])
        return rows.drop("load", "_group")
