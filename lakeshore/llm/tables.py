"""Intermediate tables of a job, kept in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.session import new_work_dir


def read_small_batches(spark: SparkSession) -> None:
    """Have Python read texts in batches of 2,000 rows, unless the session sets another number.

    The usual 10,000 are meant for short rows. Each Python process holds whole batches."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting) == "10000":
        spark.conf.set(setting, "2000")


class WorkTables:
    """Tables that one run of a job writes and reads again.

    A written table cuts the lineage: when an executor is lost, only tasks over
    the table run again. It also gives the next join a side whose size Spark
    knows and whose hot keys adaptive execution can split."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.folder = new_work_dir(spark, job)
        read_small_batches(spark)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
