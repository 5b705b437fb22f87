"""Catalog tables over existing Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_external(spark: SparkSession, name: str, location: str, partitioned: bool = True) -> DataFrame:
    """Expose the Parquet folder at ``location`` (its root, not a glob under it, so
    partition columns are kept) as table ``name`` and discover its partitions."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{location}'")
    if partitioned:
        refresh_partitions(spark, name)
    return spark.table(name)


def refresh_partitions(spark: SparkSession, name: str) -> None:
    """Make partition folders added since registration visible."""
    spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.catalog.refreshTable(name)
