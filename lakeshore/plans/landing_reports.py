"""Reports over the landing area's storage listing and raw product lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions import count_fields
from lakeshore.session import avoid_union_partition_zip
from lakeshore.sources.tables import read_table


def field_count_of(path_col, line_col):
    """Fields of a first line: tab-separated for ``.tsv`` paths, else comma-separated."""
    return (
        F.when(F.col(line_col).isNull(), F.lit(None))
        .when(F.col(path_col).endswith(".tsv"), count_fields(line_col, "\t"))
        .otherwise(count_fields(line_col, ","))
        .cast("int")
    )


def file_metadata_report(listing: DataFrame, expected: Sequence[str] = ()) -> DataFrame:
    """Per distinct listed path, plus each expected path: whether it exists (listed
    and non-empty), its size and its column count, from its latest listing row."""
    latest = listing.groupBy("file_path").agg(
        F.max(F.struct("landed_at", "file_size", "first_line")).alias("l")
    ).select("file_path", F.col("l.file_size").alias("file_size"), F.col("l.first_line").alias("first_line"))
    listed = latest.select(
        "file_path",
        F.coalesce(F.col("file_size") > 0, F.lit(False)).alias("exists"),
        "file_size",
        field_count_of("file_path", "first_line").alias("column_count"),
    )
    if not expected:
        return listed
    spark = listing.sparkSession
    avoid_union_partition_zip(spark)
    wanted = spark.createDataFrame([(p,) for p in dict.fromkeys(expected)], "file_path string")
    missing = wanted.join(latest, "file_path", "left_anti").select(
        "file_path", F.lit(False).alias("exists"), F.lit(None).cast("bigint").alias("file_size"),
        F.lit(None).cast("int").alias("column_count"),
    )
    return listed.unionByName(missing)


def file_metadata(
    spark: SparkSession, data_dir: str, expected: Sequence[str] = ("landing/products/missing.csv",)
) -> DataFrame:
    """Existence, size and column count of every landed file and of expected paths."""
    return file_metadata_report(read_table(spark, data_dir, "landed_files"), expected)


def arrivals(listing: DataFrame, prefix: str, suffix: str, after=None) -> DataFrame:
    """Distinct non-empty paths with ``prefix`` and ``suffix`` first landed after ``after``."""
    picked = listing.where(F.col("file_path").startswith(prefix) & F.col("file_path").endswith(suffix))
    grouped = picked.groupBy("file_path").agg(
        F.min("landed_at").alias("landed_at"), F.max("file_size").alias("file_size")
    ).where(F.col("file_size") > 0)
    if after is not None:
        grouped = grouped.where(F.col("landed_at") > F.lit(after).cast("timestamp"))
    return grouped.select("file_path", "landed_at")


def arrival_filter(
    spark: SparkSession, data_dir: str, prefix: str = "landing/products/", suffix: str = ".csv", after=None
) -> DataFrame:
    """Newly landed, non-empty files under a prefix with a suffix."""
    return arrivals(read_table(spark, data_dir, "landed_files"), prefix, suffix, after)


ARRIVAL_FILTER_SQL = """
SELECT file_path, CAST(min(landed_at) AS TIMESTAMP) AS landed_at FROM landed_files
WHERE starts_with(file_path, 'landing/products/') AND ends_with(file_path, '.csv')
GROUP BY file_path HAVING max(file_size) > 0
"""

PRODUCT_FIELDS = T.StructType(
    [T.StructField(n, T.StringType()) for n in
     ["product_id", "category_id", "product_name", "description", "price", "image_url"]]
)

# Options of the headerless product CSV: RFC 4180 quoting (a doubled quote is a
# literal quote). The parser returns null for an empty field, so the number of fields
# tells an empty field from a missing one.
PRODUCT_CSV_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "\u0000", "mode": "PERMISSIVE"}


def parse_product_lines(lines: DataFrame) -> DataFrame:
    """Typed product rows from raw headerless CSV lines (``from_csv``, JVM side)."""
    kept = lines.where(F.length("line") > 0)
    parsed = kept.select(
        "source_file", "line_no", count_fields("line").alias("fields"), F.from_csv("line", PRODUCT_FIELDS.simpleString(), PRODUCT_CSV_OPTIONS).alias("p")
    )

    def text(name: str, place: int):
        return F.when(F.col("fields") >= place, F.coalesce(f"p.{name}", F.lit(""))).alias(name)

    return parsed.select(
        "source_file",
        "line_no",
        F.col("p.product_id").try_cast("bigint").alias("product_id"),
        F.col("p.category_id").try_cast("bigint").alias("category_id"),
        text("product_name", 3),
        text("description", 4),
        F.col("p.price").try_cast("decimal(10,2)").alias("price"),
        text("image_url", 6),
    )


def products_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed product rows from the headerless, quoted product files."""
    return parse_product_lines(read_table(spark, data_dir, "product_lines"))
