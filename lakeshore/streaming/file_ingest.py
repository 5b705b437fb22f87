"""Streaming ingestion of arriving delimited files into an append-only table.

Spark's CSV stream binds columns by position with one fixed schema. Landed order
files differ in column order and width, so the ingest streams the *paths* of new
files (``binaryFile`` source, content column never read) and, per micro-batch,
reads just those files with the header-binding reader and appends their rows.
Each batch writes its own ``batch=<id>`` folder, so a replayed batch overwrites
its folder and no row is duplicated; the checkpoint records which files were
taken, so a restarted query picks up only new files.

Schemas are kept outside the input folder as JSON: inferred once from the first
files, overlaid by type hints (hints beat inference, a declared schema beats
both), and widened between runs when a file brings a new column.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeshore.sources import fs
from lakeshore.sources.delimited import group_by_header, infer_types, read_groups


class NewColumnsFound(RuntimeError):
    """A batch brought columns outside the stored schema; the schema was widened and
    the query must be restarted to continue."""


# ---------------------------------------------------------------- stored schemas


def load_schema(spark: SparkSession, location: str) -> T.StructType | None:
    text = fs.read_text(spark, f"{location}/schema.json")
    return T.StructType.fromJson(json.loads(text)) if text else None


def store_schema(spark: SparkSession, location: str, schema: T.StructType) -> None:
    fs.write_text(spark, f"{location}/schema.json", schema.json())


def infer_schema(spark: SparkSession, sample_paths: list[str], sep: str = ",") -> T.StructType:
    """Columns of all sample files' headers, with types that all of their values convert to."""
    groups = group_by_header(spark, sample_paths, sep)
    columns = list(dict.fromkeys(c for g in groups for c in g.columns))
    return infer_types(read_groups(spark, groups, columns, sep), columns)


def apply_hints(schema: T.StructType, hints: str) -> T.StructType:
    """Replace the types of hinted columns (names match case-insensitively); hinted
    columns the schema lacks are appended."""
    hinted = T.StructType.fromDDL(hints)
    by_name = {f.name.lower(): f for f in hinted.fields}
    fields = [T.StructField(f.name, by_name.pop(f.name.lower()).dataType, True) if f.name.lower() in by_name else f
              for f in schema.fields]
    return T.StructType(fields + [T.StructField(f.name, f.dataType, True) for f in by_name.values()])


def stored_or_inferred(spark: SparkSession, location: str, sample_paths: list[str], hints: str | None = None,
                       sep: str = ",") -> T.StructType:
    """The schema kept at ``location``; on first use infer it from the sample files,
    overlay the hints and store it, so later runs reuse exactly the same schema."""
    schema = load_schema(spark, location)
    if schema is None:
        schema = infer_schema(spark, sample_paths, sep)
        if hints:
            schema = apply_hints(schema, hints)
        store_schema(spark, location, schema)
    return schema


def typed(col: str, dtype: T.DataType) -> Column:
    """Convert raw text to ``dtype``: text stays as it is; other types are trimmed
    and converted, a value that does not convert becomes null."""
    if isinstance(dtype, T.StringType):
        return F.col(col)
    trimmed = F.regexp_replace(F.col(col), r"^\s+|\s+$", "")
    if isinstance(dtype, T.TimestampType):
        return F.coalesce(F.try_to_timestamp(trimmed, F.lit("yyyy-MM-dd HH:mm:ss.S")), trimmed.try_cast(dtype))
    return trimmed.try_cast(dtype)


# Texts of whole and decimal numbers. A cast alone would take others, such as "+5", and round.
_WHOLE, _DECIMAL = r"^-?\d+$", r"^-?\d+(\.\d{1,%d})?$"
# A time's text. Checking it and casting takes a fraction of the time that a pattern of letters does.
_TIME = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d$"
_WHITE_SPACE = " \t\n\x0b\f\r"


def fitting(col: str, dtype: T.DataType) -> Column:
    """The trimmed text as ``dtype`` if it is written just like a value of that type, else null.

    Times are read as UTC, ``yyyy-MM-dd HH:mm:ss.S``."""
    text = F.btrim(F.col(col), F.lit(_WHITE_SPACE))
    if isinstance(dtype, T.StringType):
        return F.col(col)
    if isinstance(dtype, T.TimestampType):
        return F.when(text.rlike(_TIME), F.concat(text, F.lit("Z")).try_cast(dtype))
    if isinstance(dtype, T.IntegralType):
        return F.when(text.rlike(_WHOLE), text.try_cast(dtype))
    if isinstance(dtype, T.DecimalType):
        return F.when(text.rlike(_DECIMAL % dtype.scale), text.try_cast(dtype))
    return text.try_cast(dtype)


def rescued_columns(schema: T.StructType, prefix: str) -> list[str]:
    """Where the texts go that don't fit: one column for each column that isn't text itself."""
    return [f"{prefix}{f.name}" for f in schema.fields if not isinstance(f.dataType, T.StringType)]


# ---------------------------------------------------------------- the stream


def path_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                glob: str | None = None) -> DataFrame:
    """Paths of new files at any depth under ``source`` whose names match ``glob``, oldest first."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.option("recursiveFileLookup", True).load(source).select("path", "modificationTime")


def ingest_batch(
    spark: SparkSession,
    paths: list[str],
    schema: T.StructType,
    root: str,
    sep: str = ",",
    lineage: tuple[str, str] | None = ("file_name", "time_of_load"),
    schema_location: str | None = None,
    evolve: bool = False,
    rescue: str | None = None,
) -> DataFrame:
    """Rows of the given files bound by header name and typed by ``schema``.

    With ``rescue``, no value is lost to its column's type: a text that doesn't fit is null
    there and kept as it is in a column of the same name with this prefix.

    With ``evolve``, columns found in headers but missing from ``schema`` are added
    to the stored schema as nullable text and :class:`NewColumnsFound` is raised."""
    groups = group_by_header(spark, paths, sep)
    if evolve:
        new = sorted({c for g in groups for c in g.columns} - set(schema.names))
        if new:
            widened = T.StructType(schema.fields + [T.StructField(c, T.StringType(), True) for c in new])
            store_schema(spark, schema_location, widened)
            raise NewColumnsFound(f"new columns {new}; schema widened, restart the query")
    rows = read_groups(spark, groups, schema.names, sep, root)
    if rescue:
        # Each value is converted once, and then looked at for both of its columns.
        fits = {f.name: f"_fitting_{i}" for i, f in enumerate(schema.fields) if not isinstance(f.dataType, T.StringType)}
        rows = rows.select("*", *[fitting(f.name, f.dataType).alias(fits[f.name]) for f in schema.fields if f.name in fits])
        cols = [F.col(fits.get(f.name, f.name)).alias(f.name) for f in schema.fields]
        cols += [F.when((F.col(c) != "") & F.col(fit).isNull(), F.col(c)).alias(f"{rescue}{c}") for c, fit in fits.items()]
    else:
        cols = [typed(f.name, f.dataType).alias(f.name) for f in schema.fields]
    if lineage:
        cols += [F.col("file_path").alias(lineage[0]), F.current_timestamp().alias(lineage[1])]
    return rows.select(*cols)


def start_ingest(
    spark: SparkSession,
    source: str,
    root: str,
    table: str,
    checkpoint: str,
    schema: T.StructType | None = None,
    schema_location: str | None = None,
    evolve: bool = False,
    sep: str = ",",
    name: str | None = None,
    max_files_per_trigger: int | None = None,
    lineage: tuple[str, str] | None = ("file_name", "time_of_load"),
    glob: str | None = None,
    rescue: str | None = None,
) -> StreamingQuery:
    """Start an ``availableNow`` ingest of new files under ``source`` into ``table``.

    The schema is ``schema`` if given, else the one stored at ``schema_location``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        # the paths of one micro-batch: bounded by the files per trigger
        paths = [r["path"] for r in batch.select("path").collect()]
        if not paths:
            return
        current = schema or load_schema(spark, schema_location)
        rows = ingest_batch(spark, paths, current, root, sep=sep, lineage=lineage,
                            schema_location=schema_location, evolve=evolve, rescue=rescue)
        rows.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = (
        path_stream(spark, source, max_files_per_trigger, glob)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_until_done(start) -> None:
    """Run ``start()`` to completion, restarting as long as each restart widens the schema."""
    widened = set()
    while True:
        query = start()
        try:
            query.awaitTermination()
            return
        except Exception as exc:
            found = re.search(r"new columns \[.*?\]; schema widened", str(exc))
            if not found or found[0] in widened:
                raise
            widened.add(found[0])


def read_ingested(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """The ingested table; rows of batches written before a column existed read null there."""
    if not fs.exists(spark, table):
        return None
    df = spark.read.option("mergeSchema", True).parquet(table)
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in columns])


def start_positional(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    declared: list[tuple[str, str]],
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss.S",
    name: str | None = None,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> StreamingQuery:
    """Stream headed CSV files with a declared schema bound to the first fields of each
    line by position (headers are skipped, whatever they say), appending to a Parquet
    table. Values are read as text and converted, so a value that does not convert is
    null and the row is kept."""
    raw = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(declared))])
    reader = spark.readStream.schema(raw).options(header=True, quote='"', escape='"')
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = reader.option("recursiveFileLookup", True).csv(source)
    cols = []
    for i, (col_name, dtype) in enumerate(declared):
        text = F.regexp_replace(F.col(f"_c{i}"), r"^\s+|\s+$", "")
        if dtype == "timestamp":
            cols.append(F.try_to_timestamp(text, F.lit(timestamp_format)).alias(col_name))
        elif dtype == "string":
            cols.append(F.col(f"_c{i}").alias(col_name))
        else:
            cols.append(text.try_cast(dtype).alias(col_name))
    writer = (
        lines.select(*cols).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", table).trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()
