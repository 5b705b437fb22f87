"""Headed delimited files whose headers differ from file to file.

Spark's CSV reader binds columns by position, which silently mixes up files
whose headers list the same columns in another order or have extra ones. This
reader first finds each file's header, then reads all files that share a header
with one native CSV read and binds the requested columns by name. Headers are
few, however many files there are, and no line is ever shuffled.

Files may be plain or compressed (gzip is read whole by one task, as it cannot
be split; :func:`spread` rebalances rows afterwards).
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.session import avoid_union_partition_zip
from lakeshore.sources.fs import first_line

# Parsing options: RFC 4180 quoting, text kept as it is (no trimming), empty
# unquoted fields read as null.
CSV_READ_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def decoded_path(path: Column) -> Column:
    """A scan's ``_metadata.file_path`` (a %-encoded URI) as a plain path; a plus sign stays one."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def relative_path(path: Column, root: str) -> Column:
    """A scan's ``_metadata.file_path`` as a path relative to ``root``."""
    decoded = decoded_path(F.regexp_replace(path, r"^file:(//)?", ""))
    base = re.sub(r"^file:(//)?(?=/)", "", root.rstrip("/"))
    prefix = base + "/"
    return F.when(decoded.startswith(prefix), F.substring(decoded, len(prefix) + 1, 1 << 30)).otherwise(decoded)


def relative_name(path: str, root: str) -> str:
    """``path`` below ``root``, like :func:`relative_path` for a single known path."""
    plain, base = (re.sub(r"^file:(//)?(?=/)", "", p) for p in (path, root.rstrip("/")))
    return plain.removeprefix(base + "/")


@dataclass
class HeaderGroup:
    """The files whose first line names the same ``columns`` in the same order."""

    columns: list[str]
    paths: list[str]


def group_by_header(
    spark: SparkSession,
    paths: str | Sequence[str],
    sep: str = ",",
    glob: str | None = None,
    recursive: bool = False,
) -> list[HeaderGroup]:
    """Files grouped by their header line; empty files belong to no group.

    Headers are taken from the start of each file in the tasks, and files are grouped by
    them there. The driver gets each distinct header once, and the paths that it needs to
    plan any read of the files. Raises ``FileNotFoundError`` if there is no file at all."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    # The column with the contents isn't selected, so Spark only lists the files.
    files = reader.load([paths] if isinstance(paths, str) else list(paths)).select("path", "length")
    if not files.inputFiles():
        raise FileNotFoundError(f"no files matching {glob or '*'} under {paths}")

    def read_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [first_line(p) for p in batch.column("path").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(found, pa.string())], ["path", "header"])

    # Dealt by number of files: their sizes don't matter here.
    starts = files.where("length > 0").repartition(spark.sparkContext.defaultParallelism).mapInArrow(read_starts, "path string, header string")
    groups = starts.where("header IS NOT NULL").groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("paths")).orderBy(F.element_at("paths", 1)).collect()
    return [HeaderGroup(next(csv.reader([g["header"]], delimiter=sep), []), g["paths"]) for g in groups]


def read_groups(spark: SparkSession, groups: Sequence[HeaderGroup], columns: Sequence[str], sep: str = ",",
                root: str | None = None) -> DataFrame:
    """The rows of all groups with ``columns`` bound by name, as text, null where a header
    lacks them; with ``file_path`` and a per-file line order (``line_block``, ``line_pos``)."""
    frames = []
    for group in groups:
        schema = T.StructType([T.StructField(f"_f{i}", T.StringType()) for i in range(max(len(group.columns), 1))])
        place = {name: i for i, name in reversed(list(enumerate(group.columns)))}
        # Names may hold characters that would be read as wildcards.
        files = [re.sub(r"([\\*?\[\]{}])", r"\\\1", p) for p in group.paths]
        path = F.col("_metadata.file_path")
        frames.append(
            spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("sep", sep).csv(files).select(
                (relative_path(path, root) if root else decoded_path(path)).alias("file_path"),
                F.col("_metadata.file_block_start").alias("line_block"),
                F.monotonically_increasing_id().alias("line_pos"),
                *[(F.col(f"_f{place[c]}") if c in place else F.lit(None).cast("string")).alias(c) for c in columns],
            )
        )
    if not frames:
        names = ", ".join(f"`{c}` string" for c in columns)
        return spark.createDataFrame([], f"file_path string, line_block bigint, line_pos bigint, {names}")
    avoid_union_partition_zip(spark)
    rows = frames[0]
    for frame in frames[1:]:
        rows = rows.unionAll(frame)
    return rows


def read_headed(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str],
    sep: str = ",",
    glob: str | None = None,
    recursive: bool = False,
    root: str | None = None,
) -> DataFrame:
    """Headed delimited files bound by header name: ``file_path``, line order columns
    and ``columns`` as text. Header-only and empty files give no rows; no file at all
    is an error."""
    return read_groups(spark, group_by_header(spark, paths, sep, glob, recursive), columns, sep, root)


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rebalance rows over many partitions (after reading unsplittable files)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n)


# Texts that stand for a missing value where types are inferred.
NULL_VALUES = ("", "#N/A", "n/a")


def infer_types(rows: DataFrame, columns: Sequence[str], null_values: Sequence[str] = NULL_VALUES) -> T.StructType:
    """The narrowest type of each text column that all of its values convert to.

    Values are trimmed first, and ``null_values`` count as null. One aggregate over all
    rows decides, so a late value can't be of another type. Whole numbers come before
    decimal ones, then times; anything else, and a column without values, stays text."""
    kinds = {"bigint": "bigint", "double": "double", "timestamp": "timestamp"}
    tests = []
    for i, c in enumerate(columns):
        value = F.trim(F.col(c))
        there = value.isNotNull() & ~value.isin(*null_values)
        tests.append(F.count_if(there).alias(f"n{i}"))
        tests += [F.count_if(there & value.try_cast(t).isNull()).alias(f"{k}{i}") for k, t in kinds.items()]
    found = rows.agg(*tests).first()
    fields = []
    for i, c in enumerate(columns):
        kind = next((k for k in kinds if found[f"n{i}"] and not found[f"{k}{i}"]), "string")
        fields.append(T.StructField(c, T._parse_datatype_string(kind)))
    return T.StructType(fields)


def as_types(rows: DataFrame, schema: T.StructType, null_values: Sequence[str] = NULL_VALUES) -> list[Column]:
    """The columns of ``schema`` converted from text; text columns stay as they are."""
    typed = []
    for field in schema.fields:
        value = F.trim(F.col(field.name))
        other = F.when(~value.isin(*null_values), value.try_cast(field.dataType))
        typed.append((F.col(field.name) if isinstance(field.dataType, T.StringType) else other).alias(field.name))
    return typed
