"""Copying files from web addresses, on the executors.

A manifest DataFrame (one row per file to fetch) is spread over tasks; each task
fetches its addresses (timeouts and TLS certificate checks on), and writes what
comes to a staging or target folder on the storage that its address names. Files pass
through a few records at a time, so they may be larger than a task's memory. Names that would
leave the target folder are refused before any fetch.
Nothing passes through the driver but the per-file status rows.
"""

from __future__ import annotations

import csv
import hashlib
import io
import ssl
import urllib.request
from collections.abc import Callable, Iterator
from http.client import HTTPException
from itertools import islice
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.session import avoid_union_partition_zip
from lakeshore.sources.fs import write_file

# What an address holds: a stream of bytes, or the bytes themselves.
Fetch = Callable[[str], BinaryIO | bytes]

# Text written for a null field in copied files: every value is quoted, so the
# empty string is written as "" and stays distinct from null.
NULL_MARKER = "\\N"

# How many records of a file are rewritten and written at a time.
RECORDS_AT_ONCE = 500


def join_url(base: Column | str, relative: Column | str) -> Column:
    """``base`` and ``relative`` joined by exactly one slash."""
    b = F.regexp_replace(F.col(base) if isinstance(base, str) else base, "/+$", "")
    r = F.regexp_replace(F.col(relative) if isinstance(relative, str) else relative, "^/+", "")
    return F.concat_ws("/", b, r)


def unsafe_name(filename: Column | str) -> Column:
    """True for a target name that is null or could leave the target folder."""
    c = F.col(filename) if isinstance(filename, str) else filename
    return c.isNull() | c.contains("/") | c.contains("\\") | c.contains("..") | (c == "")


def http_fetch(url: str, timeout: float = 60.0) -> BinaryIO:
    """GET ``url`` with certificate verification and a timeout."""
    return urllib.request.urlopen(url, timeout=timeout, context=ssl.create_default_context())


def opened(found: BinaryIO | bytes) -> BinaryIO:
    return io.BytesIO(found) if isinstance(found, bytes) else found


def sep_for(name: str) -> str:
    return "\t" if name.lower().endswith(".tsv") else ","


class QuotedCsv:
    """Delimited text rewritten as headed, fully quoted CSV, a few records at a time.

    A null is written as the null marker. ``rows`` is the number of data records so far."""

    def __init__(self, source: BinaryIO, name: str) -> None:
        # An unquoted empty field is null, a quoted one is empty text.
        self.records = csv.reader(io.TextIOWrapper(source, "utf-8", newline=""), delimiter=sep_for(name), quoting=csv.QUOTE_NOTNULL)
        self.rows = 0

    def __iter__(self) -> Iterator[bytes]:
        seen = 0
        while records := list(islice(self.records, RECORDS_AT_ONCE)):
            text = io.StringIO(newline="")
            lines = csv.writer(text, quoting=csv.QUOTE_ALL, lineterminator="\n")
            lines.writerows([NULL_MARKER if v is None else v for v in record or [None]] for record in records)
            seen += len(records)
            self.rows = seen - 1
            yield text.getvalue().encode()


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows of files to fetch, spread over all tasks by ``keys``.

    Rows that name files are tiny, however large the files are. Without a number of partitions,
    adaptive execution would put them all into one task, which would fetch file after file."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def copy_manifest(manifest: DataFrame, target: str, fetch: Fetch = http_fetch) -> DataFrame:
    """Copy each distinct (``url``, ``filename``) row's file into ``target/filename``
    as headed, fully quoted CSV. Returns one status row per manifest row: ``copied``
    (with ``rows_copied``), ``refused`` (unsafe or missing name, nothing fetched) or
    ``failed`` (the fetch failed).

    Rows that share a file name are copied one after the other in the order of their
    addresses, so the last one that can be fetched keeps the name in every run; the
    earlier ones are marked ``replaced``. Where the manifest has a ``folder``, a row's file goes into
    that folder below ``target``, and names are shared only within a folder."""
    folder = F.col("folder") if "folder" in manifest.columns else F.lit("")
    rows = manifest.select("url", "filename", folder.alias("folder")).distinct()
    schema = "url string, filename string, status string, rows_copied long, replaced boolean"

    def copy(group: pd.DataFrame) -> pd.DataFrame:
        out = []
        place = f"{target}/{group['folder'].iloc[0]}".rstrip("/")
        for url, filename in group.sort_values("url")[["url", "filename"]].itertuples(index=False):
            try:
                source = opened(fetch(url))
            except Exception:
                out.append([url, filename, "failed", None, False])
                continue
            lines = QuotedCsv(source, url)
            try:
                write_file(f"{place}/{filename}", lines)
            except (OSError, HTTPException):  # the connection broke off
                out.append([url, filename, "failed", None, False])
                continue
            for earlier in out:
                earlier[4] = earlier[2] == "copied"
            out.append([url, filename, "copied", lines.rows, False])
        return pd.DataFrame(out, columns=["url", "filename", "status", "rows_copied", "replaced"])

    refused = rows.where(unsafe_name("filename")).select(
        "url", "filename", F.lit("refused").alias("status"), F.lit(None).cast("long").alias("rows_copied"),
        F.lit(False).alias("replaced"))
    avoid_union_partition_zip(manifest.sparkSession)
    return dealt(rows.where(~unsafe_name("filename")), "folder", "filename").groupBy("folder", "filename").applyInPandas(copy, schema).unionByName(refused)


def stage_downloads(urls: DataFrame, staging: str, fetch: Fetch = http_fetch) -> DataFrame:
    """Fetch each distinct ``url`` into ``staging`` (a folder all workers can read),
    keeping its extension. Returns ``url``, ``staged_path`` (null when the fetch
    failed) and ``error``."""

    def run(batches):
        for b in batches:
            out = []
            for url in b["url"]:
                digest = hashlib.sha1(url.encode("utf-8")).hexdigest()
                ext = ".tsv" if url.lower().endswith(".tsv") else ".csv"
                path = f"{staging}/{ext.strip('.')}/{digest}{ext}"
                try:
                    source = opened(fetch(url))
                except Exception as exc:
                    out.append((url, None, type(exc).__name__))
                    continue
                try:
                    write_file(path, iter(lambda: source.read(1 << 20), b""))
                except (OSError, HTTPException) as exc:
                    out.append((url, None, type(exc).__name__))
                    continue
                out.append((url, path, None))
            yield pd.DataFrame(out, columns=["url", "staged_path", "error"])

    distinct = urls.select("url").distinct()
    return dealt(distinct, "url").mapInPandas(run, "url string, staged_path string, error string")
