"""Small file-system calls on the cluster's storage (HDFS, object stores or
local disk) through Hadoop's FileSystem API, so metadata steps work wherever
the data lives. Used only for listings and tiny marker or schema files; row
data is always read and written by Spark itself."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

import pyarrow.fs as pafs
from pyspark.sql import SparkSession

from lakeshore.session import local_path


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path``; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """``(full path, size)`` of the files directly below ``path``."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().toString(), int(s.getLen())) for s in fs.listStatus(p) if s.isFile()]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it if present."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    return bool(fs.rename(s, d))


def write_file(path: str, pieces: Iterable[bytes]) -> None:
    """Write a file piece by piece from a task, on whatever storage ``path`` names (a local path, or
    an ``hdfs:``, ``s3:`` or ``gs:`` address). It gets its name once it is complete, so tasks
    that run twice leave one whole file."""
    storage, name = pafs.FileSystem.from_uri(local_path(path))
    folder, _, last = name.rpartition("/")
    storage.create_dir(folder, recursive=True)
    unfinished = f"{folder}/.{last}.{uuid.uuid4().hex}.inprogress"
    with storage.open_output_stream(unfinished, compression=None, buffer_size=1 << 20) as out:
        for piece in pieces:
            out.write(piece)
    storage.move(unfinished, name)


def first_line(path: str, piece: int = 4096) -> str | None:
    """A text file's first line, read from a task; null if the file is empty.

    Only the start of the file is read. Names that end in ``.gz`` and the like are unpacked."""
    storage, name = pafs.FileSystem.from_uri(local_path(path))
    line = b""
    with storage.open_input_stream(name) as stream:
        while b"\n" not in line and (more := stream.read(piece)):
            line += more
    return line.partition(b"\n")[0].removesuffix(b"\r").decode("utf-8-sig", "replace") if line else None


def file_exists(path: str) -> bool:
    """Whether there is a file at ``path``, asked from a task, on whatever storage it names."""
    storage, name = pafs.FileSystem.from_uri(local_path(path))
    return storage.get_file_info(name).type == pafs.FileType.File


def copy_file(source: str, target: str) -> None:
    """Copy a file from a task, within one storage. The copy gets its name once it is complete."""
    storage, name = pafs.FileSystem.from_uri(local_path(target))
    folder, _, last = name.rpartition("/")
    storage.create_dir(folder, recursive=True)
    unfinished = f"{folder}/.{last}.{uuid.uuid4().hex}.inprogress"
    storage.copy_file(pafs.FileSystem.from_uri(local_path(source))[1], unfinished)
    storage.move(unfinished, name)


def move_file(source: str, target: str) -> None:
    """Move a file from a task, within one storage."""
    storage, name = pafs.FileSystem.from_uri(local_path(target))
    storage.create_dir(name.rpartition("/")[0], recursive=True)
    storage.move(pafs.FileSystem.from_uri(local_path(source))[1], name)
