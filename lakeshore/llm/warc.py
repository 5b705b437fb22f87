"""WARC archives compressed record by record with a Zstandard dictionary.

Each archive file starts with a skippable frame that holds its dictionary, built from
the first records written to it. Every record is a frame of its own, so a reader can
start at any of them and still profits from what the records have in common.

A page whose content equals that of an earlier page is stored as a ``revisit`` record,
which refers to the page that has the content.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.tables import WorkTables
from lakeshore.llm.text import slices

# A skippable frame with this number holds the dictionary for the frames after it.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:{}"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives label their payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def clean(value: str) -> str:
    """A header value on one line."""
    return " ".join(value.split())


def record_bytes(page_id: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """One WARC record. The HTTP header of a revisit still tells the length of the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD_ID.format(page_id)}>",
        f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {clean(url)}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{RECORD_ID.format(refers_to)}>", f"WARC-Profile: {PROFILE}"]
    return ("\r\n".join(lines) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> bytes:
    """A dictionary from sample records; empty if they are too few to build one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archive(out: BinaryIO, records: Iterator[bytes]) -> None:
    """Write the dictionary frame, then each record as one frame."""
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    # Long records are cut for the sample only; they are archived whole.
    trained = build_dictionary([r[:DICTIONARY_BYTES] for r in sample])
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(trained)) + trained)
    packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
    for record in sample:
        out.write(packer.compress(record))
    del sample
    for record in records:
        out.write(packer.compress(record))


def read_archive(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive, one at a time."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    trained = source.read(size)
    opener = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
    with opener.stream_reader(source, read_across_frames=True, closefd=False) as stream:
        buffer = b""
        while True:
            while b"\r\n\r\n" not in buffer:
                more = stream.read(1 << 16)
                if not more:
                    if buffer:
                        raise ValueError("the archive ends inside a record")
                    return
                buffer += more
            head, _, rest = buffer.partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            length = int(headers["Content-Length"])
            parts, there = [rest], len(rest)
            while there < length + 4:
                more = stream.read(max(length + 4 - there, 1 << 16))
                if not more:
                    raise ValueError("the archive ends inside a record")
                parts.append(more)
                there += len(more)
            whole = b"".join(parts)
            buffer = whole[length + 4:]
            yield headers, whole[:length]


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Archive ``page_id``, ``url``, ``html`` and ``refers_to`` of every row below ``folder``.

    Returns one row per file: its ``path`` and number of ``records``. A task that runs
    again writes a file of its own, and only the files of tasks that ended well are in the
    result; keep it before reading, so that all readers see the same files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        context = TaskContext.get()
        n = 0

        def records() -> Iterator[bytes]:
            nonlocal n
            for part in slices(batches, "html"):
                for row in part.to_pylist():
                    n += 1
                    yield record_bytes(row["page_id"], row["url"], (row["html"] or "").encode(), row["refers_to"], date)

        stream = records()
        first = next(stream, None)
        if first is None:
            return

        def all_records() -> Iterator[bytes]:
            yield first
            yield from stream

        path = f"{folder}/pages-{context.partitionId():05d}-{context.taskAttemptId()}.warc.zst"
        store, place = pyarrow.fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")
        store.create_dir(place.rsplit("/", 1)[0], recursive=True)
        with store.open_output_stream(place, compression=None) as out:
            write_archive(out, all_records())
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(run, "path string, records long")


def read_archives(files: DataFrame, id_type: str = "long") -> DataFrame:
    """The records of the archives in column ``path``: ``page_id``, ``url``, ``record_type``,
    ``payload_bytes``, ``payload_digest``, ``refers_to`` and ``html`` (null in revisits).

    A stored payload that doesn't match its digest or length is an error."""
    columns = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "html"]
    schema = "page_id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, html string"

    def rows(path: str) -> Iterator[tuple]:
        store, place = pyarrow.fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")
        with store.open_input_stream(place, compression=None) as source:
            for headers, block in read_archive(source):
                http, _, payload = block.partition(b"\r\n\r\n")
                size = int(http.rsplit(b"Content-Length: ", 1)[1])
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                stored = headers["WARC-Type"] == "response"
                if stored and (len(payload) != size or payload_digest(payload) != digest):
                    raise ValueError(f"{path}: the payload of {headers['WARC-Record-ID']} is damaged")
                page, refers = (headers.get(k, "").removeprefix("<urn:page:").removesuffix(">") for k in ("WARC-Record-ID", "WARC-Refers-To"))
                yield page, headers.get("WARC-Target-URI"), headers["WARC-Type"], size, digest, refers or None, payload.decode() if stored else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                held, size = [], 0
                for row in rows(path):
                    held.append(row)
                    size += len(row[-1] or "")
                    if size > SAMPLE_BYTES or len(held) == 10000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], columns)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], columns)

    types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
    # One task per file: left to itself, Spark would put the short list of paths into one.
    records = files.select("path").repartition(max(files.count(), 1)).mapInArrow(run, schema)
    number = lambda c: F.when(F.col(c) != "None", F.col(c)).cast(id_type).alias(c)
    return records.select(number("page_id"), *columns[1:5], number("refers_to"), "html")


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``html`` and ``refers_to``: the smallest ``page_id`` with the same
    content, for every other page with it. Contents below ``min_bytes`` are never shared."""
    work = WorkTables(pages.sparkSession, "warc-revisits")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("content", F.sha2("html", 256))
    shared = work.keep(
        rows.where(F.octet_length("html") >= min_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1 AND first_id IS NOT NULL")
        .select("content", "first_id"),
        "shared",
    )
    refers = F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id"))
    return rows.join(shared, "content", "left").select("page_id", "url", "html", refers.alias("refers_to"))


def archive_pages(pages: DataFrame, date: str, min_bytes: int = 0) -> DataFrame:
    """Archive every page and return the records as read back from the files.

    Null html counts as empty. A page without id is archived with an id of null. Rows that
    repeat an id and content each give a record, of the same type. Other columns are
    ignored. No pages give no files and no rows."""
    work = WorkTables(pages.sparkSession, "warc")
    files = work.keep(write_archives(mark_revisits(pages, min_bytes), f"{work.folder}/archives", date), "files")
    return read_archives(files, pages.schema["page_id"].dataType.simpleString())
