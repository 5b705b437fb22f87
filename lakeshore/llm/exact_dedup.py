"""Exact deduplication by polynomial fingerprints that combine.

A text is a number in base ``BASE``, its bytes being the digits, taken modulo two
primes. The text is cut into chunks of equal length whose fingerprints are
computed side by side, as one matrix product. Appending a chunk shifts what came
before by the chunk's length: ``print(a + b) = print(a) * BASE^len(b) + print(b)``.
Leading zeros don't change a number, so only the first chunk needs padding.

Equal fingerprints only nominate copies. The texts behind them are then compared
chunk by chunk: at each position, a group's smallest and largest chunk must be the
same. Spark combines these minima inside each map task, so a text with a billion
copies sends one chunk per task and position, and no group meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.filters import IdFilter
from lakeshore.llm.tables import WorkTables
from lakeshore.llm.text import slices, text_bytes

CHUNK = 4096
PRIMES = (2147483647, 2147483629)
BASES = (1103515249, 1299709391)

# Characters compared at a time.
COMPARED = 1 << 16


class Fingerprinter:
    """Fingerprints of whole texts, chunks side by side.

    A chunk's digits are below 2^8 and the weights below 2^31; 4096 products sum
    to less than 2^53, so the matrix product in floating point is exact."""

    def __init__(self, primes: tuple[int, int] = PRIMES) -> None:
        self.primes = primes
        weights = np.empty((CHUNK, 2))
        for k, (prime, base) in enumerate(zip(primes, BASES)):
            power = 1
            for i in range(CHUNK - 1, -1, -1):
                weights[i, k] = power
                power = power * base % prime
        self.weights = weights
        self.shifts = [pow(base, CHUNK, prime) for prime, base in zip(primes, BASES)]

    def chunks(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of all chunks (one row each), and the first chunk of each text."""
        sizes = np.diff(offsets)
        counts = -(-sizes // CHUNK)
        first = np.concatenate(([0], np.cumsum(counts)))
        digits = np.zeros(int(first[-1]) * CHUNK, np.uint8)
        # Each text ends at the end of its last chunk.
        shift = first[1:] * CHUNK - offsets[1:]
        digits[np.arange(len(data)) + np.repeat(shift, sizes)] = data
        out = np.empty((int(first[-1]), 2), np.int64)
        for at in range(0, len(out), 512):
            block = digits[at * CHUNK:(at + 512) * CHUNK].reshape(-1, CHUNK).astype(np.float64)
            out[at:at + 512] = (block @ self.weights).astype(np.int64)
        return out % np.array(self.primes), first

    def texts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One 62-bit fingerprint per text: its chunks' fingerprints, combined in order."""
        chunks, first = self.chunks(data, offsets)
        counts = np.diff(first)
        total = np.zeros((len(counts), 2), np.int64)
        for step in range(int(counts.max(initial=0))):
            rows = np.flatnonzero(counts > step)
            for k, prime in enumerate(self.primes):
                total[rows, k] = (total[rows, k] * self.shifts[k] + chunks[first[rows] + step, k]) % prime
        return total[:, 0] << 31 | total[:, 1]


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", primes: tuple[int, int] = PRIMES) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``fingerprint`` of every whole text; null counts as empty."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        printer = Fingerprinter(primes)
        for part in slices(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(printer.texts(data, offsets)), part.column("text_sha256")],
                ["doc_id", "n_bytes", "fingerprint", "text_sha256"],
            )

    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text_sha256"),
    )
    return rows.mapInArrow(run, f"doc_id {kind}, n_bytes long, fingerprint long, text_sha256 string")


def differing_groups(docs: DataFrame, members: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Groups of equal fingerprint and length whose texts are not all the same.

    ``members`` has ``doc_id``, ``n_bytes`` and ``fingerprint`` of the texts to compare."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    chunk = F.explode(F.expr(
        f"transform(sequence(0, greatest(length(text) - 1, 0) div {COMPARED}), "
        f"i -> struct(i AS place, substring(text, i * {COMPARED} + 1, {COMPARED}) AS part))"
    )).alias("chunk")
    return (
        texts.join(members, "doc_id")
        .select("fingerprint", "n_bytes", chunk)
        .groupBy("fingerprint", "n_bytes", F.col("chunk.place").alias("place"))
        .agg(F.min("chunk.part").alias("low"), F.max("chunk.part").alias("high"))
        .where("low <> high")
        .select("fingerprint", "n_bytes")
        .distinct()
    )


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", primes: tuple[int, int] = PRIMES) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the largest id among equal texts),
    ``group_size``, ``kept``, ``text_sha256`` and ``n_bytes``.

    Null text counts as empty text, so all null and empty texts are one group. A row
    without id is never preferred to one with an id. A row repeated with the same id
    and text stands for one document: each repetition is reported, and all agree.
    Other columns of ``docs`` are ignored. An empty table gives no rows."""
    work = WorkTables(docs.sparkSession, "exact-dedup")
    prints = work.keep(fingerprints(docs, id_col, text_col, primes), "prints")
    key = ["fingerprint", "n_bytes"]
    repeated = work.keep(prints.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").select(*key), "repeated")
    members = prints.join(repeated, key, "left_semi").where("doc_id IS NOT NULL").select("doc_id", *key).distinct()
    clashes = work.keep(differing_groups(docs, members, id_col, text_col), "clashes").withColumn("clash", F.lit(True))

    # Different texts that share a fingerprint are told apart by their digests.
    exact = prints.join(repeated.withColumn("repeated", F.lit(True)), key, "left").join(clashes, key, "left")
    exact = exact.withColumn("part", F.when(F.col("clash"), F.col("text_sha256")).otherwise(F.lit("")))
    groups = work.keep(
        exact.where("repeated").groupBy(*key, "part").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
        "groups",
    )
    return exact.join(groups, [*key, "part"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.col("group_size").isNull() | F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
        "n_bytes",
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each group of equal texts, one with the largest id.

    Rows are grouped by their text, so ids may repeat or be missing."""
    work = WorkTables(docs.sparkSession, "exact-copies")
    repeated = work.keep(exact_copies(docs, id_col, text_col).where("group_size > 1").select(F.col("text_sha256").alias("digest")).distinct(), "repeated")
    keyed = docs.select(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("digest"), F.struct("*").alias("doc"))
    # Most texts occur once: they are left out before anything is shuffled.
    suspects = IdFilter(repeated)
    chosen = suspects.split(keyed).groupBy("digest").agg(F.max_by("doc", F.struct(F.col("doc")[id_col])).alias("doc"))
    return suspects.split(keyed, passing=False).select("doc.*").unionAll(chosen.select("doc.*"))
