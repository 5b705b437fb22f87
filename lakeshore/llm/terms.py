"""Summing values of terms over documents, when there are too many terms to broadcast.

Terms are few and frequent, or many and rare. Those that make up at least ``SHARE`` of
all occurrences number at most ``1 / SHARE``, so their values fit in every task and are
summed where the text is read. The others are joined: being rare, they have no hot key,
and a document has few of them.

A term may be a whole text, where a script has no blanks. Terms are therefore looked up
by a key of bounded size: the term itself if it is short, else its digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.text import slices, text_bytes
from lakeshore.session import keep_file_splits

SHARE = 1e-6

# Bytes of the longest term that is its own key.
SHORT = 64

# Begins the keys of longer terms. No UTF-8 text has this byte, so they equal no short term.
DIGEST = b"\xff"

# Text whose terms are looked up at once.
READ_BYTES = 8 << 20

# From the bytes and row offsets of texts: their terms as one binary column, and the row of each.
Splitter = Callable[[np.ndarray, np.ndarray], tuple[pa.Array, np.ndarray]]


def with_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``row``, which comes out the same each time the same files are read."""
    keep_file_splits(docs.sparkSession)
    return docs.withColumn("row", F.monotonically_increasing_id())


def count_terms(docs: DataFrame, split: Splitter) -> DataFrame:
    """``term`` and ``n``: every distinct term of the ``text`` column and how often it occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", READ_BYTES):
            terms, _ = split(*text_bytes(part.column("text")))
            if len(terms):
                coded = terms.dictionary_encode()
                counts = np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary))
                yield pa.RecordBatch.from_arrays([coded.dictionary, pa.array(counts)], ["term", "n"])

    return docs.select("text").mapInArrow(run, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))


def term_keys(terms: pa.Array) -> pa.Array:
    """The key of each term."""
    long = pc.greater(pc.binary_length(terms), SHORT)
    if not pc.any(long).as_py():
        return terms
    digests = [DIGEST + hashlib.sha256(t.as_buffer()).digest() for t in terms.filter(long)]
    return pc.replace_with_mask(terms, long, pa.array(digests, pa.binary()))


def term_key(term: str) -> Column:
    """The key of the terms in a column, the same as by :func:`term_keys`."""
    digest = F.concat(F.lit(DIGEST), F.unhex(F.sha2(term, 256)))
    return F.when(F.octet_length(term) > SHORT, digest).otherwise(F.col(term))


def occurrences(terms: pa.Array, rows: np.ndarray, n_rows: int) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the distinct terms; then for each pair of term and row: the term's number, the row and the count."""
    coded = terms.dictionary_encode()
    pairs, counts = np.unique(coded.indices.to_numpy().astype(np.int64) * n_rows + rows, return_counts=True)
    return term_keys(coded.dictionary), pairs // n_rows, pairs % n_rows, counts


def sum_terms(docs: DataFrame, split: Splitter, values: DataFrame, columns: Sequence[str], share: float = SHARE) -> DataFrame:
    """One row per row of ``docs``: its columns but ``text``, ``n_bytes`` and ``n_terms``, and
    for each of ``columns`` the sum over the text's terms.

    ``docs`` comes from :func:`with_rows`. ``values`` is a written table of every ``term``
    with its number of occurrences ``n`` and the columns, as doubles."""
    spark = docs.sparkSession
    total = values.agg(F.sum("n")).first()[0] or 0
    values = values.withColumn("term", term_key("term"))
    frequent = F.col("n") >= max(1.0, share * total)
    known = values.where(frequent).select("term", *columns).toArrow().combine_chunks()
    weights = np.array([known.column(c).to_numpy() for c in columns])
    shared = spark.sparkContext.broadcast((pa.concat_arrays(known.column("term").chunks or [pa.array([], pa.binary())]), weights))
    carried = [c for c in docs.columns if c != "text"]

    def sum_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_known, weights = shared.value
        for part in slices(batches, "text", READ_BYTES):
            data, offsets = text_bytes(part.column("text"))
            terms, rows = split(data, offsets)
            sums = np.zeros((len(columns), part.num_rows))
            if len(terms):
                distinct, codes, at, counts = occurrences(terms, rows, part.num_rows)
                place = pc.fill_null(pc.index_in(distinct, terms_known), -1).to_numpy()[codes]
                here = place >= 0
                for k in range(len(columns)):
                    sums[k] = np.bincount(at[here], weights[k][place[here]] * counts[here], minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in carried), pa.array(np.diff(offsets)), pa.array(np.bincount(rows, minlength=part.num_rows)), *map(pa.array, sums)],
                [*carried, "n_bytes", "n_terms", *(f"{c}_frequent" for c in columns)],
            )

    def list_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_known, _ = shared.value
        for part in slices(batches, "text", READ_BYTES):
            terms, rows = split(*text_bytes(part.column("text")))
            if len(terms):
                distinct, codes, at, counts = occurrences(terms, rows, part.num_rows)
                rare = pc.index_in(distinct, terms_known).is_null().to_numpy(zero_copy_only=False)[codes]
                if rare.any():
                    yield pa.RecordBatch.from_arrays(
                        [distinct.take(pa.array(codes[rare])), part.column("row").take(pa.array(at[rare])), pa.array(counts[rare].astype(np.int32))],
                        ["term", "row", "times"],
                    )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    sums = ", ".join(f"`{c}_frequent` double" for c in columns)
    whole = docs.select(*carried, "text")
    summed = whole.mapInArrow(sum_frequent, f"{schema}, n_bytes long, n_terms long, {sums}")
    rare = (
        whole.mapInArrow(list_rare, "term binary, row long, times int")
        .join(values.where(~frequent).select("term", *columns), "term")
        .groupBy("row")
        .agg(*[F.sum(F.col(c) * F.col("times")).alias(f"{c}_rare") for c in columns])
    )
    return summed.join(rare, "row", "left").select(
        *carried, "n_bytes", "n_terms", *[(F.col(f"{c}_frequent") + F.coalesce(f"{c}_rare", F.lit(0.0))).alias(c) for c in columns]
    )
