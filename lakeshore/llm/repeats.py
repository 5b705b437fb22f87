"""Removing long byte strings that occur more than once in a corpus.

A suffix array with an entry for every byte takes eight times the room of the text. Here
the array is sparse: of all ``window``-byte strings that start next to each other, those
that contain the same chosen place form one entry. The place is where the smallest hash
of ``GRAM`` bytes lies within the string, so equal strings always choose alike, wherever
they stand. Entries are ordered by the bytes at that place, then by their whole context.

New documents get an array of their own. It is merge-scanned against the arrays there are for
places that occur in both, and then arrays of equal size are merged, as in a binary counter:
adding a batch costs a logarithmic number of passes over each entry.

* An entry that occurs twice with its whole context: all its strings are repeated.
* An entry whose place occurs elsewhere in another context lies at the edge of a repeated
  passage. Its text, and one example of each other context, are compared string by string.
* All others are unique.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.filters import IdFilter
from lakeshore.llm.tables import WorkTables
from lakeshore.llm.terms import with_rows
from lakeshore.llm.text import WordHasher, mix, slices, text_bytes

GRAM = 32

# Contexts of one place that are compared in one task; more are compared in parts.
PART_CONTEXTS = 20_000


class StringHasher(WordHasher):
    """Hashes of any strings within a text, each from two points of one running sum."""

    def sums(self, data: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[:len(data)], out=total[1:])
        return total

    def strings(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * self.inverses[starts] ^ (ends - starts).astype(np.uint64))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, by doubling."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - width + size], values[width - size:]) if width > size else values


def find_entries(data: np.ndarray, offsets: np.ndarray, hasher: StringHasher, window: int) -> tuple[np.ndarray, ...]:
    """Entries of the texts: row, first start (within its text), number of starts, hash of the
    chosen place, hash of the whole context."""
    sizes = np.diff(offsets)
    counts = np.maximum(sizes - window + 1, 0)
    if not counts.sum():
        return tuple(np.zeros(0, np.uint64 if k > 2 else np.int64) for k in range(5))
    gram = min(GRAM, window)
    sums = hasher.sums(data)
    at = np.arange(len(data) - gram + 1)
    grams = hasher.strings(sums, at, at + gram)
    # The place is kept in the low bits: of equal hashes, the first one is chosen.
    low = np.uint64((1 << len(data).bit_length()) - 1)
    lowest = window_minima((grams & ~low) | at.astype(np.uint64), window - gram + 1)
    rows = np.repeat(np.arange(len(sizes)), counts)
    starts = np.arange(len(rows)) + np.repeat(offsets[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    places = (lowest[starts] & low).astype(np.int64)
    new = np.ones(len(rows), bool)
    new[1:] = (places[1:] != places[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    length = np.diff(first, append=len(rows))
    begin = starts[first]
    context = hasher.strings(sums, begin, begin + length - 1 + window)
    return rows[first], begin - offsets[rows[first]], length, grams[places[first]], context


class ArrayFamily:
    """Sparse suffix arrays whose sizes double; ``levels`` maps a size to its table.

    ``matched`` has the places that occur more than once in what was added so far."""

    def __init__(self, work: WorkTables) -> None:
        self.work = work
        self.levels: dict[int, DataFrame] = {}
        self.matched: list[DataFrame] = []
        self.added = 0

    def add(self, entries: DataFrame) -> DataFrame:
        """Take in a batch of entries (``place``, ``context``); returns the places it repeats.

        The batch gets an array of its own, which is merge-scanned against every level for
        places that they share. Then arrays of equal size are merged."""
        self.added += 1
        array = self.merged(entries.select("place", "context", F.lit(1).cast("long").alias("n")), 0)
        found = array.groupBy("place").agg(F.sum("n").alias("n")).where("n > 1").select("place")
        for level in self.levels.values():
            found = found.unionByName(level.select("place").join(array.select("place").hint("merge"), "place", "left_semi"))
        self.matched.append(self.work.keep(found.distinct(), f"matched-{self.added}"))
        size = 0
        while size in self.levels:
            array = self.merged(array.unionByName(self.levels.pop(size)), size + 1)
            size += 1
        self.levels[size] = array
        return self.matched[-1]

    def merged(self, entries: DataFrame, size: int) -> DataFrame:
        array = entries.groupBy("place", "context").agg(F.sum("n").alias("n")).sortWithinPartitions("place", "context")
        return self.work.keep(array, f"array-{self.added}-{size}")

    def repeated(self) -> DataFrame:
        """``place``, ``context``, ``n`` and ``contexts`` (how many share the place) of all matched places."""
        places = reduce(DataFrame.unionByName, self.matched).distinct()
        every = reduce(DataFrame.unionByName, self.levels.values()).join(places, "place", "left_semi")
        every = self.work.keep(every.groupBy("place", "context").agg(F.sum("n").alias("n")), f"shared-{self.added}")
        return every.join(every.groupBy("place").agg(F.count("*").alias("contexts")), "place")


def entries_of(texts: DataFrame, window: int, batches: int) -> DataFrame:
    """The entries of every text, and the batch that each text is in."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = StringHasher()
        for part in slices(parts, "text"):
            rows, start, length, place, context = find_entries(*text_bytes(part.column("text")), hasher, window)
            row = part.column("row").take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [row, pa.array(start), pa.array(length.astype(np.int32)), pa.array(place.view(np.int64)), pa.array(context.view(np.int64)), pa.array((row.to_numpy() % batches).astype(np.int8))],
                ["row", "start", "length", "place", "context", "batch"],
            )

    return texts.mapInArrow(run, "row long, start long, length int, place long, context long, batch byte")


def compare_contexts(texts: DataFrame, edges: DataFrame, window: int) -> DataFrame:
    """Compare the strings of contexts that share a place, string by string.

    ``edges`` has ``row``, ``start``, ``length``, ``place`` and ``part``. Returns ``row``, ``start`` and
    ``end`` of repeated bytes. Where a place has several parts, strings that are single in
    their part come back with their ``hash``, to be counted over all parts."""
    listed = edges.groupBy("row").agg(F.collect_list(F.struct("start", "length", "place", "part", "parts")).alias("cuts"))
    fields = ["start", "length", "place", "part", "parts"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            raw = data.tobytes()
            cuts = part.column("cuts")
            owner = np.repeat(np.arange(part.num_rows), np.diff(cuts.offsets.to_numpy()))
            flat = cuts.flatten()
            columns = {f: flat.field(f) for f in fields}
            begins = columns["start"].to_numpy() + offsets[owner]
            ends = begins + columns["length"].to_numpy() - 1 + window
            strings = [raw[a:b] for a, b in zip(begins.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays([part.column("row").take(pa.array(owner)), *columns.values(), pa.array(strings, pa.binary())], ["row", *fields, "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = StringHasher()
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # Rows are sorted by place and part: only the last group can go on in the next batch.
            keys = batch.column("place").to_numpy() ^ batch.column("part").to_numpy()
            change = np.flatnonzero(keys != keys[-1])
            cut_at = int(change[-1]) + 1 if len(change) else 0
            if not cut_at and held:
                before = held[-1]
                if (before.column("place")[-1], before.column("part")[-1]) != (batch.column("place")[0], batch.column("part")[0]):
                    yield from repeated_strings(held, hasher)
                    held = []
            elif cut_at:
                yield from repeated_strings([*held, batch.slice(0, cut_at)], hasher)
                held = []
            held.append(batch.slice(cut_at))
        if held:
            yield from repeated_strings(held, hasher)

    def repeated_strings(held: list[pa.RecordBatch], hasher: StringHasher) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        if not table.num_rows:
            return
        strings = table.column("bytes").combine_chunks()
        strings = strings.chunk(0) if isinstance(strings, pa.ChunkedArray) else strings
        _, ends, raw = strings.buffers()
        offsets = np.frombuffer(ends, np.int32)[strings.offset:strings.offset + len(strings) + 1].astype(np.int64)
        data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        lengths = table.column("length").to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        shift = np.arange(len(owner)) - np.repeat(np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths)
        begins = offsets[owner] + shift
        hashes = hasher.strings(hasher.sums(data), begins, begins + window)
        _, group, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        twice = counts[group] > 1
        starts = table.column("start").to_numpy()[owner] + shift
        rows = table.column("row").to_numpy()[owner]
        begin = np.flatnonzero(twice & np.concatenate(([True], (~twice[:-1]) | (owner[1:] != owner[:-1]))))
        end = np.flatnonzero(twice & np.concatenate(((~twice[1:]) | (owner[1:] != owner[:-1]), [True])))
        yield spans(rows[begin], starts[begin], starts[end] + window, None)
        several = table.column("parts").to_numpy()[owner] > 1
        if several.any():
            # One of each repeated string stands for its part; the single ones are still open.
            first = np.zeros(len(owner), bool)
            first[np.unique(group, return_index=True)[1]] = True
            here = several & first
            yield spans(rows[here], starts[here], starts[here] + window, hashes[here].view(np.int64))

    def spans(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray | None) -> pa.RecordBatch:
        marks = pa.nulls(len(rows), pa.int64()) if hashes is None else pa.array(hashes)
        return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(starts), pa.array(ends), marks], ["row", "start", "end", "hash"])

    kept = IdFilter(listed.select("row")).split(texts).join(listed, "row").select("row", "text", "cuts")
    strings = kept.mapInArrow(cut, "row long, start long, length int, place long, part int, parts int, bytes binary")
    return strings.repartition("place", "part").sortWithinPartitions("place", "part").mapInArrow(compare, "row long, start long, end long, hash long")


def repeated_spans(texts: DataFrame, window: int, batches: int, work: WorkTables) -> DataFrame:
    """``row``, ``start`` and ``end`` of byte ranges of ``texts`` that occur elsewhere; ranges overlap."""
    entries = work.keep(entries_of(texts, window, batches), "entries")
    family = ArrayFamily(work)
    for k in range(batches):
        family.add(entries.where(F.col("batch") == k))
    found = work.keep(family.repeated(), "repeated")

    known = work.keep(entries.drop("batch").join(found, ["place", "context"]), "known")
    whole = known.where("n > 1").select("row", "start", (F.col("start") + F.col("length") - 1 + window).alias("end"))
    parts = F.ceil(F.col("contexts") / PART_CONTEXTS).cast("int")
    edges = known.where("contexts > 1").select("row", "start", "length", "place", "context", "n", parts.alias("parts"))
    columns = ["row", "start", "length", "place", "context", "parts"]
    # Of a context that occurs more than once, one example is enough.
    examples = edges.where("n > 1").groupBy("place", "context").agg(F.min(F.struct("row", "start", "length", "parts")).alias("e")).select("e.row", "e.start", "e.length", "place", "context", "e.parts")
    edges = edges.where("n = 1").select(*columns).unionByName(examples.select(*columns))
    edges = work.keep(edges.select("*", F.pmod("context", "parts").cast("int").alias("part")), "edges")
    compared = work.keep(compare_contexts(texts, edges, window), "compared")

    open_strings = compared.where("hash IS NOT NULL")
    again = work.keep(open_strings.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "again")
    settled = compared.where("hash IS NULL").select("row", "start", "end")
    return whole.unionByName(settled).unionByName(open_strings.join(again, "hash").select("row", "start", "end"))


def remove_repeats(docs: DataFrame, window: int = 400, batches: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed ranges)
    and ``kept``, the remaining bytes.

    Every byte is removed that lies in a ``window``-byte string which also starts elsewhere,
    in the same document or another one. Null text counts as empty. Ranges are cut between
    bytes, so ``kept`` can begin inside a character. Repeated rows repeat each other.
    Other columns are ignored. ``docs`` must be read from files, as it is read more than once."""
    work = WorkTables(docs.sparkSession, "repeats")
    kind = docs.schema[id_col].dataType.simpleString()
    texts = with_rows(docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")))
    spans = repeated_spans(texts, window, batches, work)
    spans = work.keep(spans.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "spans")

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts, "text"):
            data, offsets = text_bytes(part.column("text"))
            ranges = part.column("spans")
            owner = np.repeat(np.arange(part.num_rows), np.diff(ranges.offsets.to_numpy()))
            flat = ranges.flatten()
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, flat.field("start").to_numpy() + offsets[owner], 1)
            np.add.at(depth, flat.field("end").to_numpy() + offsets[owner], -1)
            gone = np.cumsum(depth[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            first = offsets[:-1][np.diff(offsets) > 0]
            begins[first] = gone[first]
            removed, runs = (np.diff(np.concatenate(([0], np.cumsum(x)))[offsets]) for x in (gone, begins))
            ends = np.concatenate(([0], np.cumsum(np.diff(offsets) - removed))).astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed), pa.array(runs), kept], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    filtered = IdFilter(spans.select("row"))
    none = F.array().cast("array<struct<start:long,end:long>>")
    touched = filtered.split(texts).join(spans, "row", "left").select("doc_id", "text", F.coalesce("spans", none).alias("spans"))
    untouched = filtered.split(texts, passing=False).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), F.col("text").cast("binary").alias("kept")
    )
    return touched.mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").unionByName(untouched)
