"""Near-duplicate documents by HyperMinHash signatures.

A document is its set of word shingles. Each register of a signature holds the smallest
hash of the set under the register's own hash function, compressed to 16 bits: the number
of leading zeros and the ten bits after the first one. Two sets agree in a register with
the probability of their Jaccard similarity, plus a small chance of collision that the
estimate is corrected for.

1. Documents with equal sets become one class, so copies cost nothing further.
2. Registers are banded. In each bucket of a band, classes point at the smallest one.
3. Pairs whose corrected estimate is far too low are dropped; what hangs together after
   that is a neighbourhood. All similar pairs lie within one.
4. Within a neighbourhood, classes are compared on their full sets, in blocks, so that a
   task's memory is bounded however large the neighbourhood is. A pair that is already
   connected isn't compared, and only links that connect something new are returned.

With bands of 7 registers and 64 bands, a pair of similarity 0.75 shares at least one
bucket with probability 0.9999, and a pair of similarity 0.2 with 0.0008.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.components import components
from lakeshore.llm.filters import IdFilter
from lakeshore.llm.tables import WorkTables
from lakeshore.llm.text import WHITE_SPACE, WordHasher, mix, slices, split_words, text_bytes

BANDS, BAND_ROWS = 64, 7
REGISTERS = BANDS * BAND_ROWS
MANTISSA_BITS = 10

# Registers kept to estimate similarity: the standard error is at most 1 / (2 * sqrt(128)).
SKETCH = 128
MARGIN = 0.2

# Shingles of one side of a block of comparisons, and classes in it.
BLOCK_SHINGLES = 2 << 20
BLOCK_CLASSES = 2048


def shingle_sets(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as sorted hashes, back to back, and where each set begins.

    Fewer words than ``width`` are one shingle; no words are none."""
    words = split_words(data, offsets, WHITE_SPACE)
    hashes = hasher.words(words)
    runs = hasher.runs(hashes, width)
    counts = words.count
    # A run is a shingle if it ends in the document it begins in.
    last = np.repeat(words.bounds[1:] - width, counts)[:len(runs)]
    inside = np.arange(len(runs)) <= last
    documents = words.document[:len(runs)][inside]
    short = np.flatnonzero((counts > 0) & (counts < width))
    whole = [hasher.runs(hashes[words.bounds[k]:words.bounds[k + 1]], int(counts[k]))[0] for k in short]
    values = np.concatenate((runs[inside], np.array(whole, np.uint64)))
    owners = np.concatenate((documents, short))
    order = np.lexsort((values, owners))
    values, owners = values[order], owners[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    return values[new], np.searchsorted(owners[new], np.arange(len(offsets)))


def signatures(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One row of ``REGISTERS`` 16-bit registers for each set; none of the sets is empty.

    Every register has a hash function of its own, so short documents fill all of them."""
    factors = (mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    short = (values >> np.uint64(32)).astype(np.uint32)
    lowest = np.empty((len(begins), REGISTERS), np.uint32)
    # Blocks that stay in the processor's cache while all functions pass over them.
    edges = [0]
    while edges[-1] < len(begins):
        edges.append(max(edges[-1] + 1, int(np.searchsorted(begins, begins[edges[-1]] + 16384))))
    for a, b in zip(edges, edges[1:]):
        b = min(b, len(begins))
        end = int(begins[b]) if b < len(begins) else len(short)
        block, starts = short[begins[a]:end], begins[a:b] - begins[a]
        for k, factor in enumerate(factors):
            lowest[a:b, k] = np.minimum.reduceat(block * factor, starts)
    return compress(lowest)


def compress(lowest: np.ndarray) -> np.ndarray:
    """Leading zeros in the upper six bits, the ten bits after the first one below them."""
    _, exponent = np.frexp(lowest.astype(np.float64))
    mantissa = (lowest.astype(np.uint64) << (np.uint64(42) - exponent.astype(np.uint64))) >> np.uint64(41 - MANTISSA_BITS)
    return ((32 - exponent).astype(np.uint16) << MANTISSA_BITS) | (mantissa.astype(np.uint16) & np.uint16((1 << MANTISSA_BITS) - 1))


def corrected_similarity(equal: np.ndarray, larger: np.ndarray, smaller: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, less that of chance collisions.

    Sets without anything in common still agree where both minima fall into one cell of
    width ``2^-10`` relative to its position: for sizes ``n`` and ``m``, a cell at ``x`` has
    the chance ``n m x^2 2^-20 e^-(n+m)x``, which sums to about ``2^-10 n m / (n + m)^2``."""
    chance = 2.0 ** -MANTISSA_BITS * larger * smaller / np.square(larger + smaller)
    return (equal - chance) / (1 - chance)


def describe(docs: DataFrame, width: int) -> DataFrame:
    """Size, identity, sketch and band keys of every document's shingle set."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles long, set_a long, set_b long, sketch binary, bands array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for part in slices(batches, "text"):
            values, begins = shingle_sets(*text_bytes(part.column("text")), hasher, width)
            sizes = np.diff(begins)
            full = np.flatnonzero(sizes)
            identity = np.zeros((2, part.num_rows), np.uint64)
            sketch: list[bytes | None] = [None] * part.num_rows
            bands: list[np.ndarray | None] = [None] * part.num_rows
            if len(full):
                starts = begins[:-1][full]
                identity[0, full] = np.add.reduceat(mix(values), starts)
                identity[1, full] = np.add.reduceat(mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5)), starts)
                registers = signatures(values, starts)
                keys = np.zeros((len(full), BANDS), np.uint64)
                for k in range(BAND_ROWS):
                    keys = mix(keys * np.uint64(31) + registers[:, k::BAND_ROWS] + np.uint64(1))
                keys = mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                for k, row in enumerate(full):
                    sketch[row], bands[row] = registers[k, :SKETCH].tobytes(), keys[k]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes), *(pa.array(x.view(np.int64)) for x in identity), pa.array(sketch, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_a", "set_b", "sketch", "bands"],
            )

    return docs.mapInArrow(run, schema)


def likely_pairs(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Of pairs ``a``, ``b``, those whose estimated similarity isn't far below ``threshold``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                one, two = (np.array([np.frombuffer(x, np.uint16) for x in batch.column(c).to_pylist()]) for c in ("sketch_a", "sketch_b"))
                n, m = (batch.column(c).to_numpy().astype(float) for c in ("n_a", "n_b"))
                kept = pa.array(corrected_similarity((one == two).mean(axis=1), n, m) >= threshold - MARGIN)
                yield pa.RecordBatch.from_arrays([batch.column("a").filter(kept), batch.column("b").filter(kept)], ["a", "b"])

    def side(name: str) -> DataFrame:
        return sketches.select(F.col("id").alias(name), F.col("sketch").alias(f"sketch_{name}"), F.col("n_shingles").alias(f"n_{name}"))

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, f"a {kind}, b {kind}")


class Links:
    """Links within one block of comparisons, as far as they connect something new."""

    def __init__(self, size: int) -> None:
        self.top = np.arange(size)
        self.found: list[tuple[int, int]] = []

    def add(self, a: int, b: int) -> None:
        one, two = self.top[a], self.top[b]
        if one != two:
            self.top[self.top == max(one, two)] = min(one, two)
            self.found.append((a, b))


def link_block(values: np.ndarray, begins: np.ndarray, sketch: np.ndarray, side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Similar pairs among sets, confirmed on the whole sets: a forest that connects all of them.

    ``side`` is 0 or 1; if both occur, only pairs across are compared."""
    sizes = np.diff(begins)
    links = Links(len(sizes))
    rows = np.flatnonzero(side == 0)
    across = bool(side.any())
    for k in rows:
        others = np.flatnonzero((links.top != links.top[k]) & (side == 1 if across else np.arange(len(sizes)) > k))
        # Sizes alone rule out many pairs.
        others = others[100 * np.minimum(sizes[others], sizes[k]) >= percent * np.maximum(sizes[others], sizes[k])]
        if not len(others):
            continue
        estimate = corrected_similarity((sketch[others] == sketch[k]).mean(axis=1), sizes[others], sizes[k])
        others = others[estimate >= percent / 100 - MARGIN]
        if not len(others):
            continue
        own = values[begins[k]:begins[k + 1]]
        lengths = sizes[others]
        firsts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        gathered = values[np.arange(int(lengths.sum())) + np.repeat(begins[others] - firsts, lengths)]
        place = np.minimum(np.searchsorted(own, gathered), len(own) - 1)
        common = np.add.reduceat((own[place] == gathered).astype(np.int64), firsts)
        for other in others[100 * common >= percent * (lengths + len(own) - common)]:
            links.add(int(k), int(other))
    return links.found


def confirm_links(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between similar classes of each neighbourhood.

    ``members`` has ``doc_id`` (which stands for its class), ``area``, and the ``block`` and
    number of ``blocks`` of its area. Each class goes to every pair of blocks that its own
    is part of."""
    kind = members.schema["doc_id"].dataType.simpleString()
    area = members.schema["area"].dataType.simpleString()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for part in slices(batches, "text"):
            values, begins = shingle_sets(*text_bytes(part.column("text")), hasher, width)
            starts = begins[:-1]
            sketch = signatures(values, starts)[:, :SKETCH] if len(values) else np.zeros((0, SKETCH), np.uint16)
            raw = [values[a:b].tobytes() for a, b in zip(begins, begins[1:])]
            kept = part.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(raw, pa.binary()), pa.array([s.tobytes() for s in sketch], pa.binary())], [*kept.schema.names, "shingles", "sketch"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        key = None

        def close() -> list[tuple]:
            if len(held) < 2:
                return []
            values = np.frombuffer(b"".join(r[1] for r in held), np.uint64)
            begins = np.cumsum([0, *(len(r[1]) // 8 for r in held)])
            sketch = np.frombuffer(b"".join(r[2] for r in held), np.uint16).reshape(len(held), -1)
            found = link_block(values, begins, sketch, np.array([r[3] for r in held]), percent)
            return [(held[a][0], held[b][0]) for a, b in found]

        out: list[tuple] = []
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("area", "first", "second", "doc_id", "shingles", "sketch", "side")]
            for own_area, first, second, *row in zip(*columns):
                if (own_area, first, second) != key:
                    out += close()
                    held, key = [], (own_area, first, second)
                held.append(tuple(row))
            if len(out) > 10000:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["a", "b"])
                out = []
        out += close()
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["a", "b"])

    # Most documents resemble no other: they are left out before anything is shuffled.
    found = IdFilter(members.select("doc_id")).split(docs.where("doc_id IS NOT NULL"))
    full = found.mapInArrow(sets, f"doc_id {kind}, shingles binary, sketch binary").join(members, "doc_id")
    meetings = F.explode(F.expr("transform(sequence(0, blocks - 1), x -> struct(least(x, block) AS first, greatest(x, block) AS second, int(x < block) AS side))"))
    dealt = full.select("*", meetings.alias("m")).select("area", "m.first", "m.second", "doc_id", "shingles", "sketch", "m.side")
    order = ["area", "first", "second"]
    return dealt.repartition(*order).sortWithinPartitions(*order, "doc_id").mapInArrow(link, f"a {kind}, b {kind}")


def near_copies(docs: DataFrame, width: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    can be reached over links) and ``kept`` (whether that is the document itself).

    Documents are linked if their sets have ``100 * intersection >= percent * union``. Those
    without words are linked with nothing. Rows without id form components of their own.
    Rows that repeat an id are one document: they are linked by id. Other columns are
    ignored. An empty table gives no rows."""
    work = WorkTables(docs.sparkSession, "near-dedup")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = work.keep(describe(texts, width), "signatures")
    same = ["n_shingles", "set_a", "set_b"]

    listed = found.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = work.keep(listed.groupBy(*same).agg(F.min("doc_id").alias("id")), "classes")
    chosen = work.keep(
        listed.join(classes.select(F.col("id").alias("doc_id"), *same), ["doc_id", *same], "left_semi").dropDuplicates(["doc_id", *same]).withColumnRenamed("doc_id", "id"),
        "chosen",
    )
    banded = chosen.select("id", F.posexplode("bands").alias("band", "key"))
    buckets = work.keep(banded.groupBy("band", "key").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1").select("band", "key", "a"), "buckets")
    pairs = work.keep(banded.join(buckets, ["band", "key"]).where("id <> a").select("a", F.col("id").alias("b")).distinct(), "pairs")
    areas = work.keep(components(likely_pairs(pairs, chosen.select("id", "sketch", "n_shingles"), percent / 100), work, "areas"), "areas")

    members = areas.join(chosen.select("id", "n_shingles"), "id")
    size = members.groupBy("component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_CLASSES), F.ceil(F.col("total") / BLOCK_SHINGLES)).cast("int")
    size = work.keep(size.select("component", blocks.alias("blocks")), "sizes")
    members = work.keep(
        members.join(size, "component").select(
            F.col("id").alias("doc_id"), F.col("component").alias("area"), F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), "blocks"
        ),
        "members",
    )
    links = work.keep(confirm_links(texts, members, width, percent), "links")
    joined = work.keep(components(links, work, "components"), "components")

    one_class = classes.join(joined, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    return found.join(one_class, same, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        (F.col("doc_id").isNull() | (F.coalesce("component_id", "doc_id") == F.col("doc_id"))).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with exactly one row of each group of near copies, one with the smallest id.

    Rows are told apart by a 64-bit hash of their text, so ids may repeat or be missing.
    Equal texts are near copies, unless they have no words."""
    work = WorkTables(docs.sparkSession, "near-copies")
    keyed = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"), "text", F.struct("*").alias("doc"))
    found = work.keep(near_copies(keyed, width, percent, id_col="key").where("n_shingles > 0").select("component_id", F.col("doc_id").alias("key")), "found")
    groups = work.keep(found.groupBy("component_id").agg(F.count("*").alias("n")).where("n > 1").select("component_id"), "groups")
    members = work.keep(IdFilter(groups).split(found).distinct(), "members")

    # Most documents resemble no other: they are left out before anything is shuffled.
    suspects, keyed = IdFilter(members.select("key")), keyed.select("key", "doc")
    grouped = suspects.split(keyed).join(members, "key", "left")
    alone = F.when(F.col("component_id").isNull(), F.monotonically_increasing_id())
    first = F.min_by("doc", F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id"))
    chosen = grouped.withColumn("alone", alone).groupBy("component_id", "alone").agg(first.alias("doc"))
    return suspects.split(keyed, passing=False).select("doc.*").unionAll(chosen.select("doc.*"))
