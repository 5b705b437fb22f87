"""Near-duplicate documents by SimHash fingerprints, compared exactly.

A fingerprint has 64 bits, each set if more than half of the document's runs of words have
it set in their hash. Documents are linked if their fingerprints differ in few bits.

Every pair of fingerprints is either compared or ruled out, so no link is missed. Equal
fingerprints are one to begin with. They are dealt to tiles by how many bits they have set
in each section of the 64. Two fingerprints differ in at least as many bits as these counts
do, so pairs of tiles whose counts differ by more than the radius are skipped. The more
fingerprints there are, the more sections are counted: tiles keep their size, and the share
of pairs that has to be compared falls.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.components import components
from lakeshore.llm.tables import WorkTables
from lakeshore.llm.text import WHITE_SPACE, slices, split_words, text_bytes

SEED = 42

# Fingerprints that a tile is meant to hold, and the most it does hold on average.
TILE, FULL_TILE = 1024, 4096
MOST_SECTIONS = 8

# Bits that a section's count takes in a tile's number.
DIGIT = 7

# Hashes whose bits are counted at once, and pairs of fingerprints compared at once.
COUNTED, COMPARED = 1 << 16, 1 << 17


def run_hashes(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of each run of ``width`` words joined by blanks, repeats included, and its text.

    Fewer words are one run; no words are none."""
    words = split_words(data, offsets, WHITE_SPACE)
    counts, n = words.count, len(words.starts)
    at = np.arange(n)
    line = np.full(len(words.letters) + n, 0x20, np.uint8)
    line[np.arange(len(words.letters)) + np.repeat(at, words.sizes)] = words.letters
    begins = words.starts + at
    ends = begins + words.sizes
    documents = words.document
    # A text's last words begin no full run, unless the text is shorter than one.
    last = np.minimum(at + width, words.bounds[1:][documents]) - 1
    first = (at + width <= words.bounds[1:][documents]) | ((at == words.bounds[:-1][documents]) & (counts[documents] < width))
    raw, digest = line.tobytes(), xxhash.xxh64_intdigest
    cuts = zip(begins[first].tolist(), ends[last[first]].tolist())
    return np.fromiter((digest(raw[a:b], SEED) for a, b in cuts), np.uint64, int(first.sum())), documents[first]


def fingerprints_of(hashes: np.ndarray, owners: np.ndarray, rows: int) -> np.ndarray:
    """One fingerprint per row: the bits set in over half of the row's hashes; 0 without any."""
    votes = np.zeros((rows, 64), np.int64)
    for at in range(0, len(hashes), COUNTED):
        part, own = hashes[at:at + COUNTED], owners[at:at + COUNTED]
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = np.flatnonzero(np.diff(own, prepend=-1))
        votes[own[starts]] += np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
    set_bits = 2 * votes > np.bincount(owners, minlength=rows)[:, None]
    return np.packbits(set_bits, axis=1, bitorder="little").view("<u8").ravel()


def fingerprints(docs: DataFrame, width: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint of the whole text as a signed number."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            hashes, owners = run_hashes(*text_bytes(part.column("text")), width)
            found = fingerprints_of(hashes, owners, part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "print"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, f"doc_id {kind}, print long")


def sections_for(count: int) -> int:
    """How many sections give tiles of about ``TILE`` fingerprints where bits are evenly set."""
    for sections in range(1, MOST_SECTIONS):
        # A section's count varies by the root of a quarter of its bits; this many counts are common.
        common = (2 * np.pi * np.e * 16 / sections) ** (sections / 2)
        if count <= TILE * common:
            return sections
    return MOST_SECTIONS


def tile_number(sections: int, radius: int) -> Column:
    """The counts of set bits in each section as one number, with room for ``radius`` more or fewer."""
    total = F.lit(0).cast("long")
    for k in range(sections):
        low, high = 64 * k // sections, 64 * (k + 1) // sections
        mask = int(np.uint64((1 << high) - (1 << low)).astype(np.int64))
        count = F.bit_count(F.col("print").bitwiseAND(F.lit(mask))).cast("long") + radius
        total = total + F.shiftleft(count, DIGIT * k)
    return total


def steps_within(sections: int, radius: int) -> list[int]:
    """What to add to a tile's number to reach the tiles within ``radius``, each pair from one side only."""
    steps = []
    ranges = [range(-radius, radius + 1)] * min(sections, 4)
    for low in product(*ranges):
        left = radius - sum(map(abs, low))
        if left < 0:
            continue
        rest = product(*[range(-left, left + 1)] * (sections - len(low)))
        steps += [sum(d << DIGIT * k for k, d in enumerate(low + high)) for high in rest if sum(map(abs, high)) <= left]
    return sorted(s for s in steps if s >= 0)


def spanning_links(top: np.ndarray, one: np.ndarray, two: np.ndarray) -> Iterator[tuple[int, int]]:
    """Of the links ``one[k]``, ``two[k]``, enough to connect all that they connect.

    ``top`` has a number for each member of what is connected already, and is updated."""
    while True:
        a, b = top[one], top[two]
        open_links = np.flatnonzero(a != b)
        if not len(open_links):
            return
        high, low = np.maximum(a, b)[open_links], np.minimum(a, b)[open_links]
        highs, first = np.unique(high, return_index=True)
        parent = np.arange(len(top))
        parent[highs] = low[first]
        # Parents are smaller, so following them ends.
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        top[:] = parent[top]
        yield from zip(one[open_links[first]].tolist(), two[open_links[first]].tolist())


def compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of two tiles, or within one if both are the same."""
    top = np.arange(len(left) + len(right))
    found: list[tuple[int, int]] = []
    rows = max(1, COMPARED // max(len(right), 1))
    for at in range(0, len(left), rows):
        near = np.bitwise_count(left[at:at + rows, None] ^ right) <= radius
        if near.any():
            one, two = np.nonzero(near)
            found += spanning_links(top, one + at, two + len(left))
    both = np.concatenate((left, right))
    pairs = np.array(found, np.int64).reshape(-1, 2)
    a, b = both[pairs[:, 0]], both[pairs[:, 1]]
    return a[a != b], b[a != b]


def near_fingerprints(prints: DataFrame, radius: int, work: WorkTables) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct ``prints`` at most ``radius`` bits apart."""
    sections = sections_for(prints.count())
    placed = prints.select("print", tile_number(sections, radius).alias("tile"))
    sizes = placed.groupBy("tile").agg(F.ceil(F.count("*") / FULL_TILE).cast("int").alias("parts"))
    placed = placed.join(sizes, "tile").select("tile", F.pmod(F.xxhash64("print"), "parts").cast("int").alias("part"), "print")
    tiles = work.keep(placed.groupBy("tile", "part").agg(F.collect_list("print").alias("prints")), "tiles")

    # Pairs are found by number alone; only then do the fingerprints join them.
    numbers = tiles.select("tile", "part")
    reach = F.explode(F.array(*map(F.lit, steps_within(sections, radius))).cast("array<long>"))
    left = numbers.select(F.col("tile").alias("tile_a"), F.col("part").alias("part_a"), reach.alias("step")).withColumn("tile_b", F.col("tile_a") + F.col("step"))
    right = numbers.select(F.col("tile").alias("tile_b"), F.col("part").alias("part_b"))
    pairs = work.keep(left.join(right, "tile_b").where("step > 0 OR part_a <= part_b").drop("step"), "tile-pairs")

    def side(name: str) -> DataFrame:
        return tiles.select(F.col("tile").alias(f"tile_{name}"), F.col("part").alias(f"part_{name}"), F.col("prints").alias(f"prints_{name}"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in ("prints_a", "prints_b")]
            values = [c.values.to_numpy().view(np.uint64) for c in columns]
            edges = [c.offsets.to_numpy() for c in columns]
            for k in range(batch.num_rows):
                a, b = compare_tiles(*(v[e[k]:e[k + 1]] for v, e in zip(values, edges)), radius)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    joined = pairs.join(side("a"), ["tile_a", "part_a"]).join(side("b"), ["tile_b", "part_b"])
    return joined.select("prints_a", "prints_b").mapInArrow(compare, "a long, b long")


def simhash_groups(docs: DataFrame, width: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that can be reached over links, its own included.

    Words are runs without ASCII white space, ASCII letters in lower case. A text of fewer
    than ``width`` words is one run; null, empty and blank texts have fingerprint 0 and are
    linked like any other. Repeated rows are each returned. Rows without id are linked too,
    but lend no id to their component. Other columns are ignored. An empty table gives no rows."""
    work = WorkTables(docs.sparkSession, "simhash")
    found = work.keep(fingerprints(docs, width, id_col, text_col), "prints")
    classes = work.keep(found.groupBy("print").agg(F.min("doc_id").alias("id")), "classes")
    links = work.keep(near_fingerprints(classes.select("print"), radius, work), "links")
    joined = work.keep(components(links, work, "components").withColumnRenamed("id", "print").join(classes, "print"), "joined")
    lowest = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    linked = joined.join(lowest, "component").select("print", "component_id")
    named = work.keep(classes.join(linked, "print", "left").select("print", F.coalesce("component_id", "id").alias("component_id")), "named")
    return found.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
