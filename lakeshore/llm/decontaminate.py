"""Finding benchmark questions and answers inside documents.

Every run of ``window`` words of a benchmark item becomes a pattern of one
Aho-Corasick automaton. It reads words by number, not by letter, so it stays small. Words
are those of the normal form (ASCII letters in lower case, marks left out). Each text is
scanned once, however many items there are, and word positions lead back to offsets in
the original text.

Most runs of five words in a document are in no benchmark item, and then no pattern covers
them. The automaton only reads the words that lie in a run some item has.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.terms import with_rows
from lakeshore.llm.text import WordHasher, Words, byte_set, mix, slices, split_words, text_bytes

# Words are runs of ASCII letters, digits and all characters beyond ASCII.
NOT_IN_WORDS = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Benchmark words behind one automaton, which has at most ``window`` nodes for each: about 300 MB
# for a window of ten. A larger benchmark is matched in parts.
AUTOMATON_WORDS = 400_000


def run_hashes(numbers: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` word numbers from each one on."""
    return WordHasher.runs(mix(numbers.astype(np.uint64)), size)


# Words of the runs by which the text to read is chosen.
RUN = 5


@dataclass
class Patterns:
    """The windows of benchmark items as sequences of word numbers; 0 is any other word.

    ``runs`` has the sorted hashes of the items' runs of ``RUN`` words, and those of shorter
    items as a whole, by number of words."""

    words: pa.Array
    runs: dict[int, np.ndarray]
    automaton: ahocorasick.Automaton

    @classmethod
    def of(cls, items: list[tuple[int, str]], window: int) -> Patterns | None:
        split = split_words(*text_bytes(pa.array([text for _, text in items], pa.string())), NOT_IN_WORDS)
        if not len(split.starts):
            return None
        coded = split.strings().dictionary_encode()
        numbers = coded.indices.to_numpy().astype(np.int64) + 1
        found: dict[tuple, tuple] = {}
        for (item, _), low, high in zip(items, split.bounds[:-1].tolist(), split.bounds[1:].tolist()):
            own = tuple(numbers[low:high].tolist())
            size = min(window, len(own))
            for pattern in {own[k:k + size] for k in range(len(own) - size + 1)} if own else ():
                found[pattern] = (*found.get(pattern, ()), item)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for pattern, owners in found.items():
            automaton.add_word(pattern, (len(pattern), owners))
        automaton.make_automaton()
        sizes = np.minimum(split.count, min(RUN, window))[split.document]
        runs = {}
        for size in np.unique(sizes).tolist():
            begins = np.flatnonzero((sizes == size) & (np.arange(len(sizes)) + size <= split.bounds[1:][split.document]))
            runs[size] = np.unique(run_hashes(numbers, size)[begins])
        return cls(coded.dictionary, runs, automaton)

    def matches(self, words: Words) -> Iterator[tuple[int, int, tuple]]:
        """For each pattern found: its last word, its length and its items."""
        coded = words.strings().dictionary_encode()
        numbers = (pc.fill_null(pc.index_in(coded.dictionary, self.words), -1).to_numpy().astype(np.int64) + 1)[coded.indices.to_numpy()]
        depth = np.zeros(len(numbers) + 1, np.int64)
        for size, known in self.runs.items():
            hashes = run_hashes(numbers, size)
            found = np.flatnonzero(known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes)
            depth[found] += 1
            depth[found + size] -= 1
        near = np.cumsum(depth[:-1]) > 0
        read = np.flatnonzero(near)
        if len(read):
            # A gap in the words read, or the end of a document, is a 0.
            breaks = np.flatnonzero((np.diff(read) > 1) | (np.diff(words.document[read]) > 0)) + 1
            sequence, place = np.insert(numbers[read], breaks, 0), np.insert(read, breaks, -1)
            for end, (size, items) in self.automaton.iter(tuple(sequence.tolist())):
                yield int(place[end]), size, items


def scan(docs: DataFrame, items: list[tuple[int, str]], window: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``hits`` (numbers of hit words), ``spans`` (byte ranges of
    the original text) and ``items`` (numbers of found items) of every row of ``docs``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Python processes outlive a task: the patterns are built once in each and kept beside the items.
    shared = docs.sparkSession.sparkContext.broadcast({"items": items})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        if "patterns" not in held:
            held["patterns"] = Patterns.of(held["items"], window)
        patterns = held["patterns"]
        for part in slices(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            words = split_words(data, offsets, NOT_IN_WORDS)
            n = part.num_rows
            hits: list[list[int]] = [[] for _ in range(n)]
            spans: list[list[dict]] = [[] for _ in range(n)]
            items_of: list[list[int]] = [[] for _ in range(n)]
            matches = list(patterns.matches(words)) if patterns and len(words.starts) else []
            if matches:
                last = np.array([m[0] for m in matches])
                owner = np.searchsorted(words.bounds, last, "right") - 1
                depth = np.zeros(len(words.starts) + 1, np.int64)
                seen: dict[int, set[int]] = defaultdict(set)
                for doc, (k, size, numbers) in zip(owner.tolist(), matches):
                    depth[k - size + 1] += 1
                    depth[k + 1] -= 1
                    seen[doc].update(numbers)
                hit = np.cumsum(depth[:-1]) > 0
                sizes = words.sizes
                for doc, numbers in seen.items():
                    low, high = int(words.bounds[doc]), int(words.bounds[doc + 1])
                    own = np.flatnonzero(hit[low:high])
                    runs = np.split(own, np.flatnonzero(np.diff(own) > 1) + 1)
                    hits[doc] = own.tolist()
                    spans[doc] = [
                        {"start": int(words.origin[low + r[0]] - offsets[doc]), "end": int(words.origin[low + r[-1]] + sizes[low + r[-1]] - offsets[doc])}
                        for r in runs
                    ]
                    items_of[doc] = sorted(numbers)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(words.count.astype(np.int64)),
                    pa.array(hits, pa.list_(pa.int32())),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(items_of, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_words", "hits", "spans", "items"],
            )

    return docs.mapInArrow(run, f"doc_id {kind}, n_words long, hits array<int>, spans array<struct<start:long,end:long>>, items array<long>")


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    automaton_words: int = AUTOMATON_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside any benchmark
    window), ``spans`` (hit byte ranges of the original text), ``item_ids`` (items found,
    as sorted text) and ``contaminated``.

    A benchmark item of fewer than ``window`` words is one window. Null texts, and texts
    without words, match nothing. Repeated documents each give a row; repeated items count
    once. Other columns are ignored. A benchmark without text leaves every document clean.
    If the benchmark exceeds ``automaton_words``, ``docs`` must be read from files, as it is
    read more than once."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    questions = benchmark.where("text IS NOT NULL AND item_id IS NOT NULL").select("item_id", "text").distinct()
    size = questions.agg(F.coalesce(F.sum(F.regexp_count("text", F.lit(WORD))), F.lit(0))).first()[0]
    parts = size // automaton_words + 1
    if parts > 1:
        # What the parts find in a row is put together by its number: ids may repeat or be missing.
        texts = with_rows(texts).select(F.struct("row", "doc_id").alias("doc_id"), "text")
    found = None
    for part in range(parts):
        share = questions.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        one = scan(texts, [tuple(r) for r in share.collect()], window)
        found = one if found is None else found.unionByName(one)
    if parts > 1:
        found = found.groupBy("doc_id", "n_words").agg(
            F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        ).withColumn("doc_id", F.col("doc_id.doc_id"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        "spans",
        F.array_sort(F.transform("items", lambda x: x.cast("string"))).alias("item_ids"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold any benchmark window.

    Documents are told apart by their text, so ids may repeat or be missing."""
    digest = F.sha2("text", 256)
    found = benchmark_hits(docs.select(digest.alias("digest"), "text"), benchmark, window, id_col="digest")
    keyed = docs.select(F.coalesce(digest, F.lit("")).alias("doc_id"), F.struct("*").alias("doc"))
    return keyed.join(found.where("contaminated").select("doc_id").distinct(), "doc_id", "left_anti").select("doc.*")
