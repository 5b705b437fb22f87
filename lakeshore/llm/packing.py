"""Packing tokenised documents into sequences of fixed length.

Documents of equal length are interchangeable, so packing is decided on the number
of pieces of each length: a table of at most ``limit`` numbers, however large the
corpus. The result is a list of patterns ("this many sequences hold one piece of 700
tokens, then one of 324"). Pieces then take their places by rank within their length.

A pattern is filled greedily, longest piece first. If a gap remains, its smallest
piece is taken out again and replaced by the two unpacked pieces that fit the grown
gap most tightly, if they fill it better.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeshore.llm.tables import WorkTables
from lakeshore.llm.text import slices

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces are ranked in buckets, each within its own task: at least so many buckets, and more
# where they would hold more than so many pieces on average.
RANK_BUCKETS, BUCKET_PIECES = 256, 1 << 22


class ByteBpe:
    """The token ids of a byte-level BPE tokenizer file.

    The file's vocabulary and special tokens are run by tiktoken, which gives the
    same ids as the tokenizers library several times faster. Runs of characters too
    long for its pattern matcher go to the tokenizers library."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as fh:
            text = fh.read()
        spec = json.loads(text)
        self.slow = Tokenizer.from_str(text)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # Printable stand-ins for the 256 bytes, as byte-level vocabularies write them.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain}
        byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(plain))}
        ranks = {bytes(byte_of[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> np.ndarray:
        try:
            return np.array(self.fast.encode(text, allowed_special="all"), np.uint32)
        except BaseException as error:
            if isinstance(error, (KeyboardInterrupt, SystemExit, MemoryError)):
                raise
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    limit: int = 1024,
    end_id: int = 2,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each document's token ids and ``end_id``, cut into pieces of at most ``limit``.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for,
    ``ids``. Only the first piece of a cut document can be shorter than ``limit``. Null
    text counts as empty: one piece holding ``end_id``. Repeated rows, and rows without id, each
    give their own pieces. Other columns are ignored. An empty table gives no rows."""
    kind = docs.schema[id_col].dataType.simpleString()
    with open(tokenizer_path, "rb") as fh:
        shared = docs.sparkSession.sparkContext.broadcast(fh.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tempfile

        with tempfile.NamedTemporaryFile(suffix=".json") as file:
            file.write(shared.value)
            file.flush()
            bpe = ByteBpe(file.name)
        for part in slices(batches, "text"):
            rows, piece, start, length, crc, ids = [], [], [], [], [], []
            for row, text in enumerate(part.column("text").to_pylist()):
                own = np.append(bpe.ids(text or ""), np.uint32(end_id)).astype("<u4")
                cuts = [0, *range(len(own) % limit or limit, len(own), limit), len(own)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(own[a:b].tobytes()))
                    if with_ids:
                        ids.append(own[a:b].astype(np.int32))
            columns = [part.column("doc_id").take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def best_pair(left: np.ndarray, gap: int) -> tuple[int, int] | None:
    """The two unpacked lengths with the largest sum that fits ``gap``."""
    there = np.flatnonzero(left[:gap])
    if not len(there):
        return None
    best, found = 0, None
    # For each length, the longest other one that still fits beside it.
    other = np.searchsorted(there, gap - there, "right") - 1
    for a, k in zip(there.tolist(), other.tolist()):
        if k >= 0 and there[k] == a and left[a] < 2:
            k -= 1
        if k >= 0 and a + there[k] > best:
            best, found = a + int(there[k]), (a, int(there[k]))
            if best == gap:
                break
    return found


def plan_sequences(counts: np.ndarray, limit: int) -> list[tuple[int, list[int]]]:
    """``counts[n]`` pieces of each length ``n`` as patterns: how many sequences, and the
    lengths that each of them holds. Every piece is in exactly one sequence."""
    left = counts.copy()
    plan = []
    longest = limit
    while True:
        while longest and not left[longest]:
            longest -= 1
        if not longest:
            return plan
        held, gap = [longest], limit - longest
        left[longest] -= 1
        while gap:
            fits = np.flatnonzero(left[:gap + 1])
            if not len(fits):
                break
            held.append(int(fits[-1]))
            gap -= held[-1]
            left[held[-1]] -= 1
        if gap and len(held) > 1:
            pair = best_pair(left, gap + held[-1])
            if pair and sum(pair) > held[-1]:
                gap -= sum(pair) - held[-1]
                left[held.pop()] += 1
                held += pair
                for n in pair:
                    left[n] -= 1
        need = np.bincount(held, minlength=limit + 1)
        used = need > 0
        more = int((left[used] // need[used]).min())
        left -= more * need
        plan.append((more + 1, held))


def places(plan: list[tuple[int, list[int]]], limit: int) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length: from which rank on pieces go to which first sequence and offset."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    taken = np.zeros(limit + 1, np.int64)
    sequence = 0
    for times, held in plan:
        offset = 0
        for n in held:
            found.setdefault(n, []).append((int(taken[n]), sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    return {n: tuple(np.array(x, np.int64) for x in zip(*rows)) for n, rows in found.items()}


def pack(pieces: DataFrame, limit: int = 1024) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each piece lies.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``limit``. Sequences
    have no gaps and hold at most ``limit`` tokens. Pieces may repeat, or have no ``doc_id``: each
    row gets a place of its own. No pieces give no rows."""
    spark = pieces.sparkSession
    work = WorkTables(spark, "packing")
    pieces = work.keep(pieces, "pieces")
    buckets = max(RANK_BUCKETS, -(-pieces.count() // BUCKET_PIECES))
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)).cast("int"))
    # At most one number for each bucket and length.
    table = np.zeros((buckets, limit + 1), np.int64)
    counts = pieces.groupBy("bucket", "length").agg(F.count("*").alias("n")).toArrow()
    table[counts.column("bucket").to_numpy(), counts.column("length").to_numpy()] = counts.column("n").to_numpy()
    before = np.cumsum(table, axis=0) - table
    shared = spark.sparkContext.broadcast((before, places(plan_sequences(table.sum(axis=0), limit), limit)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, place = shared.value
        seen: dict[tuple[int, int], int] = {}
        for batch in batches:
            length = batch.column("length").to_numpy()
            buckets = batch.column("bucket").to_numpy()
            sequence, offset = np.empty((2, len(length)), np.int64)
            order = np.lexsort((length, buckets))
            edge = np.flatnonzero((np.diff(length[order]) != 0) | (np.diff(buckets[order]) != 0)) + 1
            for rows in np.split(order, edge) if len(order) else []:
                key = int(buckets[rows[0]]), int(length[rows[0]])
                first = seen.get(key, 0)
                seen[key] = first + len(rows)
                ranks = before[key] + first + np.arange(len(rows))
                since, sequences, offsets = place[key[1]]
                k = np.searchsorted(since, ranks, "right") - 1
                sequence[rows] = sequences[k] + ranks - since[k]
                offset[rows] = offsets[k]
            kept = batch.drop_columns(["bucket"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), pa.array(offset)], [*kept.schema.names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != "bucket")
    # A bucket's rows meet in one task, in a fixed order: a task that runs again gives the same ranks.
    dealt = pieces.repartition("bucket").sortWithinPartitions("bucket", "doc_id", "piece")
    return dealt.mapInArrow(run, schema + ", sequence_id long, offset long")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
