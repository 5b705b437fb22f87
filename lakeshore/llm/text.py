"""Whole columns of text as bytes: splitting into words, hashing words and word runs.

The functions here run inside tasks, on the Arrow batches that Spark hands over.
They work on the UTF-8 bytes of many documents at once, so their cost is a few
numpy passes over the text and never a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once inside a task; longer documents form a slice of their own.
SLICE_BYTES = 2 << 20

_ODD = 0x9E3779B97F4A7C15
_ODD_INVERSE = pow(_ODD, -1, 1 << 64)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the bytes in the given inclusive ranges."""
    flags = np.zeros(256, bool)
    for low, high in ranges:
        flags[low:high + 1] = True
    return flags


# ASCII white space: blank, and tab to carriage return.
WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null is empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.type != pa.string():
        column = column.cast(pa.string())
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``size`` bytes of text in each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
            end = max(end, start + 1)
            yield batch.slice(start, end - start)
            start = end


@dataclass
class Words:
    """The words of a slice of documents, ASCII letters in lower case.

    ``letters`` holds the words' bytes back to back, ``starts`` where each word
    begins there, ``origin`` where it begins in the documents' bytes, and
    ``bounds[i]:bounds[i + 1]`` are the words of document ``i``."""

    letters: np.ndarray
    starts: np.ndarray
    origin: np.ndarray
    bounds: np.ndarray

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.letters))

    @property
    def document(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.count)

    def strings(self) -> pa.Array:
        """The words as an Arrow column over the same bytes."""
        ends = np.append(self.starts, len(self.letters)).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(self.starts), [None, pa.py_buffer(ends), pa.py_buffer(self.letters)])


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Words:
    """Words are the longest runs of bytes outside ``separators``; none crosses documents."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    begins[first] = inside[first]
    origin = np.flatnonzero(begins)
    return Words(lower[data[inside]], np.flatnonzero(begins[inside]), origin, np.searchsorted(origin, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """64-bit hashes of words, and of runs of words.

    A word's hash is a polynomial in its bytes. Powers are taken along the whole
    slice and shifted back by the inverse power, so no word needs its own pass."""

    def __init__(self) -> None:
        self.powers = np.ones(1, np.uint64)
        self.inverses = np.ones(1, np.uint64)
        self.codes = mix(np.arange(1, 257, dtype=np.uint64))

    def _grow(self, size: int) -> None:
        if size > len(self.powers):
            size = max(size, 2 * len(self.powers))
            for name, factor in (("powers", _ODD), ("inverses", _ODD_INVERSE)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def words(self, words: Words) -> np.ndarray:
        if not len(words.starts):
            return np.zeros(0, np.uint64)
        self._grow(len(words.letters))
        terms = self.codes[words.letters] * self.powers[:len(words.letters)]
        return mix(np.add.reduceat(terms, words.starts) * self.inverses[words.starts])

    @staticmethod
    def runs(hashes: np.ndarray, length: int) -> np.ndarray:
        """Hash of the ``length`` words from each word on; shorter by ``length - 1``."""
        total = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
        for k in range(length):
            total = total * np.uint64(_ODD) + hashes[k:k + len(total)]
        return mix(total)
