"""Grading documents by ordinal regression on graded ratings.

Ratings have an order but no distances: toxic, poor, good. One weight vector over hashed
text features places a document on a line, and ordered thresholds cut the line into
grades: ``P(grade > k) = sigmoid(score - threshold_k)``. All grades share the weights, so
ratings of every grade inform every threshold. The model gives the expected grade and the
probability of reaching a chosen grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.text import WordHasher, byte_set, slices, split_words, text_bytes

FEATURES = 1 << 20
# How many standard errors the mean grade of a feature's documents must lie off the mean.
# Without this, rare words would learn their own few documents by heart.
TELLING = 4
# Words keep their marks: rows of "|" or "###" tell as much as words do.
BLANKS = byte_set((0x00, 0x20))
# Letters, digits and all characters beyond ASCII.
MARKS = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


@dataclass
class Features:
    """Hashed features of a slice of documents: numbers and values, row after row."""

    columns: np.ndarray
    values: np.ndarray
    rows: np.ndarray
    count: int

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], minlength=self.count)


def text_features(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher) -> Features:
    """Distinct words without marks, shares of marks and of repetition, and the text's length.

    A word counts once however often it occurs, with a weight that doesn't depend on the
    text's length: one toxic word in a long text is still seen."""
    n = len(offsets) - 1
    words = split_words(data, offsets, MARKS)
    hashes = hasher.words(words) % np.uint64(FEATURES - 64)
    pairs = np.unique(words.document.astype(np.uint64) * np.uint64(FEATURES) + hashes + np.uint64(64)).astype(np.int64)
    rows, columns = pairs // FEATURES, pairs % FEATURES
    raw = split_words(data, offsets, BLANKS)
    sizes = np.maximum(np.diff(offsets), 1)
    marks = np.diff(np.concatenate(([0], np.cumsum(MARKS[data] & ~BLANKS[data])))[offsets]) / sizes
    distinct = np.bincount(rows, minlength=n) / np.maximum(words.count, 1)
    mean_size = np.diff(np.concatenate(([0], np.cumsum(~BLANKS[data])))[offsets]) / np.maximum(raw.count, 1)
    # Each measure is put in one of 16 steps.
    steps = [np.clip(marks * 60, 0, 15), np.clip(distinct * 15, 0, 15), np.clip(np.log2(words.count + 1), 0, 15), np.clip(mean_size, 0, 15)]
    dense = np.concatenate([16 * k + s.astype(np.int64) for k, s in enumerate(steps)])
    return Features(
        np.concatenate((columns, dense)),
        np.ones(len(columns) + len(dense), np.float32),
        np.concatenate((rows, np.tile(np.arange(n), len(steps)))),
        n,
    )


@dataclass
class OrdinalModel:
    """Weights of the features, and the thresholds between grades, in rising order."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """For each score (rows) the probability of a grade above each threshold (columns)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def fit_ordinal(parts: list[tuple[Features, np.ndarray]], grades: int, size: int, steps_taken: int = 4000, rate: float = 0.1, decay: float = 2e-4) -> OrdinalModel:
    """Fit ``size`` weights by gradient steps on one part after the other; rare grades weigh as
    much as common ones.

    Thresholds are a first one and positive steps, so they stay in order."""
    counts = np.bincount(np.concatenate([g for _, g in parts]), minlength=grades)
    balance = counts.sum() / (grades * np.maximum(counts, 1))
    model = OrdinalModel(np.zeros(size), np.linspace(-1, 1, grades - 1))
    first, steps = model.thresholds[0], np.log(np.diff(model.thresholds))
    square = np.full(size, 1e-8)
    for _ in range(-(-steps_taken // len(parts))):
        for features, own in parts:
            scores = features.dot(model.weights)
            # P(grade = k) is a difference of two neighbours; its log's slope is a sum of both.
            up = np.column_stack((np.ones(len(own)), model.above(scores), np.zeros(len(own))))
            here = np.arange(len(own))
            slope = (up[here, own] + up[here, own + 1] - 1) * balance[own]
            gradient = np.bincount(features.columns, slope[features.rows] * features.values, minlength=size) / len(own)
            gradient += decay * model.weights * (gradient != 0)
            square += gradient * gradient
            model.weights -= rate * gradient / np.sqrt(square)
            if grades > 1:
                lower, upper = up[here, own], up[here, own + 1]
                each = np.maximum(lower - upper, 1e-9)
                pull = np.zeros((len(own), grades + 1))
                pull[here, own] += lower * (1 - lower) / each * balance[own]
                pull[here, own + 1] -= upper * (1 - upper) / each * balance[own]
                by_threshold = pull[:, 1:grades].mean(axis=0)
                first -= rate * by_threshold.sum()
                steps -= rate * np.exp(steps) * by_threshold[::-1].cumsum()[::-1][1:]
                model.thresholds = first + np.concatenate(([0], np.cumsum(np.exp(steps))))
    return model


def learn_grades(docs: DataFrame, ratings: DataFrame, grades: int, max_rated: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> OrdinalModel:
    """Fit to at most ``max_rated`` rated documents, drawn by a hash of their id.

    ``ratings`` has ``doc_id`` and ``grade`` from 0 to ``grades - 1``; null and other grades
    are left out. Features are made in the tasks; only they come to the driver, where the
    bound on their documents limits them."""
    rated = ratings.where(F.col("grade").between(0, grades - 1)).select("doc_id", F.col("grade").cast("int").alias("grade")).dropDuplicates(["doc_id"])
    share = max_rated / max(rated.count(), 1)
    drawn = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(drawn, "doc_id").select("text", "grade")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for part in slices(batches, "text"):
            found = text_features(*text_bytes(part.column("text")), hasher)
            order = np.argsort(found.rows, kind="stable")
            ends = np.searchsorted(found.rows[order], np.arange(found.count + 1)).astype(np.int32)
            columns = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.columns[order].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("grade"), columns], ["grade", "columns"])

    rows = texts.mapInArrow(run, "grade int, columns array<int>").toArrow()
    if not rows.num_rows:
        return OrdinalModel(np.zeros(FEATURES), np.linspace(-1, 1, grades - 1))
    # The order of arrival must not matter.
    own, lists = rows.column("grade").to_numpy(), rows.column("columns").combine_chunks()
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sums = np.add.reduceat(lists.flatten().to_numpy().astype(np.int64), lists.offsets.to_numpy()[:-1])
    order = np.random.default_rng(0).permutation(len(own))
    order = np.lexsort((own, sums))[order]
    parts = []
    flat, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    seen = np.maximum(np.bincount(flat, minlength=FEATURES), 1)
    means = np.bincount(flat, np.repeat(own, sizes), minlength=FEATURES) / seen
    telling = np.abs(means - own.mean()) * np.sqrt(seen) >= TELLING * max(own.std(), 1e-9)
    place = np.cumsum(telling) - 1
    for at in range(0, len(order), 512):
        picked = lists.take(pa.array(order[at:at + 512]))
        columns = picked.flatten().to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(len(picked)), np.diff(picked.offsets.to_numpy()))
        columns, owner = place[columns[telling[columns]]], owner[telling[columns]]
        parts.append((Features(columns, np.ones(len(columns)), owner, len(picked)), own[order[at:at + 512]]))
    fitted = fit_ordinal(parts, grades, max(int(telling.sum()), 1))
    weights = np.zeros(FEATURES)
    weights[telling] = fitted.weights[:int(telling.sum())]
    return OrdinalModel(weights, fitted.thresholds)


def grade_documents(docs: DataFrame, model: OrdinalModel, at_least: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``expected_grade``, ``tail_probability`` (that the grade
    is ``at_least`` or more) and ``selected`` (whether that is likelier than not).

    Null text counts as empty and is graded by its length alone. Rows that repeat are
    graded alike; other columns are ignored."""
    kind = docs.schema[id_col].dataType.simpleString()
    # Plain arrays: tasks needn't have this package to read them.
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, model = WordHasher(), OrdinalModel(*shared.value)
        for part in slices(batches, "text"):
            above = model.above(text_features(*text_bytes(part.column("text")), hasher).dot(model.weights))
            tail = above[:, at_least - 1]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(tail), pa.array(tail >= 0.5)],
                ["doc_id", "expected_grade", "tail_probability", "selected"],
            )

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"doc_id {kind}, expected_grade double, tail_probability double, selected boolean")
