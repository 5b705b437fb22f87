"""Language identification by known words first, then by ever shorter letter groups.

Words are scored by their log frequency in each language. A word that the model
doesn't know is scored by its letter groups of five; if none of these is known, by
those of four, and so on down to single letters. A text's language is the one with
the highest sum.

Learning counts words of all labelled documents in Spark, and letter groups over all of
these words: where a script has no blanks, hardly any word repeats, but its letter groups
do. The model keeps words and groups above a share of their language's total, so it has at
most ``1 / share`` entries per language and length, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lakeshore.llm.tables import WorkTables
from lakeshore.llm.text import byte_set, slices, split_words, text_bytes

# Words are runs of ASCII letters and characters beyond ASCII; the latter are checked later.
NOT_LETTERS = byte_set((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

UNKNOWN = "und"
LONGEST_GROUP = 5

# Text identified at once in a task.
READ_BYTES = 4 << 20


def letter_keys(letters: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit number for the group of ``size`` letters from each place on."""
    keys = np.full(len(at), size, np.uint64)
    for k in range(size):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + letters[at + k]
    return keys


def padded_letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words, each with a blank on either side, and how many each has."""
    padded = [f" {w} " for w in words]
    return np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32), np.array([len(w) for w in padded], np.int64)


@dataclass
class LanguageModel:
    """Log frequencies by language (columns) of words, and of letter groups by length.

    ``groups`` has the sorted keys and the scores for each length from one on."""

    languages: list[str]
    words: pa.Array
    word_scores: np.ndarray
    groups: list[tuple[np.ndarray, np.ndarray]]
    floor: np.ndarray

    def unseen(self, words: list[str]) -> np.ndarray:
        """Scores of words that aren't known: the mean over their longest known letter groups."""
        letters, sizes = padded_letters(words)
        owner, ends = np.repeat(np.arange(len(words)), sizes), np.repeat(np.cumsum(sizes), sizes)
        scores = np.tile(self.floor, (len(words), 1))
        waiting = np.ones(len(words), bool)
        for size in range(len(self.groups), 0, -1):
            keys, known = self.groups[size - 1]
            at = np.flatnonzero(waiting[owner] & (np.arange(len(letters)) + size <= ends))
            if not len(at) or not len(keys):
                continue
            wanted = letter_keys(letters, at, size)
            place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            here = keys[place] == wanted
            own, place = owner[at[here]], place[here]
            counts = np.bincount(own, minlength=len(words))
            found = counts > 0
            for k in range(scores.shape[1]):
                scores[found, k] = (np.bincount(own, known[place, k], minlength=len(words)) / np.maximum(counts, 1))[found]
            waiting &= ~found
        return scores


def distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words in lower case that have a letter; then word, row and count of each pair."""
    words = split_words(data, offsets, NOT_LETTERS)
    if not len(words.starts):
        return [], *np.zeros((3, 0), np.int64)
    coded = words.strings().dictionary_encode()
    rows = len(offsets) - 1
    pairs, counts = np.unique(coded.indices.to_numpy().astype(np.int64) * rows + words.document, return_counts=True)
    codes, at = pairs // rows, pairs % rows
    texts = pc.utf8_lower(coded.dictionary.cast(pa.string()))
    lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
    here = lettered[codes]
    return texts.to_pylist(), codes[here], at[here], counts[here]


def count_words(docs: DataFrame, label: str) -> DataFrame:
    """``language``, ``word`` and ``n`` over the documents that have a label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", READ_BYTES):
            texts, codes, rows, counts = distinct_words(*text_bytes(part.column("text")))
            labels = part.column("language").dictionary_encode()
            width = max(len(labels.dictionary), 1)
            keys = codes * width + labels.indices.to_numpy()[rows]
            pairs, places = np.unique(keys, return_inverse=True)
            totals = np.bincount(places, counts, minlength=len(pairs)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [labels.dictionary.take(pa.array(pairs % width)), pa.array(texts, pa.string()).take(pa.array(pairs // width)), pa.array(totals)],
                ["language", "word", "n"],
            )

    labelled = docs.where(F.col(label).isNotNull()).select(F.col(label).alias("language"), "text")
    return labelled.mapInArrow(run, "language string, word string, n long").groupBy("language", "word").agg(F.sum("n").alias("n"))


def groups_of(words: list[str], languages: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, list[str], np.ndarray]]:
    """For each length up to ``LONGEST_GROUP``: language, letters and count of the words' letter groups."""
    letters, sizes = padded_letters(words)
    ends = np.repeat(np.cumsum(sizes), sizes)
    weights = np.repeat(counts, sizes)
    codes = np.unique(letters, return_inverse=True)[1]
    width = int(codes.max(initial=0)) + 1
    # A group is numbered by its language and letters: by the number of all but its last letter, and that one.
    at, numbers = np.arange(len(letters)), np.repeat(languages, sizes)
    for size in range(1, LONGEST_GROUP + 1):
        inside = at + size <= ends[at]
        at, numbers = at[inside], numbers[inside]
        _, first, numbers = np.unique(numbers * width + codes[at + size - 1], return_index=True, return_inverse=True)
        totals = np.bincount(numbers, weights[at], minlength=len(first)).astype(np.int64)
        places = at[first]
        texts = np.ascontiguousarray(letters[places[:, None] + np.arange(size)]).view(f"<U{size}").ravel().tolist()
        yield np.repeat(languages, sizes)[places], texts, totals


def count_groups(words: DataFrame) -> DataFrame:
    """``language``, ``size``, ``letters`` and ``n`` over all ``words``, as often as they occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "word"):
            names = part.column("language").dictionary_encode()
            found = groups_of(part.column("word").to_pylist(), names.indices.to_numpy().astype(np.int64), part.column("n").to_numpy())
            for size, (languages, texts, totals) in enumerate(found, 1):
                yield pa.RecordBatch.from_arrays(
                    [names.dictionary.take(pa.array(languages)), pa.array(np.full(len(texts), size, np.int32)), pa.array(texts, pa.string()), pa.array(totals)],
                    ["language", "size", "letters", "n"],
                )

    found = words.select("language", "word", "n").mapInArrow(run, "language string, size int, letters string, n long")
    return found.where("letters <> ' '").groupBy("language", "size", "letters").agg(F.sum("n").alias("n"))


def above_share(counts: DataFrame, totals: DataFrame, keys: list[str], share: float) -> DataFrame:
    """Rows that make up at least ``share`` of their total: at most ``1 / share`` for each of ``keys``."""
    return counts.join(F.broadcast(totals), keys).where(F.col("n") >= share * F.col("total")).drop("total")


def log_shares(rows: list[tuple[str, str, int]], totals: dict[str, int], languages: list[str]) -> tuple[list[str], np.ndarray]:
    """The distinct texts of ``rows`` (language, text, count) and their smoothed log frequencies."""
    column = {x: k for k, x in enumerate(languages)}
    table: dict[str, np.ndarray] = {}
    for language, text, n in rows:
        table.setdefault(text, np.zeros(len(languages)))[column[language]] = n
    every = np.array(list(table.values())).reshape(-1, len(languages))
    whole = np.array([totals.get(x, 0) for x in languages])
    return list(table), np.log((every + 0.5) / (whole + 0.5 * max(len(table), 1)))


def learn_languages(docs: DataFrame, label: str = "lang", text_col: str = "text", share: float = 2e-5) -> LanguageModel:
    """Learn from every document of ``docs`` that has a label.

    Letter groups are learnt from all words and weighted by how often they occur. ``share``
    bounds the model: 50,000 words, and as many groups of each length, per language by
    default. Every label with a letter in any of its documents is a language. Labels are
    assumed to be a short list, as languages are."""
    work = WorkTables(docs.sparkSession, "language-id")
    counts = work.keep(count_words(docs.withColumn("text", F.col(text_col)), label), "words")
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    whole = {r.language: r.total for r in totals.collect()}
    languages = sorted(whole)
    if not languages:
        return LanguageModel([], pa.array([], pa.string()), np.zeros((0, 0)), [], np.zeros(0))
    frequent = above_share(counts, totals, ["language"], share).select("language", "word", "n").collect()
    words, scores = log_shares(frequent, whole, languages)

    letters = work.keep(count_groups(counts), "groups")
    totals = letters.groupBy("language", "size").agg(F.sum("n").alias("total"))
    sums = totals.collect()
    rows = above_share(letters, totals, ["language", "size"], share).select("size", "language", "letters", "n").collect()
    groups = []
    for size in range(1, LONGEST_GROUP + 1):
        texts, logs = log_shares([r[1:] for r in rows if r[0] == size], {r.language: r.total for r in sums if r["size"] == size}, languages)
        spelt = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        keys = letter_keys(spelt, np.arange(len(texts)) * size, size)
        order = np.argsort(keys)
        groups.append((keys[order], logs[order]))
    lowest = np.log(0.5 / (max(whole.values()) + 0.5 * max(len(words), 1)))
    return LanguageModel(languages, pa.array(words, pa.string()), scores, groups, np.full(len(languages), lowest))


class Identifier:
    """Languages of whole columns of text, by a model that every task has a copy of."""

    def __init__(self, spark: SparkSession, model: LanguageModel) -> None:
        # Plain arrays: tasks needn't have this package to read them.
        self.shared = spark.sparkContext.broadcast((model.languages, model.words, model.word_scores, model.groups, model.floor))

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The language of each text, and its share of the probability."""
        model = LanguageModel(*self.shared.value)
        n, width = len(texts), len(model.languages)
        words, codes, rows, counts = distinct_words(*text_bytes(texts))
        sums, total = np.zeros((width, n)), np.bincount(rows, counts, minlength=n)
        if not len(codes) or not width:
            return np.full(n, UNKNOWN, object), np.zeros(n)
        place = pc.fill_null(pc.index_in(pa.array(words, pa.string()), model.words), -1).to_numpy()
        scores = model.word_scores[np.maximum(place, 0)]
        new = np.intersect1d(np.flatnonzero(place < 0), codes)
        scores[new] = model.unseen([words[k] for k in new])
        for k in range(width):
            sums[k] = np.bincount(rows, scores[codes, k] * counts, minlength=n)
        # Words of a text aren't independent: its evidence grows with the root of their number.
        spread = np.exp((sums - sums.max(axis=0)) / np.sqrt(np.maximum(total, 1)))
        names = np.where(total > 0, np.array(model.languages, object)[sums.argmax(axis=0)], UNKNOWN)
        return names, np.where(total > 0, 1 / spread.sum(axis=0), 0.0)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred`` and ``score``, the chosen language's
    share of the probability (each word weighing less the longer the text is).

    Only the text is looked at. Texts that are null or without letters are ``und`` with
    score 0, as is every text if the model has learnt nothing. Equal sums go to the
    language that sorts first. Repeated rows, and rows without id, are each returned. Other
    columns are ignored. An empty table gives no rows."""
    schema = StructType([StructField("doc_id", docs.schema[id_col].dataType), StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    identifier = Identifier(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", READ_BYTES):
            names, score = identifier.predict(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def fold(id_col: str, folds: int) -> Column:
    """The part of the documents, from 0 to ``folds - 1``, that an id belongs to."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def in_languages(docs: DataFrame, model: LanguageModel, languages: Sequence[str] | None = None, least_score: float = 0.0) -> DataFrame:
    """``docs`` whose text is in one of ``languages`` (any known one by default), with at least
    ``least_score``.

    Texts without a letter are in no language. Rows are judged one by one, so ids may repeat
    or be missing, and each row passes through Python once."""
    identifier = Identifier(docs.sparkSession, model)
    wanted = list(model.languages if languages is None else languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", READ_BYTES):
            names, score = identifier.predict(part.column("text"))
            yield part.filter(pa.array(np.isin(names.astype(str), wanted) & (score >= least_score)))

    return docs.mapInArrow(run, docs.schema)
