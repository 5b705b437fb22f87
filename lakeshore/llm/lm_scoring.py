"""Scoring documents with a recurrent language model learnt from the corpus itself.

The network reads the most frequent short words as symbols of their own. Other words are read
as their form: how they end, how long they are, and whether they go beyond ASCII. It
predicts the form, and within a form a word has its share of the corpus-wide counts. So
the model gives a probability to every word, seen or not, and all of these sum to one.

The counts come from every training document, and the network is trained on every one as
well, in one pass that is divided over the rounds. It is trained by local steps: each task
improves the current network on its own documents, and the results are averaged before the
next round.

A text is split into words twice: to count them, and to write its symbols down as 16-bit
numbers. The rounds and the scoring read only those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.llm.recurrent import END, Network, Shape
from lakeshore.llm.tables import WorkTables
from lakeshore.llm.terms import READ_BYTES, SHARE, SHORT, count_terms, occurrences, term_key, with_rows
from lakeshore.llm.text import WHITE_SPACE, Words, slices, split_words, text_bytes

WORDS, CLASS_WIDTH, HIDDEN = 1024, 32, 24
FORMS = 24

# The learning rate of each round.
RATES = (0.02, 0.01, 0.004)

# Texts that a task reads side by side when it learns, and tokens that it learns from or scores at once.
STREAMS = 256
TASK_TOKENS = 1 << 20
SCORED_TOKENS = 8 << 20


def split_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    words = split_words(data, offsets, WHITE_SPACE)
    return words.strings(), words.document


def forms(words: Words) -> np.ndarray:
    """A number below ``FORMS`` for each word, from its bytes alone."""
    if not len(words.starts):
        return np.zeros(0, np.int64)
    last = words.letters[words.starts + words.sizes - 1]
    ending = np.select([last == ord("."), last == ord(","), (last < 0x61) | (last == 0x7C)], [1, 2, 3], 0)
    size = np.digitize(words.sizes, [5, 9])
    return (ending * 3 + size) * 2 + (np.maximum.reduceat(words.letters, words.starts) >= 0x80)


def symbols_of(terms: pa.Array, own: pa.Array) -> np.ndarray:
    """The symbol of each term: from 1 on for the words of ``own``, then one for each form."""
    place = pc.fill_null(pc.index_in(terms, own), -1).to_numpy()
    letters, starts = text_bytes(terms.cast(pa.string()))
    each = forms(Words(letters, starts[:-1], starts[:-1], starts))
    return np.where(place >= 0, place + 1, len(own) + 1 + each).astype(np.uint16)


def form_totals(counts: DataFrame, own: pa.Array) -> np.ndarray:
    """For each form, the smoothed count of its words that have no symbol of their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare = batch.filter(pc.invert(pc.is_in(batch.column("term"), own)))
            if rare.num_rows:
                each = symbols_of(rare.column("term"), own) - len(own) - 1
                total = np.bincount(each, rare.column("n").to_numpy() + 0.5, minlength=FORMS)
                yield pa.RecordBatch.from_pydict({"form": np.arange(FORMS), "total": total})

    rows = counts.select("term", "n").mapInArrow(run, "form long, total double").groupBy("form").agg(F.sum("total")).collect()
    totals = np.full(FORMS, 0.5)  # a place for words never seen
    for form, total in rows:
        totals[form] += total
    return totals


def encode(texts: DataFrame, counts: DataFrame, own: pa.Array, total: int) -> DataFrame:
    """Each text as 16-bit ``symbols`` with an end after it, and what its words add to the counts' side.

    ``known`` and ``log`` are sums over its frequent words; its ``rare`` words are listed with how
    often they occur. Frequent words number at most ``1 / SHARE``, so every task can hold them."""
    frequent = counts.where((F.col("n") >= max(1.0, SHARE * total)) & (F.octet_length("term") <= SHORT)).select("term", "log").toArrow().combine_chunks()
    terms = pa.concat_arrays(frequent.column("term").chunks or [pa.array([], pa.binary())])
    shared = texts.sparkSession.sparkContext.broadcast((terms, frequent.column("log").to_numpy(), own))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, logs, own = shared.value
        for part in slices(batches, "text", READ_BYTES):
            rows = part.num_rows
            words = split_words(*text_bytes(part.column("text")), WHITE_SPACE)
            coded, documents = words.strings().dictionary_encode(), words.document
            codes, distinct = coded.indices.to_numpy(), coded.dictionary
            place = pc.fill_null(pc.index_in(distinct, terms), -1).to_numpy() if len(distinct) else np.zeros(0, np.int64)
            frequent = (place >= 0)[codes]
            log = np.where(place >= 0, logs[place], 0)[codes] if len(logs) else np.zeros(len(codes))
            # An end follows each text's symbols.
            symbols = np.insert(symbols_of(distinct, own)[codes], words.bounds[1:], END)
            ends = ((words.bounds + np.arange(rows + 1)) * 2).astype(np.int32)
            rare = np.flatnonzero(~frequent)
            keys, term, row, times = occurrences(words.strings().take(pa.array(rare)), documents[rare], rows)
            order = np.argsort(row, kind="stable")
            listed = pa.StructArray.from_arrays([keys.take(pa.array(term[order])), pa.array(times[order].astype(np.int32))], ["term", "times"])
            columns = {
                "row": part.column("row"),
                "doc_id": part.column("doc_id"),
                "held_out": part.column("held_out"),
                "n_words": pa.array(words.count.astype(np.int64)),
                "known": pa.array(np.bincount(documents, frequent, minlength=rows).astype(float)),
                "log": pa.array(np.bincount(documents, log, minlength=rows).astype(float)),
                "symbols": pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(ends), pa.py_buffer(symbols)]),
                "rare": pa.ListArray.from_arrays(pa.array(np.searchsorted(row[order], np.arange(rows + 1)).astype(np.int32)), listed),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return texts.mapInArrow(
        run, f"row long, doc_id {kind}, held_out boolean, n_words long, known double, log double, symbols binary, rare array<struct<term:binary,times:int>>"
    )


def binary_symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All symbols of a column back to back, and where each text begins."""
    _, ends, data = column.buffers()
    bounds = np.frombuffer(ends, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]].view(np.uint16), (bounds - bounds[0]) // 2


def train_round(encoded: DataFrame, shape: tuple[int, ...], flat: np.ndarray, rate: float, tasks: int) -> np.ndarray:
    """The average of what each task makes of the network, weighted by its tokens."""
    shared = encoded.sparkSession.sparkContext.broadcast(flat)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = np.concatenate([np.full(1, END, np.uint16), *(binary_symbols(b.column("symbols"))[0] for b in batches if b.num_rows)])
        if len(symbols) > STREAMS:
            net = Network(Shape(*shape), shared.value)
            net.train(symbols, rate, STREAMS)
            yield row(len(symbols), net.flat * np.float32(len(symbols)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, total = 0, None
        for batch in batches:
            for n, weights in zip(batch.column("tokens").to_pylist(), batch.column("weights").to_pylist()):
                tokens += n
                own = np.frombuffer(weights, np.float32).astype(np.float64)
                total = own if total is None else total + own
        if total is not None:
            yield row(tokens, total.astype(np.float32))

    def row(tokens: int, weights: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([tokens]), pa.array([weights.tobytes()], pa.binary())], ["tokens", "weights"])

    schema = "tokens long, weights binary"
    dealt = encoded.select("row", "symbols").repartition(tasks, "row")
    rows = dealt.mapInArrow(learn, schema).repartition(8).mapInArrow(add, schema).collect()
    if not rows:
        return flat
    return sum(np.frombuffer(r.weights, np.float32).astype(np.float64) for r in rows) / sum(r.tokens for r in rows)


def network_scores(encoded: DataFrame, shape: tuple[int, ...], flat: np.ndarray, own_counts: np.ndarray, totals: np.ndarray) -> DataFrame:
    """``encoded`` without its symbols, and with ``network``: their log10 probability, less the totals of
    their forms and less what words with symbols of their own have in ``log``."""
    shared = encoded.sparkSession.sparkContext.broadcast((flat, np.concatenate(([0.0], np.log10(own_counts + 0.5), np.log10(totals)))))
    kept = [c for c in encoded.columns if c != "symbols"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, taken = shared.value
        net = Network(Shape(*shape), flat)
        held: list[pa.RecordBatch] = []

        def close() -> pa.RecordBatch:
            part = pa.concat_batches(held)
            held.clear()
            symbols, bounds = binary_symbols(part.column("symbols"))
            owner = np.repeat(np.arange(part.num_rows), np.diff(bounds))
            score = net.score(symbols, bounds) / np.log(10) - np.bincount(owner, taken[symbols], minlength=part.num_rows)
            return pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(score)], [*kept, "network"])

        # Long texts leave others waiting, so many are scored side by side.
        for part in batches:
            held += [part] * (part.num_rows > 0)
            if sum(b.column("symbols").nbytes for b in held) >= 2 * SCORED_TOKENS:
                yield close()
        if held:
            yield close()

    schema = StructType([f for f in encoded.schema if f.name != "symbols"]).add("network", "double")
    return encoded.mapInArrow(run, schema)


def language_model_scores(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score`` and ``score``.

    Both scores are log10 probabilities of the whole text: ``base_score`` by smoothed word
    counts alone, ``score`` by the recurrent model. Learning uses the documents for which
    ``held_out`` is false. Null text counts as empty: its only token is the end. Repeated
    rows, and rows without id, are scored (and learnt from) each. Other columns are ignored.
    Without training documents, all words are unseen. An empty table gives no rows."""
    work = WorkTables(docs.sparkSession, "lm-scoring")
    texts = with_rows(docs.select(F.col(id_col).alias("doc_id"), held_out.alias("held_out"), F.coalesce(F.col(text_col), F.lit("")).alias("text")))
    train = texts.where("NOT held_out")
    counts = work.keep(count_terms(train, split_terms).select("term", "n", F.log10(F.col("n") + 0.5).alias("log")), "counts")
    n_docs = train.count()
    n_words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total = n_words + n_docs
    top = counts.where(F.octet_length("term") <= SHORT).orderBy(F.desc("n"), "term").limit(WORDS - 1).select("term", "n").collect()
    own, own_counts = pa.array([bytes(r.term) for r in top], pa.binary()), np.array([r.n for r in top], float)
    totals = form_totals(counts, own)
    encoded = work.keep(encode(texts, counts, own, n_words), "encoded")

    shape = (len(own) + 1, FORMS, CLASS_WIDTH, HIDDEN)
    flat = Network.from_counts(Shape(*shape), np.concatenate(([n_docs], own_counts, totals))).flat
    tasks = 1 + total // (len(RATES) * TASK_TOKENS)
    for turn, rate in enumerate(RATES):
        flat = train_round(encoded.where(~F.col("held_out") & (F.pmod(F.xxhash64("row"), F.lit(len(RATES))) == turn)), shape, flat, rate, tasks)
    scored = network_scores(encoded.drop("rare"), shape, flat, own_counts, totals)

    values = counts.select(term_key("term").alias("term"), F.col("log").alias("rare_log"))
    rare = encoded.select("row", F.explode("rare").alias("word")).select("row", F.col("word.term").alias("term"), F.col("word.times").alias("times"))
    rare = rare.join(values, "term").groupBy("row").agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.col("rare_log")).alias("rare_log"))
    known = F.col("known").cast("long") + F.coalesce("rare_known", F.lit(0))
    log = F.col("log") + F.coalesce("rare_log", F.lit(0.0)) + (F.col("n_words") - known) * float(np.log10(0.5))
    everything = float(np.log10(total + 0.5 * (distinct + (n_docs > 0) + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        (F.col("n_words") + 1).alias("n_tokens"),
        (known + int(n_docs > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (log + float(np.log10(n_docs + 0.5)) - (F.col("n_words") + 1) * everything).alias("base_score"),
        (F.col("network") + log).alias("score"),
    )
