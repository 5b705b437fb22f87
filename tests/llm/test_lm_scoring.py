import re
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.llm import lm_scoring
from lakeshore.llm.language_id import fold
from lakeshore.llm.lm_scoring import language_model_scores
from lakeshore.llm.recurrent import END, Network, Shape
from lakeshore.sources.tables import read_table
from tests.llm.conftest import by_id

SHAPE = Shape(shared=7, single=3, width=3, hidden=4)


@pytest.fixture
def net():
    net = Network.from_counts(SHAPE, np.arange(1.0, 11))
    rng = np.random.default_rng(5)
    for name in ("class_weights", "word_weights"):
        net.parts[name][...] = rng.normal(0, 0.5, net.parts[name].shape)
    return net


def test_probabilities_sum_to_one(net):
    states = np.random.default_rng(1).normal(size=(5, 4)).astype(np.float32)
    total = sum(np.exp(net.log_probability(states, np.full(5, k))) for k in range(10))
    assert np.allclose(total, 1, atol=1e-5)


def test_gradient_matches_finite_differences(net):
    rng = np.random.default_rng(2)
    symbols, targets = rng.integers(0, 10, (2, 6, 5))
    state = rng.normal(size=(5, 4))
    net = Network(SHAPE, net.flat)
    net.flat = net.flat.astype(np.float64)
    _, grad, _ = net.gradient(state.astype(np.float32), symbols, targets)
    for k in rng.choice(len(grad), 60, replace=False):
        losses = []
        for step in (1e-2, -1e-2):
            moved = Network(SHAPE, net.flat)
            moved.flat[k] += np.float32(step)
            losses.append(moved.gradient(state.astype(np.float32), symbols, targets)[0])
        assert abs((losses[0] - losses[1]) / 2e-2 - grad[k]) < 2e-3


def test_state_is_carried_across_windows(net):
    rng = np.random.default_rng(3)
    texts = [rng.integers(1, 10, n) for n in (50, 0, 7, 200, 7)]
    symbols = np.concatenate([np.append(t, END) for t in texts]).astype(np.uint16)
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    direct = []
    for text in texts:
        state, read, total = np.zeros((1, 4), np.float32), END, 0.0
        for symbol in [*text, END]:
            state, _ = net.step(state, np.array([read]))
            total += float(net.log_probability(state, np.array([symbol]))[0])
            read = symbol
        direct.append(total)
    for window in (1, 64, 1 << 15):
        assert np.allclose(net.score(symbols, bounds, window), direct, rtol=1e-4)


def test_training_learns_an_order(net):
    # Symbols that always follow one another.
    symbols = np.tile([END, 1, 2, 3, 4, 5, 6, 7, 8, 9], 3000).astype(np.uint16)
    first = net.train(symbols, 0.02)
    assert net.train(symbols, 0.02) < 0.5 * first


def tokens(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode()))


TEXTS = {1: "A b a", 2: "a\tC, größe", 3: None, 4: "", 5: "new words here", 6: "a b", 7: "b " * 100000, 8: "|", 10: "c, a"}


def test_base_scores_match_direct_counts(documents):
    held_out = F.col("doc_id").isin(5, 6, 4)
    found = by_id(language_model_scores(documents(TEXTS), held_out))
    train = Counter(t for i, text in TEXTS.items() if i not in (4, 5, 6) for t in [*tokens(text), None])
    n, v = sum(train.values()), len(train)
    for i, text in TEXTS.items():
        own = [*tokens(text), None]
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(own), sum(t in train for t in own), n)
        assert found[i]["base_score"] == pytest.approx(sum(log10((train[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own))
        assert found[i]["held_out"] == (i in (4, 5, 6))
        assert found[i]["score"] < 0


def test_nothing_to_learn_from_and_no_rows(documents):
    found = by_id(language_model_scores(documents({1: "a b", 2: None}), F.lit(True)))
    assert (found[1]["n_known"], found[1]["train_tokens"]) == (0, 0)
    assert found[1]["base_score"] == pytest.approx(3 * log10(0.5 / 0.5))
    assert language_model_scores(documents([]), F.lit(False)).count() == 0


def test_repeated_rows_missing_ids_and_clashing_columns(spark):
    rows = [(1, "a b", 5, "x"), (1, "a b", 6, "y"), (None, "c " * 70, 7, None), (2, "a", 8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, known string")
    found = language_model_scores(docs, F.lit(False)).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens) for r in found) == [("1", 3, 3, 79), ("1", 3, 3, 79), ("2", 2, 2, 79), ("None", 71, 71, 79)]


def test_network_learns_from_every_training_document_once(spark, tmp_path, monkeypatch):
    # Over two million words.
    spark.range(3000).selectExpr("id AS doc_id", "repeat(concat('w', id % 50, ' '), 800) AS text").write.parquet(f"{tmp_path}/docs")
    seen, train_round = [], lm_scoring.train_round

    def watched(encoded, *rest):
        seen.extend(r.doc_id for r in encoded.select("doc_id").collect())
        return train_round(encoded, *rest)

    monkeypatch.setattr(lm_scoring, "train_round", watched)
    language_model_scores(spark.read.parquet(f"{tmp_path}/docs"), F.col("doc_id") % 10 == 0)
    assert sorted(seen) == [i for i in range(3000) if i % 10]


def test_model_beats_counts_on_held_out_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    found = language_model_scores(docs, fold("doc_id", 5) == 1).where("held_out")
    base, score, n = found.agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    print(base / n, score / n)
    assert score / n > base / n + 0.1
