import random
import re

import numpy as np
import pytest

from lakeshore.llm import near_dedup
from lakeshore.llm.components import components
from lakeshore.llm.near_dedup import compress, corrected_similarity, drop_near_copies, near_copies
from lakeshore.llm.tables import WorkTables
from tests.llm.conftest import LONG_ID, by_id

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def shingles(text, width=5):
    words = WORD.findall(re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode()))
    return {tuple(words[k:k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def expected(rows, percent=75):
    sets = [(i, shingles(t)) for i, t in rows]
    top = {i: i for i, _ in sets}
    for n, (i, one) in enumerate(sets):
        for j, two in sets[:n]:
            if one and two and 100 * len(one & two) >= percent * len(one | two):
                a, b = sorted((top[i], top[j]))
                top = {k: a if v == b else v for k, v in top.items()}
    return {i: (len(s), top[i], top[i] == i) for i, s in sets}


def found(df):
    return {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in by_id(df).items()}


def variants(rng, words, count, most):
    """Copies of one text with up to ``most`` words replaced."""
    for _ in range(count):
        own = list(words)
        for k in rng.sample(range(len(own)), rng.randint(0, most)):
            own[k] = f"x{rng.randrange(10**6)}"
        yield " ".join(own)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    texts = []
    for length, count, most in ((200, 60, 16), (30, 30, 2), (8, 10, 1), (1500, 6, 90)):
        texts += variants(rng, [f"w{rng.randrange(5000)}" for _ in range(length)], count, most)
    texts += [" ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randint(1, 60))) for _ in range(60)]
    texts += ["one two", "One\tTWO ", "one", "", None, " \n ", "a b c d e", "a b c d e f", texts[0], texts[0].upper(), "word " * 100000]
    rng.shuffle(texts)
    return dict(enumerate(texts, 5)) | {LONG_ID: "one two"}


def test_components_match_comparing_all_pairs(documents, corpus):
    assert found(near_copies(documents(corpus))) == expected(corpus.items())


def test_large_neighbourhoods_are_compared_in_blocks(documents, corpus, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_CLASSES", 7)
    assert found(near_copies(documents(corpus))) == expected(corpus.items())


def test_first_of_each_group_stays(documents, corpus):
    docs = documents(corpus)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert set(by_id(kept)) == {i for i, r in expected(corpus.items()).items() if r[2]}


def test_missing_ids_repeated_rows_clashing_names_and_no_rows(documents):
    text = "some words that are long enough"
    rows = [(1, text), (1, text), (None, text), (3, text), (None, None)]
    docs = documents(rows).withColumnRenamed("lang", "sketch").withColumnRenamed("source", "id")
    result = sorted((str(r.doc_id), r.component_id, r.kept) for r in near_copies(docs).collect())
    assert result == [("1", 1, True), ("1", 1, True), ("3", 1, False), ("None", None, True), ("None", None, True)]
    assert near_copies(documents([])).count() == 0


def test_registers_hold_leading_zeros_and_ten_bits():
    values = np.array([1 << 31, (1 << 31) + (1 << 21), (1 << 31) + (1 << 20), 1, 0, 3], np.uint32)
    assert compress(values).tolist() == [0, 1, 0, 31 << 10, 32 << 10, (30 << 10) + 512]


def test_estimate_is_corrected_for_collisions():
    rng = np.random.default_rng(1)
    for size in (20, 3000):
        begins = np.arange(0, 600 * size, size)
        registers = near_dedup.signatures(rng.integers(0, 2**63, 600 * size, np.uint64), begins)
        equal = (registers[::2] == registers[1::2]).mean()
        assert abs(corrected_similarity(equal, size, size)) < 2e-4


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(200)] + [(1000, 1001), (1001, 1001), (LONG_ID, 1000)], "a long, b long")
    found = {r.id: r.component for r in components(links, WorkTables(spark, "test"), "chain").collect()}
    assert found == {k: 0 for k in range(201)} | {1000: 1000, 1001: 1000, LONG_ID: 1000}
