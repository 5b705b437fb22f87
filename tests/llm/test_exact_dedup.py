import hashlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeshore.llm.exact_dedup import BASES, CHUNK, PRIMES, Fingerprinter, drop_exact_copies, exact_copies
from tests.llm.conftest import LONG_ID, by_id

LONG = "many words " * 30000
TEXTS = {
    1: "a b", 2: "a b", 3: "a b ", 4: "A b", 5: None, 6: "", 7: LONG, 8: LONG, 9: LONG[:-1] + "!",
    10: "é", 11: "é", LONG_ID: "a b", 13: "\x00", 14: "\x00\x00", 15: "x" * CHUNK, 16: "x" * CHUNK,
}


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    return {
        i: (max(groups[t or ""]), len(groups[t or ""]), max(groups[t or ""]) == i, hashlib.sha256((t or "").encode()).hexdigest())
        for i, t in rows
    }


def found(df):
    return {i: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for i, r in by_id(df).items()}


def test_copies_match_direct_grouping(documents):
    assert found(exact_copies(documents(TEXTS))) == expected(TEXTS.items())


def test_texts_that_share_a_fingerprint_are_told_apart(documents):
    """With tiny primes nearly all texts of a length collide; the comparison must part them."""
    texts = {i: f"{i % 7:03d}" for i in range(60)} | {100 + i: LONG[:-1] + str(i % 3) for i in range(6)}
    assert found(exact_copies(documents(texts), primes=(2, 3))) == expected(texts.items())


def test_repeated_rows_missing_ids_and_no_rows(documents):
    rows = [(1, "x"), (1, "x"), (2, "y"), (None, "y"), (None, "z")]
    result = exact_copies(documents(rows)).collect()
    assert len(result) == 5
    assert [r.kept for r in result if r.doc_id == 1] == [True, True]
    assert sorted(r.kept for r in result if r.doc_id is None) == [False, True]
    assert exact_copies(documents([])).count() == 0


def test_kept_documents_keep_their_columns(documents):
    docs = documents(TEXTS)
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert set(by_id(kept)) == {i for i, r in expected(TEXTS.items()).items() if r[2]}


@settings(max_examples=40, deadline=None)
@given(st.lists(st.binary(max_size=3 * CHUNK), min_size=1, max_size=5))
def test_combined_chunks_equal_the_direct_polynomial(texts):
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    for text, found in zip(texts, Fingerprinter().texts(data, offsets)):
        first = second = 0
        for byte in text:
            first, second = (first * BASES[0] + byte) % PRIMES[0], (second * BASES[1] + byte) % PRIMES[1]
        assert found == first << 31 | second


def test_extra_columns_with_clashing_names(documents):
    docs = documents(TEXTS).withColumnRenamed("lang", "fingerprint").withColumnRenamed("source", "keep_id")
    assert found(exact_copies(docs)) == expected(TEXTS.items())
