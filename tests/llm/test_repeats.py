import random
from collections import Counter

import pytest

from lakeshore.llm import repeats
from lakeshore.llm.repeats import ArrayFamily, remove_repeats
from lakeshore.llm.tables import WorkTables
from tests.llm.conftest import by_id


def expected(rows, window):
    texts = [(i, (t or "").encode()) for i, t in rows]
    counts = Counter(t[k:k + window] for _, t in texts for k in range(len(t) - window + 1))
    found = {}
    for i, text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - window + 1):
            if counts[text[k:k + window]] > 1:
                gone[k:k + window] = b"\1" * window
        runs = len([r for r in bytes(gone).split(b"\0") if r])
        found[i] = (len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone) if not g))
    return found


def found(df):
    return {i: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for i, r in by_id(df).items()}


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(7)

    def words(n):
        return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(n))

    passages = [words(n) for n in (12, 14, 40, 200)]
    texts = [None, "", "short", "ab" * 150, "x" * 49, "x" * 50, "x" * 51, words(3000)]
    texts += [texts[-1], texts[-1][100:-100], passages[0][:49], passages[0][:50]]
    for k in range(60):
        parts = [words(rng.randint(0, 12)), rng.choice(passages), words(rng.randint(0, 12))]
        cut = rng.randint(0, 20)
        texts.append(parts[0] + parts[1][cut:] + parts[2] + (passages[1] if k % 5 == 0 else ""))
    return dict(enumerate(texts))


def test_removed_bytes_match_counting_all_strings(documents, corpus):
    assert found(remove_repeats(documents(corpus).coalesce(1), window=50)) == expected(corpus.items(), 50)


def test_common_places_are_compared_in_parts(documents, corpus, monkeypatch):
    monkeypatch.setattr(repeats, "PART_CONTEXTS", 3)
    assert found(remove_repeats(documents(corpus).coalesce(1), window=50, batches=3)) == expected(corpus.items(), 50)


def test_a_new_batch_is_scanned_against_the_arrays_there_are(spark):
    rng = random.Random(5)
    family, seen = ArrayFamily(WorkTables(spark, "test-arrays")), Counter()
    for batch in range(7):
        rows = [(rng.randrange(150), rng.randrange(3)) for _ in range(40)]
        found = {r.place for r in family.add(spark.createDataFrame(rows, "place long, context long")).collect()}
        own = Counter(place for place, _ in rows)
        assert found == {p for p in own if own[p] > 1 or any(q == p for q, _ in seen)}
        seen.update(rows)
        assert sorted(family.levels) == [k for k in range(3) if (batch + 1) >> k & 1]
        places = Counter(place for place, _ in seen)
        total = Counter(place for place, _ in seen.elements())
        want = {(p, c, n, places[p]) for (p, c), n in seen.items() if total[p] > 1}
        assert {tuple(r) for r in family.repeated().select("place", "context", "n", "contexts").collect()} == want


def test_extra_columns_may_clash(spark):
    docs = spark.createDataFrame([(1, "a" * 60, 5, "x"), (2, "b" * 50, 6, None)], "doc_id long, text string, row int, start string").repartition(1)
    assert {i: r["n_removed"] for i, r in by_id(remove_repeats(docs, window=50)).items()} == {1: 60, 2: 0}


def test_production_window(documents):
    rng = random.Random(1)
    text = "".join(rng.choice("abcdefgh ") for _ in range(3000))
    docs = {1: text[:1000], 2: "y" + text[601:1500], 3: "z" + text[600:999] + "z", 4: text[1101:2000], 5: "the end"}
    assert found(remove_repeats(documents(docs))) == expected(docs.items(), 400)


def test_repeated_rows_missing_ids_and_no_rows(documents):
    rows = [(1, "a" * 60), (1, "a" * 60), (None, "b" * 49), (None, "c" * 50)]
    result = sorted((str(r.doc_id), r.n_removed) for r in remove_repeats(documents(rows), window=50).collect())
    assert result == [("1", 60), ("1", 60), ("None", 0), ("None", 0)]
    assert remove_repeats(documents([]), window=50).count() == 0
