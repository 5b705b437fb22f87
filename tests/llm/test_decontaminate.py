import random
import re

from lakeshore.llm.decontaminate import benchmark_hits, drop_contaminated
from tests.llm.conftest import by_id

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower())


def expected(docs, items, window):
    found = {}
    for i, text in docs.items():
        own, hit, seen = words(text), set(), set()
        for item, question in items:
            q = words(question)
            n = min(window, len(q))
            runs = {tuple(q[k:k + n]) for k in range(len(q) - n + 1)} if n else set()
            for k in range(len(own) - n + 1):
                if tuple(own[k:k + n]) in runs:
                    hit.update(range(k, k + n))
                    seen.add(str(item))
        found[i] = (len(own), len(hit), sorted(seen), bool(hit))
    return found


ITEMS = [(1, "What is the largest city, of France? Paris."), (2, "One two"), (11, "one TWO"), (3, None), (4, "?!"), (5, "größe ist 5 m"), (6, "a a a a a a"), (2, "One two")]
DOCS = {
    1: "Ask: what IS the largest\ncity of france -- paris, they say", 2: "what is the largest town", 3: None, 4: "", 5: "one. two, one two one",
    6: "Die Größe ist 5 m", 7: "die größeren ist 5 m", 8: "a " * 50, 9: "ones two", 10: "city of France Paris one", 11: "two one", 12: "... ---", 13: "word " * 200000 + "one two",
}


def found(df):
    return {i: (r["n_words"], r["n_hit"], r["item_ids"], r["contaminated"]) for i, r in by_id(df).items()}


def test_hits_match_a_direct_search(spark, documents):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for window in (4, 10):
        want = expected(DOCS, ITEMS, window)
        assert found(benchmark_hits(documents(DOCS), items, window)) == want
        assert found(benchmark_hits(documents(DOCS), items, window, automaton_words=4)) == want


def test_random_words_match_a_direct_search(spark, documents):
    rng = random.Random(4)
    items = [(k, " ".join(rng.choice("abcd") for _ in range(rng.choice([1, 2, 3, 5, 9])))) for k in range(12) if k % 5]
    docs = {k: " ".join(rng.choice("abcde") for _ in range(rng.randint(0, 60))) for k in range(80)}
    for window in (3, 5):
        found_here = found(benchmark_hits(documents(docs), spark.createDataFrame(items, "item_id long, text string"), window))
        assert found_here == expected(docs, items, window)


def test_extra_columns_may_clash(spark):
    docs = spark.createDataFrame([(1, "one two", 7, "x")], "doc_id long, text string, row int, hits string")
    items = spark.createDataFrame([(2, "One two", 1)], "item_id long, text string, doc_id int")
    assert found(benchmark_hits(docs, items, 4, automaton_words=1)) == {1: (2, 2, ["2"], True)}
    assert drop_contaminated(docs, items, 4).count() == 0


def test_repeated_and_missing_ids_give_a_row_each_for_any_size_of_benchmark(spark, documents):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = documents([(1, "one two"), (1, "one two"), (None, "one two three"), (None, "größe ist 5"), (None, "größe ist 5 m"), (None, "a b c d")])
    want = [(1, 2, ["11", "2"]), (1, 2, ["11", "2"]), (None, 3, ["11", "2"]), (None, 3, []), (None, 4, ["5"]), (None, 4, [])]
    for size in (400_000, 4):
        found = benchmark_hits(docs, items, 4, automaton_words=size).collect()
        assert sorted([(r.doc_id, r.n_words, r.item_ids) for r in found], key=str) == sorted(want, key=str)


def test_spans_lie_in_the_original_text(spark, documents):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    spans = {i: r["spans"] for i, r in by_id(benchmark_hits(documents(DOCS), items, 4)).items()}
    cut = {i: [DOCS[i].encode()[s["start"]:s["end"]].decode() for s in spans[i]] for i in (1, 5, 6)}
    assert cut == {1: ["what IS the largest\ncity of france -- paris"], 5: ["one. two", "one two"] if len(spans[5]) == 2 else ["one. two, one two"], 6: ["Größe ist 5 m"]}


def test_only_clean_documents_stay(spark, documents):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = documents(DOCS)
    kept = drop_contaminated(docs, items, 4)
    assert kept.columns == docs.columns
    assert set(by_id(kept)) == {i for i, r in expected(DOCS, ITEMS, 4).items() if not r[3]}


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert not any(r["contaminated"] for r in by_id(benchmark_hits(documents(DOCS), none)).values())
    assert benchmark_hits(documents([]), none).count() == 0
