import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.llm.language_id import count_groups, fold, identify_languages, in_languages, learn_languages, letter_keys
from lakeshore.sources.tables import read_table
from tests.llm.conftest import by_id

# Made-up labelled sentences.
LABELLED = [
    (1, "the cat and the dog sat with the bird", "en"), (2, "this thing is the other thing", "en"),
    (3, "der Hund und die Katze sitzen auf dem Baum", "de"), (4, "das ist der größte Baum", "de"), (5, "kein Wort", None), (6, None, "en"),
]


@pytest.fixture(scope="module")
def model(spark):
    return learn_languages(spark.createDataFrame(LABELLED, "doc_id long, text string, lang string"))


def test_known_words_decide_before_letter_groups(model, documents):
    texts = {1: "THE cat", 2: "Der Baum!", 3: "größter", 4: "thinging", 5: None, 6: "", 7: "123 ... --- 5", 8: "the " * 100000, 9: "漢字", 10: "²³½"}
    found = by_id(identify_languages(documents(texts), model))
    assert {i: found[i]["lang_pred"] for i in (1, 2, 3, 4, 8)} == {1: "en", 2: "de", 3: "de", 4: "en", 8: "en"}
    assert {found[i]["lang_pred"] for i in (5, 6, 7, 10)} == {"und"}
    assert found[9]["lang_pred"] in ("de", "en")
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_longer_letter_groups_come_first(model):
    def scores(group):
        keys, known = model.groups[len(group) - 1]
        wanted = letter_keys(np.array([ord(c) for c in group], np.uint32), np.zeros(1, np.int64), len(group))
        return known[keys.tolist().index(wanted[0])]

    assert "baum" in model.words.to_pylist()
    found = model.unseen(["baumx", "xbaum", "thhund", "漢"])
    assert found[0].tolist() == scores(" baum").tolist()
    assert found[1].tolist() == scores("baum ").tolist()
    assert found[2] == pytest.approx(scores("hund "))
    assert found[3].tolist() == model.floor.tolist()


def test_only_texts_without_letters_go(model, documents):
    docs = documents({1: "any words", 2: "12", 3: None, 4: "漢"})
    kept = in_languages(docs, model)
    assert kept.columns == docs.columns
    assert set(by_id(kept)) == {1, 4}


def test_languages_and_a_least_score_can_be_chosen(model, documents):
    docs = documents([(1, "the cat and the dog"), (None, "der Hund und der Baum"), (1, "der Baum"), (3, "the der")])
    assert [r.text for r in in_languages(docs, model, ["en"], 0.9).collect()] == ["the cat and the dog"]
    assert sorted(r.text for r in in_languages(docs, model, ["de"], 0.9).collect()) == ["der Baum", "der Hund und der Baum"]
    assert in_languages(docs, model, []).count() == 0


def test_a_language_whose_words_never_repeat_is_learnt(spark, documents):
    # Made-up runs of characters without blanks, all different, beside a language with blanks.
    signs = "天地玄黃宇宙洪荒日月盈昃辰宿列張寒來暑往秋收冬藏"
    runs = ["".join(signs[(i * k + k * k) % len(signs)] for k in range(1, 9)) + signs[i // 24] + signs[i % 24] for i in range(400)]
    rows = [(r, "zh") for r in runs] + [("the cat and the dog", "en")] * 50
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"), share=0.005)
    assert model.languages == ["en", "zh"]
    assert not set(runs) & set(model.words.to_pylist())
    found = by_id(identify_languages(documents({1: signs[5:12], 2: "the dogs"}), model))
    assert (found[1]["lang_pred"], found[2]["lang_pred"]) == ("zh", "en")


def test_letter_groups_are_counted_over_all_words(spark):
    words = [("en", "tree", 3), ("en", "thé", 2), ("de", "tee", 5), ("de", "𝒳", 1)]
    want = Counter()
    for language, word, n in words:
        for size in range(1, 6):
            for k in range(len(word) + 3 - size):
                want[language, size, f" {word} "[k:k + size]] += n
    found = count_groups(spark.createDataFrame(words, "language string, word string, n long")).collect()
    assert {(r.language, r["size"], r.letters): r.n for r in found} == {k: n for k, n in want.items() if k[2] != " "}


def test_no_labels_and_no_rows(spark, documents, model):
    nothing = learn_languages(documents({1: "a b"}))
    assert by_id(identify_languages(documents({1: "a b"}), nothing))[1]["lang_pred"] == "und"
    assert identify_languages(documents([]), model).count() == 0


def test_fold_is_the_checksum_of_the_id(spark):
    rows = spark.range(50).select("id", fold("id", 4).alias("part")).collect()
    assert all(r.part == zlib.crc32(str(r.id).encode()) % 4 for r in rows)


def test_accuracy_on_documents_not_learnt_from(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    model = learn_languages(docs.where(fold("doc_id", 4) != 2))
    held_out = docs.where(fold("doc_id", 4) == 2)
    right = identify_languages(held_out, model).join(held_out.select("doc_id", "lang"), "doc_id").where("lang IS NOT NULL")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
