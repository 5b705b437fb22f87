"""Repeated rows, missing ids and columns whose names the operators use themselves."""

from collections import Counter

import pytest

from lakeshore.llm.language_id import identify_languages, in_languages, learn_languages
from lakeshore.llm.packing import pack, token_pieces, tokenizer_file
from lakeshore.llm.quality import grade_documents, learn_grades
from lakeshore.llm.simhash import simhash_groups
from lakeshore.llm.token_counts import token_counts

ROWS = [(1, "the cat sat"), (1, "the cat sat"), (None, "der Hund"), (None, None), (2, "the " * 3000)]
# Names of columns that the operators add on their way.
CLASHING = ["row", "piece", "length", "bucket", "language", "word", "n", "term", "grade", "columns", "doc", "print", "tile", "key", "score"]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "docs")
    schema = "doc_id long, text string, " + ", ".join(f"`{c}` string" for c in CLASHING)
    spark.createDataFrame([(*r, *CLASHING) for r in ROWS], schema).write.parquet(path)
    return spark.read.parquet(path)


def ids(rows):
    return Counter(r.doc_id for r in rows)


EVERY = Counter({1: 2, None: 2, 2: 1})


def test_packing(docs):
    rows = pack(token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), limit=1024)).collect()
    assert ids(r for r in rows if r.piece == 0) == EVERY
    held = {}
    for r in rows:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in held.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024


def test_languages(spark, docs):
    labelled = [("the cat and the dog", "en"), ("der Hund und die Katze", "de")]
    model = learn_languages(spark.createDataFrame(labelled, "text string, lang string"))
    found = identify_languages(docs, model).collect()
    assert Counter((r.doc_id, r.lang_pred) for r in found) == Counter({(1, "en"): 2, (2, "en"): 1, (None, "de"): 1, (None, "und"): 1})
    kept = in_languages(docs, model)
    assert kept.columns == docs.columns and ids(kept.collect()) == Counter({1: 2, None: 1, 2: 1})


def test_token_counts(docs):
    found = token_counts(docs, tokenizer_file("piece_bpe_32k.model")).collect()
    assert ids(found) == EVERY
    assert len({r.n_tokens for r in found if r.doc_id == 1}) == 1 and min(r.n_tokens for r in found) == 0


def test_grades(spark, docs):
    ratings = spark.createDataFrame([(1, 0, "x"), (2, 1, "y"), (2, 1, "z")], "doc_id long, grade int, text string")
    assert ids(grade_documents(docs, learn_grades(docs, ratings, grades=2), at_least=1).collect()) == EVERY


def test_simhash(docs):
    assert ids(simhash_groups(docs).collect()) == EVERY
