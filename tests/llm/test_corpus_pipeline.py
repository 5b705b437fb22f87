"""The stages from raw documents to packed sequences, on made-up documents."""

import random

import pytest

import corpus_pipeline
from lakeshore.llm.near_dedup import drop_near_copies

QUESTION = "which of these ten words in a row come from the test question itself"


@pytest.fixture(scope="module")
def tables(spark, documents, tmp_path_factory):
    rng = random.Random(4)

    def words(n):
        return " ".join(rng.choice(["the", "river", "runs", "past", "an", "old", "mill", "and", "over", "stones"]) + str(rng.randrange(90)) for _ in range(n))

    long = words(200)
    texts = {i: words(rng.randint(20, 60)) for i in range(10, 40)}
    texts |= {1: "12345 ...", 2: None, 3: long, 4: long, 5: long + " end", 6: "So: " + QUESTION.upper() + "?"}
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents(texts).selectExpr("doc_id", "text", "'en' AS lang", "source", "n_chars").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_each_stage_drops_what_it_should(spark, tables, tmp_path):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, set(texts)
    gone = {"language_id": {1, 2}, "exact_dedup": {3}, "near_dedup": {5}, "decontamination": {6}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        left -= gone[name]
        assert docs.columns == columns
        assert {r.doc_id for r in docs.select("doc_id").collect()} == left, name


def test_the_whole_run_packs_what_is_left(spark, tables):
    folder, texts = tables
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(texts) - {1, 2, 3, 5, 6}
    assert {"sequence_id", "offset", "length"} <= set(packed.columns)


def test_stages_tell_rows_apart_whose_ids_repeat_or_are_missing(spark, tables, documents, tmp_path):
    folder, texts = tables
    long, clean = texts[3], [texts[i] for i in range(10, 16)]
    rows = [(None, "12 ..."), (7, "34"), (7, clean[0]), (None, long), (None, long), (8, long), (8, long), (8, clean[1]), (9, clean[2]), (9, clean[2])]
    rows += [(None, long + " end"), (9, long + " new end"), (None, QUESTION), (5, "These words stand before it and are no copy: " + QUESTION), (5, clean[3]), (None, clean[4]), (None, clean[5])]
    documents(rows).selectExpr("doc_id", "text", "'en' AS lang", "source", "n_chars").write.parquet(str(tmp_path / "documents"))
    docs = spark.read.parquet(str(tmp_path / "documents"))
    gone = {
        "language_id": [(None, "12 ..."), (7, "34")],
        "exact_dedup": [(None, long), (None, long), (8, long), (9, clean[2])],
        "near_dedup": [(None, long + " end"), (9, long + " new end")],
        "decontamination": [(None, QUESTION), (5, "These words stand before it and are no copy: " + QUESTION)],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        for row in gone[name]:
            rows.remove(row)
        assert sorted([(r.doc_id, r.text) for r in docs.collect()], key=str) == sorted(rows, key=str), name


def test_repeated_rows_are_near_copies(documents, tables):
    long = tables[1][3]
    kept = drop_near_copies(documents([(1, long), (1, long), (None, long + " end"), (2, ""), (2, ""), (None, None)]))
    assert sorted([(r.doc_id, r.text) for r in kept.collect()], key=str) == sorted([(1, long), (2, ""), (2, ""), (None, None)], key=str)
