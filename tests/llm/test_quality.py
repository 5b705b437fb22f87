import random

import numpy as np
import pytest

from lakeshore.llm.quality import Features, fit_ordinal, grade_documents, learn_grades
from tests.llm.conftest import by_id

# Made-up texts: one word tells each grade, the others tell nothing.
TELLING = {0: "awful", 1: "plain", 2: "splendid"}


def text(rng, grade):
    words = [f"w{rng.randrange(300)}" for _ in range(rng.randint(20, 200))]
    return " ".join([*words, TELLING[grade], *words[:5]])


@pytest.fixture(scope="module")
def model(spark, documents):
    rng = random.Random(2)
    grades = {i: rng.choice([0, 1, 2, 2, 2]) for i in range(600)}
    ratings = spark.createDataFrame([*grades.items(), (1, None), (2000, 1), (None, 1), (3, 7)], "doc_id long, grade int")
    return learn_grades(documents({i: text(rng, g) for i, g in grades.items()}), ratings, grades=3)


def test_new_documents_get_their_grade(documents, model):
    rng = random.Random(9)
    grades = {i: i % 3 for i in range(90)}
    found = by_id(grade_documents(documents({i: text(rng, g) for i, g in grades.items()}), model, at_least=1))
    assert np.mean([round(found[i]["expected_grade"]) == g for i, g in grades.items()]) > 0.95
    assert np.mean([found[i]["selected"] == (g >= 1) for i, g in grades.items()]) > 0.95
    assert all(0 <= r["tail_probability"] <= 1 and r["selected"] == (r["tail_probability"] >= 0.5) for r in found.values())


def test_thresholds_stay_in_order():
    rng = np.random.default_rng(0)
    rows = np.arange(200)
    part = Features(rng.integers(0, 5, 200), np.ones(200), rows, 200), rng.integers(0, 4, 200)
    assert (np.diff(fit_ordinal([part], 4, 5, steps_taken=200).thresholds) > 0).all()


def test_odd_texts_no_ratings_and_no_rows(spark, documents, model):
    found = grade_documents(documents([(1, None), (2, ""), (None, "x"), (2, ""), (5, "word " * 200000)]), model, 1).collect()
    assert len(found) == 5 and all(r.expected_grade >= 0 for r in found)
    nothing = learn_grades(documents({1: "a"}), spark.createDataFrame([], "doc_id long, grade int"), 3)
    assert grade_documents(documents({1: "a"}), nothing, 1).count() == 1
    assert grade_documents(documents([]), model, 1).count() == 0
