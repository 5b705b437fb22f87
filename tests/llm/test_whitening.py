import numpy as np
import pytest

from lakeshore.llm.whitening import finite, whiten

SHIFT = 1_000_000


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>, n int").repartition(3)


@pytest.fixture(scope="module")
def vectors():
    """Correlated whole numbers far from zero; a third of the rows are one vector."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 20
    found = np.floor(base).astype(int) + SHIFT
    found[::3] = found[0]
    return found


def test_components_match_the_eigenvectors_of_the_covariance(spark, vectors):
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)]
    found = whiten(table(spark, rows), components=4).collect()
    assert len(found) == 4 * len(rows)
    centred = vectors - vectors.mean(axis=0)
    variances, directions = np.linalg.eigh(np.cov(vectors.T, bias=True))
    got = np.zeros((len(rows), 4))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
    for k in range(4):
        want = centred @ directions[:, -1 - k] / np.sqrt(variances[-1 - k])
        assert min(abs(got[:, k] - want).max(), abs(got[:, k] + want).max()) < 1e-8
        assert next(r.explained for r in found if r.component == k + 1) == pytest.approx(variances[-1 - k] / variances.sum())
    n, total = len(rows), [sum(int(x) for x in column) for column in vectors.T]
    exact = [sum((n * int(x) - s) ** 2 for x, s in zip(v, total)) for v in vectors]
    assert all(r.deviation == exact[r.vec_id] and r.n == n for r in found)
    assert {r.identity_error for r in found} == {found[0].identity_error}
    assert found[0].identity_error == pytest.approx(abs(np.cov(got.T, bias=True) - np.eye(4)).max(), abs=1e-9)
    assert found[0].identity_error < 1e-9


def test_odd_vectors_are_left_out_and_flat_directions_are_null(spark):
    rows = [(1, [1, 5]), (1, [1, 5]), (None, [3, 5]), (2, None), (3, []), (4, [1, None]), (5, [1, 2, 3])]
    found = whiten(table(spark, [(*r, 0) for r in rows])).collect()
    assert sorted((str(r.vec_id), r.component, r.whitened is None) for r in found) == [
        ("1", 1, False), ("1", 1, False), ("1", 2, True), ("1", 2, True), ("None", 1, False), ("None", 2, True),
    ]
    assert {(r.n, r.component, round(r.explained, 9)) for r in found} == {(3, 1, 1.0), (3, 2, 0.0)}
    assert whiten(table(spark, [(1, [7, 7], 0)])).where("whitened IS NOT NULL").count() == 0
    assert whiten(table(spark, [])).count() == 0


def test_only_finite_vectors_pass(spark):
    rows = [(1, [0.5, 1.0]), (2, [float("nan")]), (3, [float("inf"), 1.0]), (4, [None, 1.0]), (5, None), (6, [])]
    docs = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    assert [r.vec_id for r in docs.where(finite("vector")).collect()] == [1]
