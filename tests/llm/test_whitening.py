"""Whitening against NumPy's eigenvectors, on vectors made up for the tests."""

import numpy as np
import pytest

from cashcast.llm.corpus import whitened_vectors
from cashcast.llm.spectrum import Slicer
from cashcast.llm.whitening import fit_whitening, whiten

SCHEMA = "vec_id long, embedding array<float>, whitened int"


def symmetric(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return (turn * np.array(values)) @ turn.T


@pytest.mark.parametrize("values", [
    [5.0, 4.0, 3.0, 2.0, 1.0], [3.0, 3.0, 3.0, 1.0, 0.5], [1e9, 1.0, 1e-3, 0.0, 0.0], [2.0, 2.0 - 1e-12, 1.0, 1.0, 0.1], [7.0], [2.0, 1.0],
])
def test_eigenvectors(values):
    matrix = symmetric(values)
    found, vectors = Slicer(matrix).leading(3)
    wanted = [v for v in values[:3] if v > 1e-13 * values[0]]
    assert found == pytest.approx(wanted, abs=1e-14 * values[0])
    assert np.abs(matrix @ vectors.T - vectors.T * found).max() < 1e-14 * values[0]
    assert np.abs(vectors @ vectors.T - np.eye(len(found))).max() < 1e-14


def test_counts_hold_at_eigenvalues_of_an_unlinked_matrix():
    slicer = Slicer(np.diag([3.0, 2.0, 1.0]))
    assert [slicer.above(s) for s in (0.5, 1.5, 2.5, 3.5)] == [3, 2, 1, 0]
    assert len(Slicer(np.zeros((3, 3))).leading(2)[0]) == 0


def test_whitened_vectors(spark, tmp_path):
    rng = np.random.default_rng(1)
    data = (rng.standard_normal((500, 12)) @ rng.standard_normal((12, 12)) / 8 + 3).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(data)]
    odd = [(900, None, 1), (901, [float("inf")] * 12, 1), (902, [None] * 12, 1), (903, [1.0], 1), (904, [], 1)]
    spark.createDataFrame(rows + odd, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_vectors(spark, str(tmp_path)).toPandas()

    x = np.floor(1024 * data.astype(float)).astype(int) + 100000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 8 * n and (found.n == n).all()
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    for k, part in found.groupby("component"):
        part = part.set_index("vec_id").sort_index()
        assert (part.deviation == deviation).all()
        wanted = (x - sums / n) @ vectors[:, -k] / np.sqrt(values[-k])
        sign = np.sign(wanted[0] * part.whitened[0])
        assert np.abs(sign * part.whitened - wanted).max() < 1e-8
        assert part.explained.unique() == pytest.approx([values[-k] / values.sum()])


def test_few_or_no_vectors(spark, tmp_path):
    none = spark.createDataFrame([(1, None, 1), (2, [], 1)], SCHEMA)
    assert fit_whitening(none) is None
    none.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_vectors(spark, str(tmp_path)).collect() == []
    # Equal vectors have no variance; two that differ have one component.
    equal = spark.createDataFrame([(1, [1.0, 2.0], 1), (None, [1.0, 2.0], 1)], SCHEMA)
    assert [tuple(r) for r in whiten(equal, fit_whitening(equal)).collect()] == [(1, [], 0), (None, [], 0)]
    two = spark.createDataFrame([(1, [1.0, 2.0], 1), (2, [3.0, 2.0], 1)], SCHEMA)
    assert sorted(r.whitened[0] for r in whiten(two, fit_whitening(two)).collect()) == pytest.approx([-1, 1])
