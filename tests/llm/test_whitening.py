"""Whitening: exact sums against Python's integers, and the result against plain numpy (made-up vectors)."""

from fractions import Fraction

import numpy as np
import pytest

from tipline.llm.whitening import cross_products, whiten


@pytest.mark.parametrize("largest", [1, 2 ** 11, 2 ** 30, 2 ** 51])
def test_products_from_bit_planes_are_exact(largest):
    rows = np.random.default_rng(largest).integers(0, largest, (130, 5), endpoint=True)
    wide = rows.astype(object)
    assert cross_products(rows).tolist() == wide.T.dot(wide).tolist()


def frame(spark, vectors):
    return spark.createDataFrame([(k, v, "x") for k, v in enumerate(vectors)],
                                 "vec_id int, embedding array<float>, whitened string").repartition(3)


@pytest.mark.parametrize("stretch", [1, 1e6])
def test_whitened_vectors_equal_plain_arithmetic(spark, stretch):
    rng = np.random.default_rng(7)
    good = (rng.normal(size=(90, 6)) * [5, 4, 3, 2, 1, 0] * stretch).astype(np.float32).tolist()
    good += good[:3]
    odd = [None, [None] + good[0][1:], [float("nan")] * 6, [float("inf")] * 6, [], [1.0], [3e38] * 6]
    rows, fit, error = whiten(frame(spark, good + odd), 4)
    found = {r.vec_id: r for r in rows.collect()}
    assert sorted(found) == list(range(93)) and rows.columns == ["vec_id", "embedding", "whitened", "deviation"]

    x = np.floor(np.array(good, np.float64) * 1024).astype(np.int64).astype(object) + 100_000
    n, s = len(x), x.sum(axis=0)
    centred = x * n - s
    covariance = np.array([[float(Fraction(v, n ** 3)) for v in row] for row in centred.T.dot(centred)])
    variances = np.linalg.eigvalsh(covariance)[::-1]
    assert fit.n == n and np.allclose(fit.variances, variances[:4], rtol=1e-12)
    assert fit.trace == pytest.approx(covariance.trace(), rel=1e-14) and error < 1e-9
    assert np.allclose(covariance @ fit.components, fit.components * fit.variances, atol=variances[0] * 1e-12)
    projected = centred.astype(float) @ fit.components / n / np.sqrt(fit.variances)
    for k in range(n):
        assert found[k].deviation == sum(v * v for v in centred[k])
        assert np.allclose(found[k].whitened, projected[k], atol=1e-9)


def test_components_without_variance_and_tables_without_vectors(spark):
    rows, fit, error = whiten(frame(spark, [[1.0, 2.0], [1.0, 3.0], [1.0, 2.0]]), 8)
    assert [len(r.whitened) for r in rows.collect()] == [1, 1, 1] and error < 1e-12
    assert [r.whitened for r in whiten(frame(spark, [[1.0, 2.0]]))[0].collect()] == [[]]
    for vectors in ([None, []], []):
        rows, fit, error = whiten(frame(spark, vectors))
        assert rows.isEmpty() and fit.n == 0 and error == 0
