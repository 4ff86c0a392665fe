"""Whitening against NumPy's eigenvectors and exact whole-number sums."""

import numpy as np
import pytest

from newsclass.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string, component int"


def plain(vectors, most=4):
    """(n, deviations, whitened up to sign, explained) by the definition."""
    x = np.floor(256 * np.array(vectors, np.float32).astype(np.float64)).astype(np.int64)
    fit = np.unique(x, axis=0)
    sums = [sum(int(v) for v in c) for c in fit.T]
    mean = np.array(sums) / len(fit)
    e, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    e, axes = e[::-1][:most], axes[:, ::-1][:, :most]
    deviations = [sum((len(fit) * int(v) - s) ** 2 for v, s in zip(row, sums, strict=True)) for row in x]
    return len(fit), deviations, (x - mean) @ axes / np.sqrt(e), e / np.trace(np.cov(fit.T, bias=True))


def test_whitened_vectors_equal_the_definition(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((300, 24)) @ rng.standard_normal((24, 24)) * 0.1 + 3).astype(np.float32)
    vectors[50:90] = vectors[50]  # a frequent vector counts once
    rows = [(i, v.tolist(), i % 3, "x", 7) for i, v in enumerate(vectors)]
    odd = [(900, None, 1, "x", 7), (901, [1.0] * 23 + [None], 1, "x", 7), (902, [float("nan")] * 24, 1, "x", 7), (903, [float("inf")] * 24, 1, "x", 7), (904, [], 1, "x", 7)]
    got = whitening.whitened(spark.createDataFrame(rows + odd, SCHEMA)).orderBy("vec_id", "component").collect()
    n, deviations, values, explained = plain(vectors)
    assert [(r["vec_id"], r["component"]) for r in got] == [(i, k) for i in range(300) for k in range(1, 5)]
    found = np.array([r["whitened"] for r in got]).reshape(300, 4)
    assert np.allclose(found * np.sign((found * values).sum(0)), values, atol=1e-9)
    assert [r["deviation"] for r in got[::4]] == deviations and {r["n"] for r in got} == {n}
    assert np.allclose([r["explained"] for r in got[:4]], explained, rtol=1e-9)
    assert max(r["identity_error"] for r in got) < 1e-9


def test_vectors_of_each_length_are_whitened_by_themselves(spark):
    rng = np.random.default_rng(2)
    short, long = rng.standard_normal((40, 2)).tolist(), rng.standard_normal((50, 6)).tolist()
    rows = [(i, v, 0, "", 0) for i, v in enumerate(short + long)]
    got = whitening.whitened(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 2 * 40 + 4 * 50 and {r["n"] for r in got} == {40, 50}


def test_equal_huge_and_no_vectors(spark):
    same = [(i, [0.5, 0.25], 0, "", 0) for i in range(5)]
    assert whitening.whitened(spark.createDataFrame(same, SCHEMA)).count() == 0
    assert whitening.whitened(spark.createDataFrame([], SCHEMA)).count() == 0
    huge = [(0, [3e38, 1.0], 0, "", 0), (1, [-3e38, 2.0], 0, "", 0), (None, [0.0, 0.0], 0, "", 0)]
    got = whitening.whitened(spark.createDataFrame(huge, SCHEMA)).collect()
    assert {r["vec_id"] for r in got} == {0, 1, None} and all(np.isfinite(r["whitened"]) for r in got)


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [2, 2, 2, 1, 1, 1], [1e9, 1, 1e-9, 0, 0], [3] * 6, [1, 2, 3], [7], [1e-12, 2e-12, 5e-12], list(range(1, 65))])
def test_components_of_known_matrices(values):
    basis, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))
    for a in (basis @ np.diag(np.array(values, float)) @ basis.T, np.diag(np.array(values, float))):
        e, axes = whitening.components((a + a.T) / 2, 4)
        assert np.allclose(e, sorted(values, reverse=True)[:4], atol=1e-14 * max(values) * len(values), rtol=1e-12)
        assert np.allclose(axes.T @ axes, np.eye(len(e)), atol=1e-13) and np.allclose(a @ axes, axes * e, atol=1e-13 * max(values) * len(values))
