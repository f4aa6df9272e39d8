"""Whitening against numpy's own decomposition, on vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest

from nightdesk.llm.whitening import leading_components, whiten

SCHEMA = "vec_id bigint, embedding array<float>, component string, x string"


def as_rows(vectors) -> list[tuple]:
    return [(i, v, "clash", "clash") for i, v in vectors]


@pytest.mark.parametrize("matrix", [
    np.diag([5.0, 5.0, 5.0, 1.0, 0.0]), np.eye(3), np.array([[2.0]]), np.array([[2.0, 1.0], [1.0, 2.0]]),
    np.diag([1.0, 1 + 1e-9, 2.0, 3.0, 3 + 1e-12, 0.5]), np.cov(np.random.default_rng(0).standard_normal((40, 90))),
])
def test_components_are_unit_eigenvectors(matrix):
    values, vectors = leading_components(matrix, 4)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], atol=1e-13 * len(matrix) * np.abs(matrix).max())
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * np.abs(matrix).max())
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-13)


def test_whitened_coordinates(spark):
    rng = np.random.default_rng(1)
    data = (rng.standard_normal((80, 7)) * [3, 2, 1, 1, 0.5, 0.1, 0]).astype(np.float32)
    vectors = [(i, v.tolist()) for i, v in enumerate(data)]
    nan, inf = float("nan"), float("inf")
    odd = [(90, None), (91, [None] + [0.0] * 6), (92, [nan] * 7), (93, [inf] * 7), (94, []), (95, [1.0]), (None, vectors[2][1]), vectors[3]]
    got = whiten(spark.createDataFrame(as_rows(vectors + odd), SCHEMA).repartition(3)).collect()
    x = np.floor(data.astype(float) * 256).astype(int)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    assert len(got) == 4 * 82
    for r in got:
        i = 2 if r["vec_id"] is None else r["vec_id"]
        k = r["component"]
        assert r["n"] == 80 and r["deviation"] == int(((80 * x[i] - x.sum(axis=0)) ** 2).sum())
        assert abs(r["whitened"]) == pytest.approx(abs(centred[i] @ axes[:, -k]) / values[-k] ** 0.5, abs=1e-9)
        assert r["explained"] == pytest.approx(values[-k] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9


@pytest.mark.parametrize("vectors", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, []), (2, [])]])
def test_nothing_to_learn_from(spark, vectors):
    assert whiten(spark.createDataFrame(as_rows(vectors), SCHEMA)).count() == 0


def test_fewer_components_than_asked_for(spark):
    got = whiten(spark.createDataFrame(as_rows([(1, [0.0, 0.0]), (2, [1.0, 1.0]), (3, [2.0, 2.0])]), SCHEMA)).collect()
    assert {r["component"] for r in got} == {1} and sorted(abs(r["whitened"]) for r in got) == pytest.approx([0, 1.5 ** 0.5, 1.5 ** 0.5])
