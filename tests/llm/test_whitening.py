"""Whitening against exact arithmetic and a dense eigensolver."""

import math

import numpy as np
import pytest

from stancekit.llm import whitening


@pytest.mark.parametrize("values", [[9, 4, 1, 0.5, 0.1], [3, 3, 3, 1, 1], [5, 0, 0, 0, 0], [1, 1 - 1e-9, 0.5, 0.5, 0.2], [2] * 5])
def test_eigenpairs(values):
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((5, 5)))[0]
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    for value in (-1, 0.7, 2.5, 100):
        assert whitening.eigenvalues_above(matrix, value) == sum(v > value for v in values)
    found, vectors = whitening.leading_eigenpairs(matrix, 4)
    want = [v for v in sorted(values, reverse=True)[:4] if v]
    assert found == pytest.approx(want, abs=1e-12)
    assert vectors @ vectors.T == pytest.approx(np.eye(len(want)), abs=1e-12)
    assert matrix @ vectors.T == pytest.approx(vectors.T * found, abs=1e-12)


def test_no_single_entry_can_be_eliminated():
    assert whitening.eigenvalues_above(np.array([[0.0, 1, 0], [1, 0, 2], [0, 2, 0]]), 0) == 1


def test_whitening(spark, tmp_path):
    rng = np.random.default_rng(5)
    good = [[float(np.float32(v)) for v in row] for row in rng.standard_normal((60, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]]
    rows = [(i, v) for i, v in enumerate(good + good[:7])] + [(None, good[3])]
    broken = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [math.nan] * 6), (903, [math.inf] * 6), (904, [1.0]), (905, [])]
    table = spark.createDataFrame([(i, v, "x", 2) for i, v in rows + broken],
                                  "vec_id long, embedding array<float>, deviation string, component int").repartition(3)
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    x = np.floor(np.array(good) * 256).astype(int)
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 4 * len(rows)
    for r in got:
        row = x[3] if r["vec_id"] is None else x[r["vec_id"] % 60]
        value, vector = values[-r["component"]], vectors[:, -r["component"]]
        assert (r["n"], r["deviation"]) == (n, int(((n * row - sums) ** 2).sum()))
        assert abs(r["whitened"]) == pytest.approx(abs((row - sums / n) @ vector) / value**0.5, abs=1e-9)
        assert r["explained"] == pytest.approx(value / values.sum()) and r["identity_error"] < 1e-9


def test_vectors_without_variance(spark, tmp_path):
    for name, rows in (("none", []), ("one", [(1, [2.0, 3.0])] * 3), ("huge", [(1, [1e300, 0.0]), (2, [-1e300, 1.0])])):
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, f"{tmp_path}/none").count() == 0
    same = whitening.whitened_embeddings(spark, f"{tmp_path}/one").collect()
    assert [(r["n"], r["deviation"], r["whitened"], r["explained"]) for r in same] == [(1, 0, None, 0.0)] * 6
    assert {r["deviation"] for r in whitening.whitened_embeddings(spark, f"{tmp_path}/huge").collect()} == {None}
