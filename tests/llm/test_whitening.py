"""Whitened components against numpy on the same integer grid."""

import numpy as np
import pytest

from marklake.llm import whitening


def test_components_equal_a_plain_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)  # many blocks and partial sums
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((300, 6)) @ np.diag([3, 2, 1.5, 1, 0.7, 0.4]) @ draw.standard_normal((6, 6))
    vectors = np.r_[vectors, np.repeat(vectors[:1], 150, axis=0)].astype(np.float32)
    odd = [None, [], [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows = [*enumerate([v.tolist() for v in vectors] + odd), (3, vectors[3].tolist()), (None, vectors[4].tolist())]
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in rows], "vec_id long, embedding array<float>, row int, n string").repartition(5)
    got = whitening.whiten(table, components=4).orderBy("vec_id", "component").toPandas()
    grid = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    fit = np.unique(grid, axis=0)
    n = len(fit)
    centred = (n * fit - fit.sum(0)) / n
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    variance, axes = variance[::-1], axes[:, ::-1]
    assert set(got.n) == {n} and got.identity_error.max() < 1e-9
    assert np.allclose(got.explained[:4], variance[:4] / variance.sum(), rtol=1e-12)
    whole = got[got.vec_id.notna()].drop_duplicates(["vec_id", "component"])
    white = whole.whitened.to_numpy().reshape(-1, 4)
    plain = (n * grid - fit.sum(0)) / n @ axes[:, :4] / np.sqrt(variance[:4])
    assert np.allclose(white * np.sign((white * plain).sum(0)), plain, atol=1e-9)
    assert [int(d) for d in whole.deviation[::4]] == ((n * grid - fit.sum(0)) ** 2).sum(1).tolist()
    assert len(got) == 4 * (len(vectors) + 2)


def test_vectors_without_variance_or_of_unlike_lengths(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(table).count() == whitening.whiten(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        whitening.whiten(table.union(spark.createDataFrame([(3, [1.0])], table.schema)))
