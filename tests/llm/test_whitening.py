"""Whitening against a plain eigendecomposition, on made-up vectors with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, whitening int"


def whitened(spark, vectors, tasks=5, components=16):
    rows = [(i, v, "kept", i) for i, v in enumerate(vectors)]
    usable = whitening.whole_numbers(spark.createDataFrame(rows, SCHEMA).repartition(tasks))
    model = whitening.fit(usable.select(F.col("whitening").alias("x")), components)
    return model, {r.vec_id: r for r in usable.withColumn("whitening", model.apply(F.col("whitening"))).collect()}


def test_components_match_a_plain_eigendecomposition(spark):
    draw = np.random.default_rng(4)
    made = (draw.normal(size=(700, 9)) @ draw.normal(size=(9, 12)) * 3 + 5).astype(np.float32)  # rank 9 before rounding
    made[300:500] = made[299]
    made[:, 4] = 1.5
    odd = [None, [], [1.0] * 11, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12]
    model, found = whitened(spark, made.tolist() + odd, components=5)
    assert set(found) == set(range(700)) and found[3].x == "kept"

    x = np.floor(64 * made.astype(float)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert model.n == n and np.allclose(model.variances, values[::-1][:5], rtol=1e-10) and np.isclose(model.trace, values.sum())
    assert model.identity_error < 1e-9
    plain = (x - sums / n) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    ours = np.array([found[i].whitening.whitened for i in range(700)])
    assert np.allclose(np.abs(ours), np.abs(plain), atol=1e-7)
    assert all(found[i].whitening.deviation == sum(int(v) ** 2 for v in n * x[i] - sums) for i in range(700))


def test_updates_keep_the_spectrum_with_equal_and_missing_directions():
    draw = np.random.default_rng(6)
    vectors = draw.integers(-3, 4, size=(200, 8))
    vectors[:, 2] = vectors[:, 1]
    vectors[:16] = np.vstack([np.eye(8), -np.eye(8)])
    parts = [whitening.Spectrum.empty(8) for _ in range(3)]
    for i, v in enumerate(vectors):
        parts[i % 3].include(v)
    whole = parts[0]
    for part in parts[1:]:
        whole.combine(part)
    centred = vectors - vectors.mean(axis=0)
    assert np.allclose(whole.basis * whole.values @ whole.basis.T, centred.T @ centred, atol=1e-7)
    assert np.allclose(whole.basis.T @ whole.basis, np.eye(whole.basis.shape[1]))


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_vectors_without_variance_have_no_components(spark, vectors):
    model, found = whitened(spark, vectors)
    assert len(model.variances) == 0 and all(r.whitening.whitened == [] for r in found.values())


def test_large_numbers(spark):
    model, found = whitened(spark, [[1e12, 0.0], [-1e12, 1.0], [3.0, 4.0]])
    assert len(model.variances) and all(r.whitening.deviation is None for r in found.values() if r.vec_id < 2)
