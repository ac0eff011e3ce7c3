"""Whitening against numpy's eigenvectors, and the singular value decomposition on hard cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkprep.llm import whitening


def embeddings(spark, vectors):
    return spark.createDataFrame([(i, v, 0, 0.0) for i, v in enumerate(vectors)], "id long, v array<float>, component int, _x double").repartition(3)


def test_components_equal_those_of_the_covariance(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(0.2, 2, 12)).astype("float32").tolist()
    odd = [None, [], [None] * 12, [float("nan")] + [0.0] * 11, [float("inf")] * 12, [1.0, 2.0]]
    rows = embeddings(spark, vectors + vectors[:1] * 200 + odd)
    found = whitening.whiten(rows.select("id", whitening.on_grid(F.col("v"), 64, 1_000_000).alias("v")), "id", "v", 5).toPandas()
    assert sorted(found.id.unique()) == list(range(500)) and len(found) == 2500
    x = np.floor(64 * np.array(vectors + vectors[:1] * 200)).astype(int) + 1_000_000
    once = np.unique(x, axis=0)
    n, sums = len(once), once.sum(axis=0)
    centred = (n * once - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    for k, own in found.sort_values("id").groupby("component"):
        expected = (n * x - sums) / n @ directions[:, k - 1] / np.sqrt(values[k - 1])
        assert np.abs(own.whitened * np.sign(own.whitened.iloc[0] * expected[0]) - expected).max() < 1e-9
        assert own.deviation.astype(object).tolist() == [int(v) for v in ((n * x - sums) ** 2).sum(axis=1)] and set(own.n) == {n}
        assert own.explained.iloc[0] == pytest.approx(values[k - 1] / values.sum(), rel=1e-12)
    assert found.identity_error.max() < 1e-10


def test_tables_without_variance_have_no_components(spark):
    for vectors in ([], [None], [[1.0, 2.0]] * 3):
        assert whitening.whiten(embeddings(spark, vectors).select("id", whitening.on_grid(F.col("v"), 8, 0).alias("v")), "id", "v").count() == 0


def test_deviations_stay_exact_beyond_64_bits():
    found = whitening.Whitening(3_000_000_000, [7, -(10**18)], np.zeros((2, 0)), [])
    x = np.array([[1 << 30, 5], [0, 0]])
    expected = [sum((3_000_000_000 * int(v) - s) ** 2 for v, s in zip(row, found.sums)) for row in x]
    assert max(expected) > 1 << 64 and [int(v) for v in found.deviations(x).to_pylist()] == expected


@pytest.mark.parametrize("case", ["plain", "equal values", "low rank", "graded", "fewer rows", "one column", "nothing"])
def test_singular_vectors_are_accurate(case):
    rng = np.random.default_rng(5)
    x = {
        "plain": rng.normal(size=(400, 40)), "equal values": np.linalg.qr(rng.normal(size=(40, 12)))[0] * 3, "low rank": rng.normal(size=(50, 4)) @ rng.normal(size=(4, 9)),
        "graded": rng.normal(size=(300, 10)) * 10.0 ** -np.arange(10), "fewer rows": rng.normal(size=(5, 30)), "one column": rng.normal(size=(5, 1)), "nothing": np.zeros((3, 4)),
    }[case]
    values, directions = whitening.principal_directions(whitening.triangle(iter(np.array_split(x, 3))), 16)
    true = np.linalg.svd(x, compute_uv=False) ** 2
    count = directions.shape[1]
    assert count == min(16, np.linalg.matrix_rank(x))
    assert values[:count] == pytest.approx(true[:count], rel=1e-11)
    assert np.abs(directions.T @ directions - np.eye(count)).max(initial=0) < 1e-12
    assert np.abs(x.T @ (x @ directions) - directions * values[:count]).max(initial=0) <= 1e-12 * true[0]
