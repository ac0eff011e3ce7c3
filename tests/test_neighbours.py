"""Exact neighbours against brute force, and how their work grows with the table."""

import numpy as np
from pyspark.sql import functions as F

from sparkprep.operators import neighbours


def table(spark, x, first=0):
    return spark.createDataFrame([(first + i, *map(float, v)) for i, v in enumerate(x)], "id long, " + ", ".join(f"c{i} double" for i in range(x.shape[1]))).repartition(4)


def brute_force(q, x, k, own=False):
    apart = np.sqrt(((q[:, None] - x[None]) ** 2).sum(axis=2))
    if own:
        np.fill_diagonal(apart, np.inf)
    return [np.lexsort([np.arange(len(x)), row])[:k].tolist() for row in apart]


def found_by(df):
    out = {}
    for r in df.orderBy("query_id", "k").collect():
        out.setdefault(r.query_id, []).append(r.neighbor_id)
    return out


def test_neighbours_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(900, 5)) * [5, 3, 1, 1, 0.1]
    x[200:500] = x[200]  # a third of all rows are the same
    q = np.concatenate([rng.normal(size=(60, 5)), x[195:205], rng.normal(size=(3, 5)) * 1e6])
    features = [f"c{i}" for i in range(5)]
    for block in (neighbours.BLOCK, 64):
        monkeypatch.setattr(neighbours, "BLOCK", block)
        found = found_by(neighbours.nearest_neighbors(table(spark, q), table(spark, x), "id", "id", features, 4))
        assert [found[i] for i in range(len(q))] == brute_force(q, x, 4)
    same = found_by(neighbours.nearest_neighbors(table(spark, x), table(spark, x), "id", "id", features, 3, exclude_self=True))
    assert [same[i] for i in range(len(x))] == brute_force(x, x, 3, own=True)


def test_small_and_empty_tables(spark):
    x = np.array([[0.0, 0.0], [1.0, 0.0]])
    rows = table(spark, x).union(spark.createDataFrame([(9, None, 1.0)], "id long, c0 double, c1 double"))
    assert found_by(neighbours.nearest_neighbors(rows, rows, "id", "id", ["c0", "c1"], 5)) == {0: [0, 1], 1: [1, 0]}
    assert neighbours.nearest_neighbors(rows, rows.limit(0), "id", "id", ["c0", "c1"], 5).count() == 0


def test_comparisons_grow_far_slower_than_the_table(spark):
    rng = np.random.default_rng(2)
    compared = []
    for size in (1500, 24000):
        ref = neighbours._vectors(table(spark, rng.random(size=(size, 3))), "id", ["c0", "c1", "c2"], "_rid")
        pivots, placed = neighbours.fit_pivots(ref, 3)
        visits = neighbours.cells_to_visit(neighbours._vectors(table(spark, rng.random(size=(200, 3))), "id", ["c0", "c1", "c2"], "_qid"), pivots, 3)
        sizes = placed.groupBy("cell").agg(F.count("x").alias("n"))
        compared.append(visits.join(sizes, "cell").agg(F.sum("n")).first()[0] / 200 + len(pivots.rows))
    assert compared[1] < 6 * compared[0] and compared[1] < 24000 / 6  # the table grows 16 times


def test_queries_are_sent_to_few_places_however_large_the_table(spark):
    rng = np.random.default_rng(3)
    features = [f"c{i}" for i in range(12)]
    queries = neighbours._vectors(table(spark, rng.normal(size=(50, 12))), "id", features, "_qid")
    for size in (2000, 20000):
        pivots, placed = neighbours.fit_pivots(neighbours._vectors(table(spark, rng.normal(size=(size, 12))), "id", features, "_rid"), 12)
        regions = pivots.regions()
        held = np.bincount(regions, pivots.sizes)
        assert held.sum() == size and held.max() < size / 8
        assert neighbours.cells_to_visit(queries, pivots, 3, regions).count() <= 50 * neighbours.REGIONS
