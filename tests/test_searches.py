"""Searches over prepared variants, and what models must reach."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from sparkprep.sources.sinks import xy_export


@pytest.fixture(scope="module")
def rows(spark):
    """``a`` tells the label, ``b`` does not; ``c`` repeats ``a`` on another scale."""
    rng = np.random.default_rng(7)
    label = rng.integers(0, 2, 400)
    a, b = label * 2 + rng.normal(0, 0.4, 400), rng.normal(0, 1, 400)
    made = [(i, float(y), float(p), float(q), float(100 * p + r)) for i, (y, p, q, r) in enumerate(zip(label, a, b, rng.normal(size=400)))]
    return spark.createDataFrame(made, "id int, label double, a double, b double, c double").checkpoint()


def test_features_and_labels_apart_keep_their_ids(spark, rows, tmp_path):
    split = rows.withColumn("split", F.when(F.col("id") % 5 == 0, "test").otherwise("train"))
    labels = {r.id: (r["split"], r.label) for r in xy_export(split, "label", ["id"], str(tmp_path)).collect()}
    features = {r.id: (r["split"], r.a) for r in spark.read.parquet(str(tmp_path / "features")).collect()}
    for r in split.collect():
        assert labels.pop(r.id) == (r["split"], r.label) and features.pop(r.id) == (r["split"], r.a)
    assert not labels and not features and "label" not in spark.read.parquet(str(tmp_path / "features")).columns
