"""Models, resampling and tests of distribution on small made-up rows whose answer is known."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from sparkprep.operators import images, model, profile, sampling
from sparkprep.plans import machines
from sparkprep.plans.preprocess import Spec, draft


@pytest.fixture(scope="module")
def points(spark):
    """Three groups told apart by ``a``; ``b`` says nothing."""
    rng = np.random.default_rng(4)
    rows = [(i, float(i % 3) + float(rng.normal(0, 0.1)), float(rng.normal()), float(i % 3)) for i in range(600)]
    return spark.createDataFrame(rows, "id long, a double, b double, label double").cache()


def test_boosting_of_three_classes(points):
    fitted = model.train_boosted(points.filter("id % 4 > 0"), ["a", "b"], preset="fast", classes=3)
    unseen = fitted.transform(points.filter("id % 4 = 0"))
    assert unseen.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0] > 0.95
    assert model.feature_importance(fitted, ["a", "b"])[0] == ("a", 1.0)


def test_only_the_telling_feature_is_missed_when_shuffled(points):
    two = points.filter("label < 2")
    fitted = model.train_boosted(two, ["a", "b"], preset="fast")
    (first, lost, scaled), (_, other, _) = model.permutation_importance(fitted, two, ["b", "a"], "label", "id", repeats=3)
    assert first == "a" and scaled == 1.0 and 0.4 < lost < 0.6 and abs(other) < 0.05


def test_each_class_has_its_flip_rate(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 990, (F.col("id") % 5 == 0).cast("int")).alias("y"))
    flipped = sampling.flip_labels(rows, "y", "id", {0: 0.1, 1: 0.25}, orig="was")
    found = {r.was: r.n for r in flipped.groupBy("was").agg(F.count_if(F.col("was") != F.col("y")).alias("n")).collect()}
    assert found == {0: 79, 1: 50, None: 0}


def test_blanked_cells_are_counted_exactly_per_column(spark):
    rows = spark.range(777).select("id", *[F.col("id").cast("double").alias(c) for c in "abcd"])
    blank = sampling.inject_nulls(rows, "id", {"a": 0.3, "b": 0.3, "c": 0.3, "d": 0.5})
    assert blank.agg(*[F.count_if(F.col(c).isNull()) for c in "abcd"]).first()[:] == (233, 233, 233, 389)


def test_synthetic_rows_lie_between_near_neighbours(spark):
    rng = np.random.default_rng(6)
    few = [[float(x) for x in rng.normal(size=2)] for _ in range(40)]
    few[7] = few[3]  # another row at the same place is a neighbour like any other
    rows = [(i, *p, 1) for i, p in enumerate(few)] + [(100 + i, 9.0, 9.0, 0) for i in range(120)]
    made = sampling.oversample_smote(spark.createDataFrame(rows, "id long, a double, b double, y int"), ["a", "b"], "y", 1, "id", 1.0)
    x = np.array(few)
    apart = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    np.fill_diagonal(apart, np.inf)
    pairs = [(x[i], x[j]) for i in range(40) for j in np.argsort(apart[i], kind="stable")[:5]]
    new = [np.array([r.a, r.b]) for r in made.filter("synthetic").collect()]
    detour = lambda p: min(np.linalg.norm(p - a) + np.linalg.norm(p - b) - np.linalg.norm(a - b) for a, b in pairs)
    assert len(new) == 80 and max(map(detour, new)) < 1e-7


def test_distance_to_a_normal_distribution(spark):
    rng = np.random.default_rng(5)
    rows = [(float(v), float(np.exp(v)), 1.0, None) for v in rng.normal(3, 2, 2000)]
    near, skewed, constant, empty = profile.ks_normal(spark.createDataFrame(rows, "a double, b double, c double, d double"), list("abcd")).collect()
    assert near.d < 0.03 and near.p_value > 0.05 and skewed.d > 0.3 and skewed.p_value < 0.01
    assert constant[1:] == (2000, None, None) and empty[1:] == (0, None, None)


def test_ks_of_values_with_an_extreme_one(spark):
    rng = np.random.default_rng(8)
    a, b = [*rng.normal(size=300).round(2), 1e12], rng.normal(0.5, 1, 200).round(2)
    df = spark.createDataFrame([(True, float(v)) for v in a] + [(False, float(v)) for v in b], "in_a boolean, x double")
    steps = np.unique([*a, *b])
    expected = max(abs(np.mean(np.array(a) <= s) - np.mean(b <= s)) for s in steps)
    assert profile.ks_two_sample(df, ["x"], F.col("in_a")).first().d == pytest.approx(expected, abs=1e-12)


def test_dates_alone_have_no_time_of_day(spark):
    df = spark.sql("select 1L id, 'a' y, date'2021-02-03' d, timestamp_ntz'2021-02-03 04:05:06' t, '13:05' at union all select 2L, 'b', null, null, null")
    spec = Spec.from_dict(dict(y_col="y", id_cols=["id"], date_col=["d", "t"], time_col=["at"], null_threshold=0.9))
    found = draft(df, spec)[0].filter("id = 1").first().asDict()
    assert {k: v for k, v in found.items() if k.startswith(("d_", "t_", "at_"))} == {
        "d_year": 2021, "d_month": 2, "d_day": 3, "t_year": 2021, "t_month": 2, "t_day": 3, "t_time_seconds": 14706.0, "at_time_seconds": 47100.0}


def test_images_shrink_and_grow():
    square = np.arange(16, dtype=np.uint8).reshape(4, 4, 1).repeat(4, axis=2)
    assert images.resize(square, 2)[..., 0].tolist() == [[2, 4], [10, 12]]
    assert (images.resize(square, 8)[::2, ::2] == square).all()


def test_a_rare_class_is_found_without_being_seen_everywhere(spark):
    rng = np.random.default_rng(9)
    rows = [(i, *(float(v) for v in rng.normal(size=2)), "often") for i in range(1500)]
    rows += [(2000 + i, *(float(v) for v in rng.normal(3.5, 0.5, size=2)), "rare") for i in range(30)] + [(3000, -9.0, 9.0, "once"), (3001, 0.0, 0.0, None)]
    df = spark.createDataFrame(rows, "id long, a double, b double, kind string")
    fitted = model.train_classes(df.where("id % 3 > 0 or kind = 'once'"), ["a", "b"], "kind")
    found = fitted.transform(df.where("id % 3 = 0")).select("id", "kind", "prediction", "probability").toPandas()
    rare = found[found.kind == "rare"]
    assert (rare.prediction == "rare").mean() >= 0.8 and (found[found.kind == "often"].prediction == "often").mean() > 0.98
    assert found[found.kind == "once"].prediction.tolist() == ["once"] and found.probability.between(0, 1).all()


def test_failure_types_are_told_apart(spark):
    tables = os.path.join(data_root(), "sf0.1")
    truth = spark.read.parquet(os.path.join(tables, "machine_cycles.parquet")).select("udi", "failure_type").where("failure_type is not null")
    found = machines.machine_train_boosted(spark, tables).join(truth, "udi").toPandas()
    right = found.prediction == found.failure_type
    assert right.mean() >= found.failure_type.value_counts(normalize=True).iloc[0] + 0.015
    assert right[found.failure_type == "Power Failure"].mean() >= 0.6
