"""The preparation job by value, and its use on streams."""

import os

import pytest
from pyspark.sql import functions as F

from sparkprep.plans import compressor, preprocess


@pytest.fixture(scope="module")
def loans(spark, sf0001):
    return spark.read.parquet(os.path.join(sf0001, "loan_applications.parquet"))


def spec(**more):
    return preprocess.Spec.from_dict(dict(preprocess.LOAN_SPEC, sentence_col=[], null_imp=["mean", "max"], keep_col=[
        "app_id", "loan_status", "submitted_at", "applied_on", "call_time", "attrs", "profile_vec", "branch_code", "cabin",
        "home_status", "age", "income", "purpose"]) | more)


def test_nothing_is_learnt_from_test_rows(spark, loans, tmp_path):
    first = preprocess.prepare(loans, spec(test_size=0.2), str(tmp_path / "a")).toPandas()
    tested = [int(i) for i in first[first["split"] == "test"]["app_id"].unique()]
    assert tested
    is_test = F.col("app_id").isin(tested)
    changed = loans.withColumns({
        "income": F.when(is_test, F.lit(1.0)).otherwise(F.col("income")),
        "age": F.when(is_test, F.lit(99.0)).otherwise(F.col("age")),
        "profile_vec": F.when(is_test, F.lit("[9, 0, 0, 0, 0, 0, 0, 7]")).otherwise(F.col("profile_vec")),
        "attrs": F.when(is_test, F.lit('{"only_here": "x"}')).otherwise(F.col("attrs")),
        "purpose": F.when(is_test, F.lit("other")).otherwise(F.col("purpose")),
    })
    second = preprocess.prepare(changed, spec(test_size=0.2), str(tmp_path / "b")).toPandas()
    assert list(first.columns) == list(second.columns)
    train = lambda p: p[p["split"] == "train"].sort_values(["strategy", "app_id"]).reset_index(drop=True)
    assert len(train(first)) and train(first).equals(train(second))


def test_a_second_run_into_a_folder_replaces_the_first(spark, loans, tmp_path):
    first = preprocess.prepare(loans, spec(), str(tmp_path)).count()
    again = preprocess.prepare(loans, spec(), str(tmp_path))
    assert again.count() == first
    ranges = again.select([F.max(c).alias(c) for c in ("income", "age", "purpose")]).first()
    assert all(v == pytest.approx(1.0) for v in ranges)


def test_fixed_bins_drop_the_ones_digit_of_whole_numbers(spark, tmp_path):
    rows = [(i, "ab"[i % 2], 17 * i - 60, None if i == 3 else 0.04 * (i + 1)) for i in range(20)]
    df = spark.createDataFrame(rows, "id int, y string, whole int, part double")
    settings = preprocess.Spec(y_col="y", id_cols=["id"], null_imp=["min", "max"], discretiser=["whole", "part"], discretiser_type="equalfixed")
    preprocess.prepare(df, settings, str(tmp_path))
    found = {(r.strategy, r.id): (r.whole, r.part) for r in spark.read.parquet(str(tmp_path / "trans")).collect()}
    for i, _, whole, part in rows:
        for strategy, fill in (("min", 0.04), ("max", 0.8)):
            assert found[strategy, i] == (int(whole / 10) * 10, int((fill if part is None else part) * 10 * 10))


def test_jobs_do_not_grow_with_strategies(spark, loans, tmp_path):
    def stages_of(strategies):
        group = f"prepare-{len(strategies)}"
        spark.sparkContext.setJobGroup(group, group)
        settings = preprocess.Spec(y_col="loan_status", id_cols=["app_id"], keep_col=["app_id", "loan_status", "age", "income", "purpose"],
                                   null_imp=strategies, discretiser=["age"], outlier=["income"])
        preprocess.prepare(loans, settings, str(tmp_path / group))
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert stages_of(["mean", "max"]) == stages_of(["mean", "max", "min"])
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_a_table_of_part_files_is_streamed_once(spark, sf0001, tmp_path):
    rows = spark.read.parquet(os.path.join(sf0001, "compressor_readings.parquet"))
    rows.repartition(5).write.parquet(str(tmp_path / "compressor_readings.parquet"))
    counts = [compressor.compressor_stream_prepare(spark, str(tmp_path), str(tmp_path / "work")).count() for _ in range(2)]
    assert counts == [rows.select("reading_id").distinct().count()] * 2
