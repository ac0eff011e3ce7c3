"""Jobs over the particle-collision events: the -999 sentinel, sparse-column reports,
degraded copies for imputer tests, boosted trees with their importances, and a PCA search.

Test events are those whose ``EventId`` is divisible by 5; the rest with a label train.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean, model, profile, sampling
from .common import table

TABLE = "collider_events"
KEY = "EventId"
TARGET = "Label"
SENTINEL = -999.0
DER = ["DER_mass_MMC", "DER_mass_transverse_met_lep", "DER_mass_vis", "DER_pt_h", "DER_deltaeta_jet_jet",
       "DER_mass_jet_jet", "DER_prodeta_jet_jet", "DER_deltar_tau_lep", "DER_pt_tot", "DER_sum_pt",
       "DER_pt_ratio_lep_tau", "DER_met_phi_centrality", "DER_lep_eta_centrality"]
PRI = ["PRI_tau_pt", "PRI_tau_eta", "PRI_tau_phi", "PRI_lep_pt", "PRI_lep_eta", "PRI_lep_phi", "PRI_met",
       "PRI_met_phi", "PRI_met_sumet", "PRI_jet_leading_pt", "PRI_jet_leading_eta", "PRI_jet_leading_phi",
       "PRI_jet_subleading_pt", "PRI_jet_subleading_eta", "PRI_jet_subleading_phi", "PRI_jet_all_pt"]
FEATURES = DER + PRI                      # the double features (Weight excluded)
MODEL_FEATURES = DER + ["PRI_jet_num"] + PRI


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, TABLE)


def without_sentinel(df: DataFrame) -> DataFrame:
    return clean.replace_values(df, {SENTINEL: None}, FEATURES)


def collider_replace_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every -999.0 in a feature becomes null; rows and columns are kept."""
    return without_sentinel(events(spark, data_dir))


COLLIDER_REPLACE_SENTINEL_SQL = "SELECT EventId, " + ", ".join(
    f"CASE WHEN {c} = -999.0 THEN NULL ELSE {c} END AS {c}" if c in FEATURES else c
    for c in DER + ["PRI_jet_num"] + PRI + ["Weight", "Label"]) + " FROM collider_events"


def collider_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ratio of each feature (null, NaN or -999) and whether it drops at 0.35 and 0.51."""
    df = without_sentinel(events(spark, data_dir)).select(*FEATURES)
    prof = profile.null_profile(df)
    return prof.select("column", F.col("null_count").alias("n_missing"), "null_ratio",
                       (F.col("null_ratio") >= 0.35).alias("drop_035"), (F.col("null_ratio") >= 0.51).alias("drop_051"))


COLLIDER_SPARSE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", COUNT(*) FILTER (WHERE {c} IS NULL OR isnan({c}) OR {c} = -999.0) AS n_missing, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL OR isnan({c}) OR {c} = -999.0) / COUNT(*) AS null_ratio, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL OR isnan({c}) OR {c} = -999.0) / COUNT(*) >= 0.35 AS drop_035, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL OR isnan({c}) OR {c} = -999.0) / COUNT(*) >= 0.51 AS drop_051 FROM collider_events"
    for c in FEATURES)


def collider_degrade(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sentinels become null, then exactly round(0.3 n) more cells of each feature are blanked."""
    df = without_sentinel(events(spark, data_dir))
    out = sampling.inject_nulls(df, KEY, {c: 0.3 for c in FEATURES}, seed)
    return out.select(KEY, *DER, "PRI_jet_num", *PRI, "Weight", TARGET)


def _split(df: DataFrame):
    test = df.filter(F.col(KEY) % 5 == 0)
    train = df.filter((F.col(KEY) % 5 != 0) & F.col(TARGET).isNotNull())
    return train, test


def _labelled(df: DataFrame) -> DataFrame:
    return df.withColumn("label", (F.col(TARGET) == "s").cast("double"))


def fit_boosted(spark: SparkSession, data_dir: str, preset: str = "default"):
    """Boosted trees on the training events; -999 is kept as a value (trees split around it)."""
    df = _labelled(events(spark, data_dir))
    df = df.withColumns({c: F.coalesce(F.nanvl(F.col(c), F.lit(None).cast("double")), F.lit(SENTINEL)) for c in FEATURES})
    train, test = _split(df)
    train = train.cache()
    m = model.train_boosted(train, MODEL_FEATURES, "label", preset=preset)
    train.unpersist()
    return m, test


def collider_train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees telling signal from background; predictions and P(s) for test events."""
    m, test = fit_boosted(spark, data_dir)
    scored = m.transform(test)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(KEY, F.when(F.col("prediction") == 1.0, F.lit("s")).otherwise(F.lit("b")).alias("prediction"),
                         p.alias("probability_s"))


def collider_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree importances of the boosted model, min-max scaled and sorted."""
    m, _test = fit_boosted(spark, data_dir)
    rows = model.feature_importance(m, MODEL_FEATURES)
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(rows)], "rank int, feature string, importance double")


def collider_permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 10) -> DataFrame:
    """Mean test accuracy lost when each feature is shuffled (ten seeded permutations)."""
    m, test = fit_boosted(spark, data_dir, preset="fast")
    test = test.filter(F.col(TARGET).isNotNull()).cache()
    rows = model.permutation_importance(m, test, MODEL_FEATURES, "label", KEY, repeats=repeats)
    test.unpersist()
    return spark.createDataFrame([(i + 1, f, loss, s) for i, (f, loss, s) in enumerate(rows)],
                                 "rank int, feature string, accuracy_drop double, importance double")


def collider_pca_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of logistic regression on k principal components of the scaled features.

    k runs from 2 up to, not including, half the feature count. PCA is fitted once at the
    largest k on the training rows, and each candidate uses a prefix of the components.
    """
    from ..plans.search import search_pca

    df = _labelled(without_sentinel(events(spark, data_dir)))
    train, test = _split(df)
    return search_pca(train, test, MODEL_FEATURES, "label")
