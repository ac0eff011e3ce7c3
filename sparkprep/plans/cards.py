"""Jobs over the card payments table (fraud class ``Class`` = 1, about 2%): rule metrics,
class-aware trimming, skew and target-correlation rankings, Q-Q table, rebalancing and label
noise, nearest-neighbour voting.

About 0.3% of rows appear twice (same ``payment_id``); unless a job says otherwise, repeats
count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import value
from ..operators import clean, model, numeric, profile, sampling
from .common import table

TABLE = "card_payments"
KEY = "payment_id"
TARGET = "Class"
V = [f"V{i}" for i in range(1, 29)]
FEATURES = ["Time"] + V + ["Amount"]
RULE_THRESHOLD = -2.5


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, TABLE)


def _v(c: str) -> str:
    return f'CASE WHEN isnan("{c}") THEN NULL ELSE "{c}" END'


def _rule_rows(df: DataFrame, threshold: float) -> DataFrame:
    v14 = value(df, "V14")
    return (df.filter(F.col(TARGET).isNotNull() & v14.isNotNull())
            .select(F.col(TARGET).cast("bigint").alias("actual"), (v14 < F.lit(threshold)).cast("bigint").alias("predicted")))


def card_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the rule V14 < -2.5 against the true class."""
    return model.confusion_matrix(_rule_rows(payments(spark, data_dir), RULE_THRESHOLD), "actual", "predicted")


CARD_CONFUSION_MATRIX_SQL = (
    f"SELECT Class AS actual, CAST(V14 < {RULE_THRESHOLD} AS BIGINT) AS predicted, COUNT(*) AS n FROM card_payments "
    "WHERE Class IS NOT NULL AND V14 IS NOT NULL AND NOT isnan(V14) GROUP BY 1, 2")


def card_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the rule: binary, macro and weighted."""
    return model.classification_metrics(_rule_rows(payments(spark, data_dir), RULE_THRESHOLD), "actual", "predicted",
                                         positive=1, averages=("binary", "macro", "weighted"))


def metrics_sql(pairs_sql: str, averages: list[str], positive=None) -> str:
    """DuckDB: per-average metrics from a relation ``p(a, p)`` of actual and predicted labels."""
    parts = []
    if "binary" in averages:
        parts.append(f"SELECT 'binary' AS average, acc AS accuracy, pr AS precision, rc AS recall, f1 FROM f, acc WHERE c = {positive}")
    if "micro" in averages:
        parts.append("SELECT 'micro', acc, acc, acc, acc FROM acc")
    if "macro" in averages:
        parts.append("SELECT 'macro', acc, AVG(pr), AVG(rc), AVG(f1) FROM f, acc GROUP BY acc")
    if "weighted" in averages:
        parts.append("SELECT 'weighted', acc, SUM(pr * sup) / n, SUM(rc * sup) / n, SUM(f1 * sup) / n FROM f, acc GROUP BY acc, n")
    return (
        f"WITH p AS ({pairs_sql}), cls AS (SELECT a AS c FROM p UNION SELECT p FROM p), "
        "per AS (SELECT c, COUNT(*) FILTER (WHERE a = c AND p = c) AS tp, COUNT(*) FILTER (WHERE a <> c AND p = c) AS fp, "
        "COUNT(*) FILTER (WHERE a = c AND p <> c) AS fn, COUNT(*) FILTER (WHERE a = c) AS sup FROM cls, p GROUP BY c), "
        "m AS (SELECT c, sup, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS pr, "
        "CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS rc FROM per), "
        "f AS (SELECT *, CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0.0 END AS f1 FROM m), "
        "acc AS (SELECT AVG(CASE WHEN a = p THEN 1.0 ELSE 0.0 END) AS acc, COUNT(*) AS n FROM p) "
        + " UNION ALL ".join(parts))


CARD_CLASSIFICATION_METRICS_SQL = metrics_sql(
    f"SELECT Class AS a, CAST(V14 < {RULE_THRESHOLD} AS BIGINT) AS p FROM card_payments "
    "WHERE Class IS NOT NULL AND V14 IS NOT NULL AND NOT isnan(V14)", ["binary", "macro", "weighted"], 1)


RULE_LADDER = [-1, -2, -3, -4, -5, -6]


def card_rank_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best threshold rules on V14 by F1, then accuracy, then threshold.

    All six rules are scored in one aggregate of confusion counts; ranking runs on the six
    result rows.
    """
    df = payments(spark, data_dir)
    v14 = value(df, "V14")
    rows = df.filter(F.col(TARGET).isNotNull() & v14.isNotNull()).select(F.col(TARGET).alias("a"), v14.alias("v"))
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, t in enumerate(RULE_LADDER):
        p = F.col("v") < F.lit(float(t))
        aggs += [F.count_if(p & (F.col("a") == 1)).alias(f"tp{i}"), F.count_if(p & (F.col("a") != 1)).alias(f"fp{i}"),
                 F.count_if(~p & (F.col("a") == 1)).alias(f"fn{i}"), F.count_if(~p & (F.col("a") != 1)).alias(f"tn{i}")]
    agg = rows.agg(*aggs)
    structs = [F.struct(F.lit(float(t)).alias("t"), F.lit(f"V14<{t}").alias("rule"), F.col(f"tp{i}").alias("tp"),
                        F.col(f"fp{i}").alias("fp"), F.col(f"fn{i}").alias("fn"), F.col(f"tn{i}").alias("tn"), F.col("n"))
               for i, t in enumerate(RULE_LADDER)]
    s = agg.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    pr = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0)
    rc = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).otherwise(0.0)
    s = s.withColumn("precision", pr).withColumn("recall", rc).withColumn(
        "accuracy", F.when(F.col("n") > 0, (F.col("tp") + F.col("tn")) / F.col("n")).otherwise(0.0))
    s = s.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                  2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0))
    ranked = model.rank_results(s, [("f1", True), ("accuracy", True), ("t", True)], k=3)
    return ranked.select(F.col("rank").cast("int"), "rule", "f1", "accuracy", "precision", "recall")


CARD_RANK_RULES_SQL = (
    "WITH p AS (SELECT Class AS a, V14 AS v FROM card_payments WHERE Class IS NOT NULL AND V14 IS NOT NULL AND NOT isnan(V14)), "
    "t AS (SELECT * FROM (VALUES " + ", ".join(f"({t})" for t in RULE_LADDER) + ") x(t)), "
    "c AS (SELECT t.t, COUNT(*) FILTER (WHERE v < t.t AND a = 1) AS tp, COUNT(*) FILTER (WHERE v < t.t AND a <> 1) AS fp, "
    "COUNT(*) FILTER (WHERE NOT v < t.t AND a = 1) AS fn, COUNT(*) FILTER (WHERE NOT v < t.t AND a <> 1) AS tn, COUNT(*) AS n "
    "FROM t, p GROUP BY t.t), "
    "m AS (SELECT t, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision, "
    "CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall, (tp + tn) / n AS accuracy FROM c), "
    "f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM m) "
    "SELECT CAST(rank AS INTEGER) AS rank, rule, f1, accuracy, precision, recall FROM (SELECT ROW_NUMBER() OVER "
    "(ORDER BY f1 DESC, accuracy DESC, t DESC) AS rank, 'V14<' || CAST(t AS INTEGER) AS rule, * FROM f) WHERE rank <= 3")


def card_trim_outliers_in_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rows with V14 outside fences learnt within the fraud class are dropped."""
    df = payments(spark, data_dir).select(KEY, "Time", "V14", "Amount", TARGET)
    return clean.trim_outliers_in_class(df, "V14", TARGET, 1, 1.5)


CARD_TRIM_OUTLIERS_IN_CLASS_SQL = (
    "WITH f AS (SELECT quantile_cont(V14, 0.25) AS q1, quantile_cont(V14, 0.75) AS q3 FROM card_payments "
    "WHERE Class = 1 AND V14 IS NOT NULL AND NOT isnan(V14)) "
    "SELECT payment_id, Time, V14, Amount, Class FROM card_payments, f WHERE NOT (COALESCE(Class = 1, false) "
    "AND V14 IS NOT NULL AND NOT isnan(V14) AND (V14 < q1 - 1.5 * (q3 - q1) OR V14 > q3 + 1.5 * (q3 - q1)))")


def card_top_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three payment features with the largest absolute sample skewness."""
    return profile.top_skew(payments(spark, data_dir), FEATURES, 3)


CARD_TOP_SKEW_SQL = (
    "SELECT CAST(rank AS INTEGER) AS rank, \"column\", skew FROM (SELECT ROW_NUMBER() OVER (ORDER BY abs(skew) DESC NULLS LAST, "
    "\"column\") AS rank, * FROM (" + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", CASE WHEN COUNT(x) >= 3 AND var_pop(x) > 0 THEN skewness(x) END AS skew "
        f"FROM (SELECT {_v(c)} AS x FROM card_payments)" for c in FEATURES) + ")) WHERE rank <= 3")


def card_top_target_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five features most correlated with the fraud class, in absolute value."""
    return profile.top_target_corr(payments(spark, data_dir), TARGET, FEATURES, 5)


CARD_TOP_TARGET_CORR_SQL = (
    "SELECT CAST(rank AS INTEGER) AS rank, \"column\", corr FROM (SELECT ROW_NUMBER() OVER (ORDER BY abs(corr) DESC, \"column\") "
    "AS rank, * FROM (" + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", CASE WHEN COUNT(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2 "
        f"AND var_pop(CASE WHEN y IS NOT NULL THEN x END) > 0 AND var_pop(CASE WHEN x IS NOT NULL THEN y END) > 0 "
        f"THEN corr(x, y) END AS corr FROM (SELECT {_v(c)} AS x, CAST(Class AS DOUBLE) AS y FROM card_payments)" for c in FEATURES)
    + ") WHERE corr IS NOT NULL) WHERE rank <= 5")


def card_amount_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment amount quantiles at p = 0.01..0.99 against standard normal quantiles."""
    return profile.qq_table(payments(spark, data_dir), "Amount", 99)


def card_log1p_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + Amount); fails when an amount is -1 or less."""
    df = payments(spark, data_dir).select(KEY, "Amount", TARGET)
    return numeric.transform_log1p(df, ["Amount"])


CARD_LOG1P_AMOUNT_SQL = ("SELECT payment_id, CASE WHEN isnan(Amount) THEN NULL ELSE ln(1 + Amount) END AS Amount, Class "
                         "FROM card_payments")


def card_flip_labels(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Exactly round(0.1 n_c) labels of each class flipped, chosen before any flip."""
    df = payments(spark, data_dir).select(KEY, TARGET)
    out = sampling.flip_labels(df, TARGET, KEY, {0: 0.1, 1: 0.1}, seed, orig="class_orig")
    return out.select(KEY, "class_orig", TARGET)


def card_oversample_random(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Class 0 rows plus as many draws with replacement from class 1 rows."""
    df = payments(spark, data_dir).select(KEY, "V14", "Amount", TARGET).filter(F.col(TARGET).isNotNull())
    n0 = df.filter(F.col(TARGET) == 0).count()
    extra = sampling.oversample_random(df, TARGET, 1, n0, KEY, seed)
    return df.filter(F.col(TARGET) == 0).unionByName(extra.select(*df.columns))


def card_amount_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far payment amounts are from a normal distribution, as they are and as log(1 + amount)."""
    df = payments(spark, data_dir).select("Amount", F.log1p("Amount").alias("log1p_amount"))
    return profile.ks_normal(df, df.columns)


def card_smote(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Synthetic fraud rows by SMOTE (k = 5) until fraud is 15% of normal rows."""
    df = payments(spark, data_dir)
    out = sampling.oversample_smote(df, V + ["Amount"], TARGET, 1, KEY, 0.15, k=5, seed=seed)
    return out.select(KEY, "synthetic", TARGET, "V14", "Amount")


KNN_SPLIT = 129600.0


def card_knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later payments classified by the majority class of their three nearest earlier ones."""
    df = payments(spark, data_dir)
    train = df.filter((F.col("Time") < KNN_SPLIT) & F.col(TARGET).isNotNull())
    test = df.filter(F.col("Time") >= KNN_SPLIT)
    return model.knn_classify(train, test, KEY, V, TARGET, 3).select(KEY, F.col("prediction").cast("bigint"))


CARD_KNN_CLASSIFY_SQL = (
    "WITH tr AS (SELECT * FROM card_payments WHERE Time < 129600 AND Class IS NOT NULL), "
    "te AS (SELECT ROW_NUMBER() OVER () AS qrow, * FROM card_payments WHERE Time >= 129600), "
    "d AS (SELECT te.qrow, te.payment_id AS qid, tr.Class AS c, sqrt(" + " + ".join(
        f"(te.{c} - tr.{c}) * (te.{c} - tr.{c})" for c in V) + ") AS dist, tr.payment_id AS rid FROM te, tr), "
    "k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY qrow ORDER BY dist, rid) AS r FROM d) "
    "SELECT qid AS payment_id, CAST(CASE WHEN SUM(c) >= 2 THEN 1 ELSE 0 END AS BIGINT) AS prediction FROM k WHERE r <= 3 GROUP BY qrow, qid")
