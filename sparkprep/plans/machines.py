"""Jobs over the milling-machine cycles: spelling harmonisation and one-hot encoding of the
quality type, binning, column selection, product-code splitting, class balance, a fixed
failure rule's metrics, Yeo-Johnson and a multiclass logistic regression."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean, encode, expand, impute, model, numeric, profile
from ..session import work_path
from .cards import metrics_sql
from .common import table

TABLE = "machine_cycles"
KEY = "udi"
TARGET = "failure_type"
# spellings of the three quality levels (compared trimmed and without case)
TYPE_SYNONYMS = {"L": ["l", "low"], "M": ["m", "med", "medium"], "H": ["h", "high"]}


def cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, TABLE)


def harmonized_type(c="Type") -> F.Column:
    return clean.harmonize_values(F.col(c), TYPE_SYNONYMS, keep_other=True)


def machine_harmonize_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality type with its spellings unified into L, M and H."""
    return cycles(spark, data_dir).select(KEY, F.col("Type").alias("type_raw"), harmonized_type().alias("type"))


_SQL_TYPE = ("CASE WHEN lower(trim(Type)) IN ('l', 'low') THEN 'L' WHEN lower(trim(Type)) IN ('m', 'med', 'medium') THEN 'M' "
             "WHEN lower(trim(Type)) IN ('h', 'high') THEN 'H' ELSE trim(Type) END")
MACHINE_HARMONIZE_TYPE_SQL = f"SELECT udi, Type AS type_raw, {_SQL_TYPE} AS type FROM machine_cycles"


def machine_encode_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot columns for the harmonised type (L, M, H, Missing)."""
    df = cycles(spark, data_dir).select(KEY, "Type")
    t = clean.harmonize_values(F.col("Type"), TYPE_SYNONYMS, keep_other=False)
    df = df.withColumn("Type", F.coalesce(t, F.lit("Missing")))
    out = encode.encode_onehot(df, "Type", categories=["H", "L", "M", "Missing"])
    return out.select(KEY, "Type_H", "Type_L", "Type_M", "Type_Missing")


MACHINE_ENCODE_ONEHOT_SQL = (
    f"SELECT udi, " + ", ".join(f"CAST(t = '{v}' AS INTEGER) AS Type_{v}" for v in ["H", "L", "M", "Missing"])
    + " FROM (SELECT udi, CASE WHEN lower(trim(Type)) IN ('l', 'low') THEN 'L' WHEN lower(trim(Type)) IN ('m', 'med', 'medium') "
    "THEN 'M' WHEN lower(trim(Type)) IN ('h', 'high') THEN 'H' ELSE 'Missing' END AS t FROM machine_cycles)")


def machine_bin_equal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Torque in ten equal-width, right-closed bins coded 0..9."""
    df = cycles(spark, data_dir).select(KEY, "torque_nm")
    return numeric.bin_equal_width(df, ["torque_nm"], 10)


MACHINE_BIN_EQUAL_WIDTH_SQL = (
    "WITH s AS (SELECT MIN(v) AS lo, MAX(v) AS hi FROM (SELECT CASE WHEN isnan(torque_nm) THEN NULL ELSE torque_nm END AS v "
    "FROM machine_cycles)) SELECT udi, torque_nm, CASE WHEN torque_nm IS NULL OR isnan(torque_nm) THEN NULL WHEN hi = lo THEN 0 ELSE "
    + " + ".join(f"CAST(torque_nm > lo + {j} * (hi - lo) / 10 AS INTEGER)" for j in range(1, 10))
    + " END AS torque_nm_bin FROM machine_cycles, s")


def machine_bin_equal_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotational speed in decile bins with repeated edges merged; ties share a bin."""
    df = cycles(spark, data_dir).select(KEY, "rotational_speed_rpm")
    return numeric.bin_equal_frequency(df, ["rotational_speed_rpm"], 10, names={"rotational_speed_rpm": "rpm_bin"})


MACHINE_BIN_EQUAL_FREQUENCY_SQL = (
    "WITH q AS (SELECT DISTINCT unnest(quantile_cont(CAST(rotational_speed_rpm AS DOUBLE), [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])) AS e "
    "FROM machine_cycles), inner_e AS (SELECT e FROM q WHERE e > (SELECT MIN(e) FROM q) AND e < (SELECT MAX(e) FROM q)) "
    "SELECT udi, rotational_speed_rpm, CASE WHEN rotational_speed_rpm IS NULL THEN NULL ELSE "
    "CAST((SELECT COUNT(*) FROM inner_e WHERE e < rotational_speed_rpm) AS INTEGER) END AS rpm_bin FROM machine_cycles")


def machine_bin_fixed_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotational speed with its ones digit dropped toward zero."""
    df = cycles(spark, data_dir).select(KEY, "rotational_speed_rpm")
    return df.withColumn("rpm_bin", numeric.bin_fixed_int(F.col("rotational_speed_rpm")))


MACHINE_BIN_FIXED_INT_SQL = ("SELECT udi, rotational_speed_rpm, CAST(trunc(rotational_speed_rpm / 10) * 10 AS BIGINT) AS rpm_bin "
                             "FROM machine_cycles")


def machine_select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling columns, target last, names lower-cased."""
    df = cycles(spark, data_dir)
    return clean.select_columns(df, drop=["product_id", "machine_failure"], target=TARGET, lower=True)


MACHINE_SELECT_COLUMNS_SQL = ("SELECT udi, Type AS type, air_temperature_k, process_temperature_k, rotational_speed_rpm, torque_nm, "
                              "tool_wear_min, failure_type FROM machine_cycles")


def machine_split_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product code split into its number and its leading letter."""
    return expand.split_mixed(cycles(spark, data_dir).select(KEY, "product_id"), "product_id", 0, 1)


MACHINE_SPLIT_PRODUCT_SQL = ("SELECT udi, CAST(NULLIF(regexp_extract(product_id, '[0-9]+'), '') AS DOUBLE) AS product_idnum, "
                             "substring(product_id, 1, 1) AS product_idcat FROM machine_cycles")


def machine_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each failure type (null is its own row)."""
    return profile.class_balance(cycles(spark, data_dir), TARGET).select(TARGET, "n", "share")


MACHINE_CLASS_BALANCE_SQL = ("SELECT failure_type, COUNT(*) AS n, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM machine_cycles "
                             "GROUP BY failure_type")


def failure_rule(df: DataFrame) -> F.Column:
    """Fixed rule: power outside [3500, 9000] W is a power failure, else tool wear >= 200 min."""
    power = F.col("torque_nm") * F.col("rotational_speed_rpm") * F.lit(2 * math.pi / 60)
    return (F.when(power.isNotNull() & ((power < 3500) | (power > 9000)), F.lit("Power Failure"))
            .when(F.col("tool_wear_min") >= 200, F.lit("Tool Wear Failure"))
            .otherwise(F.lit("No Failure")))


def machine_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro, macro and weighted metrics of the fixed multiclass failure rule."""
    df = cycles(spark, data_dir).filter(F.col(TARGET).isNotNull())
    pairs = df.select(F.col(TARGET).alias("actual"), failure_rule(df).alias("predicted"))
    return model.classification_metrics(pairs, "actual", "predicted", averages=("micro", "macro", "weighted"))


MACHINE_CLASSIFICATION_METRICS_SQL = metrics_sql(
    f"SELECT failure_type AS a, CASE WHEN torque_nm * rotational_speed_rpm * {2 * math.pi / 60!r} < 3500 OR "
    f"torque_nm * rotational_speed_rpm * {2 * math.pi / 60!r} > 9000 THEN 'Power Failure' "
    "WHEN tool_wear_min >= 200 THEN 'Tool Wear Failure' ELSE 'No Failure' END AS p FROM machine_cycles WHERE failure_type IS NOT NULL",
    ["micro", "macro", "weighted"])


def machine_yeojohnson_torque(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yeo-Johnson transform of torque at the maximum-likelihood lambda."""
    df = cycles(spark, data_dir).select(KEY, "torque_nm")
    out, lam = numeric.transform_yeojohnson(df, "torque_nm", out="torque_nm_yj")
    return out.select(KEY, F.lit(lam).alias("lambda"), "torque_nm_yj")


LOGISTIC_FEATURES = ["air_temperature_k", "process_temperature_k", "rotational_speed_rpm", "torque_nm", "tool_wear_min"]


def machine_train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiclass L2 logistic regression of the failure type; cycles with udi divisible by 5 are test."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array

    from ..operators.stages import NumericFill, StandardScale

    df = cycles(spark, data_dir)
    t = clean.harmonize_values(F.col("Type"), TYPE_SYNONYMS, keep_other=False)
    df = df.withColumn("type_h", F.coalesce(t, F.lit("other")))
    df = encode.encode_onehot(df, "type_h", categories=["L", "M", "H", "other"])
    feats = LOGISTIC_FEATURES + ["type_h_L", "type_h_M", "type_h_H", "type_h_other"]
    test = df.filter(F.col(KEY) % 5 == 0)
    train = df.filter((F.col(KEY) % 5 != 0) & F.col(TARGET).isNotNull())
    classes = encode.fit_label_codes(train, TARGET)
    codes = {c: float(i) for i, c in enumerate(classes)}
    train = train.withColumn("label", encode.lookup(codes, F.col(TARGET), "double"))
    pipe = Pipeline(stages=[NumericFill(inputCols=feats, strategy="median"), StandardScale(inputCols=feats),
                            model.assemble(feats),
                            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=200)])
    fitted = pipe.fit(train)
    scored = fitted.transform(test)
    names = F.create_map(*[x for c, i in codes.items() for x in (F.lit(i), F.lit(c))])
    prob = vector_to_array(F.col("probability"))
    return scored.select(KEY, names[F.col("prediction")].alias("prediction"),
                         F.element_at(prob, (F.col("prediction") + 1).cast("int")).alias("probability"))


def machine_train_boosted(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Boosted trees that predict the failure type; cycles with udi divisible by 5 are test.

    The metrics on labelled test cycles, macro F1 among them, are written as a table.
    """
    df = cycles(spark, data_dir)
    quality = clean.harmonize_values(F.col("Type"), TYPE_SYNONYMS, keep_other=False)
    df = encode.encode_onehot(df.withColumn("type_h", F.coalesce(quality, F.lit("other"))), "type_h", categories=["L", "M", "H"])
    feats = LOGISTIC_FEATURES + ["type_h_L", "type_h_M", "type_h_H"]
    train = df.where((F.col(KEY) % 5 != 0) & F.col(TARGET).isNotNull())
    fills = impute.fit_numeric_fill(train, LOGISTIC_FEATURES, ["median"])["median"]
    filled = lambda rows: impute.apply_numeric_fill(rows, fills)
    fitted = model.train_classes(filled(train), feats, TARGET)
    scored = fitted.transform(filled(df.where(F.col(KEY) % 5 == 0)))
    dest = work_path(spark, "machine_boosted")
    scored.select(KEY, TARGET, "prediction", "probability").write.parquet(dest)
    scored = spark.read.parquet(dest)
    metrics = model.classification_metrics(scored.where(F.col(TARGET).isNotNull()), TARGET, "prediction", averages=("micro", "macro", "weighted"))
    metrics.write.parquet(report_path or work_path(spark, "machine_boosted_metrics"))
    return scored.select(KEY, "prediction", "probability")
