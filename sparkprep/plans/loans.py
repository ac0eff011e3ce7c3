"""Jobs over the loan applications table: profiling, fills, encoders, expansions of the date,
time, JSON, vector, radix, mixed and free-text columns, transforms, splits and a saved model.

Each job takes ``(spark, data_dir)`` and reads ``{data_dir}/loan_applications.parquet``.
Where a job's result is fully determined, a DuckDB statement over the same table states it
(``*_SQL`` constants), used by the tests as an independent oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import date_feature, parse_radix, parse_timestamp, time_seconds
from ..operators import clean, encode, expand, impute, model, numeric, profile, sampling
from ..operators.join import compare_variants
from ..session import work_path
from .common import table

TABLE = "loan_applications"
KEY = "app_id"
TARGET = "loan_status"
DOUBLES = ["age", "income", "loan_amount", "interest_rate", "debt_ratio", "bureau_score"]
COLUMNS = ["app_id", "submitted_at", "applied_on", "call_time", "attrs", "branch_code", "profile_vec", "memo",
           "cabin", "grade", "purpose", "home_status", "age", "income", "loan_amount", "term_months", "dependents",
           "credit_lines", "interest_rate", "debt_ratio", "bureau_score", "loan_status"]
STRINGS = ["applied_on", "call_time", "attrs", "branch_code", "profile_vec", "memo", "cabin", "grade", "purpose",
           "home_status", "loan_status"]
DECLARED = ["app_id", "submitted_at", "applied_on", "call_time", "attrs", "profile_vec", "branch_code", "memo", "cabin"]
FILL_COLS = ["age", "income", "dependents", "debt_ratio", "credit_lines"]
SCALE_COLS = ["loan_amount", "interest_rate", "credit_lines"]
DATE_FORMATS = ["yyyy-MM-dd HH:mm:ss", "M/d/yyyy H:mm", "yyyy-MM-dd"]


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, TABLE)


def _sql_missing(c: str) -> str:
    return f'("{c}" IS NULL OR isnan("{c}"))' if c in DOUBLES else f'"{c}" IS NULL'


def _sql_value(c: str) -> str:
    return f'CASE WHEN isnan("{c}") THEN NULL ELSE "{c}" END' if c in DOUBLES else f'CAST("{c}" AS DOUBLE)'


# --- profiling ------------------------------------------------------------------------------

def loan_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count, blank-text count and null ratio of every loan column."""
    out = profile.null_profile(loans(spark, data_dir), blank=True)
    return out.select("column", "null_count", "blank_count", "null_ratio", "complete")


def _sql_blank(c: str) -> str:
    return f"COUNT(*) FILTER (WHERE regexp_full_match(\"{c}\", '\\s*'))" if c in STRINGS else "CAST(NULL AS BIGINT)"


LOAN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", COUNT(*) FILTER (WHERE {_sql_missing(c)}) AS null_count, {_sql_blank(c)} AS blank_count, "
    f"COUNT(*) FILTER (WHERE {_sql_missing(c)}) / COUNT(*) AS null_ratio, COUNT(*) FILTER (WHERE {_sql_missing(c)}) = 0 AS complete "
    f"FROM loan_applications" for c in COLUMNS)


def loan_infer_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discrete, continuous or categorical role of each undeclared loan column."""
    return profile.infer_roles(loans(spark, data_dir), TARGET, threshold=10, declared=DECLARED)


_ROLE_COLS = [c for c in COLUMNS if c not in DECLARED and c != TARGET]
LOAN_INFER_ROLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", "
    + ("'categorical'" if c in STRINGS else
       f"CASE WHEN COUNT(DISTINCT {_sql_value(c)}) < 10 THEN 'discrete' ELSE 'continuous' END")
    + f" AS role, COUNT(DISTINCT {_sql_value(c) if c not in STRINGS else chr(34) + c + chr(34)}) AS n_distinct, "
    f"COUNT(*) FILTER (WHERE \"{c}\" IS NULL) / COUNT(*) AS null_ratio FROM loan_applications"
    for c in _ROLE_COLS)


DIST_NUMERIC = ["age", "income", "loan_amount", "interest_rate", "debt_ratio", "credit_lines"]
DIST_CATEGORICAL = ["grade", "purpose", "home_status"]


def loan_distribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kurtosis (normal is 3) and entropy of loan columns."""
    return profile.kurtosis_entropy(loans(spark, data_dir), DIST_NUMERIC, DIST_CATEGORICAL)


def kurt_entropy_sql(tbl: str, c: str, numeric_col: bool, with_null_ratio: bool = False) -> str:
    """DuckDB statement for one column's count, population kurtosis m4/m2^2 and entropy."""
    v = f'CASE WHEN isnan(CAST("{c}" AS DOUBLE)) THEN NULL ELSE CAST("{c}" AS DOUBLE) END' if numeric_col else f'"{c}"'
    kurt = "CASE WHEN s.n >= 2 AND mo.m2 > 0 THEN mo.m4 / (mo.m2 * mo.m2) END" if numeric_col else "CAST(NULL AS DOUBLE)"
    moments = ("SELECT AVG((v - s.m) * (v - s.m)) AS m2, AVG((v - s.m) * (v - s.m) * (v - s.m) * (v - s.m)) AS m4 "
               "FROM x, s WHERE v IS NOT NULL") if numeric_col else "SELECT NULL AS m2, NULL AS m4"
    mean = "AVG(v)" if numeric_col else "NULL"
    nr = ", (s.n_rows - s.n) / s.n_rows AS null_ratio" if with_null_ratio else ""
    return (
        f"(WITH x AS (SELECT {v} AS v FROM {tbl}), "
        f"s AS (SELECT COUNT(v) AS n, COUNT(*) AS n_rows, {mean} AS m FROM x), "
        f"mo AS ({moments}), "
        f"e AS (SELECT -SUM(cnt / s.n * log2(cnt / s.n)) AS ent FROM "
        f"(SELECT COUNT(*) AS cnt FROM x WHERE v IS NOT NULL GROUP BY v) g, s) "
        f"SELECT '{c}' AS \"column\", s.n AS n{nr}, {kurt} AS kurtosis, "
        f"CASE WHEN s.n > 0 THEN GREATEST(COALESCE(e.ent, 0.0), 0.0) END AS entropy FROM s, mo, e)"
    )


LOAN_DISTRIBUTION_PROFILE_SQL = "\nUNION ALL\n".join(
    [kurt_entropy_sql("loan_applications", c, True) for c in DIST_NUMERIC]
    + [kurt_entropy_sql("loan_applications", c, False) for c in DIST_CATEGORICAL])


# --- cleaning ---------------------------------------------------------------------------------

def loan_drop_sparse_columns(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Null ratio per column and whether it is kept at threshold 0.8; writes the reduced table."""
    df = loans(spark, data_dir)
    reduced, report = clean.drop_sparse_columns(df, 0.8, keep=[TARGET, KEY])
    reduced.write.mode("overwrite").parquet(out_path or work_path(spark, "loan_reduced"))
    return report


LOAN_DROP_SPARSE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", COUNT(*) FILTER (WHERE {_sql_missing(c)}) / COUNT(*) AS null_ratio, "
    f"('{c}' IN ('loan_status', 'app_id') OR COUNT(*) FILTER (WHERE {_sql_missing(c)}) / COUNT(*) < 0.8) AS kept "
    f"FROM loan_applications" for c in COLUMNS)


def loan_drop_null_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan applications that carry a target label."""
    return clean.drop_null_target(loans(spark, data_dir), TARGET)


LOAN_DROP_NULL_TARGET_SQL = "SELECT * FROM loan_applications WHERE loan_status IS NOT NULL"


# --- fills ----------------------------------------------------------------------------------

def loan_impute_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, max and min fills of the numeric loan columns, one variant per method."""
    return impute.impute_numeric_variants(loans(spark, data_dir), FILL_COLS, key_cols=[KEY])


LOAN_IMPUTE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS method, app_id, "
    + ", ".join(f"COALESCE({_sql_value(c)}, (SELECT {f.format(v=_sql_value(c))} FROM loan_applications)) AS {c}"
                for c in FILL_COLS)
    + " FROM loan_applications"
    for m, f in [("mean", "AVG({v})"), ("median", "quantile_cont({v}, 0.5)"), ("max", "MAX({v})"), ("min", "MIN({v})")])


def loan_impute_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null categories become the text Missing."""
    cols = ["grade", "purpose", "home_status", "cabin"]
    return impute.impute_categorical(loans(spark, data_dir), cols).select(KEY, *cols)


LOAN_IMPUTE_CATEGORICAL_SQL = (
    "SELECT app_id, COALESCE(grade, 'Missing') AS grade, COALESCE(purpose, 'Missing') AS purpose, "
    "COALESCE(home_status, 'Missing') AS home_status, COALESCE(cabin, 'Missing') AS cabin FROM loan_applications")


def loan_impute_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null grade and purpose become each column's most frequent value."""
    return impute.impute_simple(loans(spark, data_dir), ["grade", "purpose"], how="mode").select(KEY, "grade", "purpose")


LOAN_IMPUTE_SIMPLE_SQL = (
    "WITH g AS (SELECT grade AS v FROM loan_applications WHERE grade IS NOT NULL GROUP BY grade "
    "ORDER BY COUNT(*) DESC, grade LIMIT 1), "
    "p AS (SELECT purpose AS v FROM loan_applications WHERE purpose IS NOT NULL GROUP BY purpose "
    "ORDER BY COUNT(*) DESC, purpose LIMIT 1) "
    "SELECT app_id, COALESCE(grade, (SELECT v FROM g)) AS grade, COALESCE(purpose, (SELECT v FROM p)) AS purpose "
    "FROM loan_applications")


def loan_compare_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell agreement of the mean-filled and median-filled variants, per column."""
    df = loans(spark, data_dir)
    cols = ["age", "income", "dependents", "debt_ratio"]
    fits = impute.fit_numeric_fill(df, cols, ["mean", "median"])
    a = impute.apply_numeric_fill(df.select(KEY, *cols), fits["mean"])
    b = impute.apply_numeric_fill(df.select(KEY, *cols), fits["median"])
    return compare_variants(a, b, [KEY], cols)


LOAN_COMPARE_VARIANTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", COUNT(*) AS n_rows, "
    f"COUNT(*) FILTER (WHERE a.v IS NOT DISTINCT FROM b.v) AS n_equal, "
    f"COUNT(*) - COUNT(*) FILTER (WHERE a.v IS NOT DISTINCT FROM b.v) AS n_diff "
    f"FROM (SELECT app_id, COALESCE({_sql_value(c)}, (SELECT AVG({_sql_value(c)}) FROM loan_applications)) AS v FROM loan_applications) a "
    f"JOIN (SELECT app_id, COALESCE({_sql_value(c)}, (SELECT quantile_cont({_sql_value(c)}, 0.5) FROM loan_applications)) AS v FROM loan_applications) b "
    f"USING (app_id)" for c in ["age", "income", "dependents", "debt_ratio"])


# --- encoders -------------------------------------------------------------------------------

def loan_encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target coded 0..k-1 in sorted order of its distinct values."""
    out, _classes = encode.encode_label(loans(spark, data_dir), TARGET, "y")
    return out.select(KEY, TARGET, "y")


LOAN_ENCODE_LABEL_SQL = (
    "SELECT app_id, loan_status, CAST(c.y AS INTEGER) AS y FROM loan_applications LEFT JOIN "
    "(SELECT loan_status AS s, ROW_NUMBER() OVER (ORDER BY loan_status) - 1 AS y FROM "
    "(SELECT DISTINCT loan_status FROM loan_applications WHERE loan_status IS NOT NULL)) c ON loan_status = c.s")


def loan_encode_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purposes coded by ascending mean encoded target; null purpose is the category Missing."""
    df, _ = encode.encode_label(loans(spark, data_dir), TARGET, "y")
    df = df.withColumn("purpose", F.coalesce(F.col("purpose"), F.lit("Missing")))
    return encode.encode_ordered(df, "purpose", "y").select(KEY, "purpose_ordinal")


LOAN_ENCODE_ORDERED_SQL = (
    "WITH codes AS (SELECT loan_status AS s, ROW_NUMBER() OVER (ORDER BY loan_status) - 1 AS y FROM "
    "(SELECT DISTINCT loan_status FROM loan_applications WHERE loan_status IS NOT NULL)), "
    "t AS (SELECT app_id, COALESCE(purpose, 'Missing') AS p, codes.y FROM loan_applications LEFT JOIN codes ON loan_status = codes.s), "
    "m AS (SELECT p, AVG(y) AS my FROM t WHERE y IS NOT NULL GROUP BY p), "
    "o AS (SELECT p, ROW_NUMBER() OVER (ORDER BY my, p) - 1 AS code FROM m) "
    "SELECT app_id, CAST(o.code AS INTEGER) AS purpose_ordinal FROM t LEFT JOIN o USING (p)")


# --- scaling and transforms -----------------------------------------------------------------

def loan_scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaling of amount, rate and credit lines, fitted on all rows."""
    return numeric.scale_minmax(loans(spark, data_dir), SCALE_COLS).select(KEY, *SCALE_COLS)


LOAN_SCALE_MINMAX_SQL = "SELECT app_id, " + ", ".join(
    f"CASE WHEN MAX({_sql_value(c)}) OVER () = MIN({_sql_value(c)}) OVER () THEN CASE WHEN {_sql_value(c)} IS NOT NULL THEN 0.0 END "
    f"ELSE ({_sql_value(c)} - MIN({_sql_value(c)}) OVER ()) / (MAX({_sql_value(c)}) OVER () - MIN({_sql_value(c)}) OVER ()) END AS {c}"
    for c in SCALE_COLS) + " FROM loan_applications"


def loan_scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of amount, rate and credit lines with the population deviation."""
    return numeric.scale_standard(loans(spark, data_dir), SCALE_COLS).select(KEY, *SCALE_COLS)


LOAN_SCALE_STANDARD_SQL = "SELECT app_id, " + ", ".join(
    f"CASE WHEN stddev_pop({_sql_value(c)}) OVER () = 0 THEN CASE WHEN {_sql_value(c)} IS NOT NULL THEN 0.0 END "
    f"ELSE ({_sql_value(c)} - AVG({_sql_value(c)}) OVER ()) / stddev_pop({_sql_value(c)}) OVER () END AS {c}"
    for c in SCALE_COLS) + " FROM loan_applications"


def loan_log_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural log of the loan amount; fails when a value is at or below zero."""
    return numeric.transform_log(loans(spark, data_dir), ["loan_amount"]).select(KEY, "loan_amount")


LOAN_LOG_AMOUNT_SQL = "SELECT app_id, ln(loan_amount) AS loan_amount FROM loan_applications"


def loan_reciprocal_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reciprocal of the interest rate; fails on a zero rate."""
    return numeric.transform_reciprocal(loans(spark, data_dir), ["interest_rate"]).select(KEY, "interest_rate")


LOAN_RECIPROCAL_RATE_SQL = "SELECT app_id, 1.0 / interest_rate AS interest_rate FROM loan_applications"


def loan_power_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan amount to the powers 0.5 and 0.3; fails on negative amounts."""
    out = numeric.transform_power(loans(spark, data_dir), "loan_amount",
                                  {"loan_amount_pow05": 0.5, "loan_amount_pow03": 0.3})
    return out.select(KEY, "loan_amount_pow05", "loan_amount_pow03")


LOAN_POWER_AMOUNT_SQL = ("SELECT app_id, pow(loan_amount, 0.5) AS loan_amount_pow05, pow(loan_amount, 0.3) AS loan_amount_pow03 "
                         "FROM loan_applications")


def loan_boxcox_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-Cox transform of the loan amount at the maximum-likelihood lambda."""
    out, lam = numeric.transform_boxcox(loans(spark, data_dir), "loan_amount", out="loan_amount_bc")
    return out.select(KEY, F.lit(lam).alias("lambda"), "loan_amount_bc")


# --- expansions -----------------------------------------------------------------------------

def loan_split_cabin(spark: SparkSession, data_dir: str) -> DataFrame:
    """First number and leading letter of the mixed cabin text."""
    return expand.split_mixed(loans(spark, data_dir), "cabin", 0, 1).select(KEY, "cabinnum", "cabincat")


LOAN_SPLIT_CABIN_SQL = ("SELECT app_id, CAST(NULLIF(regexp_extract(cabin, '[0-9]+'), '') AS DOUBLE) AS cabinnum, "
                        "substring(cabin, 1, 1) AS cabincat FROM loan_applications")


def loan_flatten_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON attributes in long form: one row per application and key seen in any row."""
    return expand.flatten_json_long(loans(spark, data_dir), "attrs", [KEY])


LOAN_FLATTEN_ATTRS_SQL = (
    "WITH o AS (SELECT app_id, CASE WHEN json_valid(attrs) AND json_type(attrs) = 'OBJECT' THEN attrs END AS j "
    "FROM loan_applications), k AS (SELECT DISTINCT unnest(json_keys(j)) AS key FROM o WHERE j IS NOT NULL) "
    "SELECT app_id, key, CASE WHEN json_type(j, '$.\"' || key || '\"') = 'NULL' THEN NULL "
    "ELSE json_extract_string(j, '$.\"' || key || '\"') END AS value FROM o, k")


def loan_parse_applied_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application date text parsed with known formats in turn."""
    df = loans(spark, data_dir)
    return df.select(KEY, "applied_on", parse_timestamp(F.col("applied_on"), DATE_FORMATS).alias("applied_on_ts"))


LOAN_PARSE_APPLIED_ON_SQL = (
    "SELECT app_id, applied_on, CAST(COALESCE("
    "CASE WHEN regexp_full_match(trim(applied_on), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(trim(applied_on), '%Y-%m-%d %H:%M:%S') END, "
    "CASE WHEN regexp_full_match(trim(applied_on), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') "
    "THEN try_strptime(trim(applied_on), '%m/%d/%Y %H:%M') END, "
    "CASE WHEN regexp_full_match(trim(applied_on), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN try_strptime(trim(applied_on), '%Y-%m-%d') END) AS TIMESTAMP) AS applied_on_ts FROM loan_applications")


DATE_FEATURES_OUT = ["year", "month", "day", "dayofweek", "quarter", "dayofyear", "weekofyear",
                     "is_month_start", "is_month_end", "time_seconds"]


def loan_date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of the submission time; the source column is not output."""
    ts = F.col("submitted_at")
    return loans(spark, data_dir).select(KEY, *[date_feature(ts, f).alias(f"submitted_at_{f}") for f in DATE_FEATURES_OUT])


LOAN_DATE_FEATURES_SQL = (
    "SELECT app_id, CAST(year(submitted_at) AS INTEGER) AS submitted_at_year, CAST(month(submitted_at) AS INTEGER) AS submitted_at_month, "
    "CAST(day(submitted_at) AS INTEGER) AS submitted_at_day, CAST(isodow(submitted_at) - 1 AS INTEGER) AS submitted_at_dayofweek, "
    "CAST(quarter(submitted_at) AS INTEGER) AS submitted_at_quarter, CAST(dayofyear(submitted_at) AS INTEGER) AS submitted_at_dayofyear, "
    "CAST(weekofyear(submitted_at) AS INTEGER) AS submitted_at_weekofyear, "
    "CAST(day(submitted_at) = 1 AS INTEGER) AS submitted_at_is_month_start, "
    "CAST(CAST(submitted_at AS DATE) = last_day(submitted_at) AS INTEGER) AS submitted_at_is_month_end, "
    "epoch(submitted_at) - epoch(date_trunc('day', submitted_at)) AS submitted_at_time_seconds FROM loan_applications")


def loan_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since midnight of the call-time text (24-hour or AM/PM)."""
    return loans(spark, data_dir).select(KEY, "call_time", time_seconds(F.col("call_time")).alias("call_time_time_seconds"))


LOAN_TIME_FEATURES_SQL = (
    "WITH t AS (SELECT app_id, call_time, trim(call_time) AS s FROM loan_applications), "
    "p AS (SELECT app_id, call_time, s, "
    "TRY_CAST(regexp_extract(s, '^([0-9]{1,2}):([0-9]{2}):([0-9]{2})$', 1) AS INT) AS h, "
    "TRY_CAST(regexp_extract(s, '^([0-9]{1,2}):([0-9]{2}):([0-9]{2})$', 2) AS INT) AS mi, "
    "TRY_CAST(regexp_extract(s, '^([0-9]{1,2}):([0-9]{2}):([0-9]{2})$', 3) AS INT) AS se, "
    "TRY_CAST(regexp_extract(s, '^([0-9]{1,2}):([0-9]{2}) ?([AaPp][Mm])$', 1) AS INT) AS h12, "
    "TRY_CAST(regexp_extract(s, '^([0-9]{1,2}):([0-9]{2}) ?([AaPp][Mm])$', 2) AS INT) AS m12, "
    "lower(regexp_extract(s, '^([0-9]{1,2}):([0-9]{2}) ?([AaPp][Mm])$', 3)) AS ap FROM t) "
    "SELECT app_id, call_time, CAST(CASE "
    "WHEN regexp_full_match(s, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}') AND h < 24 AND mi < 60 AND se < 60 "
    "THEN h * 3600 + mi * 60 + se "
    "WHEN regexp_full_match(s, '[0-9]{1,2}:[0-9]{2} ?[AaPp][Mm]') AND h12 BETWEEN 1 AND 12 AND m12 < 60 "
    "THEN ((h12 % 12) + CASE WHEN ap = 'pm' THEN 12 ELSE 0 END) * 3600 + m12 * 60 "
    "END AS DOUBLE) AS call_time_time_seconds FROM p")


def loan_vector_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projection of the parsed profile vector on its three leading centred components."""
    out = expand.vector_pca(loans(spark, data_dir), "profile_vec", dim=8, k=3)
    return out.select(KEY, "profile_vec_pca_0", "profile_vec_pca_1", "profile_vec_pca_2")


def loan_parse_branch_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch codes in binary, hexadecimal or decimal parsed to integers."""
    return loans(spark, data_dir).select(KEY, "branch_code", parse_radix(F.col("branch_code")).alias("dec_branch_code"))


def loan_embed_memo(spark: SparkSession, data_dir: str, encoder=None, dim: int = 32) -> DataFrame:
    """Fixed-length embedding of each memo (null memo = empty text), by Arrow-batched inference.

    The default encoder is hashed token counts (offline, not semantic); pass any batch
    encoder (a function from a list of texts to a 2-D array) for real sentence embeddings.
    """
    df = loans(spark, data_dir).select(KEY, "memo")
    return expand.embed_text(df, "memo", encoder=encoder, dim=dim)


# --- splits ---------------------------------------------------------------------------------

def loan_split_stratified(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Labelled loans split so that each status keeps its share (exactly round(0.2 n) test)."""
    df = loans(spark, data_dir).filter(F.col(TARGET).isNotNull()).select(KEY, TARGET)
    return sampling.split_stratified(df, TARGET, KEY, 0.2, seed)


def loan_split_random(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """All loans split at random, each test with probability 0.25."""
    return sampling.split_random(loans(spark, data_dir).select(KEY), KEY, 0.25, seed)


def loan_union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """2021 submissions tagged train, later ones test, stacked."""
    df = loans(spark, data_dir).select(KEY, "submitted_at")
    cut = F.lit("2022-01-01 00:00:00").cast("timestamp_ntz")
    return sampling.union_splits(df.filter(F.col("submitted_at") < cut), df.filter(~(F.col("submitted_at") < cut)))


LOAN_UNION_SPLITS_SQL = ("SELECT app_id, submitted_at, CASE WHEN submitted_at < TIMESTAMP '2022-01-01' THEN 'train' ELSE 'test' END "
                         "AS split FROM loan_applications")


def loan_xy_export(spark: SparkSession, data_dir: str, out_path: str | None = None, seed: int = 0) -> DataFrame:
    """Stratified split of labelled loans; features and labels written apart, partitioned by split."""
    from ..sources.sinks import xy_export

    df = loans(spark, data_dir).filter(F.col(TARGET).isNotNull())
    split = sampling.split_stratified(df, TARGET, KEY, 0.2, seed)
    root = out_path or work_path(spark, "loan_xy")
    return xy_export(split, TARGET, [KEY], root)


# --- model ----------------------------------------------------------------------------------

MODEL_FEATURES = ["age", "income", "loan_amount", "term_months", "dependents", "credit_lines", "interest_rate", "debt_ratio"]


def loan_batch_predict(spark: SparkSession, data_dir: str, model_path: str | None = None,
                       out_path: str | None = None) -> DataFrame:
    """Fit on labelled 2021 loans, save, reload in a new session and score 2022 applications.

    Fill, scaling, assembly and the classifier form one ``PipelineModel`` fitted on train
    rows only; the saved model is reloaded before scoring and predictions are written.
    """
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import LogisticRegression

    from ..operators.stages import NumericFill, StandardScale

    df = loans(spark, data_dir)
    cut = F.lit("2022-01-01 00:00:00").cast("timestamp_ntz")
    train = df.filter(F.col(TARGET).isNotNull() & (F.col("submitted_at") < cut))
    hold = df.filter(F.col("submitted_at") >= cut)
    grades = encode.fit_label_codes(train, "grade")
    gcode = encode.lookup({g: i for i, g in enumerate(grades)}, F.col("grade"), "double")
    feats = MODEL_FEATURES + ["grade_code"]

    def prep(x: DataFrame) -> DataFrame:
        return x.withColumn("grade_code", gcode).withColumn("label", (F.col(TARGET) == "default").cast("double"))

    pipe = Pipeline(stages=[
        NumericFill(inputCols=feats, strategy="median"),
        StandardScale(inputCols=feats),
        model.assemble(feats),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])
    fitted = pipe.fit(prep(train))
    path = model_path or work_path(spark, "loan_model")
    fitted.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    scored = reloaded.transform(prep(hold))
    out = scored.select(KEY, F.when(F.col("prediction") == 1.0, F.lit("default")).otherwise(F.lit("paid")).alias("prediction"),
                        model.positive_probability(scored).alias("probability_default"))
    dest = out_path or work_path(spark, "loan_predictions")
    out.write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)
