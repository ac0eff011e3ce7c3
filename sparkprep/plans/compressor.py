"""Jobs over the air-compressor readings: outlier trimming, fills along time and by
expectation-maximisation, binning, time shifts, profiles, interval labelling and corruption
for imputer tests.

Readings arrive out of order and about 1% are re-sent copies of a whole row; jobs that must
count a reading once drop copies by ``reading_id`` (a map-side-combined aggregate).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import is_missing, parse_timestamp
from ..functions.ordered import group_quantiles
from ..operators import clean, impute, numeric, profile, sampling
from ..operators.join import chain_periods, label_intervals
from ..operators.stages import MinMaxScale, NumericFill, fit_apply
from ..session import work_path
from ..streaming.hourly import feed_hours, hourly_figures
from .common import table

TABLE = "compressor_readings"
KEY = "reading_id"
ANALOG = ["TP2", "TP3", "H1", "DV_pressure", "Reservoirs", "Oil_temperature", "Motor_current"]
SWITCHES = ["COMP", "DV_eletric", "Towers", "MPG", "LPS", "Pressure_switch", "Oil_level"]
SENSORS = ANALOG + SWITCHES
ALL_COLUMNS = ["reading_id", "unit_id", "ts", "received_at"] + SENSORS
TRIM_COLS = ["TP2", "Motor_current", "DV_pressure", "Oil_temperature"]
FAULT_FORMAT = "M/d/yyyy H:mm"
SPLIT_AT = "2020-07-01 00:00:00"


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, TABLE)


def distinct_readings(df: DataFrame) -> DataFrame:
    """One row per reading_id (re-sent copies are identical rows)."""
    return df.dropDuplicates([KEY])


def _v(c: str) -> str:
    """DuckDB: a sensor value with NaN as null."""
    return f'CASE WHEN isnan("{c}") THEN NULL ELSE "{c}" END'


def _split_time() -> F.Column:
    return F.lit(SPLIT_AT).cast("timestamp_ntz")


# --- outliers -------------------------------------------------------------------------------

def compressor_trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential IQR trimming of four columns; each column's fences from the survivors."""
    df = readings(spark, data_dir).select(KEY, "unit_id", "ts", *TRIM_COLS)
    df = clean.nan_to_null(df, TRIM_COLS)
    return clean.trim_outliers(df, TRIM_COLS, 1.5)


def _trim_step_sql(prev: str, c: str) -> str:
    return (f"SELECT * FROM {prev} WHERE {c} IS NULL OR {c} BETWEEN "
            f"(SELECT quantile_cont({c}, 0.25) - 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) FROM {prev}) AND "
            f"(SELECT quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) FROM {prev})")


COMPRESSOR_TRIM_OUTLIERS_SQL = (
    "WITH s0 AS (SELECT reading_id, unit_id, ts, " + ", ".join(f"{_v(c)} AS {c}" for c in TRIM_COLS) + " FROM compressor_readings), "
    + ", ".join(f"s{i + 1} AS ({_trim_step_sql(f's{i}', c)})" for i, c in enumerate(TRIM_COLS))
    + f" SELECT * FROM s{len(TRIM_COLS)}")


def compressor_trim_outliers_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences learnt on train readings (before July 2020), applied to both splits."""
    df = readings(spark, data_dir)
    df = clean.nan_to_null(df.select(KEY, "ts", *TRIM_COLS), TRIM_COLS)
    df = df.withColumn("split", F.when(F.col("ts") < _split_time(), F.lit("train")).otherwise(F.lit("test")))
    _fences, apply = clean.trim_outliers_fitted(df.filter(F.col("split") == "train"), TRIM_COLS, 1.5)
    return apply(df).select(KEY, "split", "ts", *TRIM_COLS)


COMPRESSOR_TRIM_OUTLIERS_FITTED_SQL = (
    "WITH s AS (SELECT reading_id, CASE WHEN ts < TIMESTAMP '2020-07-01' THEN 'train' ELSE 'test' END AS split, ts, "
    + ", ".join(f"{_v(c)} AS {c}" for c in TRIM_COLS) + " FROM compressor_readings), "
    "f AS (SELECT " + ", ".join(
        f"quantile_cont({c}, 0.25) - 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS lo_{c}, "
        f"quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS hi_{c}"
        for c in TRIM_COLS) + " FROM s WHERE split = 'train') "
    "SELECT s.* FROM s, f WHERE " + " AND ".join(f"({c} IS NULL OR {c} BETWEEN lo_{c} AND hi_{c})" for c in TRIM_COLS))


def compressor_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and 1.5 IQR fences of each analog column."""
    return profile.iqr_bounds(readings(spark, data_dir), ANALOG, 1.5)


COMPRESSOR_IQR_BOUNDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", COUNT(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, "
    f"quantile_cont(v, 0.75) AS q3, quantile_cont(v, 0.25) - 1.5 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) AS lower, "
    f"quantile_cont(v, 0.75) + 1.5 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) AS upper "
    f"FROM (SELECT {_v(c)} AS v FROM compressor_readings)" for c in ANALOG)


def compressor_iqr_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles (observed values within 0.001 n ranks) and fences, one pass."""
    return profile.iqr_bounds(readings(spark, data_dir), ANALOG, 1.5, approx=True)


# --- fills ----------------------------------------------------------------------------------

LOCF_COLS = ["TP2", "TP3", "H1", "Reservoirs", "Oil_temperature", "Motor_current"]


def compressor_impute_locf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last observation carried forward within each unit in (ts, reading_id) order."""
    df = distinct_readings(readings(spark, data_dir).select(KEY, "unit_id", "ts", *LOCF_COLS))
    out = impute.impute_locf(df, LOCF_COLS, ["ts", KEY], ["unit_id"], block="day")
    return out.select(KEY, "unit_id", "ts", *LOCF_COLS)


COMPRESSOR_IMPUTE_LOCF_SQL = (
    "WITH d AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY reading_id) AS rn FROM compressor_readings) WHERE rn = 1) "
    "SELECT reading_id, unit_id, ts, " + ", ".join(
        f"last_value({_v(c)} IGNORE NULLS) OVER (PARTITION BY unit_id ORDER BY ts, reading_id "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}" for c in LOCF_COLS) + " FROM d")


EM_COLS = ["TP2", "TP3", "H1", "Reservoirs"]


def compressor_impute_em(spark: SparkSession, data_dir: str) -> DataFrame:
    """EM fill of four analog columns under a multivariate normal model."""
    df = distinct_readings(readings(spark, data_dir).select(KEY, *EM_COLS))
    mu, sigma = impute.fit_em(df, EM_COLS)
    return impute.apply_em(df, EM_COLS, mu, sigma).select(KEY, *EM_COLS)


FIT_APPLY_COLS = ["TP2", "TP3", "H1", "Motor_current"]


def compressor_fit_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fill and min-max scaling fitted on train readings, applied to later ones."""
    df = distinct_readings(readings(spark, data_dir).select(KEY, "ts", *FIT_APPLY_COLS))
    train = df.filter(F.col("ts") < _split_time())
    test = df.filter(~(F.col("ts") < _split_time()))
    _model, out = fit_apply([NumericFill(inputCols=FIT_APPLY_COLS, strategy="median"), MinMaxScale(inputCols=FIT_APPLY_COLS)],
                            train, test)
    return out.select(KEY, *FIT_APPLY_COLS)


COMPRESSOR_FIT_APPLY_SQL = (
    "WITH d AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY reading_id) AS rn FROM compressor_readings) WHERE rn = 1), "
    "tr AS (SELECT " + ", ".join(f"{_v(c)} AS {c}" for c in FIT_APPLY_COLS) + " FROM d WHERE ts < TIMESTAMP '2020-07-01'), "
    "med AS (SELECT " + ", ".join(f"quantile_cont({c}, 0.5) AS m_{c}" for c in FIT_APPLY_COLS) + " FROM tr), "
    "f AS (SELECT " + ", ".join(f"COALESCE({c}, m_{c}) AS {c}" for c in FIT_APPLY_COLS) + " FROM tr, med), "
    "mm AS (SELECT " + ", ".join(f"MIN({c}) AS lo_{c}, MAX({c}) AS hi_{c}" for c in FIT_APPLY_COLS) + " FROM f) "
    "SELECT reading_id, " + ", ".join(
        f"CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE (COALESCE({_v(c)}, m_{c}) - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}"
        for c in FIT_APPLY_COLS) + " FROM d, med, mm WHERE NOT (ts < TIMESTAMP '2020-07-01')")


# --- transforms ------------------------------------------------------------------------------

def compressor_bin_fixed_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """DV_pressure scaled by the power of ten that lifts its smallest positive value to 1, truncated."""
    df = readings(spark, data_dir).select(KEY, "DV_pressure")
    df = clean.nan_to_null(df, ["DV_pressure"])
    return numeric.bin_fixed_float(df, ["DV_pressure"]).select(KEY, "DV_pressure", "DV_pressure_bin")


def compressor_utc_text(spark: SparkSession, data_dir: str, hours: int = -9) -> DataFrame:
    """Reading time shifted to UTC and written as ISO text with milliseconds."""
    from ..functions.columns import shift_iso_text

    df = readings(spark, data_dir).select(KEY, "ts")
    return df.withColumn("ts_utc", shift_iso_text(F.col("ts"), hours))


COMPRESSOR_UTC_TEXT_SQL = ("SELECT reading_id, ts, strftime(ts - INTERVAL 9 HOUR, '%Y-%m-%dT%H:%M:%S.%g') AS ts_utc "
                           "FROM compressor_readings")


def compressor_normalize_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's pressure vector (TP2, TP3, H1, Reservoirs) scaled to unit length."""
    df = readings(spark, data_dir).select(KEY, *EM_COLS)
    return numeric.normalize_l2(df, EM_COLS)


COMPRESSOR_NORMALIZE_L2_SQL = (
    "WITH v AS (SELECT reading_id, " + ", ".join(f"{_v(c)} AS {c}" for c in EM_COLS) + " FROM compressor_readings), "
    "n AS (SELECT *, sqrt(" + " + ".join(f"{c} * {c}" for c in EM_COLS) + ") AS s FROM v) "
    "SELECT reading_id, " + ", ".join(f"CASE WHEN s = 0 THEN {c} ELSE {c} / s END AS {c}" for c in EM_COLS) + " FROM n")


# --- selection and labelling ---------------------------------------------------------------

def compressor_filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit 7 readings in April 2020 (closed range)."""
    df = readings(spark, data_dir).select(KEY, "unit_id", "ts", "TP2", "Motor_current", "Oil_temperature")
    return clean.filter_rows(df, equals={"unit_id": 7},
                             between={"ts": (F.lit("2020-04-01 00:00:00").cast("timestamp_ntz"),
                                             F.lit("2020-04-30 23:59:59").cast("timestamp_ntz"))})


COMPRESSOR_FILTER_ROWS_SQL = ("SELECT reading_id, unit_id, ts, TP2, Motor_current, Oil_temperature FROM compressor_readings "
                              "WHERE unit_id = 7 AND ts BETWEEN TIMESTAMP '2020-04-01 00:00:00' AND TIMESTAMP '2020-04-30 23:59:59'")


def fault_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintenance windows parsed from ``M/d/yyyy H:mm`` text (unparseable gives null)."""
    from ..functions.columns import parse_timestamp

    w = table(spark, data_dir, "fault_windows")
    return w.select(parse_timestamp(F.col("starts"), [FAULT_FORMAT]).alias("starts"),
                    parse_timestamp(F.col("ends"), [FAULT_FORMAT]).alias("ends"))


def labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with ``y`` = 1 inside any fault window, else 0."""
    return label_intervals(readings(spark, data_dir), "ts", fault_intervals(spark, data_dir), "y")


def compressor_fault_labelling(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Label every reading by the fault windows and write the labelled table."""
    dest = out_path or work_path(spark, "compressor_labelled")
    labelled_readings(spark, data_dir).write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest).select(*ALL_COLUMNS, "y")


COMPRESSOR_FAULT_LABELLING_SQL = (
    "WITH w AS (SELECT try_strptime(trim(starts), '%m/%d/%Y %H:%M') AS s, try_strptime(trim(ends), '%m/%d/%Y %H:%M') AS e "
    "FROM fault_windows) SELECT r.*, CAST(EXISTS (SELECT 1 FROM w WHERE w.s IS NOT NULL AND w.e IS NOT NULL AND w.e >= w.s "
    "AND r.ts BETWEEN w.s AND w.e) AS INTEGER) AS y FROM compressor_readings r")


def compressor_assign_time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings re-timed one minute apart from 2019-09-01 in (ts, reading_id) order."""
    df = readings(spark, data_dir).select(KEY, "ts")
    return sampling.assign_time_index(df, ["ts", KEY], "2019-09-01 00:00:00", 1).select(KEY, "ts", "new_ts")


COMPRESSOR_ASSIGN_TIME_INDEX_SQL = (
    "SELECT reading_id, ts, TIMESTAMP '2019-09-01 00:00:00' + to_minutes(CAST(ROW_NUMBER() OVER (ORDER BY ts, reading_id) - 1 AS BIGINT)) "
    "AS new_ts FROM compressor_readings")


def compressor_inject_nulls(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Exactly round(0.15 n) cells of each of four columns blanked, chosen per column."""
    df = readings(spark, data_dir).select(KEY, *EM_COLS)
    return sampling.inject_nulls(df, KEY, {c: 0.15 for c in EM_COLS}, seed)


# --- profiles -------------------------------------------------------------------------------

def compressor_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null (or NaN) ratio of every column, and which are complete."""
    return profile.null_profile(readings(spark, data_dir)).select("column", "n_rows", "null_count", "null_ratio", "complete")


COMPRESSOR_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE {m}) AS null_count, "
    f"COUNT(*) FILTER (WHERE {m}) / COUNT(*) AS null_ratio, COUNT(*) FILTER (WHERE {m}) = 0 AS complete FROM compressor_readings"
    for c, m in [(c, f'"{c}" IS NULL OR isnan("{c}")' if c in SENSORS else f'"{c}" IS NULL') for c in ALL_COLUMNS])


def compressor_corr_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of the analog columns."""
    return profile.corr_pairs(readings(spark, data_dir), ANALOG)


COMPRESSOR_CORR_PAIRS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT '{a}' AS col_a, '{b}' AS col_b, COUNT(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n, "
    f"CASE WHEN COUNT(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2 AND var_pop(CASE WHEN y IS NOT NULL THEN x END) > 0 "
    f"AND var_pop(CASE WHEN x IS NOT NULL THEN y END) > 0 THEN corr(x, y) END AS corr "
    f"FROM (SELECT {_v(a)} AS x, {_v(b)} AS y FROM compressor_readings)) WHERE corr IS NOT NULL"
    for i, a in enumerate(ANALOG) for b in ANALOG[i + 1:])


def compressor_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bin counts of each analog column."""
    return profile.histogram(readings(spark, data_dir), ANALOG, 10)


COMPRESSOR_HISTOGRAM_SQL = "\nUNION ALL\n".join(
    f"(WITH v AS (SELECT {_v(c)} AS x FROM compressor_readings), "
    f"s AS (SELECT MIN(x) AS lo0, (MAX(x) - MIN(x)) / 10 AS w FROM v), "
    f"b AS (SELECT CASE WHEN s.w = 0 THEN 0 ELSE "
    + " + ".join(f"CAST(x >= lo0 + {j} * w AS INTEGER)" for j in range(1, 10))
    + f" END AS bin FROM v, s WHERE x IS NOT NULL) "
    f"SELECT '{c}' AS \"column\", CAST(g.i AS INTEGER) AS bin, lo0 + g.i * w AS lo, lo0 + (g.i + 1) * w AS hi, "
    f"(SELECT COUNT(*) FROM b WHERE b.bin = g.i) AS n FROM s, range(0, 10) g(i) WHERE s.lo0 IS NOT NULL)" for c in ANALOG)


def compressor_ks_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sample KS distance between unit 7 and all other units, per analog column."""
    df = readings(spark, data_dir)
    return profile.ks_two_sample(df, ANALOG, F.col("unit_id") == 7)


COMPRESSOR_KS_TEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", "
    f"(SELECT COUNT(*) FROM compressor_readings WHERE unit_id = 7 AND {_v(c)} IS NOT NULL) AS n_a, "
    f"(SELECT COUNT(*) FROM compressor_readings WHERE unit_id <> 7 AND {_v(c)} IS NOT NULL) AS n_b, "
    f"(SELECT CASE WHEN MAX(na) > 0 AND MAX(nb) > 0 THEN MAX(abs(fa / na - fb / nb)) END FROM ("
    f"SELECT SUM(ca) OVER w AS fa, SUM(cb) OVER w AS fb, SUM(ca) OVER () AS na, SUM(cb) OVER () AS nb FROM ("
    f"SELECT x, COUNT(*) FILTER (WHERE a) AS ca, COUNT(*) FILTER (WHERE NOT a) AS cb FROM "
    f"(SELECT {_v(c)} AS x, unit_id = 7 AS a FROM compressor_readings) WHERE x IS NOT NULL GROUP BY x) "
    f"WINDOW w AS (ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))) AS d" for c in ANALOG)


def compressor_kurtosis_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, null ratio, kurtosis and entropy of the 14 sensor columns."""
    return profile.kurtosis_entropy(readings(spark, data_dir), SENSORS, with_null_ratio=True)


def _kurt_sql() -> str:
    from .loans import kurt_entropy_sql

    return "\nUNION ALL\n".join(kurt_entropy_sql("compressor_readings", c, True, with_null_ratio=True) for c in SENSORS)


COMPRESSOR_KURTOSIS_ENTROPY_SQL = _kurt_sql()


def compressor_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncentred variance inflation of five analog columns over complete rows."""
    return profile.vif(readings(spark, data_dir), ["TP2", "TP3", "H1", "Reservoirs", "Motor_current"])


def compressor_annotate_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's skewness joined with its inferred role."""
    df = readings(spark, data_dir).select(*SENSORS)
    roles = spark.createDataFrame(list(profile.column_roles(df, SENSORS).items()), "column string, role string")
    skew = profile.skew_table(df, SENSORS).select("column", "skew")
    return profile.annotate_roles(skew, roles).select("column", "role", "skew")


COMPRESSOR_ANNOTATE_ROLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CASE WHEN COUNT(DISTINCT x) < 10 THEN 'discrete' ELSE 'continuous' END AS role, "
    f"CASE WHEN COUNT(x) >= 3 AND var_pop(x) > 0 THEN skewness(x) END AS skew "
    f"FROM (SELECT {_v(c)} AS x FROM compressor_readings)" for c in SENSORS)


STREAM_COLS = ["TP2", "TP3", "H1", "Reservoirs", "Motor_current"]


def compressor_stream_prepare(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Median fill and min-max scaling fitted on the table, applied to the table read as a
    stream, one row per reading_id. Running it again on the same checkpoint adds nothing."""
    from ..streaming.prepare import fit_and_save, stream_prepare

    root = work or work_path(spark, "compressor_stream")
    batch = readings(spark, data_dir)
    fit_and_save(batch, STREAM_COLS, KEY, f"{root}/model")
    stream_prepare(spark, f"{data_dir}/{TABLE}.parquet", batch.schema, f"{root}/model", ["unit_id", "ts"], KEY,
                   f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out").select(KEY, "unit_id", "ts", *STREAM_COLS)


COMPRESSOR_STREAM_PREPARE_SQL = (
    "WITH d AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY reading_id) AS rn FROM compressor_readings) WHERE rn = 1), "
    "v AS (SELECT reading_id, unit_id, ts, " + ", ".join(f"{_v(c)} AS {c}" for c in STREAM_COLS) + " FROM d), "
    "s AS (SELECT " + ", ".join(f"quantile_cont({c}, 0.5) AS m_{c}, MIN({c}) AS lo_{c}, MAX({c}) AS hi_{c}" for c in STREAM_COLS)
    + " FROM v) SELECT reading_id, unit_id, ts, " + ", ".join(
        f"CASE WHEN hi_{c} = lo_{c} THEN CASE WHEN COALESCE({c}, m_{c}) IS NOT NULL THEN 0.0 END "
        f"ELSE (COALESCE({c}, m_{c}) - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}" for c in STREAM_COLS) + " FROM v, s")


def compressor_hourly_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hourly figures of every unit and analog sensor from the stream of readings.

    With a lasting ``root``, each call reads only what is new and corrects the hours it concerns.
    """
    root = root or work_path(spark, "hourly_feed")
    feed_hours(spark, os.path.join(data_dir, f"{TABLE}.parquet"), root, KEY, "unit_id", "ts", ANALOG)
    return hourly_figures(spark, root, "unit_id")


COMPRESSOR_HOURLY_FEED_SQL = (
    "WITH r AS (SELECT DISTINCT ON (reading_id) * FROM compressor_readings) " + "\nUNION ALL\n".join(
        f"SELECT unit_id, date_trunc('hour', ts) AS hour, '{c}' AS \"column\", COUNT({_v(c)}) AS n, "
        f"CAST(SUM(CAST({_v(c)} AS DECIMAL(38, 12))) AS DOUBLE) / NULLIF(COUNT({_v(c)}), 0) AS hour_mean, MAX({_v(c)}) AS hour_max, MIN({_v(c)}) AS hour_min, "
        f"CAST(SUM(CAST({_v(c)} AS DECIMAL(38, 12))) AS DOUBLE) AS hour_total FROM r GROUP BY ALL" for c in ANALOG))


def compressor_drift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values and quartiles of every sensor by unit and week, each reading once."""
    monday = F.date_sub(F.to_date("ts"), F.weekday("ts"))
    df = distinct_readings(readings(spark, data_dir).select(KEY, "unit_id", monday.alias("week_start"), *SENSORS)).checkpoint()
    keys = ["unit_id", "week_start"]
    missing = [F.struct(F.lit(c).alias("column"), F.avg(is_missing(df, c).cast("int")).alias("null_ratio")) for c in SENSORS]
    weeks = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_readings"), F.array(*missing).alias("sensors"))
    quartiles = group_quantiles(df, SENSORS, keys, [0.25, 0.5, 0.75])
    found = weeks.select(*keys, "n_readings", F.inline("sensors")).join(quartiles, [*keys, "column"], "left")
    q = F.col("quantiles")
    return found.select(*keys, "column", "n_readings", "null_ratio", q[0].alias("q1"), q[1].alias("median"), q[2].alias("q3"))


COMPRESSOR_DRIFT_PROFILE_SQL = (
    "WITH r AS (SELECT DISTINCT ON (reading_id) *, CAST(date_trunc('week', ts) AS DATE) AS week_start FROM compressor_readings) " + "\nUNION ALL\n".join(
        f"SELECT unit_id, week_start, '{c}' AS \"column\", COUNT(*) AS n_readings, 1 - COUNT({_v(c)}) / COUNT(*) AS null_ratio, "
        f"quantile_cont({_v(c)}, 0.25) AS q1, quantile_cont({_v(c)}, 0.5) AS median, quantile_cont({_v(c)}, 0.75) AS q3 FROM r GROUP BY ALL" for c in SENSORS))


def compressor_degrade_faults(spark: SparkSession, data_dir: str, out_path: str | None = None, seed: int = 0) -> DataFrame:
    """The labelled readings made hard to learn from, to test preparation on: written as a table.

    Most sensors lose 60% or 65% of their rows' values, and 10% of fault labels and 25% of the
    others are turned over; ``y_true`` keeps the labels as they were.
    """
    lost = {c: 0.6 for c in ANALOG[3:] + SWITCHES[:2]} | {c: 0.65 for c in SWITCHES[2:]}
    df = clean.nan_to_null(distinct_readings(labelled_readings(spark, data_dir)).select(KEY, "unit_id", "ts", *SENSORS, "y"), SENSORS)
    blank = sampling.inject_nulls(df.checkpoint(), KEY, lost, seed)
    turned = sampling.flip_labels(blank, "y", KEY, {1: 0.1, 0: 0.25}, seed, orig="y_true")
    dest = out_path or work_path(spark, "compressor_degraded")
    turned.select(KEY, "unit_id", "ts", *SENSORS, "y_true", "y").write.parquet(dest)
    return spark.read.parquet(dest)


def fault_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The maintenance log as periods that do not touch."""
    log = table(spark, data_dir, "fault_windows")
    times = log.select(*[parse_timestamp(F.col(c), [FAULT_FORMAT]).alias(c) for c in ("starts", "ends")], "note")
    return chain_periods(times.where("ends >= starts"), "starts", "ends", "note")


def compressor_fault_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every sensor's values in each fault period are from those of normal running."""
    periods = fault_periods(spark, data_dir).checkpoint()
    df = distinct_readings(readings(spark, data_dir).select(KEY, "ts", *SENSORS))
    spans = periods.select("period_start", "period_end").collect()  # as short as the maintenance log
    period = F.coalesce(*[F.when(F.col("ts").between(F.lit(start), F.lit(end)), F.lit(start)) for start, end in spans], F.lit(None).cast("timestamp_ntz"))
    df = clean.nan_to_null(df.withColumn("period_start", period), SENSORS).checkpoint()
    figures = F.array(*[F.struct(F.lit(c).alias("column"), F.count(c).alias("n"), F.avg(c).alias("mean")) for c in SENSORS])
    means = df.groupBy("period_start").agg(figures.alias("f")).select("period_start", F.inline("f"))
    normal = means.where("period_start is null").select("column", F.col("mean").alias("mean_normal"))
    rows = periods.select("*", F.explode(F.array(*map(F.lit, SENSORS))).alias("column"))
    found = rows.join(means, ["period_start", "column"], "left").join(F.broadcast(normal), "column", "left").join(profile.ks_groups(df, SENSORS, "period_start"), ["period_start", "column"], "left")
    return found.select("period_start", "period_end", "notes", "column", F.coalesce("n", F.lit(0)).cast("long").alias("n_fault"), F.col("mean").alias("mean_fault"), "mean_normal", F.col("d").alias("distance"))
