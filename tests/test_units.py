"""Hand-sized cases for single operators."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkprep.functions import stats
from sparkprep.functions.columns import date_feature, parse_radix, time_seconds, value
from sparkprep.operators import clean, encode, impute, numeric, profile


def one_col(spark, values, dtype="double", name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_median_fill_leaves_observed_values(spark):
    df = one_col(spark, [None, 1.0, 1.0, 0.0, None])
    out = [r[0] for r in impute.impute_numeric(df, ["x"], "median").collect()]
    assert out == [1.0, 1.0, 1.0, 0.0, 1.0]


def test_unknown_fill_method_raises(spark):
    with pytest.raises(ValueError):
        impute.fit_numeric_fill(one_col(spark, [1.0]), ["x"], ["mode"])


def test_quartiles_and_fences(spark):
    df = one_col(spark, [1.0, 2.0, 4.0, 10.0])
    b = profile.iqr_bounds(df, ["x"], 1.5).first()
    assert (b.q1, b.median, b.q3) == (1.75, 3.0, 5.5)
    assert (b.lower, b.upper) == (-3.875, 11.125)
    sk = profile.skew_table(df, ["x"]).first().skew
    assert sk == pytest.approx(1.469335, abs=1e-6)


def test_exact_quantiles_on_the_bracketed_path(spark):
    n = 300_017
    df = spark.range(n).select(((F.col("id") * 7919) % n).cast("double").alias("x"))
    q = stats.quantiles(df, {"x": F.col("x")}, [0.0, 0.1, 0.25, 0.5, 0.9, 1.0])["x"]
    expected = np.quantile(np.arange(n, dtype=float), [0.0, 0.1, 0.25, 0.5, 0.9, 1.0])
    assert q == pytest.approx(list(expected), abs=1e-9)


def test_exact_quantiles_with_a_hot_value(spark):
    n = 200_000
    df = spark.range(n).select(F.when(F.col("id") % 3 == 0, F.lit(5.0)).otherwise(F.col("id").cast("double")).alias("x"))
    xs = np.array([5.0 if i % 3 == 0 else float(i) for i in range(n)])
    q = stats.quantiles(df, {"x": F.col("x")}, [0.25, 0.5, 0.75])["x"]
    assert q == pytest.approx(list(np.quantile(xs, [0.25, 0.5, 0.75])), abs=1e-9)


def test_exact_quantiles_narrow_until_few_values_are_left(spark, monkeypatch):
    monkeypatch.setattr(stats, "COLLECT_LIMIT", 20)
    monkeypatch.setattr(F, "percentile", None)  # nothing may fall back to one task
    xs = np.concatenate([np.arange(5_000) ** 1.5, np.full(2_000, 77.0), [1e300, -1e300]])
    df = spark.createDataFrame([(float(x),) for x in xs], "x double").repartition(4)
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.999, 1.0]
    q = stats.quantiles(df, {"x": F.col("x")}, probs, accuracy=50)["x"]
    assert q == pytest.approx(list(np.quantile(xs, probs)), rel=1e-12)


def test_equal_width_bins(spark):
    df = one_col(spark, [0.0, 1.0, 10.0])
    assert [r.x_bin for r in numeric.bin_equal_width(df, ["x"], 10).collect()] == [0, 0, 9]


def test_fixed_float_bins(spark):
    df = one_col(spark, [0.05, 0.5, 2.5, None, -0.3])
    assert [r.x_bin for r in numeric.bin_fixed_float(df, ["x"]).collect()] == [5, 50, 250, None, -30]


def test_fixed_int_bins(spark):
    df = one_col(spark, [19, -19, 5, 1549], "bigint")
    assert [r[0] for r in df.select(numeric.bin_fixed_int(F.col("x"))).collect()] == [10, -10, 0, 1540]


def test_constant_column_scales_to_zero(spark):
    df = one_col(spark, [5.0, 5.0, None])
    assert [r.x for r in numeric.scale_minmax(df, ["x"]).collect()] == [0.0, 0.0, None]
    assert [r.x for r in numeric.scale_standard(df, ["x"]).collect()] == [0.0, 0.0, None]


def test_parse_radix(spark):
    vals = ["0b101", " 0XFF ", "12", "0x1z", "1.5", "", "-5", "0x8000000000000000", "0x7fffffffffffffff", None]
    df = one_col(spark, vals, "string")
    got = [r[0] for r in df.select(parse_radix(F.col("x"))).collect()]
    assert got == [5, 255, 12, None, None, None, None, None, 9223372036854775807, None]


def test_date_features(spark):
    df = spark.createDataFrame([("2021-01-01 13:05:30",)], "s string").select(F.col("s").cast("timestamp_ntz").alias("t"))
    r = df.select(*[date_feature(F.col("t"), f).alias(f) for f in
                    ["dayofweek", "weekofyear", "is_month_start", "is_month_end", "time_seconds"]]).first()
    assert (r.dayofweek, r.weekofyear, r.is_month_start, r.is_month_end, r.time_seconds) == (4, 53, 1, 0, 47130.0)


def test_time_of_day(spark):
    df = one_col(spark, ["1:05 PM", "12:00 AM", "12:30 pm", "23:59:59", "24:00:00", "13:05 PM", "junk", None], "string")
    got = [r[0] for r in df.select(time_seconds(F.col("x"))).collect()]
    assert got == [47100.0, 0.0, 45000.0, 86399.0, None, None, None, None]


def test_sequential_trim_uses_survivors(spark):
    rows = [(float(i), 100.0 if i == 0 else float(i % 5)) for i in range(40)]
    df = spark.createDataFrame(rows, "a double, b double")
    seq = clean.trim_outliers(df, ["b", "a"], 1.5).count()
    assert seq == 39


def test_label_codes_sorted(spark):
    df = one_col(spark, ["paid", "default", None, "paid"], "string", "s")
    out, codes = encode.encode_label(df, "s", "y")
    assert sorted(map(tuple, codes.collect())) == [("default", 0), ("paid", 1)]
    assert sorted((str(r.s), r.y) for r in out.collect()) == [("None", None), ("default", 0), ("paid", 1), ("paid", 1)]


def test_codes_have_no_limit(spark):
    df = spark.range(20_000).select(F.concat(F.lit("c"), F.col("id")).alias("c"), (F.col("id") % 7).alias("t"))
    labels, _ = encode.encode_label(df, "c", "y")
    assert labels.agg(F.max("y"), F.count_distinct("y")).first()[:] == (19_999, 20_000)
    assert encode.encode_ordered(df, "c", "t").agg(F.count_distinct("c_ordinal")).first()[0] == 20_000


def test_onehot_unseen_is_all_zero(spark):
    df = one_col(spark, ["a", "b", "z"], "string", "c")
    out = encode.encode_onehot(df, "c", categories=["a", "b"]).collect()
    assert [(r.c_a, r.c_b) for r in out] == [(1, 0), (0, 1), (0, 0)]


def test_domain_checks_fail_before_output(spark):
    with pytest.raises(numeric.DomainError):
        numeric.transform_log(one_col(spark, [1.0, 0.0]), ["x"])
    with pytest.raises(numeric.DomainError):
        numeric.transform_reciprocal(one_col(spark, [1.0, 0.0]), ["x"])
    with pytest.raises(numeric.DomainError):
        numeric.transform_log1p(one_col(spark, [1.0, -1.0]), ["x"])


def test_boxcox_lambda_maximises_likelihood(spark):
    xs = [1.0 + (i % 17) ** 1.7 for i in range(200)]
    df = one_col(spark, xs)
    _out, lam = numeric.transform_boxcox(df, "x")
    x = np.array(xs)

    def ll(l):
        y = np.log(x) if l == 0 else (x ** l - 1) / l
        return -len(x) / 2 * math.log(y.var()) + (l - 1) * np.log(x).sum()

    assert ll(lam) >= max(ll(lam - 1e-4), ll(lam + 1e-4)) - 1e-9
    grid = np.linspace(-3, 3, 6001)
    assert abs(lam - grid[np.argmax([ll(g) for g in grid])]) < 2e-3


def test_vif_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 3))
    x[:, 2] = x[:, 0] + 0.1 * rng.normal(size=300)
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double")
    got = {r.column: r.vif for r in profile.vif(df, ["a", "b", "c"]).collect()}
    g = x.T @ x
    inv = np.linalg.inv(g)
    for j, c in enumerate("abc"):
        assert got[c] == pytest.approx(g[j, j] * inv[j, j], rel=1e-9)


def test_em_matches_numpy(spark):
    rng = np.random.default_rng(3)
    cov = np.array([[1.0, 0.6, 0.2], [0.6, 1.0, 0.3], [0.2, 0.3, 1.0]])
    x = rng.multivariate_normal([1.0, 2.0, 3.0], cov, size=400)
    mask = rng.random(x.shape) < 0.2
    xm = np.where(mask, np.nan, x)
    df = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in r) for r in xm], "a double, b double, c double")
    mu, sigma = impute.fit_em(df, ["a", "b", "c"])
    # brute force EM on the rows, one row at a time
    m = np.nanmean(xm, axis=0)
    s = np.diag(np.nanvar(xm, axis=0))
    for _ in range(2000):
        t1 = np.zeros(3)
        t2 = np.zeros((3, 3))
        n = 0
        for r in xm:
            o = ~np.isnan(r)
            if not o.any():
                continue
            n += 1
            e = r.copy()
            c = np.zeros((3, 3))
            if (~o).any():
                b = s[np.ix_(~o, o)] @ np.linalg.inv(s[np.ix_(o, o)])
                e[~o] = m[~o] + b @ (r[o] - m[o])
                c[np.ix_(~o, ~o)] = s[np.ix_(~o, ~o)] - b @ s[np.ix_(o, ~o)]
            t1 += e
            t2 += np.outer(e, e) + c
        m2 = t1 / n
        s2 = t2 / n - np.outer(m2, m2)
        done = np.abs(m2 - m).max() < 1e-12 and np.abs(s2 - s).max() < 1e-12
        m, s = m2, s2
        if done:
            break
    assert mu == pytest.approx(m, abs=1e-6)
    assert sigma == pytest.approx(s, abs=1e-6)


def test_surrounding_white_space_and_times(spark):
    from sparkprep.functions.columns import parse_radix, parse_timestamp, shift_iso_text, time_seconds

    row = spark.range(1).select(
        parse_radix(F.lit("\t0x1F\n")), clean.harmonize_values(F.lit("\tlow \n"), {"L": ["low"]}),
        time_seconds(F.lit("1:05PM")), time_seconds(F.lit("1:05 PM"))).first()
    assert row[:] == (31, "L", None, 47100.0)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        at = parse_timestamp(F.lit("2021-03-14 02:30:00"), ["yyyy-MM-dd HH:mm:ss"])
        row = spark.range(1).select(at.cast("string"), shift_iso_text(at, 0)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[:] == ("2021-03-14 02:30:00", "2021-03-14T02:30:00.000")


def test_stage_written_twice_has_each_row_once(spark, tmp_path):
    from sparkprep.sources.sinks import stage_sink

    for _ in range(2):
        for strategy in ("mean", "max"):
            path = stage_sink(spark.range(5), str(tmp_path), "imputed", strategy)
    assert spark.read.parquet(path).count() == 10


def test_ks_with_an_empty_sample_is_null(spark):
    from sparkprep.operators import profile

    df = one_col(spark, [1.0, 2.0])
    assert profile.ks_two_sample(df, ["x"], F.col("x") > 5).first()[:] == ("x", 0, 2, None)


def test_csv_scans(spark, tmp_path):
    from sparkprep.sources.delimited import csv_dir_scan, csv_scan

    # small made-up CSV files for the reader test
    for i in range(4):
        (tmp_path / f"f{i}.csv").write_text(f"a;b;when\n{i};x{i};2021-01-0{i + 1} 10:00:00\n", encoding="utf-8")
    one = csv_scan(spark, str(tmp_path / "f2.csv"), keep=["a", "when"], date_cols=["when"], sep=";").collect()
    assert len(one) == 1 and one[0].a == 2 and str(one[0].when) == "2021-01-03 10:00:00"
    (tmp_path / "zone.txt").write_text("when,day\n2021-03-14 02:30:00,3/14/2021 2:30\n", encoding="utf-8")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # where this hour is missing
    try:
        for c, fmt in (("when", None), ("day", "M/d/yyyy H:mm")):
            row = csv_scan(spark, str(tmp_path / "zone.txt"), date_cols=[c], date_format=fmt).select(F.col(c).cast("string")).first()
            assert row[0] == "2021-03-14 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    first = csv_dir_scan(spark, str(tmp_path), 3, sep=";").collect()
    assert sorted(r.a for r in first) == [0, 1, 2]


def test_expectations_fill_many_columns(spark):
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(300, 3)) @ rng.normal(size=(3, 20)) + 0.1 * rng.normal(size=(300, 20))
    cols = [f"c{i}" for i in range(20)]
    mu, sigma = mixed.mean(axis=0), np.cov(mixed.T)
    hidden = rng.random(mixed.shape) < 0.3
    hidden[0] = True
    rows = [(i, *(None if h else float(v) for v, h in zip(x, own))) for i, (x, own) in enumerate(zip(mixed, hidden))]
    filled = impute.apply_em(spark.createDataFrame(rows, "id int, " + ", ".join(f"{c} double" for c in cols)), cols, mu, sigma)
    found = filled.orderBy("id").select(cols).toPandas().to_numpy()
    assert (found[~hidden] == mixed[~hidden]).all() and found[0] == pytest.approx(mu)
    assert np.abs(found[1:] - mixed[1:])[hidden[1:]].mean() < 0.25 * np.abs(mixed - mu).mean()
