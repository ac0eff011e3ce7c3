"""Missing-value filling: fitted numeric fills, literal and mode fills for categories,
last-observation-carried-forward along time, and expectation-maximisation under a
multivariate normal model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import value
from ..functions.stats import quantiles

NUMERIC_METHODS = ("mean", "median", "max", "min")


def fit_numeric_fill(df: DataFrame, cols: list[str], methods=NUMERIC_METHODS, approx: bool = False
                     ) -> dict[str, dict[str, float | None]]:
    """Fill values per method and column, fitted on the non-null (non-NaN) values.

    Mean, max and min come from one aggregate; the median from the exact quantile passes.
    """
    for m in methods:
        if m not in NUMERIC_METHODS:
            raise ValueError(f"unknown fill method: {m}")
    fitted: dict[str, dict[str, float | None]] = {m: {} for m in methods}
    simple = [m for m in methods if m != "median"]
    if simple:
        fn = {"mean": F.avg, "max": F.max, "min": F.min}
        row = df.agg(*[fn[m](value(df, c)).alias(f"{m}__{i}") for m in simple for i, c in enumerate(cols)]).first()
        for m in simple:
            for i, c in enumerate(cols):
                fitted[m][c] = row[f"{m}__{i}"]
    if "median" in methods:
        q = quantiles(df, {c: value(df, c) for c in cols}, [0.5], approx=approx)
        for c in cols:
            fitted["median"][c] = q[c][0]
    return fitted


def apply_numeric_fill(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    """Replace nulls (and NaN) by the fitted value; observed values stay; output doubles."""
    return df.withColumns({c: F.coalesce(value(df, c), F.lit(v).cast("double")) for c, v in fills.items()})


def impute_numeric(df: DataFrame, cols: list[str], method: str = "median") -> DataFrame:
    """One-call fit and fill with the mean, median, max or min."""
    return apply_numeric_fill(df, fit_numeric_fill(df, cols, [method])[method])


def impute_numeric_variants(df: DataFrame, cols: list[str], methods=NUMERIC_METHODS, key_cols=None) -> DataFrame:
    """All fill methods at once: one output row per method and input row, in one scan.

    Each row is exploded over the methods and the fill value is looked up in a literal map,
    so the input is read once however many variants are produced.
    """
    fitted = fit_numeric_fill(df, cols, methods)
    keep = [c for c in (key_cols or []) if c not in cols]
    m = F.col("method")
    out = df.select(*keep, *[value(df, c).alias(c) for c in cols],
                    F.explode(F.array(*[F.lit(x) for x in methods])).alias("method"))
    fills = {}
    for c in cols:
        mp = F.create_map(*[x for meth in methods for x in (F.lit(meth), F.lit(fitted[meth][c]).cast("double"))])
        fills[c] = F.coalesce(F.col(c), mp[m])
    return out.select("method", *keep, *[fills[c].alias(c) for c in cols])


def impute_categorical(df: DataFrame, cols: list[str], fill: str = "Missing") -> DataFrame:
    """Null text becomes the literal ``fill``; empty or blank strings are values."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(fill)) for c in cols})


def fit_mode(df: DataFrame, cols: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value per column; ties go to the smallest value.

    Value counts are a grouped aggregate per column (map-side combined), reduced to the
    best (count, value) per column with ``max_by``; one job for all columns.
    """
    cells = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("v")) for c in cols]
    counts = (df.select(F.explode(F.array(*cells)).alias("r")).select("r.*")
              .filter(F.col("v").isNotNull()).groupBy("column", "v").agg(F.count(F.lit(1)).alias("n")))
    # highest count first, then smallest value: order key (n, -rank of v) via a struct compare
    best = counts.groupBy("column").agg(
        F.min_by("v", F.struct((-F.col("n")).alias("neg_n"), F.col("v"))).alias("mode"))
    got = {r["column"]: r["mode"] for r in best.collect()}
    return {c: got.get(c) for c in cols}


def impute_simple(df: DataFrame, cols: list[str], how: str = "mode", fill=None) -> DataFrame:
    """Fill with each column's mode, with a constant, or drop incomplete rows."""
    if how == "mode":
        modes = fit_mode(df, cols)
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(modes[c]).cast(df.schema[c].dataType)) for c in cols})
    if how == "constant":
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(fill).cast(df.schema[c].dataType)) for c in cols})
    if how == "drop":
        return df.dropna(subset=cols)
    raise ValueError(f"unknown fill: {how}")


def impute_locf(df: DataFrame, cols: list[str], order_by: list[str], partition_by: list[str],
                block: str | None = "day") -> DataFrame:
    """Carry the last observed value forward within each partition, in ``order_by`` order.

    A window over a whole device or unit would put it in one task, so the order is split
    into time blocks (``block`` truncates the first order column): values are carried inside
    each (partition, block) window, and each block's last observed values are carried
    across blocks through a small per-block table. ``block=None`` uses one window per
    partition.
    """
    vals = {c: value(df, c) for c in cols}
    base = df.withColumns(vals)
    order = [F.col(o) for o in order_by]
    if block is None:
        w = Window.partitionBy(*partition_by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return base.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})
    blk = F.date_trunc(block, F.col(order_by[0]))
    base = base.withColumn("_blk", blk)
    keys = [*partition_by, "_blk"]
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inside = base.withColumns({f"_in_{c}": F.last(c, ignorenulls=True).over(w) for c in cols})
    ordkey = F.struct(*order)
    blocks = base.groupBy(*keys).agg(*[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), ordkey)).alias(f"_last_{c}")
                                       for c in cols])
    wb = Window.partitionBy(*partition_by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(*keys, *[F.last(f"_last_{c}", ignorenulls=True).over(wb).alias(f"_prev_{c}") for c in cols])
    out = inside.join(carried, keys, "left")
    out = out.withColumns({c: F.coalesce(F.col(f"_in_{c}"), F.col(f"_prev_{c}")) for c in cols})
    return out.drop("_blk", *[f"_in_{c}" for c in cols], *[f"_prev_{c}" for c in cols])


def fit_em(df: DataFrame, cols: list[str], tol: float = 1e-10, max_iter: int = 10_000):
    """Maximum-likelihood mean and covariance of jointly normal columns with missing values.

    One aggregate, grouped by missingness pattern, gives each pattern's count and the sums of
    its observed values and their products. The E-step only needs those moments, because the
    conditional expectation of the missing part is linear in the observed part; so every EM
    iteration runs on the driver on a few k x k matrices, never re-reading the data.
    """
    k = len(cols)
    vals = [value(df, c) for c in cols]
    pattern = sum((v.isNotNull().cast("int") * (1 << j)) for j, v in enumerate(vals))
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        aggs.append(F.sum(F.coalesce(vals[i], F.lit(0.0))).alias(f"s{i}"))
        for j in range(i, k):
            aggs.append(F.sum(F.coalesce(vals[i] * vals[j], F.lit(0.0))).alias(f"p{i}_{j}"))
    rows = df.groupBy(pattern.alias("pat")).agg(*aggs).collect()
    pats = []
    for r in rows:
        pat = int(r["pat"])
        if pat == 0:
            continue
        obs = [j for j in range(k) if pat >> j & 1]
        s = np.array([r[f"s{j}"] for j in range(k)], dtype=float)
        p = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                p[i, j] = p[j, i] = r[f"p{i}_{j}"]
        pats.append((obs, int(r["n"]), s, p))
    n_tot = sum(n for _o, n, _s, _p in pats)
    if n_tot == 0:
        return np.full(k, np.nan), np.full((k, k), np.nan)
    # start: available-case means and a diagonal covariance
    mu = np.zeros(k)
    cnt = np.zeros(k)
    sq = np.zeros(k)
    for obs, n, s, p in pats:
        for j in obs:
            mu[j] += s[j]
            cnt[j] += n
            sq[j] += p[j, j]
    mu = np.where(cnt > 0, mu / np.maximum(cnt, 1), 0.0)
    var = np.where(cnt > 0, sq / np.maximum(cnt, 1) - mu ** 2, 1.0)
    sigma = np.diag(np.maximum(var, 1e-12))
    for _ in range(max_iter):
        t1 = np.zeros(k)
        t2 = np.zeros((k, k))
        for obs, n, s, p in pats:
            mis = [j for j in range(k) if j not in obs]
            o = np.array(obs)
            so = s[o]
            poo = p[np.ix_(o, o)]
            if not mis:
                t1 += s
                t2 += p
                continue
            m = np.array(mis)
            b = sigma[np.ix_(m, o)] @ np.linalg.pinv(sigma[np.ix_(o, o)])
            c = mu[m] - b @ mu[o]          # E[x_m | x_o] = c + b x_o
            cond = sigma[np.ix_(m, m)] - b @ sigma[np.ix_(o, m)]
            # sums over the pattern's rows
            e_m = n * c + b @ so
            t1[o] += so
            t1[m] += e_m
            t2[np.ix_(o, o)] += poo
            om = np.outer(so, c) + poo @ b.T        # sum x_o E[x_m]^T
            t2[np.ix_(o, m)] += om
            t2[np.ix_(m, o)] += om.T
            mm = n * np.outer(c, c) + np.outer(c, so @ b.T) + np.outer(b @ so, c) + b @ poo @ b.T + n * cond
            t2[np.ix_(m, m)] += mm
        new_mu = t1 / n_tot
        new_sigma = t2 / n_tot - np.outer(new_mu, new_mu)
        d_mu = np.max(np.abs(new_mu - mu) / np.maximum(np.abs(new_mu), 1e-300))
        d_s = np.max(np.abs(new_sigma - sigma) / np.maximum(np.abs(new_sigma), 1e-300))
        mu, sigma = new_mu, new_sigma
        if max(d_mu, d_s) <= tol:
            break
    else:
        raise ValueError(f"expectation-maximisation did not converge in {max_iter} iterations")
    return mu, sigma


def apply_em(df: DataFrame, cols: list[str], mu: np.ndarray, sigma: np.ndarray) -> DataFrame:
    """Fill each missing value with its conditional expectation given the row's observed
    values; a row with nothing observed gets the mean. No join, and the coefficients of a
    pattern of missing values are only worked out where it occurs."""

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def fill(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            x = part.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, len(cols))  # null becomes NaN
            patterns, kind = np.unique(np.isnan(x), axis=0, return_inverse=True)
            for i, missing in enumerate(patterns):
                if missing.any():
                    rows, seen = np.flatnonzero(kind.ravel() == i), ~missing
                    weights = sigma[np.ix_(missing, seen)] @ np.linalg.pinv(sigma[np.ix_(seen, seen)]) if seen.any() else np.zeros((len(cols), 0))
                    x[np.ix_(rows, missing)] = mu[missing] + (x[np.ix_(rows, seen)] - mu[seen]) @ weights.T
            yield pa.array(list(x), pa.list_(pa.float64()))

    filled = df.withColumn("_filled", fill(F.array(*[value(df, c) for c in cols])))
    return filled.withColumns({c: F.nanvl(F.col("_filled")[i], F.lit(None)) for i, c in enumerate(cols)}).drop("_filled")
