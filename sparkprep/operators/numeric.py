"""Binning, scaling and math transforms. Fits are single aggregates (or the exact quantile
passes); applying a fit is a projection with literal edges, so it fuses with whatever reads
or writes the data."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import value
from ..functions.stats import quantiles


def count_below(v: Column, edges: list[float]) -> Column:
    """Number of edges strictly below the value (right-closed bins); null stays null."""
    if not edges:
        return F.when(v.isNotNull(), F.lit(0))
    return F.when(v.isNotNull(), sum((v > F.lit(float(e))).cast("int") for e in edges))


def width_edges(lo: float | None, hi: float | None, bins: int = 10) -> list[float]:
    """Inner edges of equally wide bins; none for a constant or empty column."""
    return [] if lo is None or hi == lo else [lo + j * (hi - lo) / bins for j in range(1, bins)]


def fit_equal_width(df: DataFrame, cols: list[str], bins: int = 10) -> dict[str, list[float]]:
    row = df.agg(*[x for i, c in enumerate(cols) for x in
                   (F.min(value(df, c)).alias(f"lo{i}"), F.max(value(df, c)).alias(f"hi{i}"))]).first()
    return {c: width_edges(row[f"lo{i}"], row[f"hi{i}"], bins) for i, c in enumerate(cols)}


def bin_equal_width(df: DataFrame, cols: list[str], bins: int = 10, suffix: str = "_bin") -> DataFrame:
    """Codes 0..bins-1: the number of inner edges strictly below the value."""
    edges = fit_equal_width(df, cols, bins)
    return df.withColumns({f"{c}{suffix}": count_below(value(df, c), edges[c]) for c in cols})


def inner_edges(edges: list[float | None]) -> list[float]:
    """Edges in order, repeats merged, without the two outer ones."""
    uniq = sorted({x for x in edges if x is not None})
    return uniq[1:-1] if len(uniq) > 2 else []


def fit_equal_frequency(df: DataFrame, cols: list[str], q: int = 10, approx: bool = False) -> dict[str, list[float]]:
    """Quantile edges at 0, 1/q, ..., 1 with repeats merged and the two outer edges removed."""
    probs = [j / q for j in range(q + 1)]
    qs = quantiles(df, {c: value(df, c) for c in cols}, probs, approx=approx)
    out = {}
    for c in cols:
        out[c] = inner_edges(qs[c])
    return out


def bin_equal_frequency(df: DataFrame, cols: list[str], q: int = 10, names: dict[str, str] | None = None) -> DataFrame:
    """Quantile bins that never split ties: equal values share a code."""
    edges = fit_equal_frequency(df, cols, q)
    names = names or {c: f"{c}_bin" for c in cols}
    return df.withColumns({names[c]: count_below(value(df, c), edges[c]) for c in cols})


def tens(least: float | None) -> int:
    """How often a positive number must be multiplied by 10 to reach 1."""
    times = 0
    while least is not None and least < 1:
        least *= 10.0
        times += 1
    return times


def fit_fixed_float(df: DataFrame, cols: list[str]) -> dict[str, int]:
    """Fewest multiplications by 10 bringing the smallest positive value to at least 1."""
    row = df.agg(*[F.min(F.when(value(df, c) > 0, value(df, c))).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    return {c: tens(row[f"m{i}"]) for i, c in enumerate(cols)}


def scale_by_ten(v: Column, times: int) -> Column:
    for _ in range(times):
        v = v * F.lit(10.0)
    return v


def bin_fixed_float(df: DataFrame, cols: list[str], suffix: str = "_bin") -> DataFrame:
    """Multiply the whole column by ten ``e`` times, then truncate toward zero to a long."""
    exps = fit_fixed_float(df, cols)
    return df.withColumns({f"{c}{suffix}": scale_by_ten(value(df, c), exps[c]).cast("bigint") for c in cols})


def bin_fixed_int(c: Column) -> Column:
    """Drop the ones digit toward zero: -19 gives -10."""
    return c - (c % 10)


def fit_minmax(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    row = df.agg(*[x for i, c in enumerate(cols) for x in
                   (F.min(value(df, c)).alias(f"lo{i}"), F.max(value(df, c)).alias(f"hi{i}"))]).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)}


def minmax_expr(v: Column, lo: float | None, hi: float | None) -> Column:
    if lo is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(v.isNotNull(), F.lit(0.0))
    return (v - F.lit(lo)) / F.lit(hi - lo)


def scale_minmax(df: DataFrame, cols: list[str], fitted=None) -> DataFrame:
    """(x - min) / (max - min); a constant column gives 0; null stays null."""
    fitted = fitted or fit_minmax(df, cols)
    return df.withColumns({c: minmax_expr(value(df, c), *fitted[c]) for c in cols})


def fit_standard(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    row = df.agg(*[x for i, c in enumerate(cols) for x in
                   (F.avg(value(df, c)).alias(f"m{i}"), F.stddev_pop(value(df, c)).alias(f"s{i}"))]).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


def scale_standard(df: DataFrame, cols: list[str], fitted=None) -> DataFrame:
    """Z-score with the population deviation; a constant column gives 0."""
    fitted = fitted or fit_standard(df, cols)
    out = {}
    for c in cols:
        m, s = fitted[c]
        v = value(df, c)
        if m is None:
            out[c] = F.lit(None).cast("double")
        elif not s:
            out[c] = F.when(v.isNotNull(), F.lit(0.0))
        else:
            out[c] = (v - F.lit(m)) / F.lit(s)
    return df.withColumns(out)


def normalize_l2(df: DataFrame, cols: list[str]) -> DataFrame:
    """Scale each row's vector to unit length; all-zero rows unchanged; a null makes all null."""
    vals = [value(df, c) for c in cols]
    complete = F.lit(True)
    for v in vals:
        complete = complete & v.isNotNull()
    norm = F.sqrt(sum(v * v for v in vals))
    out = {}
    for c, v in zip(cols, vals):
        out[c] = F.when(complete, F.when(norm == 0, v).otherwise(v / norm))
    return df.withColumns(out)


class DomainError(ValueError):
    """A transform's input lies outside its domain; nothing is written."""


def check_domain(df: DataFrame, col: str, bad: Column, what: str) -> None:
    """Fail before any output is produced when a non-null value is outside the domain."""
    v = value(df, col)
    n_bad = df.agg(F.count_if(v.isNotNull() & bad).alias("n")).first()["n"]
    if n_bad:
        raise DomainError(f"column {col}: {n_bad} values {what}")


def transform_log1p(df: DataFrame, cols: list[str]) -> DataFrame:
    for c in cols:
        check_domain(df, c, value(df, c) <= -1, "at or below -1 (log1p)")
    return df.withColumns({c: F.log1p(value(df, c)) for c in cols})


def transform_log(df: DataFrame, cols: list[str]) -> DataFrame:
    for c in cols:
        check_domain(df, c, value(df, c) <= 0, "at or below 0 (log)")
    return df.withColumns({c: F.ln(value(df, c)) for c in cols})


def transform_reciprocal(df: DataFrame, cols: list[str]) -> DataFrame:
    for c in cols:
        check_domain(df, c, value(df, c) == 0, "equal to 0 (reciprocal)")
    return df.withColumns({c: F.lit(1.0) / value(df, c) for c in cols})


def transform_power(df: DataFrame, col: str, exps: dict[str, float]) -> DataFrame:
    """``x ** e`` for each exponent, into the named columns; negative input is refused."""
    check_domain(df, col, value(df, col) < 0, "below 0 (power)")
    return df.withColumns({name: F.pow(value(df, col), F.lit(float(e))) for name, e in exps.items()})


def boxcox_expr(v: Column, lam: float) -> Column:
    if lam == 0:
        return F.ln(v)
    return (F.pow(v, F.lit(lam)) - 1.0) / F.lit(lam)


def yeojohnson_expr(v: Column, lam: float) -> Column:
    pos = F.ln(v + 1.0) if lam == 0 else (F.pow(v + 1.0, F.lit(lam)) - 1.0) / F.lit(lam)
    neg = -F.ln(1.0 - v) if lam == 2 else -(F.pow(1.0 - v, F.lit(2.0 - lam)) - 1.0) / F.lit(2.0 - lam)
    return F.when(v >= 0, pos).otherwise(neg)


def _mle_lambda(df: DataFrame, v: Column, transform, log_jac: Column, lo: float = -5.0, hi: float = 5.0,
                tol: float = 1e-7) -> float:
    """Maximise -n/2 ln var(y_lambda) + (lambda - 1) * J over lambda.

    Each job evaluates a grid of lambdas with Spark's stable ``var_pop`` in one aggregate;
    the grid then narrows around the best point, widening first when the best lies on an
    edge, until the spacing is below ``tol``.
    """
    head = df.agg(F.count(v).alias("n"), F.sum(log_jac).alias("j")).first()
    n, jac = int(head["n"]), float(head["j"] or 0.0)
    if n < 2:
        return float("nan")
    points = 33
    for _ in range(60):
        grid = [lo + (hi - lo) * i / (points - 1) for i in range(points)]
        row = df.agg(*[F.var_pop(transform(v, lam)).alias(f"v{i}") for i, lam in enumerate(grid)]).first()
        best, best_i = -math.inf, 0
        for i, lam in enumerate(grid):
            var = row[f"v{i}"]
            if var is None or not (var > 0) or math.isinf(var):
                continue
            ll = -n / 2.0 * math.log(var) + (lam - 1.0) * jac
            if ll > best:
                best, best_i = ll, i
        step = (hi - lo) / (points - 1)
        if best_i == 0 or best_i == points - 1:
            width = (hi - lo)
            center = grid[best_i]
            lo, hi = center - width, center + width
            if width > 1e3:
                raise ValueError("the likelihood has no maximum within a lambda of 1,000")
            continue
        if step < tol:
            return grid[best_i]
        lo, hi = grid[best_i] - step, grid[best_i] + step
    raise ValueError("the search for lambda did not converge")


def transform_boxcox(df: DataFrame, col: str, lam: float | None = None, out: str | None = None):
    """Box-Cox with the maximum-likelihood lambda; positive input only."""
    v = value(df, col)
    check_domain(df, col, v <= 0, "at or below 0 (Box-Cox)")
    if lam is None:
        lam = _mle_lambda(df, v, boxcox_expr, F.ln(v))
    return df.withColumn(out or col, boxcox_expr(v, lam)), lam


def transform_yeojohnson(df: DataFrame, col: str, lam: float | None = None, out: str | None = None):
    """Yeo-Johnson with the maximum-likelihood lambda; any sign."""
    v = value(df, col)
    if lam is None:
        lam = _mle_lambda(df, v, yeojohnson_expr, F.signum(v) * F.ln(F.abs(v) + 1.0))
    return df.withColumn(out or col, yeojohnson_expr(v, lam)), lam
