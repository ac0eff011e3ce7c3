"""Column selection, row filters, sentinel replacement, sparse-column and unlabelled-row
removal, outlier trimming and spelling harmonisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_floating, strip, value
from ..functions.stats import iqr_fences, quantiles
from .profile import null_profile


def select_columns(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None,
                   target: str | None = None, lower: bool = False) -> DataFrame:
    """Keep or drop columns, move the target last and optionally lower-case the names."""
    cols = list(keep) if keep else list(df.columns)
    if drop:
        cols = [c for c in cols if c not in set(drop)]
    if target:
        cols = [c for c in cols if c != target] + [target]
    names = [c.lower() if lower else c for c in cols]
    if len({n for n in names}) != len(names):
        raise ValueError("lower-casing makes two column names equal")
    return df.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(cols, names)])


def filter_rows(df: DataFrame, equals: dict | None = None, between: dict | None = None) -> DataFrame:
    """Conjunction of equality tests and closed-range tests (both ends included)."""
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, (lo, hi) in (between or {}).items():
        cond = cond & F.col(c).between(F.lit(lo), F.lit(hi))
    return df.filter(cond)


def replace_values(df: DataFrame, mapping: dict, cols: list[str]) -> DataFrame:
    """Replace exact values in the given columns; a value mapped to None becomes null."""
    out = []
    for c in df.columns:
        if c not in cols:
            out.append(F.col(c))
            continue
        e = F.col(c)
        for old, new in mapping.items():
            e = F.when(F.col(c) == F.lit(old), F.lit(new).cast(df.schema[c].dataType)).otherwise(e)
        out.append(e.alias(c))
    return df.select(*out)


def sparse_columns(df: DataFrame, threshold: float, keep: list[str] | None = None) -> DataFrame:
    """Null ratio per column and whether it is kept (dropped when ratio >= threshold)."""
    keep = set(keep or [])
    prof = null_profile(df)
    kept = F.col("column").isin(list(keep)) | (F.col("null_ratio") < threshold)
    return prof.select("column", "null_ratio", kept.alias("kept"))


def drop_sparse_columns(df: DataFrame, threshold: float, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The table without columns whose null ratio reaches ``threshold``, and the report.

    The report is one aggregate; its few rows decide the projection of the table.
    """
    report = sparse_columns(df, threshold, keep)
    dropped = [r["column"] for r in report.filter(~F.col("kept")).select("column").collect()]
    return df.drop(*dropped), report


def drop_null_target(df: DataFrame, target: str) -> DataFrame:
    """Rows whose target is not null."""
    return df.filter(F.col(target).isNotNull())


def _fences(df: DataFrame, cols: list[str], k: float, where: Column | None = None,
            approx: bool = False) -> dict[str, tuple[float | None, float | None]]:
    src = df if where is None else df.filter(where)
    exprs = {c: value(src, c) for c in cols}
    qs = quantiles(src, exprs, [0.25, 0.75], approx=approx)
    return {c: iqr_fences(qs[c][0], qs[c][1], k) for c in cols}


def _inside(v: Column, lo: float | None, hi: float | None) -> Column:
    if lo is None:
        return F.lit(True)
    return v.isNull() | ((v >= F.lit(lo)) & (v <= F.lit(hi)))


def nan_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """NaN in floating columns becomes null."""
    cols = cols or df.columns
    return df.select(*[value(df, c).alias(c) if (c in cols and is_floating(df.schema[c].dataType)) else F.col(c)
                       for c in df.columns])


def trim_outliers(df: DataFrame, cols: list[str], k: float = 1.5, approx: bool = False,
                  checkpoint_each: bool = False) -> DataFrame:
    """Drop rows strictly outside IQR fences, column after column.

    Each column's fences come from the rows the previous columns left; nulls survive.
    The filters stack up lazily; ``checkpoint_each`` writes the survivors between columns to
    the checkpoint folder to cut long lineages on very large inputs.
    """
    out = df
    for c in cols:
        (lo, hi) = _fences(out, [c], k, approx=approx)[c]
        out = out.filter(_inside(value(out, c), lo, hi))
        if checkpoint_each:
            out = out.checkpoint(eager=True)
    return out


def trim_outliers_fitted(train: DataFrame, cols: list[str], k: float = 1.5, approx: bool = False):
    """Learn all fences at once on ``train``; return a function that trims any frame."""
    fences = _fences(train, cols, k, approx=approx)

    def apply(df: DataFrame) -> DataFrame:
        cond = F.lit(True)
        for c in cols:
            lo, hi = fences[c]
            cond = cond & _inside(value(df, c), lo, hi)
        return df.filter(cond)

    return fences, apply


def trim_outliers_in_class(df: DataFrame, col: str, target: str, cls, k: float = 1.5,
                           approx: bool = False) -> DataFrame:
    """Drop only the rows of class ``cls`` whose value lies strictly outside fences learnt
    within that class. Other classes and nulls stay."""
    lo, hi = _fences(df, [col], k, where=F.col(target) == F.lit(cls), approx=approx)[col]
    v = value(df, col)
    if lo is None:
        return df
    outside = v.isNotNull() & ((v < F.lit(lo)) | (v > F.lit(hi)))
    drop = F.coalesce(F.col(target) == F.lit(cls), F.lit(False)) & outside
    return df.filter(~drop)


def harmonize_values(c: Column, synonyms: dict[str, list[str]], keep_other: bool = True) -> Column:
    """Trim and compare without case; each listed spelling maps to its canonical value.

    Other non-null spellings are kept trimmed (or null with ``keep_other=False``).
    """
    t = strip(c)
    key = F.lower(t)
    out = None
    for canon, spellings in synonyms.items():
        cond = key.isin([s.lower() for s in spellings])
        out = F.when(cond, F.lit(canon)) if out is None else out.when(cond, F.lit(canon))
    if out is None:
        return t
    return out.otherwise(t if keep_other else F.lit(None).cast("string"))
