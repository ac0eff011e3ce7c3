"""Category encoders. Codes are a table of their own that is joined to the data, however many
categories there are; one-hot columns and short class lists are literals in a projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def coded(df: DataFrame, col: str, codes: DataFrame, out: str) -> DataFrame:
    """Add each row's code from a table of (``_value``, ``_code``); unseen and null values give null."""
    joined = df.join(codes, F.col(col) == F.col("_value"), "left").withColumn(out, F.col("_code"))
    return joined.drop("_value", "_code")


def _numbered(values: DataFrame, *order: str) -> DataFrame:
    """Codes 0 to k-1 of distinct values; the window spans the values, not the data."""
    return values.select("_value", (F.row_number().over(Window.orderBy(*order)) - 1).alias("_code"))


def fit_label_codes(df: DataFrame, col: str) -> list:
    """Sorted distinct non-null values (in the column's own type and order)."""
    return sorted(r[0] for r in df.select(col).filter(F.col(col).isNotNull()).distinct().collect())


def lookup(values: dict, c: Column, dtype: str = "int") -> Column:
    """Literal map lookup; unseen or null keys give null."""
    if not values:
        return F.lit(None).cast(dtype)
    mp = F.create_map(*[x for k, v in values.items() for x in (F.lit(k), F.lit(v))])
    return F.when(c.isNotNull(), mp[c]).cast(dtype)


def encode_label(df: DataFrame, col: str, out: str = "y") -> tuple[DataFrame, DataFrame]:
    """Code sorted distinct values 0..k-1; null stays null. The codes are returned as a table (``_value``, ``_code``)."""
    codes = _numbered(df.select(F.col(col).alias("_value")).filter("_value is not null").distinct(), "_value")
    return coded(df, col, codes, out), codes


def fit_onehot(df: DataFrame, col: str) -> list:
    return fit_label_codes(df, col)


def encode_onehot(df: DataFrame, col: str, categories: list | None = None, drop_source: bool = True) -> DataFrame:
    """One 0/1 column ``{col}_{value}`` per fitted category, none dropped; unseen gives all 0."""
    cats = categories if categories is not None else fit_onehot(df, col)
    names = [f"{col}_{v}" for v in cats]
    if len(set(n.lower() for n in names)) != len(names):
        raise ValueError(f"one-hot names of {col} differ only in case")
    out = df.withColumns({n: F.coalesce(F.col(col) == F.lit(v), F.lit(False)).cast("int") for n, v in zip(names, cats)})
    return out.drop(col) if drop_source else out


def fit_ordered(df: DataFrame, col: str, y: str) -> DataFrame:
    """Codes of categories by ascending mean target, ties by value."""
    known = df.filter(F.col(y).isNotNull() & F.col(col).isNotNull())
    return _numbered(known.groupBy(F.col(col).alias("_value")).agg(F.avg(y).alias("_mean")), "_mean", "_value")


def encode_ordered(df: DataFrame, col: str, y: str, suffix: str | None = "_ordinal") -> DataFrame:
    """Code categories by ascending mean target; unseen categories give null."""
    return coded(df, col, fit_ordered(df, col, y), f"{col}{suffix}" if suffix else col)
