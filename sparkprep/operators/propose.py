"""Decisions about the columns of a table before it is prepared: settings and transforms."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import is_numeric, value
from ..functions.ordered import ordered_values
from .encode import encode_label
from .profile import few_valued

#: Transforms that may bring a column closer to a normal distribution, in order of preference.
TRANSFORMS = ["none", "log", "root", "reciprocal"]


def known(df: DataFrame, col: str, sentinels: list[float]) -> Column:
    """A numeric column without NaN and the numbers that stand for a missing value."""
    v = value(df, col)
    return F.when(~v.isin(sentinels), v) if sentinels else v


def _largest(scores: dict[str, float | None], most: int) -> set[str]:
    ranked = sorted((-abs(s), c) for c, s in scores.items() if s is not None)
    return {c for _, c in ranked[:most]}


def propose_settings(df: DataFrame, target: str, cols: list[str], sentinels: list[float], discrete_below: int = 10,
                     drop_at: float = 0.8, log_most: int = 3, trim_most: int = 5) -> list[dict]:
    """What to do with each column, from a few aggregates over all columns at once.

    Numeric columns with fewer than ``discrete_below`` distinct values are discrete. Columns with a share of ``drop_at`` missing values are dropped.
    The ``log_most`` most skewed columns without values at or below -1 get a log transform, and the
    ``trim_most`` columns most correlated with the target have outliers trimmed.
    """
    coded, _ = encode_label(df, target, "_y")
    numbers = [c for c in cols if is_numeric(df.schema[c].dataType)]
    v = {c: known(coded, c, sentinels) if c in numbers else F.col(c) for c in cols}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(v[c]).alias(f"n{i}"))
        if c in numbers:
            x, y = F.when(F.col("_y").isNotNull(), v[c]), F.when(v[c].isNotNull(), F.col("_y").cast("double"))
            aggs += [F.skewness(v[c]).alias(f"skew{i}"), F.min(v[c]).alias(f"min{i}"), F.max(v[c]).alias(f"max{i}"),
                     F.covar_pop(x, y).alias(f"cov{i}"), (F.var_pop(x) * F.var_pop(y)).alias(f"spread{i}")]
    row = coded.agg(*aggs).first()
    few = few_valued(coded, {c: v[c] for c in numbers}, discrete_below)

    found = []
    for i, c in enumerate(cols):
        ratio = 1 - row[f"n{i}"] / row["rows"] if row["rows"] else None
        entry = {"column": c, "role": "categorical", "null_ratio": ratio, "drop": ratio is not None and ratio >= drop_at, "fill": "Missing", "skew": None, "target_corr": None}
        if c in numbers:
            entry |= {"role": "discrete" if c in few else "continuous", "fill": "median"}
            n, skew, spread = row[f"n{i}"], row[f"skew{i}"], row[f"spread{i}"]
            if not entry["drop"] and n and row[f"min{i}"] < row[f"max{i}"]:
                entry["skew"] = skew * math.sqrt(n * (n - 1)) / (n - 2) if n > 2 else None
                entry["target_corr"] = row[f"cov{i}"] / math.sqrt(spread) if spread else None
        if entry["drop"]:
            entry["fill"] = None
        found.append(entry)
    above = {c: row[f"min{i}"] is not None and row[f"min{i}"] > -1 for i, c in enumerate(cols) if c in numbers}
    logged = _largest({e["column"]: e["skew"] for e in found if above.get(e["column"])}, log_most)
    trimmed = _largest({e["column"]: e["target_corr"] for e in found}, trim_most)
    return [e | {"log_transform": e["column"] in logged, "trim_outliers": e["column"] in trimmed} for e in found]


@F.arrow_udf(T.DoubleType())
def _normal_share(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Share of a standard normal distribution at or below each number."""
    for part in parts:
        z = part.to_numpy(zero_copy_only=False)
        yield pa.array(np.fromiter((math.erfc(-v * math.sqrt(0.5)) / 2 for v in z.tolist()), float, len(z)))


def normal_distances(df: DataFrame, cols: list[str], sentinels: list[float]) -> DataFrame:
    """Kolmogorov-Smirnov distance of each column to a normal distribution, under each transform.

    The normal distribution has the transformed values' own mean and deviation. All columns and
    transforms share one ordering of the values: a transform keeps their order, but for the
    reciprocal, which turns it over among the positive and among the negative ones. ``d`` is null
    where a transform is undefined for a value, and for columns of equal values or none.
    Returns ``column``, ``transform``, ``n``, ``d`` and whether it is the ``best`` of its column.
    """
    plain = df.select(*[known(df, c, sentinels).alias(c) for c in cols])
    shapes = {
        "none": lambda x: (x, F.lit(True)), "log": lambda x: (F.log1p(x), x > -1),
        "root": lambda x: (F.sqrt(x), x >= 0), "reciprocal": lambda x: (F.try_divide(F.lit(1.0), x), x != 0),
    }
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c)
        aggs += [F.count(x).alias(f"n{i}"), F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"), F.count_if(x < 0).alias(f"below{i}")]
        for t, shape in shapes.items():
            changed, defined = shape(x)
            kept = F.when(defined, changed)
            aggs += [F.count(kept).alias(f"{t}_n{i}"), F.avg(kept).alias(f"{t}_mean{i}"), F.stddev_pop(kept).alias(f"{t}_sd{i}")]
    row = plain.agg(*aggs).first()
    fits = []
    for i, c in enumerate(cols):
        for t in TRANSFORMS:
            usable = row[f"n{i}"] and row[f"{t}_n{i}"] == row[f"n{i}"] and row[f"min{i}"] < row[f"max{i}"] and row[f"{t}_sd{i}"] > 0
            fits.append((c, t, row[f"n{i}"], row[f"below{i}"], *((row[f"{t}_mean{i}"], row[f"{t}_sd{i}"]) if usable else (None, None))))
    table = df.sparkSession.createDataFrame(fits, "column string, transform string, n long, below long, mean double, sd double")

    places = ordered_values(plain, cols).join(F.broadcast(table.where("sd is not null")), "column")
    x, after = F.col("x"), F.col("total") - F.col("before") - F.col("count")
    changed = F.coalesce(*[F.when(F.col("transform") == t, shape(x)[0]) for t, shape in shapes.items()])
    turned = F.when(x > 0, F.col("below") + after).otherwise(F.col("below") - F.col("before") - F.col("count"))
    smaller = F.when(F.col("transform") == "reciprocal", turned).otherwise(F.col("before"))
    share = places.select("column", "transform", "total", "count", smaller.alias("smaller"), _normal_share((changed - F.col("mean")) / F.col("sd")).alias("p"))
    gap = F.greatest(F.abs(F.col("p") - F.col("smaller") / F.col("total")), F.abs(F.col("p") - (F.col("smaller") + F.col("count")) / F.col("total")))
    found = table.join(share.groupBy("column", "transform").agg(F.max(gap).alias("d")), ["column", "transform"], "left").select("column", "transform", "n", "d")
    place = F.array_position(F.array(*map(F.lit, TRANSFORMS)), F.col("transform"))
    least = found.where("d is not null").groupBy("column").agg(F.min_by("transform", F.struct("d", place)).alias("_best"))
    return found.join(F.broadcast(least), "column", "left").withColumn("best", F.coalesce(F.col("transform") == F.col("_best"), F.lit(False))).drop("_best")
