"""Ranks and quantiles of many columns and groups at once, without a whole group in one task.

Values are dealt to ranges by approximate quantiles of their column. The ranges of a group are
counted, which gives the rank at which each begins, and only inside a range are values put in
order. Equal values are counted first and travel once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import value


def ordered_values(df: DataFrame, cols: list[str], keys: Sequence[str] = (), wanted: Callable[[Column], list[Column]] | None = None, ranges: int = 256) -> DataFrame:
    """Each distinct value ``x`` of each ``column`` in each group, with its place in order.

    ``count`` rows of the group's ``total`` have the value and ``before`` have a smaller one;
    nulls and NaN do not count. ``wanted`` may give ranks (from 0) for a total: then only the
    ranges that hold one of them are put in order and returned. Group keys must not be null.
    """
    names = [f"_x{i}" for i in range(len(cols))]
    wide = df.select(*keys, *[(value(df, c) + F.lit(0.0)).alias(n) for c, n in zip(cols, names)])  # -0.0 becomes 0.0
    grid = [i / ranges for i in range(1, ranges)]
    edges = wide.agg(*[F.percentile_approx(n, grid, 100 * ranges) for n in names]).first()
    splits = [[-math.inf, *(sorted(set(e or []) - {-math.inf, math.inf}) or [0.0]), math.inf] for e in edges]
    dealt = Bucketizer(inputCols=names, outputCols=[f"{n}_range" for n in names], splitsArray=splits, handleInvalid="keep").transform(wide)
    cells = [F.struct(F.lit(c).alias("column"), F.col(f"{n}_range").cast("int").alias("_range"), F.col(n).alias("x")) for c, n in zip(cols, names)]
    group = [*keys, "column"]
    values = dealt.select(*keys, F.inline(F.array(*cells))).where("x is not null").groupBy(*group, "_range", "x").agg(F.count(F.lit(1)).alias("count"))

    sizes = values.groupBy(*group, "_range").agg(F.sum("count").alias("_size"))
    whole = Window.partitionBy(*group)
    begins = sizes.select(*group, "_range", "_size", F.sum("_size").over(whole).alias("total"), (F.sum("_size").over(whole.orderBy("_range")) - F.col("_size")).alias("_begin"))
    if wanted:
        holds = [(rank >= F.col("_begin")) & (rank < F.col("_begin") + F.col("_size")) for rank in wanted(F.col("total"))]
        begins = begins.where(F.array_contains(F.array(*holds), True))
    inside = Window.partitionBy(*group, "_range").orderBy("x")
    before = F.col("_begin") + F.sum("count").over(inside) - F.col("count")
    return values.join(begins, [*group, "_range"]).select(*group, "x", "count", before.alias("before"), "total")


def group_quantiles(df: DataFrame, cols: list[str], keys: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact quantiles of each column in each group, interpolated at position p (m - 1) of m sorted values.

    Returns the keys, ``column`` and an array ``quantiles``; groups without any value of a
    column have no row for it.
    """
    def ranks(total: Column) -> list[Column]:
        return [end(F.lit(float(p)) * (total - 1)) for p in probs for end in (F.floor, F.ceil)]

    found = ordered_values(df, cols, keys, ranks)
    at = [F.max(F.when((F.col("before") <= r) & (r < F.col("before") + F.col("count")), F.col("x"))).alias(f"_r{i}") for i, r in enumerate(ranks(F.col("total")))]
    rows = found.groupBy(*keys, "column", "total").agg(*at)

    def between(i: int, p: float) -> Column:
        low, high, place = F.col(f"_r{2 * i}"), F.col(f"_r{2 * i + 1}"), F.lit(float(p)) * (F.col("total") - 1)
        return F.when(low == high, low).otherwise(low + (high - low) * (place - F.floor(place)))

    return rows.select(*keys, "column", F.array(*[between(i, p) for i, p in enumerate(probs)]).alias("quantiles"))
