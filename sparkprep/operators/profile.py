"""Profiling: null ratios, column roles, quartiles and fences, skewness, correlations,
histograms, Q-Q tables, variance inflation, kurtosis and entropy, KS distances.

Every statistic is one partial-plus-final aggregate over all requested columns at once; the
per-column results are unpivoted inside Spark, so a profile costs one job however many
columns it covers.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.ml.stat import KolmogorovSmirnovTest
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import is_missing, is_numeric, value
from ..functions.ordered import ordered_values
from ..functions.stats import iqr_fences, quantiles


def null_profile(df: DataFrame, cols: list[str] | None = None, blank: bool = False) -> DataFrame:
    """Null count and ratio per column (NaN counts as null); ``complete`` when none is missing.

    With ``blank`` the number of empty or white-space-only strings is reported apart.
    """
    cols = cols or df.columns
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(is_missing(df, c)).alias(f"null_count__{i}"))
        if blank:
            if isinstance(df.schema[c].dataType, T.StringType):
                aggs.append(F.count_if(F.col(c).rlike("^\\s*$")).alias(f"blank_count__{i}"))
            else:
                aggs.append(F.lit(None).cast("bigint").alias(f"blank_count__{i}"))
    row = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        parts = [F.lit(c).alias("column"), F.col("n_rows"), F.col(f"null_count__{i}").alias("null_count")]
        if blank:
            parts.append(F.col(f"blank_count__{i}").alias("blank_count"))
        structs.append(F.struct(*parts))
    out = row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    out = out.withColumn("null_ratio", F.try_divide(F.col("null_count").cast("double"), F.col("n_rows")))
    return out.withColumn("complete", F.col("null_count") == 0)


def distinct_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact distinct non-null (non-NaN) values and null ratio per column, one row per column."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(cols):
        v = F.when(~is_missing(df, c), F.col(c))
        aggs.append(F.count_distinct(v).alias(f"nd__{i}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"nn__{i}"))
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"nd__{i}").alias("n_distinct"),
                        F.try_divide(F.col(f"nn__{i}").cast("double"), F.col("n_rows")).alias("null_ratio"))
               for i, c in enumerate(cols)]
    return row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def infer_roles(df: DataFrame, target: str | None, threshold: int = 10, declared: list[str] | None = None) -> DataFrame:
    """Numeric with fewer than ``threshold`` distinct values is discrete, other numeric is
    continuous, text is categorical. The target and declared columns are skipped."""
    skip = set(declared or []) | ({target} if target else set())
    cols = [c for c in df.columns if c not in skip]
    kinds = {c: ("numeric" if is_numeric(df.schema[c].dataType) else "text") for c in cols}
    prof = distinct_counts(df, cols)
    kind_map = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(kinds[c]))])
    role = (F.when(kind_map[F.col("column")] == "text", F.lit("categorical"))
            .when(F.col("n_distinct") < threshold, F.lit("discrete"))
            .otherwise(F.lit("continuous")))
    return prof.select("column", role.alias("role"), "n_distinct", "null_ratio")


def few_valued(df: DataFrame, values: dict[str, Column], below: int) -> set[str]:
    """Names of the expressions with fewer than ``below`` distinct non-null values.

    A sketch settles that for those with many; the others are counted exactly, which then takes few values.
    """
    def count(names: list[str], how) -> dict[str, int]:
        return dict(zip(names, df.agg(*[how(values[n]) for n in names]).first())) if names else {}

    unsure = [n for n, found in count(list(values), F.approx_count_distinct).items() if found < 3 * below]
    return {n for n, found in count(unsure, lambda v: F.size(F.collect_set(v))).items() if found < below}


def column_roles(df: DataFrame, cols: list[str], threshold: int = 10) -> dict[str, str]:
    """Roles as in ``infer_roles``, without the distinct counts."""
    numbers = [c for c in cols if is_numeric(df.schema[c].dataType)]
    few = few_valued(df, {c: value(df, c) for c in numbers}, threshold)
    return {c: "categorical" if c not in numbers else "discrete" if c in few else "continuous" for c in cols}


def class_balance(df: DataFrame, col: str) -> DataFrame:
    """Count and share of each value of ``col`` (null is its own value)."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())  # window over the small grouped result
    return counts.withColumn("share", F.col("n") / total)


def iqr_bounds(df: DataFrame, cols: list[str], k: float = 1.5, approx: bool = False) -> DataFrame:
    """Count, quartiles and IQR fences of each column (non-null, non-NaN values).

    Exact by default (linear interpolation); ``approx`` uses ``percentile_approx`` for inputs
    too large for an exact pass, each quartile then being an observed value.
    """
    spark = df.sparkSession
    exprs = {c: value(df, c) for c in cols}
    counts: dict[str, int] = {}
    qs = quantiles(df, exprs, [0.25, 0.5, 0.75], approx=approx, counts_out=counts)
    rows = []
    for i, c in enumerate(cols):
        q1, med, q3 = qs[c]
        lo, hi = iqr_fences(q1, q3, k)
        rows.append((c, counts[c], q1, med, q3, lo, hi))
    schema = "column string, n bigint, q1 double, median double, q3 double, lower double, upper double"
    return spark.createDataFrame(rows, schema)


def skew_table(df: DataFrame, cols: list[str]) -> DataFrame:
    """Bias-corrected sample skewness G1 per column (null when n < 3 or zero spread)."""
    aggs = []
    for i, c in enumerate(cols):
        v = value(df, c)
        aggs += [F.count(v).alias(f"n__{i}"), F.skewness(v).alias(f"g1__{i}"), F.var_pop(v).alias(f"m2__{i}")]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"n__{i}").alias("n"),
                        F.col(f"g1__{i}").alias("g1"), F.col(f"m2__{i}").alias("m2"))
               for i, c in enumerate(cols)]
    t = row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    n = F.col("n").cast("double")
    g1 = F.col("g1")
    skew = F.when((F.col("n") >= 3) & (F.col("m2") > 0) & g1.isNotNull() & ~F.isnan(g1),
                  g1 * F.sqrt(n * (n - 1)) / (n - 2))
    return t.select("column", "n", skew.alias("skew"))


def top_skew(df: DataFrame, cols: list[str], k: int = 3) -> DataFrame:
    """The ``k`` columns with the largest absolute skewness; undefined ranks last."""
    t = skew_table(df, cols)
    w = Window.orderBy(F.abs("skew").desc_nulls_last(), F.col("column").asc())
    return (t.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select(F.col("rank").cast("int"), "column", "skew"))


def _pair_corr_aggs(df: DataFrame, a: str, b: str, i: int) -> list[Column]:
    va, vb = value(df, a), value(df, b)
    both = va.isNotNull() & vb.isNotNull()
    xa, xb = F.when(both, va), F.when(both, vb)
    return [
        F.count_if(both).alias(f"n__{i}"),
        F.covar_pop(xa, xb).alias(f"cov__{i}"),
        F.var_pop(xa).alias(f"va__{i}"),
        F.var_pop(xb).alias(f"vb__{i}"),
    ]


def _corr_expr(i: int) -> Column:
    denom = F.sqrt(F.col(f"va__{i}") * F.col(f"vb__{i}"))
    return F.when((F.col(f"n__{i}") >= 2) & (F.col(f"va__{i}") > 0) & (F.col(f"vb__{i}") > 0),
                  F.try_divide(F.col(f"cov__{i}"), denom))


def corr_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every unordered pair over pairwise-complete rows.

    Pairs with fewer than two complete rows or a zero variance are left out.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        aggs += _pair_corr_aggs(df, a, b, i)
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                        F.col(f"n__{i}").alias("n"), _corr_expr(i).alias("corr"))
               for i, (a, b) in enumerate(pairs)]
    out = row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    return out.filter(F.col("corr").isNotNull())


def top_target_corr(df: DataFrame, target: str, cols: list[str], k: int = 5) -> DataFrame:
    """The ``k`` features most correlated with the target in absolute value (sign kept)."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += _pair_corr_aggs(df, c, target, i)
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), _corr_expr(i).alias("corr")) for i, c in enumerate(cols)]
    t = row.select(F.explode(F.array(*structs)).alias("r")).select("r.*").filter(F.col("corr").isNotNull())
    w = Window.orderBy(F.abs("corr").desc(), F.col("column").asc())
    return (t.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select(F.col("rank").cast("int"), "column", "corr"))


def histogram(df: DataFrame, cols: list[str], bins: int = 10) -> DataFrame:
    """Equal-width bin counts per column; every bin is listed, the last one holds the maximum.

    The fit (min and max) is one aggregate; edges are literals, so a bin is the number of
    inner edges at or below the value, computed in one pass with no sort.
    """
    spark = df.sparkSession
    stats = df.agg(*[x for i, c in enumerate(cols) for x in
                     (F.min(value(df, c)).alias(f"lo{i}"), F.max(value(df, c)).alias(f"hi{i}"))]).first()
    structs = []
    grid = []
    for i, c in enumerate(cols):
        lo, hi = stats[f"lo{i}"], stats[f"hi{i}"]
        v = value(df, c)
        if lo is None:
            continue
        w = (hi - lo) / bins
        edges = [lo + j * w for j in range(1, bins)]
        if w == 0:
            b = F.lit(0)
        else:
            b = sum((v >= F.lit(e)).cast("int") for e in edges)
        structs.append(F.struct(F.lit(c).alias("column"), F.when(v.isNotNull(), b).alias("bin")))
        for j in range(bins):
            grid.append((c, j, lo + j * w, lo + (j + 1) * w))
    if not structs:
        return spark.createDataFrame([], "column string, bin int, lo double, hi double, n bigint")
    counts = (df.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
              .filter(F.col("bin").isNotNull()).groupBy("column", "bin").agg(F.count(F.lit(1)).alias("n")))
    g = spark.createDataFrame(grid, "column string, bin int, lo double, hi double")
    # the grid has columns x bins rows: a bounded broadcast
    return (F.broadcast(g).join(counts, ["column", "bin"], "left")
            .select("column", F.col("bin").cast("int"), "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def qq_table(df: DataFrame, col: str, points: int = 99) -> DataFrame:
    """Sample quantiles at p = 1/(points+1) .. points/(points+1) against standard normal ones."""
    spark = df.sparkSession
    probs = [round((j + 1) / (points + 1), 10) for j in range(points)]
    q = quantiles(df, {col: value(df, col)}, probs)[col]
    nd = NormalDist()
    rows = [(p, q[j], nd.inv_cdf(p)) for j, p in enumerate(probs)]
    return spark.createDataFrame(rows, "p double, sample_q double, normal_q double")


def vif(df: DataFrame, cols: list[str]) -> DataFrame:
    """Uncentred variance inflation factor per column over complete rows, ranked descending.

    The Gram matrix X'X is one aggregate of k(k+1)/2 sums; only that k x k matrix reaches
    the driver, where it is inverted. A singular matrix gives null.
    """
    spark = df.sparkSession
    vals = [value(df, c) for c in cols]
    complete = F.lit(True)
    for v in vals:
        complete = complete & v.isNotNull()
    k = len(cols)
    aggs = []
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(F.when(complete, vals[i] * vals[j])).alias(f"g_{i}_{j}"))
    row = df.agg(*aggs).first()
    g = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            x = row[f"g_{i}_{j}"] or 0.0
            g[i, j] = g[j, i] = x
    vifs: list[float | None]
    try:
        if np.linalg.matrix_rank(g) < k:
            raise np.linalg.LinAlgError
        inv = np.linalg.inv(g)
        vifs = [float(g[j, j] * inv[j, j]) for j in range(k)]
    except np.linalg.LinAlgError:
        vifs = [None] * k
    order = sorted(range(k), key=lambda j: (-(vifs[j] if vifs[j] is not None else -math.inf), cols[j]))
    rows = [(r + 1, cols[j], vifs[j]) for r, j in enumerate(order)]
    return spark.createDataFrame(rows, "rank int, column string, vif double")


def kurtosis_entropy(df: DataFrame, numeric: list[str], categorical: list[str] | None = None,
                     with_null_ratio: bool = False) -> DataFrame:
    """Population kurtosis m4/m2^2 (normal is 3) and entropy -sum p log2 p per column.

    Moments are one aggregate. Entropy needs value counts: cells are unpivoted to
    (column, value) pairs and counted with map-side combining, then reduced per column.
    """
    categorical = categorical or []
    cols = list(numeric) + list(categorical)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(numeric):
        v = value(df, c)
        aggs += [F.count(v).alias(f"n__{i}"), F.kurtosis(v).alias(f"k__{i}"), F.var_pop(v).alias(f"m2__{i}")]
    for j, c in enumerate(categorical):
        aggs.append(F.count(F.col(c)).alias(f"cn__{j}"))
    row = df.agg(*aggs)
    structs = []
    for i, c in enumerate(numeric):
        kurt = F.when((F.col(f"n__{i}") >= 2) & (F.col(f"m2__{i}") > 0), F.col(f"k__{i}") + 3.0)
        structs.append(F.struct(F.lit(c).alias("column"), F.col(f"n__{i}").alias("n"),
                                F.col("n_rows").alias("n_rows"), kurt.alias("kurtosis")))
    for j, c in enumerate(categorical):
        structs.append(F.struct(F.lit(c).alias("column"), F.col(f"cn__{j}").alias("n"),
                                F.col("n_rows").alias("n_rows"), F.lit(None).cast("double").alias("kurtosis")))
    moments = row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")

    # value counts per (column, value); numbers keyed by their double value, text as is
    cells = []
    for c in numeric:
        cells.append(F.struct(F.lit(c).alias("column"), value(df, c).cast("string").alias("v")))
    for c in categorical:
        cells.append(F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("v")))
    counts = (df.select(F.explode(F.array(*cells)).alias("r")).select("r.*")
              .filter(F.col("v").isNotNull()).groupBy("column", "v").agg(F.count(F.lit(1)).alias("cnt")))
    ent = counts.groupBy("column").agg(
        F.sum("cnt").alias("m"),
        F.sum(F.col("cnt") * F.log2(F.col("cnt").cast("double"))).alias("s"),
    ).select("column", F.greatest(F.lit(0.0), F.log2(F.col("m").cast("double")) - F.col("s") / F.col("m")).alias("entropy"))
    out = moments.join(ent, "column", "left").withColumn(
        "entropy", F.when(F.col("n") > 0, F.coalesce(F.col("entropy"), F.lit(0.0))))
    sel = ["column", "n"]
    if with_null_ratio:
        out = out.withColumn("null_ratio", (F.col("n_rows") - F.col("n")) / F.col("n_rows"))
        sel.append("null_ratio")
    return out.select(*sel, "kurtosis", "entropy")


def group_records(df: DataFrame, key: str, order_by: str, count_name: str = "n_records",
                  records_name: str = "records") -> DataFrame:
    """Nest each group's rows (all other columns) as a list of records sorted by ``order_by``."""
    rest = [c for c in df.columns if c != key]
    rec = F.struct(*[F.col(c) for c in rest])
    grouped = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name),
                                  F.sort_array(F.collect_list(rec)).alias(records_name))
    if rest[0] != order_by:
        raise ValueError("records are sorted by their first field; put order_by first")
    return grouped


def annotate_roles(stats: DataFrame, roles: DataFrame, on: str = "column") -> DataFrame:
    """Inner join of a per-feature statistic with the feature roles (both one row per feature)."""
    return stats.join(F.broadcast(roles), on, "inner")


def ks_normal(df: DataFrame, cols: list[str]) -> DataFrame:
    """Kolmogorov-Smirnov distance of each column to the normal distribution with its own mean
    and deviation, and the p-value; both null for a column of fewer than two different values."""
    moments = df.agg(*[f(value(df, c).cast("double")) for c in cols for f in (F.count, F.avg, F.stddev)]).first()
    rows = []
    for i, c in enumerate(cols):
        n, mean, deviation = moments[3 * i : 3 * i + 3]
        found = (None, None)
        if deviation:
            xs = df.select(value(df, c).cast("double").alias("x")).filter(F.col("x").isNotNull())
            test = KolmogorovSmirnovTest.test(xs, "x", "norm", mean, deviation).first()
            found = (test["statistic"], test["pValue"])
        rows.append((c, n, *found))
    return df.sparkSession.createDataFrame(rows, "column string, n long, d double, p_value double")


def ks_two_sample(df: DataFrame, cols: list[str], in_a: Column) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov distance per column between rows where ``in_a`` holds
    and the rest.

    Values are counted per (column, value, sample) with map-side combining. The running
    sums of both empirical CDFs are computed per column over ranges of about as many rows
    each: a small aggregate gives each range's totals and offsets, and each range is ordered
    alone, so no task sorts a whole column, however its values are spread.
    """
    at = range(len(cols))
    # adding zero makes -0.0 and 0.0 one value for the ranges, as they are for the groups
    wide = df.select(in_a.alias("a"), *[(value(df, c).cast("double") + F.lit(0.0)).alias(f"x{i}") for i, c in enumerate(cols)])
    ranges = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grid = [i / ranges for i in range(1, ranges)]
    edges = wide.agg(*[F.percentile_approx(f"x{i}", grid, max(10_000, 10 * ranges)) for i in at]).first()
    splits = [[-math.inf, *sorted(set(e or [0.0]) - {-math.inf, math.inf} or {0.0}), math.inf] for e in edges]
    ranged = Bucketizer(inputCols=[f"x{i}" for i in at], outputCols=[f"b{i}" for i in at], splitsArray=splits,
                        handleInvalid="keep").transform(wide)
    cells = [F.struct(F.lit(c).alias("column"), F.col(f"x{i}").alias("x"), F.col(f"b{i}").alias("bucket")) for i, c in enumerate(cols)]
    long = ranged.select("a", F.inline(F.array(*cells))).filter(F.col("x").isNotNull())
    bucketed = long.groupBy("column", "bucket", "x").agg(F.count_if(F.col("a")).alias("ca"), F.count_if(~F.col("a")).alias("cb"))
    totals = bucketed.groupBy("column").agg(F.sum("ca").alias("na"), F.sum("cb").alias("nb"))
    btot = bucketed.groupBy("column", "bucket").agg(F.sum("ca").alias("bca"), F.sum("cb").alias("bcb"))
    wb = Window.partitionBy("column").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offs = btot.select("column", "bucket",
                       F.coalesce(F.sum("bca").over(wb), F.lit(0)).alias("oa"),
                       F.coalesce(F.sum("bcb").over(wb), F.lit(0)).alias("ob"))
    wi = Window.partitionBy("column", "bucket").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    cum = (bucketed.join(F.broadcast(offs), ["column", "bucket"])
           .withColumn("fa", F.col("oa") + F.sum("ca").over(wi))
           .withColumn("fb", F.col("ob") + F.sum("cb").over(wi)))
    gaps = cum.join(F.broadcast(totals), "column").groupBy("column").agg(
        F.max(F.abs(F.try_divide("fa", "na") - F.try_divide("fb", "nb"))).alias("d"))
    names = (df.sparkSession.createDataFrame([(c,) for c in cols], "column string"))
    out = (names.join(totals, "column", "left").join(gaps, "column", "left")
           .select("column", F.coalesce("na", F.lit(0)).cast("bigint").alias("n_a"),
                   F.coalesce("nb", F.lit(0)).cast("bigint").alias("n_b"),
                   F.when((F.col("na") > 0) & (F.col("nb") > 0), F.col("d")).alias("d")))
    return out


def ks_groups(df: DataFrame, cols: list[str], group: str) -> DataFrame:
    """Kolmogorov-Smirnov distance of each group's values to those of the rows without a group.

    Two distribution functions are furthest apart at a value of the group or just below it. How
    many other values lie below such a value follows from two orderings, of all rows and of
    those with a group, however many groups there are. Returns the group, ``column`` and ``d``;
    a side without values gives no row.
    """
    inside = df.where(F.col(group).isNotNull())
    places = [ordered_values(rows, cols).select("column", "x", F.col("count").alias(f"at{i}"), F.col("before").alias(f"below{i}"), F.col("total").alias(f"all{i}"))
              for i, rows in enumerate((df, inside))]
    own = ordered_values(inside, cols, [group]).join(places[0], ["column", "x"]).join(places[1], ["column", "x"])
    others, below = F.col("all0") - F.col("all1"), F.col("below0") - F.col("below1")
    gap = F.greatest(F.abs(F.col("before") / F.col("total") - below / others),
                     F.abs((F.col("before") + F.col("count")) / F.col("total") - (below + F.col("at0") - F.col("at1")) / others))
    return own.where(others > 0).groupBy(group, "column").agg(F.max(gap).alias("d"))
