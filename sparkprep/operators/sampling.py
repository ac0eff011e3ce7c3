"""Splits, resampling, corruption for robustness tests, and re-timing of rows.

Every random choice is a seeded hash of the row key (``functions.sampling.hkey``), so results
do not depend on partitioning, row order or the number of executors. Exact counts use the
bucketed selection of ``choose_exact``; nothing ranks a whole class in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.ml.feature import Bucketizer

from ..functions.columns import value
from ..functions.sampling import choose_exact, exact_rank, hkey, hunit
from .neighbours import nearest_neighbors


def bucketize(df: DataFrame, in_col: str, out_col: str, splits: list[float]) -> DataFrame:
    """Bucket index by binary search over sorted edges (``-inf`` and ``inf`` at the ends)."""
    if len(splits) < 3:
        return df.withColumn(out_col, F.lit(0.0))
    return Bucketizer(splits=splits, inputCol=in_col, outputCol=out_col, handleInvalid="keep").transform(df)


def _round_half_up(x: Column) -> Column:
    return F.floor(x + F.lit(0.5))


def split_stratified(df: DataFrame, target: str, key: str, test_size: float = 0.2, seed: int = 0,
                     out: str = "split") -> DataFrame:
    """Exactly round(test_size * n) rows of each class are test, the rest train."""
    chosen = choose_exact(df, key, seed, ["test"], lambda n, g: _round_half_up(n * F.lit(float(test_size))), group=target)
    return chosen.withColumn(out, F.when(F.col("_chosen_test"), F.lit("test")).otherwise(F.lit("train"))).drop("_chosen_test")


def split_random(df: DataFrame, key: str, test_size: float = 0.25, seed: int = 0, out: str = "split") -> DataFrame:
    """Each row is test with probability ``test_size``, independently, from its key's hash."""
    return df.withColumn(out, F.when(hunit(seed, "split", F.col(key)) < F.lit(test_size), F.lit("test")).otherwise(F.lit("train")))


def inject_nulls(df: DataFrame, key: str, fractions: dict[str, float], seed: int = 0) -> DataFrame:
    """Blank exactly round(f * n) cells of each listed column, chosen independently per column."""
    salts = [f"null:{c}" for c in fractions]
    fr = {f"null:{c}": f for c, f in fractions.items()}
    chosen = _choose_per_salt(df, key, seed, salts, fr)
    for c in fractions:
        flag = F.col(f"_chosen_null:{c}")
        chosen = chosen.withColumn(c, F.when(flag, F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)))
    return chosen.drop(*[f"_chosen_null:{c}" for c in fractions]).select(*df.columns)


def _choose_per_salt(df: DataFrame, key: str, seed: int, salts: list[str], fractions: dict[str, float]) -> DataFrame:
    """``choose_exact`` where each salt has its own fraction (the stacked salt index picks it)."""
    fr = [fractions[s] for s in salts]
    if len(set(fr)) == 1:
        return choose_exact(df, key, seed, salts, lambda n, g: _round_half_up(n * F.lit(float(fr[0]))))
    # differing fractions: one selection per distinct fraction
    out = df
    for f in sorted(set(fr)):
        group = [s for s in salts if fractions[s] == f]
        out = choose_exact(out, key, seed, group, lambda n, g, f=f: _round_half_up(n * F.lit(float(f))))
    return out


def flip_labels(df: DataFrame, target: str, key: str, rates: dict, seed: int = 0,
                orig: str | None = None) -> DataFrame:
    """Flip exactly round(rates[c] * n_c) labels of each binary class c; all flips are chosen
    before any is applied. Classes without a rate, and null labels, stay as they are."""
    def to_flip(n: Column, g: Column) -> Column:
        return _round_half_up(n * F.coalesce(*[F.when(g == F.lit(c), F.lit(float(r))) for c, r in rates.items()], F.lit(0.0)))

    chosen = choose_exact(df, key, seed, ["flip"], to_flip, group=target)
    if orig:
        chosen = chosen.withColumn(orig, F.col(target))
    flipped = F.when(F.col("_chosen_flip"), F.lit(1) - F.col(target)).otherwise(F.col(target))
    return chosen.withColumn(target, flipped.cast(df.schema[target].dataType)).drop("_chosen_flip")


def oversample_random(df: DataFrame, target: str, cls, n: int, key: str, seed: int = 0) -> DataFrame:
    """Exactly ``n`` rows drawn with replacement from the rows of class ``cls``.

    Class rows are ranked 0..m-1 in hash order (bucketed, no single-task window); draw ``j``
    picks rank ``hkey(seed, j) mod m``; the draws are joined to the ranks (both sides hash
    partitioned on the rank, so a popular row is just a repeated key of a small table).
    """
    spark = df.sparkSession
    rows = df.filter(F.col(target) == F.lit(cls))
    m = rows.count()
    if m == 0 or n <= 0:
        return rows.limit(0)
    ranked = exact_rank(rows, key, seed, "rank")
    draws = spark.range(n).select(F.pmod(hkey(seed, "draw", F.col("id")), F.lit(m)).alias("_rank"))
    return draws.join(ranked, "_rank").drop("_rank")


def assign_time_index(df: DataFrame, order_by: list[str], start: str, step_minutes: int = 1,
                      out: str = "new_ts", rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Row ``i`` in ``order_by`` order gets ``start + i * step`` minutes.

    Rows are cut into equal-frequency ranges of the first order column (approximate
    quantiles, a bounded edge list), ranges are counted, their offsets cumulated on the small
    count table, and rows are numbered inside their range only.
    """
    first = order_by[0]
    num = F.unix_micros(F.col(first).cast("timestamp")) if str(df.schema[first].dataType).startswith("Timestamp") else F.col(first)
    base = df.withColumn("_o", num.cast("double"))
    n = base.count()
    buckets = int(min(100_000, max(1, -(-n // rows_per_bucket))))
    grid = [i / buckets for i in range(1, buckets)]
    edges = (base.agg(F.percentile_approx("_o", grid, 10 * buckets).alias("e")).first()["e"] or []) if grid else []
    splits = [float("-inf")] + sorted(set(float(e) for e in edges)) + [float("inf")]
    b = bucketize(base, "_o", "_b", splits)
    counts = b.groupBy("_b").count()
    w = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)  # over <= buckets rows
    offs = counts.select("_b", F.coalesce(F.sum("count").over(w), F.lit(0)).alias("_off"))
    wr = Window.partitionBy("_b").orderBy(*order_by)
    idx = F.col("_off") + F.row_number().over(wr) - 1
    numbered = b.join(F.broadcast(offs), "_b").withColumn("_idx", idx)
    new_ts = F.timestamp_add("MINUTE", F.col("_idx") * F.lit(int(step_minutes)), F.lit(start).cast("timestamp_ntz"))
    return numbered.withColumn(out, new_ts).drop("_o", "_b", "_off", "_idx")


def union_splits(train: DataFrame, test: DataFrame, col: str = "split") -> DataFrame:
    """Tag both sides and stack them, duplicates kept."""
    return train.withColumn(col, F.lit("train")).unionByName(test.withColumn(col, F.lit("test")))


def oversample_smote(df: DataFrame, features: list[str], target: str, cls, key: str, ratio: float,
                     k: int = 5, seed: int = 0) -> DataFrame:
    """Synthetic minority rows x + u (y - x) between a minority row x and one of its k nearest
    minority neighbours y, until minority / majority reaches ``ratio``.

    Draw j picks x by rank (hash of j), one of x's k neighbours and u in [0, 1], all from
    seeded hashes of j. Original rows are kept with ``synthetic`` false.
    """
    spark = df.sparkSession
    complete = F.lit(True)
    for c in features + [target]:
        complete = complete & value(df, c).isNotNull() if c != target else complete & F.col(c).isNotNull()
    clean = df.filter(complete)
    counts = {r[0]: r[1] for r in clean.groupBy(target).count().collect()}
    n_min = counts.get(cls, 0)
    n_maj = sum(v for c, v in counts.items() if c != cls)
    n_new = int(ratio * n_maj) - n_min
    originals = clean.withColumn("synthetic", F.lit(False))
    if n_new <= 0 or n_min < 2:
        return originals
    minority = clean.filter(F.col(target) == F.lit(cls))
    nn = nearest_neighbors(minority, minority, key, key, features, k, exclude_self=True)
    ranked = exact_rank(minority, key, seed, "smote").select(F.col("_rank"), F.col(key).alias("_xid"),
                                                           *[value(minority, c).alias(f"_x_{c}") for c in features])
    nbrs = nn.groupBy(F.col("query_id").alias("_xid")).agg(
        F.sort_array(F.collect_list(F.struct("k", "neighbor_id"))).alias("_nbrs"))
    feats_y = minority.dropDuplicates([key]).select(F.col(key).alias("_yid"), *[value(minority, c).alias(f"_y_{c}") for c in features])
    draws = spark.range(n_new).select(
        F.pmod(hkey(seed, "smote:x", F.col("id")), F.lit(n_min)).alias("_rank"),
        F.pmod(hkey(seed, "smote:y", F.col("id")), F.lit(k)).alias("_pick"),
        hunit(seed, "smote:u", F.col("id")).alias("_u"),
    )
    x = draws.join(ranked, "_rank").join(nbrs, "_xid")
    x = x.withColumn("_yid", F.element_at(F.col("_nbrs"), (F.pmod(F.col("_pick"), F.size("_nbrs")) + 1).cast("int"))["neighbor_id"])
    xy = x.join(feats_y, "_yid")
    synth = xy.select(
        *[(F.col(f"_x_{c}") + F.col("_u") * (F.col(f"_y_{c}") - F.col(f"_x_{c}"))).alias(c) for c in features],
        F.lit(cls).cast(df.schema[target].dataType).alias(target),
    )
    others = [c for c in df.columns if c not in features and c != target]
    synth = synth.select(*[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in others], *features, target) \
        .withColumn("synthetic", F.lit(True))
    return originals.select(*df.columns, "synthetic").unionByName(synth.select(*df.columns, "synthetic"))
