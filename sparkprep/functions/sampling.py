"""Seeded, partition-independent row choice and ranking.

``hkey(seed, salt, key)`` is a 63-bit hash of the row key: the same row gets the same value
whatever the partitioning, row order or cluster size, so splits, injected nulls and flipped
labels are reproducible. Exact counts ("exactly round(f n) rows per class") need the rank
of each row in hash order. Ranking a whole class in one window would put the class in one
task, so rows are bucketed by the top bits of their hash instead: a small aggregate counts
rows per bucket, and only the rows of the one boundary bucket per group are ordered.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MASK63 = 0x7FFFFFFFFFFFFFFF
BUCKET_BITS = 14            # 16,384 hash buckets per group and salt
RANK_BUCKET_BITS = 16       # 65,536 buckets when every row needs its rank


def hkey(seed: int, salt: str | int, *cols: str | Column) -> Column:
    """Non-negative 63-bit hash of (seed, salt, key columns)."""
    return F.xxhash64(F.lit(int(seed)), F.lit(str(salt)), *cols).bitwiseAND(F.lit(MASK63))


def hunit(seed: int, salt: str | int, *cols: str | Column) -> Column:
    """``hkey`` scaled to a double in [0, 1)."""
    return hkey(seed, salt, *cols).cast("double") / F.lit(float(2 ** 63))


def round_half_up(x: float) -> int:
    """Round half away from zero, as SQL ROUND does for non-negative counts."""
    import math

    return int(math.floor(x + 0.5)) if x >= 0 else -int(math.floor(-x + 0.5))


def choose_exact(
    df: DataFrame,
    key: str,
    seed: int,
    salts: Sequence[str],
    count_for: Callable[[Column, Column], Column],
    group: str | None = None,
    out_prefix: str = "_chosen_",
) -> DataFrame:
    """Mark exactly ``count_for(n_g, g)`` (a function of two columns) rows of each group ``g`` for each salt.

    For each salt ``s`` a boolean column ``{out_prefix}{s}`` is added. The chosen rows are the
    ones with the smallest ``(hkey(seed, s, key), key)``; rows that repeat a key (copies) get
    consecutive places in arbitrary order, which is harmless because copies are identical.
    ``group`` (e.g. a class column) makes the count per group; null is a group of its own.
    """
    shift = 63 - BUCKET_BITS
    gcol = F.col(group) if group else F.lit(0)
    hcols = {s: hkey(seed, s, F.col(key)) for s in salts}
    base = df.withColumn("_g", gcol)
    for i, s in enumerate(salts):
        base = base.withColumn(f"_h{i}", hcols[s])
    # 1. rows per (salt, group, bucket): a small table, cumulated per (salt, group)
    stacked = base.select(
        "_g",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("s"), F.shiftright(F.col(f"_h{i}"), shift).alias("b"))
            for i in range(len(salts))
        ])).alias("sb"),
    ).select("_g", "sb.s", "sb.b")
    counts = stacked.groupBy("s", "_g", "b").count()
    w = Window.partitionBy("s", "_g").orderBy("b")
    wt = Window.partitionBy("s", "_g")
    cum = (counts
           .withColumn("before", F.coalesce(F.sum("count").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
           .withColumn("total", F.sum("count").over(wt)))
    cum = cum.withColumn("need", count_for(F.col("total"), F.col("_g")).cast("long"))
    is_boundary = (F.col("before") < F.col("need")) & (F.col("before") + F.col("count") >= F.col("need"))
    # only the first bucket (for totals) and the boundary bucket of each (salt, group) leave Spark
    rows = cum.filter(is_boundary | (F.col("before") == 0)).collect()
    need: dict[tuple, int] = {}
    boundary: dict[tuple, tuple[int, int]] = {}
    for r in rows:
        sg = (r["s"], r["_g"])
        m = int(r["need"])
        need[sg] = m
        if m > 0 and r["before"] < m <= r["before"] + r["count"]:
            boundary[sg] = (int(r["b"]), m - int(r["before"]))
    # 2. inside each boundary bucket: distinct keys ordered by (hash, key) with their copies
    bound_rows: dict[tuple, tuple[int, object, int]] = {}
    if boundary:
        # one scan finds the rows of all boundary buckets, with the number still needed there
        hits: dict[int, list[Column]] = {}
        for (s, g), (b, r_need) in boundary.items():
            in_bucket = F.col("_g").eqNullSafe(F.lit(g)) & (F.shiftright(F.col(f"_h{s}"), shift) == b)
            hits.setdefault(s, []).append(F.when(in_bucket, F.lit(r_need).cast("long")))
        marks = F.array(*[F.struct(F.lit(s).alias("s"), F.col(f"_h{s}").alias("h"), F.coalesce(*found, F.lit(None)).alias("r_need"))
                          for s, found in hits.items()])
        inner = (base.select("_g", F.col(key).alias("k"), F.inline(F.filter(marks, lambda m: m["r_need"].isNotNull())))
                 .groupBy("s", "_g", "h", "k", "r_need").count())
        wi = Window.partitionBy("s", "_g").orderBy("h", "k")
        inner = (inner.withColumn("before", F.coalesce(F.sum("count").over(wi.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                 .filter((F.col("before") < F.col("r_need")) & (F.col("before") + F.col("count") >= F.col("r_need"))))
        for r in inner.collect():
            bound_rows[(r["s"], r["_g"])] = (int(r["h"]), r["k"], int(r["r_need"] - r["before"]))
    # 3. the choice as an expression; copies of a boundary key are numbered separately
    out = base
    copy_keys = []
    for i, s in enumerate(salts):
        h = F.col(f"_h{i}")
        expr = F.lit(False)
        for (si, g), m in need.items():
            if si != i:
                continue
            in_g = F.col("_g").eqNullSafe(F.lit(g))
            if m <= 0:
                continue
            if (si, g) not in bound_rows:
                expr = expr | in_g  # everything chosen (m >= n)
                continue
            hb, kb, take = bound_rows[(si, g)]
            below = (h < F.lit(hb)) | ((h == F.lit(hb)) & (F.col(key) < F.lit(kb)))
            expr = expr | (in_g & below)
            copy_keys.append((i, g, kb, take))
        out = out.withColumn(f"{out_prefix}{s}", expr)
    if copy_keys:
        kvals = list({k for (_i, _g, k, _t) in copy_keys})
        is_b = F.col(key).isin(kvals)
        rest = out.filter(~is_b | F.col(key).isNull())
        bnd = out.filter(is_b).withColumn(
            "_copy", F.row_number().over(Window.partitionBy(key).orderBy(*[F.col(f"_h{i}") for i in range(len(salts))]))
        )
        for (i, g, kb, take) in copy_keys:
            s = salts[i]
            hit = F.col("_g").eqNullSafe(F.lit(g)) & (F.col(key) == F.lit(kb)) & (F.col("_copy") <= take)
            bnd = bnd.withColumn(f"{out_prefix}{s}", F.col(f"{out_prefix}{s}") | hit)
        out = rest.unionByName(bnd.drop("_copy"))
    return out.drop("_g", *[f"_h{i}" for i in range(len(salts))])


def exact_rank(
    df: DataFrame,
    key: str,
    seed: int,
    salt: str,
    group: str | None = None,
    out: str = "_rank",
) -> DataFrame:
    """Add the 0-based rank of each row within its group in ``(hkey, key)`` order.

    Rows are counted per hash bucket (a small aggregate), bucket offsets are cumulated, and
    each row's rank is its bucket's offset plus its place inside the bucket, so the window
    runs over 65,536 buckets per group instead of one whole group.
    """
    shift = 63 - RANK_BUCKET_BITS
    gcol = F.col(group) if group else F.lit(0)
    base = df.withColumn("_g", gcol).withColumn("_h", hkey(seed, salt, F.col(key)))
    base = base.withColumn("_b", F.shiftright(F.col("_h"), shift))
    counts = base.groupBy("_g", "_b").count()
    w = Window.partitionBy("_g").orderBy("_b")
    offsets = counts.select(
        "_g", "_b",
        F.coalesce(F.sum("count").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    # offsets hold at most (#groups x 65,536) rows: broadcast-safe for class-like groups
    ranked = base.join(F.broadcast(offsets), on=["_g", "_b"], how="inner")
    wr = Window.partitionBy("_g", "_b").orderBy("_h", key)
    ranked = ranked.withColumn(out, F.col("_off") + F.row_number().over(wr) - 1)
    return ranked.drop("_g", "_b", "_h", "_off")
