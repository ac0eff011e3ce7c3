"""Distributed statistics that stay exact without holding a whole column in one task.

``quantiles`` returns linearly interpolated quantiles (position p(n-1) of the sorted values,
as pandas and DuckDB's ``quantile_cont`` do). Spark's exact ``percentile`` keeps every distinct
value of a column in a single final task, which does not survive a large table. Instead an
approximate pass brackets each wanted rank, and a second pass counts the values below the
bracket and gathers the few strictly inside it. While a bracket may still hold more than
``COLLECT_LIMIT`` values, it is counted and narrowed by another approximate pass over its own
values. Every pass is a partial-plus-final aggregate over all requested columns at once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 100_000      # percentile_approx accuracy: rank error <= n / ACCURACY
COLLECT_LIMIT = 5_000   # most values gathered for one bracket


@dataclass
class _Bracket:
    """Closed value range that holds the ranks ``low`` and ``high``; ``most`` values at most lie strictly inside."""

    name: str
    start: float
    stop: float
    low: int
    high: int
    most: float


def _interp(lo_v: float, hi_v: float, frac: float) -> float:
    if frac == 0.0 or lo_v == hi_v:
        return float(lo_v)
    return float(lo_v + (hi_v - lo_v) * frac)


def quantiles(
    df: DataFrame,
    exprs: dict[str, Column],
    probs: Sequence[float],
    approx: bool = False,
    accuracy: int = ACCURACY,
    counts_out: dict[str, int] | None = None,
) -> dict[str, list[float | None]]:
    """Quantiles of several numeric expressions over the non-null values of ``df``.

    ``exprs`` maps a name to a double expression (null = not a value). With ``approx`` the
    result is ``percentile_approx`` (each value is an element within n/accuracy ranks of the
    target); otherwise it is exact with linear interpolation.
    """
    names = list(exprs)
    probs = [float(p) for p in probs]
    if not names:
        return {}
    if approx:
        row = df.agg(
            *[F.percentile_approx(exprs[k], probs, accuracy).alias(f"q{i}") for i, k in enumerate(names)],
            *[F.count(exprs[k]).alias(f"n{i}") for i, k in enumerate(names)],
        ).first()
        if counts_out is not None:
            counts_out.update({k: int(row[f"n{i}"]) for i, k in enumerate(names)})
        return {k: (list(row[f"q{i}"]) if row[f"q{i}"] is not None else [None] * len(probs))
                for i, k in enumerate(names)}

    eps = 1.0 / accuracy
    around = [min(1.0, max(0.0, p + side * 3 * eps)) for p in probs for side in (-1, 1)]
    row = df.agg(*[F.count(exprs[k]).alias(f"n{i}") for i, k in enumerate(names)],
                 *[F.percentile_approx(exprs[k], around, accuracy).alias(f"b{i}") for i, k in enumerate(names)]).first()
    counts = {k: int(row[f"n{i}"]) for i, k in enumerate(names)}
    if counts_out is not None:
        counts_out.update(counts)
    open_: dict[tuple[str, int], _Bracket] = {}
    for i, k in enumerate(names):
        for j, p in enumerate(probs if counts[k] else []):
            low = math.floor(p * (counts[k] - 1))
            start, stop = map(float, row[f"b{i}"][2 * j : 2 * j + 2])
            open_[k, j] = _Bracket(k, start, stop, low, min(low + 1, counts[k] - 1), 8 * eps * counts[k] + 2)
    found: dict[tuple[str, int], tuple[float, float]] = {}
    while open_:
        open_ = _narrowed(df, exprs, open_, found, accuracy)

    def at(k: str, j: int) -> float | None:
        return _interp(*found[k, j], probs[j] * (counts[k] - 1) % 1) if counts[k] else None

    return {k: [at(k, j) for j in range(len(probs))] for k in names}


def _narrowed(df: DataFrame, exprs: dict[str, Column], open_: dict, found: dict, accuracy: int) -> dict:
    """Count all brackets, settle those with few values, and return narrower ones for the others."""
    aggs = []
    for i, b in enumerate(open_.values()):
        c = exprs[b.name]
        inside = (c > F.lit(b.start)) & (c < F.lit(b.stop))
        aggs += [F.count_if(c < F.lit(b.start)).alias(f"below{i}"), F.count_if(c == F.lit(b.start)).alias(f"start{i}"),
                 F.count_if(inside).alias(f"inside{i}"), F.count_if(c == F.lit(b.stop)).alias(f"stop{i}")]
        if b.most <= COLLECT_LIMIT:
            aggs.append(F.collect_list(F.when(inside, c)).alias(f"values{i}"))
    row = df.agg(*aggs).first()
    later, narrow = {}, {}
    for i, (key, b) in enumerate(open_.items()):
        below, inside = row[f"below{i}"], row[f"inside{i}"]
        first = below + row[f"start{i}"]  # rank of the first value strictly inside
        last = first + inside + (row[f"stop{i}"] if b.stop > b.start else 0)
        if b.low < below or b.high >= last:  # the approximate pass missed a rank: open that side
            start, stop = (-math.inf if b.low < below else b.start), (math.inf if b.high >= last else b.stop)
            later[key] = _Bracket(b.name, start, stop, b.low, b.high, math.inf)
        elif b.most <= COLLECT_LIMIT or b.high < first or b.low >= first + inside:
            values = sorted(row[f"values{i}"]) if b.most <= COLLECT_LIMIT else []
            rank = lambda r: b.start if r < first else b.stop if r >= first + inside else values[r - first]
            found[key] = (rank(b.low), rank(b.high))
        elif inside <= COLLECT_LIMIT:
            later[key] = replace(b, most=inside)
        else:
            narrow[key] = (b, first, inside)
    if narrow:
        aggs = []
        for i, (b, first, inside) in enumerate(narrow.values()):
            c = exprs[b.name]
            ends = [min(1.0, max(0.0, (r - first) / inside + side * 3 / accuracy)) for r, side in ((b.low, -1), (b.high + 1, 1))]
            aggs.append(F.percentile_approx(F.when((c > F.lit(b.start)) & (c < F.lit(b.stop)), c), ends, accuracy).alias(f"b{i}"))
        row = df.agg(*aggs).first()
        for i, (key, (b, first, inside)) in enumerate(narrow.items()):
            start = b.start if b.low < first else float(row[f"b{i}"][0])
            stop = b.stop if b.high >= first + inside else float(row[f"b{i}"][1])
            later[key] = _Bracket(b.name, start, stop, b.low, b.high, 8 / accuracy * inside + 2)
    return later


def iqr_fences(q1: float | None, q3: float | None, k: float) -> tuple[float | None, float | None]:
    if q1 is None or q3 is None:
        return None, None
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr
