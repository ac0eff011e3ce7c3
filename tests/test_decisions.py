"""What the data decides: features, transforms and settings, against plain Python."""

import datetime as dt
import json
import math
import os
import re
from statistics import NormalDist

import numpy as np
import pytest
from sparkprep.operators import propose


def moment_of(text):
    """(date or None, seconds) as the formats say it, or None."""
    text = (text or "").strip()
    if m := re.fullmatch(r"(\d{1,2}):(\d\d)(?::(\d\d))? ?([aApP][mM])?", text):
        h, minute, s, half = int(m[1]), int(m[2]), int(m[3] or 0), (m[4] or "").lower()
        if minute > 59 or s > 59 or (not 1 <= h <= 12 if half else h > 23):
            return None
        return None, (h % 12 + 12 * (half == "pm") if half else h) * 3600 + minute * 60 + s
    for pattern, fmt in ((r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"), (r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d\d", "%m/%d/%Y %H:%M"), (r"\d{4}-\d\d-\d\d", "%Y-%m-%d")):
        if re.fullmatch(pattern, text):
            try:
                t = dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
            return t.date(), t.hour * 3600 + t.minute * 60 + t.second
    return None


def json_of(text):
    try:
        found = json.loads(text or "")
    except ValueError:
        return {}
    return found if isinstance(found, dict) else {}


def distance(values, transform):
    """Kolmogorov-Smirnov distance by definition."""
    x = np.array(values, float)
    change = {"none": lambda v: v, "log": np.log1p, "root": np.sqrt, "reciprocal": lambda v: 1 / v}[transform]
    if not len(x) or {"none": False, "log": (x <= -1).any(), "root": (x < 0).any(), "reciprocal": (x == 0).any()}[transform] or x.min() == x.max():
        return None
    y = np.sort(change(x))
    normal = NormalDist(y.mean(), y.std())
    p = np.array([normal.cdf(v) for v in y])
    at, below = np.searchsorted(y, y, side="right") / len(y), np.searchsorted(y, y, side="left") / len(y)
    return max(np.abs(p - at).max(), np.abs(p - below).max())


def check_distances(found, columns):
    assert len(found) == 4 * len(columns)
    for c, values in columns.items():
        ds = {t: distance(values, t) for t in propose.TRANSFORMS}
        known = [t for t in ds if ds[t] is not None]
        best = min(known, key=ds.get) if known else None
        for r in found:
            if r.column == c:
                assert r.n == len(values) and r.best == (r.transform == best)
                assert r.d == (None if ds[r.transform] is None else pytest.approx(ds[r.transform], abs=1e-9))


def test_distances_equal_their_definition(spark):
    rng = np.random.default_rng(8)
    columns = {"a": np.exp(rng.normal(size=400)).round(2) + 0.01, "b": rng.normal(size=300), "c": [2.0] * 10, "d": [], "e": [-3.0, -1.5, 0.5, 2.0, 2.0, 9.0], "f": [0.0, 1.0, 4.0]}
    rows = [tuple(float(v[i]) if i < len(v) else [None, -999.0, math.nan][i % 3] for v in columns.values()) for i in range(420)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).repartition(3)
    check_distances(propose.normal_distances(df, list(columns), [-999.0]).collect(), columns)
