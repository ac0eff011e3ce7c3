"""Whitening of embedding vectors by an accurate singular value decomposition.

Vectors lie on a grid of whole numbers, so their mean is exact and each row can be centred
without cancellation. Tasks reduce their centred rows block by block to a triangle R with the
same singular values and right singular vectors. On R, as small as the vectors are long:

* Householder reflections make it bidiagonal;
* the differential quotient-difference algorithm with shifts (dqds) finds the squared singular
  values, each to high relative accuracy;
* twisted factorisations of the tridiagonal product give their vectors.

The covariance matrix itself is never formed, which would square the rounding errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.session import read_table, work_path

EPS = float(np.finfo(float).eps)
#: Tasks that join the triangles of all partitions before the last step.
JOINTS = 64
#: Entries of this size or more count as infinite: they have no place on the grid.
LARGEST = float(1 << 40)


def on_grid(vector: Column, steps: int, shift: int) -> Column:
    """floor(steps * entry) + shift for each entry; null if any entry is null, infinite or not a number."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + F.lit(shift).cast("long")))


def triangle(blocks: Iterator[np.ndarray]) -> np.ndarray:
    """R of the QR decomposition of all rows, met block by block."""
    found = None
    for block in blocks:
        found = np.linalg.qr(block if found is None else np.concatenate([found, block]), mode="r")
    return found if found is not None else np.zeros((0, 0))


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector u such that x - 2 u (u.x) has zeros after its first entry; zero if x has them already."""
    u = x.copy()
    u[0] += np.copysign(np.linalg.norm(x), x[0])
    return u / np.linalg.norm(u) if x[1:].any() else np.zeros_like(x)


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and V of r = U B V' with B upper bidiagonal."""
    b, v = r.copy(), np.eye(r.shape[1])
    for k in range(len(b)):
        u = _reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(u, u @ b[k:, k:])
        if k + 2 < b.shape[1]:
            u = _reflector(b[k, k + 1 :])
            b[k:, k + 1 :] -= 2 * np.outer(b[k:, k + 1 :] @ u, u)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ u, u)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]] | None:
    """One transformation that takes ``shift`` off all values; None if it exceeds the smallest."""
    d, new_q, new_e, gaps = q[0] - shift, [], [], []
    for i, coupling in enumerate(e):
        gaps.append(d)
        total = d + coupling
        if d < 0 or total <= 0:
            return None
        ratio = q[i + 1] / total
        new_q.append(total)
        new_e.append(coupling * ratio)
        d = d * ratio - shift
    return None if d < 0 else (new_q + [d], new_e, gaps + [d])


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix by dqds, largest first."""
    least = 1e-3 * EPS * max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0), 1e-150)
    parts = [((np.maximum(np.abs(diagonal), least) ** 2).tolist(), (upper**2).tolist(), 0.0)]
    found: list[float] = []
    while parts:
        q, e, taken = parts.pop()
        while len(q) > 1:
            loose = [i for i, c in enumerate(e) if c <= (10 * EPS) ** 2 * (taken + min(q[i], q[i + 1]))]
            if loose:  # a negligible coupling: both sides have their own values
                at = loose[-1]
                parts.append((q[: at + 1], e[:at], taken))
                q, e = q[at + 1 :], e[at + 1 :]
                continue
            q, e, gaps = _sweep(q, e, 0.0) or (q, e, [0.0])
            # The inverse gaps add up to the trace of the inverse, which bounds the smallest value from below.
            shift = (1 - 1e-10) / sum(1 / g for g in gaps) if min(gaps) > 0 else 0.0
            if shift > EPS * taken and (moved := _sweep(q, e, shift)):
                q, e, taken = moved[0], moved[1], taken + shift
        found += [v + taken for v in q]
    return np.array(sorted(found, reverse=True))


def _twisted_vector(q: np.ndarray, ratios: np.ndarray, value: float) -> np.ndarray:
    """Eigenvector of L D L' (D = q, L with ``ratios`` below its diagonal) for an eigenvalue.

    The factorisations from the top and from the bottom meet where the matrix less the
    eigenvalue is closest to singular; from there the entries follow by multiplication alone.
    """
    size, tiny = len(q), EPS * EPS * value + 1e-300
    down, up = np.zeros(size), np.zeros(size)
    lower, higher = np.zeros(size - 1), np.zeros(size - 1)
    down[0] = -value
    for i in range(size - 1):
        pivot = down[i] + q[i] or tiny
        lower[i] = q[i] * ratios[i] / pivot
        down[i + 1] = lower[i] * ratios[i] * down[i] - value
    up[-1] = q[-1] - value
    for i in range(size - 2, -1, -1):
        pivot = q[i] * ratios[i] ** 2 + up[i + 1] or tiny
        higher[i] = ratios[i] * q[i] / pivot
        up[i] = up[i + 1] * q[i] / pivot - value
    twist = int(np.argmin(np.abs(down + up + value)))
    z = np.zeros(size)
    z[twist] = 1
    for i in range(twist - 1, -1, -1):
        z[i] = -lower[i] * z[i + 1]
    for i in range(twist, size - 1):
        z[i + 1] = -higher[i] * z[i]
    return z / np.linalg.norm(z)


def principal_directions(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of r, largest first, and the right vectors (columns) of the first ``most``.

    Directions in which r only holds rounding errors have no vector.
    """
    width = r.shape[1]
    square = np.zeros((width, width))
    square[: len(r)] = r
    diagonal, upper, v = bidiagonal(square)
    values = squared_singular_values(diagonal, upper)
    count = int((values[:most] > (10 * width * EPS) ** 2 * max(values[0], 1e-290)).sum())
    diagonal = np.where(np.abs(diagonal) < 1e-150, 1e-150, diagonal)
    inner, rng = np.zeros((width, count)), np.random.default_rng(1)
    matrix = np.diag(diagonal) + np.diag(upper, 1)
    for k in range(count):
        z = _twisted_vector(diagonal**2, upper / diagonal[:-1], float(values[k]))
        left = z - inner[:, :k] @ (inner[:, :k].T @ z)
        if np.linalg.norm(left) < 0.9:  # one of several equal values: any direction beside the earlier ones
            shifted = matrix.T @ matrix - values[k] * (1 + 64 * EPS) * np.eye(width)
            left = rng.normal(size=width)
            for _ in range(3):
                left = np.linalg.solve(shifted, left - inner[:, :k] @ (inner[:, :k].T @ left))
                left /= np.linalg.norm(left)
            left -= inner[:, :k] @ (inner[:, :k].T @ left)
        inner[:, k] = left / np.linalg.norm(left)
    return values, v @ inner


@dataclass
class Whitening:
    """Exact sums of the fitted vectors, and directions that give them unit variance."""

    count: int
    sums: list[int]
    directions: np.ndarray
    explained: list[float]
    identity_error: float = 0.0

    def differences(self, x: np.ndarray) -> np.ndarray:
        """count * x - sums, exactly: 64-bit numbers where they hold it, else Python's."""
        near = np.array([s // self.count for s in self.sums], np.int64)
        rest = [s - self.count * int(m) for s, m in zip(self.sums, near)]
        off = x - near
        if len(x) and int(np.abs(off).max()) * self.count >= 1 << 61:
            off, rest = off.astype(object), np.array(rest, object)
        return off * self.count - rest

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.differences(x).astype(float) / self.count

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Sum of squared differences of each row, exactly."""
        off = self.differences(x)
        if off.dtype == object or len(x) and float(np.abs(off).max()) ** 2 * x.shape[1] >= 2.0**62:
            return pa.array([Decimal(sum(v * v for v in row)) for row in off.tolist()], pa.decimal128(38, 0))
        return pa.array((off**2).sum(axis=1)).cast(pa.decimal128(38, 0))


def _matrix(lists: pa.Array, width: int, kind: type = np.int64) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, width)


def _added(vectors: DataFrame, width: int, size: int, kind: str, numbers) -> list:
    """Sums over all vectors of the ``size`` numbers that a function gives for a block of them."""

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((numbers(_matrix(part.column(0), width)) for part in parts), np.zeros(size, np.int64 if kind == "long" else float))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "value"])

    found = vectors.mapInArrow(add, f"place long, value {kind}").groupBy("place")
    total = F.sum(F.col("value").cast("decimal(38,0)") if kind == "long" else "value")
    return [r[1] for r in found.agg(total).orderBy("place").collect()]


def fit_whitening(vectors: DataFrame, vector: str, most: int = 16) -> Whitening | None:
    """Fit on the distinct vectors of a column of whole numbers, each once; None without any.

    Vectors of another length than most have take no part. Directions without variance are left
    out, so there are fewer than ``most`` if the vectors span fewer.
    """
    path = work_path(vectors.sparkSession, "distinct-vectors")
    vectors.where(F.col(vector).isNotNull()).select(F.col(vector).alias("x")).distinct().write.parquet(path)
    fitted = vectors.sparkSession.read.parquet(path)
    commonest = fitted.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if not commonest:
        return None
    width, count = commonest
    fitted = fitted.where(F.size("x") == width)
    sums = [int(s) for s in _added(fitted, width, width, "long", lambda x: x.sum(axis=0))]
    found = Whitening(count, sums, np.zeros((width, 0)), [])

    def rows(r: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(list(r), pa.list_(pa.float64()))], ["r"])

    def reduced(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from rows(triangle(found.centred(_matrix(part.column(0), width)) for part in parts))

    def joined(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from rows(triangle(_matrix(part.column(0), width, float) for part in parts))

    triangles = fitted.mapInArrow(reduced, "r array<double>").repartition(JOINTS).mapInArrow(joined, "r array<double>")
    r = triangle([_matrix(triangles.toArrow()["r"].combine_chunks(), width, float)])  # JOINTS triangles at most
    values, directions = principal_directions(r, most)
    kept = directions.shape[1]
    found = Whitening(count, sums, directions * np.sqrt(count / values[:kept]), (values[:kept] / max(values.sum(), 1e-300)).tolist())

    def moments(x: np.ndarray) -> np.ndarray:
        w = found.centred(x) @ found.directions
        return np.concatenate([w.sum(axis=0), (w.T @ w).ravel()])

    if kept:
        total = np.array(_added(fitted, width, kept * (kept + 1), "double", moments)) / count
        covariance = total[kept:].reshape(kept, kept) - np.outer(total[:kept], total[:kept])  # the means are rounding errors
        found.identity_error = float(np.abs(covariance - np.eye(kept)).max())
    return found


def whiten(rows: DataFrame, key: str, vector: str, most: int = 16) -> DataFrame:
    """Whitened components of every row with a vector of whole numbers.

    Rows without a vector are left out, and so are those whose vector has another length than
    most have.

    Returns the key and, for each component from 1 on, ``n`` (distinct vectors), ``deviation``
    (the exact squared distance of n times the vector to the sum of all), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (how far the
    covariance of the result is from the identity). Copies count once in the fit, and equal
    vectors have equal results. If all vectors are equal there is no component and no row.
    """
    used = rows.where(F.col(vector).isNotNull()).select(F.col(key).alias("_key"), F.col(vector).alias("_x"))
    found = fit_whitening(used, "_x", most) or Whitening(1, [0], np.zeros((1, 0)), [])
    width = len(found.sums)

    @F.arrow_udf("deviation decimal(38,0), whitened array<double>")
    def project(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            x = _matrix(part, width)
            yield pa.StructArray.from_arrays([found.deviations(x), pa.array(list(found.centred(x) @ found.directions), pa.list_(pa.float64()))], ["deviation", "whitened"])

    projected = used.where(F.size("_x") == width).select("_key", project("_x").alias("f")).select("_key", "f.deviation", F.posexplode("f.whitened").alias("at", "whitened"))
    explained = F.element_at(F.array(*map(F.lit, found.explained or [0.0])), F.col("at") + 1)
    return projected.select(
        F.col("_key").alias(key), (F.col("at") + 1).alias("component"), F.lit(found.count).cast("long").alias("n"), "deviation",
        "whitened", explained.alias("explained"), F.lit(found.identity_error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding, on a grid of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", on_grid(F.col("embedding"), 64, 1_000_000).alias("x"))
    return whiten(vectors, "vec_id", "x").withColumn("deviation", F.col("deviation").cast("long"))
