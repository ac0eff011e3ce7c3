"""Exact nearest neighbours by distances to many pivots.

Some reference rows are pivots, about as many as the square root of the table. Each row belongs
to the cell of its nearest pivot. The distances from a query to the pivots bound the distance to
its k-th neighbour from above, as pivots are rows too, and by the triangle inequality they bound
the distance to every row of a cell from below. Only cells that may hold a neighbour are
compared. Cells that lie near each other form regions, each a task of its own, and a query is
sent once to every region that it must visit, however many of its cells that concerns.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import value
from ..functions.sampling import hkey

#: Most rows, and about as many queries, that a task holds; fewest regions; most pivots.
BLOCK, REGIONS, MOST_PIVOTS = 1 << 18, 32, 1 << 15


def _matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of a to all rows of b, right but for rounding."""
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0)


@dataclass
class Pivots:
    """Pivots, how near and far the rows of their cells are, and how many; cells without rows are infinitely far."""

    rows: np.ndarray
    near: np.ndarray
    far: np.ndarray
    sizes: np.ndarray

    def bounds(self, x: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """How far the ``count``-th nearest row of each query is at most, and every row of each cell at least."""
        apart = np.sqrt(_squares(x, self.rows))
        slack = 1e-6 * (1 + np.abs(x).max(axis=1, initial=0) + np.abs(self.rows).max(initial=0))
        most = np.partition(apart, count - 1, axis=1)[:, count - 1] if count <= len(self.rows) else np.full(len(x), np.inf)
        least = np.maximum(np.maximum(apart - self.far, self.near - apart), (apart - apart.min(axis=1, keepdims=True)) / 2)
        return most + slack, least - slack[:, None]

    def visits(self, x: np.ndarray, count: int) -> np.ndarray:
        """Which cells may hold one of the ``count`` nearest rows of each query."""
        most, least = self.bounds(x, count)
        return (least <= most[:, None]) & (self.sizes > 0)

    def regions(self) -> np.ndarray:
        """The region of each cell: neighbouring cells with about equally many rows in all, as ``BLOCK`` allows."""
        found, cut = np.zeros(len(self.rows), int), [(np.arange(len(self.rows)), 0, max(REGIONS, -(-int(self.sizes.sum()) // BLOCK)))]
        while cut:
            cells, first, count = cut.pop()
            found[cells] = first
            if count > 1 and len(cells) > 1:
                cells = cells[np.argsort(self.rows[cells, np.ptp(self.rows[cells], axis=0).argmax()], kind="stable")]
                below = np.cumsum(self.sizes[cells])
                at = min(max(int(np.searchsorted(below, below[-1] * (count // 2) / count)), 1), len(cells) - 1)
                cut += [(cells[:at], first, count // 2), (cells[at:], first + count // 2, count - count // 2)]
        return found


def _vectors(df: DataFrame, key: str, features: list[str], name: str) -> DataFrame:
    x = F.array(*[value(df, c) for c in features])
    return df.select(F.col(key).alias(name), x.alias("x")).where(F.forall("x", lambda v: v.isNotNull()))


def fit_pivots(ref: DataFrame, width: int) -> tuple[Pivots, DataFrame]:
    """Pivots for rows (``_rid``, ``x``), and the rows with their ``cell``."""
    count = min(MOST_PIVOTS, math.ceil(math.sqrt(ref.count())))
    chosen = ref.orderBy(hkey(0, "pivot", F.col("_rid"), F.col("x"))).limit(count).select("x").toArrow()
    rows = _matrix(chosen["x"], width)

    @F.arrow_udf(T.StructType().add("cell", T.IntegerType()).add("apart", T.DoubleType()))
    def place(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            x = _matrix(part, width)
            cells, apart = [np.zeros(0, int)], [np.zeros(0)]
            for at in range(0, len(x), 1024):
                squares = _squares(x[at : at + 1024], rows)
                cells.append(squares.argmin(axis=1))
                apart.append(np.sqrt(squares.min(axis=1)))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(cells), pa.int32()), pa.array(np.concatenate(apart))], ["cell", "apart"])

    placed = ref.select("_rid", "x", place("x").alias("p")).select("_rid", "x", "p.*").checkpoint()
    pivots = Pivots(rows, np.full(len(rows), np.inf), np.full(len(rows), -np.inf), np.zeros(len(rows), int))
    for r in placed.groupBy("cell").agg(F.min("apart").alias("near"), F.max("apart").alias("far"), F.count("x").alias("n")).collect():
        pivots.near[r["cell"]], pivots.far[r["cell"]], pivots.sizes[r["cell"]] = r["near"], r["far"], r["n"]
    return pivots, placed.drop("apart")


def cells_to_visit(query: DataFrame, pivots: Pivots, count: int, regions: np.ndarray | None = None) -> DataFrame:
    """Each query (``_qid``, ``x``) once for every ``cell`` that may hold one of its neighbours.

    Given the region of each cell, once for every ``region`` with such a cell instead.
    """
    of = np.arange(len(pivots.rows)) if regions is None else regions
    order = np.argsort(of, kind="stable")
    names, first = np.unique(of[order], return_index=True)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def visit(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            x = _matrix(part, pivots.rows.shape[1])
            found = (np.logical_or.reduceat(pivots.visits(x[at : at + 1024], count)[:, order], first, axis=1) for at in range(0, len(x), 1024))
            yield pa.array([names[v].astype(np.int32) for some in found for v in some], pa.list_(pa.int32()))

    return query.select("_qid", "x", F.explode(visit("x")).alias("cell" if regions is None else "region"))


def _best(x: np.ndarray, rows: np.ndarray, qids: np.ndarray, rids: np.ndarray, cells: np.ndarray, pivots: Pivots, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the nearest rows of each query and their distances; ties go to the query's own row, then by id.

    ``rows`` are in the order of their ``cells``. Each cell is compared with the queries that it may
    still concern: the neighbours found so far bound the distance to those that are missing.
    """
    most, least = pivots.bounds(x, count)
    names, first = np.unique(cells, return_index=True)
    ends = np.append(first[1:], len(rows))
    squares, own = (rows * rows).sum(axis=1), (x * x).sum(axis=1)
    turned, slack = np.column_stack([-2 * x, np.ones(len(x))]), 1e-9 * (own + squares.max(initial=0))
    q, r, apart = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    for c in np.argsort(least[:, names].mean(axis=0)):
        for start in range(first[c], ends[c], 2048):
            asked = np.flatnonzero(least[:, names[c]] <= most)
            part = slice(start, min(start + 2048, ends[c]))
            rough = turned[asked] @ np.column_stack([rows[part], squares[part]]).T  # squared distances, less the query's own square
            i, j = np.divmod(np.flatnonzero(rough <= (most**2 - own + slack)[asked, None]), rough.shape[1])
            if len(i):
                i, j = asked[i], j + start
                exact = [np.sqrt(((x[i[at : at + 65536]] - rows[j[at : at + 65536]]) ** 2).sum(axis=1)) for at in range(0, len(i), 65536)]
                q, r, apart = np.concatenate([q, i]), np.concatenate([r, j]), np.concatenate([apart, *exact])
                order = np.lexsort([rids[r], rids[r] != qids[q], apart, q])
                q, r, apart = q[order], r[order], apart[order]
                place = np.arange(len(q)) - np.searchsorted(q, q)
                most[q[place == count - 1]] = np.minimum(most[q[place == count - 1]], apart[place == count - 1])
                q, r, apart = q[place < count], r[place < count], apart[place < count]
    return q, r, apart


def nearest_neighbors(query: DataFrame, ref: DataFrame, qid: str, rid: str, features: list[str], k: int, exclude_self: bool = False) -> DataFrame:
    """Exact k nearest reference rows of every distinct query id (Euclidean), ties by id.

    Repeated reference rows count separately; repeated query rows are identical and are answered
    once (join the result back on the id). ``exclude_self`` leaves out the query row itself, for
    a search of a table within itself; other copies of that row stay. Rows with a missing
    feature take no part. Returns (query_id, neighbor_id, k, distance).
    """
    width, count = len(features), k + int(exclude_self)
    pivots, placed = fit_pivots(_vectors(ref, rid, features, "_rid"), width)
    queries = _vectors(query.dropDuplicates([qid]), qid, features, "_qid")
    kinds = T.StructType([T.StructField("_qid", query.schema[qid].dataType), T.StructField("_rid", ref.schema[rid].dataType), T.StructField("_d", T.DoubleType())])
    if not len(pivots.rows):
        return queries.limit(0).select(F.col("_qid").alias("query_id"), F.lit(None).cast(kinds["_rid"].dataType).alias("neighbor_id"), F.lit(0).alias("k"), F.lit(0.0).alias("distance"))
    # A region beyond what a task holds is cut into parts, and so are the queries: each part of its rows meets each part of its queries.
    regions = pivots.regions()
    parts = F.array(*[F.lit(max(1, -(-int(n) // BLOCK))) for n in np.bincount(regions, pivots.sizes)])[F.col("region")]
    shares = F.lit(max(1, -(-query.count() // BLOCK)))

    def share(key: str, of: F.Column) -> F.Column:
        return F.pmod(F.xxhash64(key), of).cast("int")

    def each(of: F.Column) -> F.Column:
        return F.explode(F.sequence(F.lit(0), of - 1))

    def compare(asked: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(rows):
            rows = rows.sort_by("cell")
            qids, rids, cells = asked["_qid"].to_numpy(), rows["_rid"].to_numpy(), rows["cell"].to_numpy()
            q, x = _matrix(asked["x"], width), _matrix(rows["x"], width)
            for at in range(0, len(q), 1024):
                i, j, apart = _best(q[at : at + 1024], x, qids[at : at + 1024], rids, cells, pivots, count)
                found.append(pa.table([asked["_qid"].take(pa.array(i + at)), rows["_rid"].take(pa.array(j)), pa.array(apart)], ["_qid", "_rid", "_d"]))
        return pa.concat_tables(found) if found else pa.table([asked["_qid"][:0], rows["_rid"][:0], pa.array([], pa.float64())], ["_qid", "_rid", "_d"])

    keys = ["region", "_rows", "_queries"]
    where = placed.sparkSession.createDataFrame(list(enumerate(regions.tolist())), "cell int, region int")  # a row a pivot
    rows = placed.join(F.broadcast(where), "cell").withColumn("_rows", share("_rid", parts)).withColumn("_queries", each(shares))
    asked = cells_to_visit(queries, pivots, count, regions).withColumn("_queries", share("_qid", shares)).withColumn("_rows", each(parts))
    near = asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(compare, kinds)
    best = Window.partitionBy("_qid").orderBy("_d", *([F.col("_rid") != F.col("_qid")] if exclude_self else []), "_rid")
    ranked = near.withColumn("k", F.row_number().over(best) - int(exclude_self)).where(F.col("k").between(1, k))
    return ranked.select(F.col("_qid").alias("query_id"), F.col("_rid").alias("neighbor_id"), "k", F.col("_d").alias("distance"))
