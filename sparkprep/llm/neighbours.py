"""Approximate nearest neighbours by cosine with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is put into its leaf. A query walks
the tree best bin first: a priority queue holds the branches seen so far, the most promising
one is opened next, and leaves come out in the order in which they are worth a visit. How
many leaves to visit is calibrated against an exact search for a few vectors over all rows.
Equal vectors are searched as one, so a vector that fills much of the table costs no more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.session import read_table, work_path

BRANCHES = 8
#: Sampled vectors that a leaf may hold before it is split.
LEAF = 512
#: Rows, and queries, that one group of the search compares at most (about).
BLOCK = 4096


def unit(vectors: np.ndarray) -> np.ndarray:
    """Directions; scaled first, so that very large and very small values keep theirs."""
    vectors = np.asarray(vectors, float)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


@dataclass
class Tree:
    """Centroids of each inner node's children and their numbers; leaves have numbers below zero."""

    centroids: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaves: int = 0

    @classmethod
    def fit(cls, vectors: np.ndarray, seed: int = 5) -> Tree:
        tree, rng = cls(), np.random.default_rng(seed)
        tree._grow(vectors, rng)
        return tree

    def _grow(self, vectors: np.ndarray, rng: np.random.Generator) -> int:
        parts = _k_means(vectors, rng) if len(vectors) > LEAF else None
        if parts is None:
            self.leaves += 1
            return -self.leaves
        node = len(self.centroids)
        self.centroids.append(parts[0])
        self.children.append([])
        self.children[node] = [self._grow(vectors[parts[1] == k], rng) for k in range(len(parts[0]))]
        return node

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector, following the nearest centroid."""
        found = np.full(len(vectors), -1)
        open_ = [(0, np.arange(len(vectors)))] if self.centroids else []
        while open_:
            node, rows = open_.pop()
            nearest = (vectors[rows] @ self.centroids[node].T).argmax(axis=1)
            for k, child in enumerate(self.children[node]):
                own = rows[nearest == k]
                if child < 0:
                    found[own] = child
                elif len(own):
                    open_.append((child, own))
        return found

    def walk(self, vector: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(0.0, 0 if self.centroids else -1)]
        while queue:
            node = heapq.heappop(queue)[1]
            if node < 0:
                yield node
            else:
                for near, child in zip(self.centroids[node] @ vector, self.children[node]):
                    heapq.heappush(queue, (-near, child))


def _k_means(vectors: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
    """Spherical k-means: centroids and the nearest one of each vector; None if they do not part."""
    centroids = vectors[rng.choice(len(vectors), BRANCHES, replace=False)]
    for _ in range(12):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        kept = np.unique(nearest)
        if len(kept) < 2:
            return None
        sums = np.array([vectors[nearest == k].sum(axis=0) for k in kept])
        centroids = sums / np.maximum(np.sqrt((sums**2).sum(axis=1, keepdims=True)), 1e-300)
    nearest = (vectors @ centroids.T).argmax(axis=1)
    kept, nearest = np.unique(nearest, return_inverse=True)
    return (centroids[kept], nearest) if len(kept) > 1 else None


def best_of(query: np.ndarray, norm: float, vectors: np.ndarray, norms: np.ndarray, near: np.ndarray, members: list, count: int) -> list[tuple[int, float]]:
    """The ``count`` nearest ids and exact cosines; ``near`` has quick cosines to choose from."""
    least = np.partition(near, -count)[-count] - 1e-9 if len(near) > count else -2.0
    rows = np.flatnonzero(near >= least)
    exact = (vectors[rows] * query).sum(axis=1) / (norms[rows] * norm)
    found = [(int(m), float(s)) for r, s in zip(rows, exact) for m in members[r]]
    return sorted(found, key=lambda x: (-x[1], x[0]))[:count]


def nearest_neighbours(vectors: DataFrame, key: str, vector: str, queries: str, count: int = 5, sample: int = 20_000, recall: float = 0.95) -> DataFrame:
    """The ``count`` nearest other rows of each row for which the SQL condition ``queries`` holds.

    Vectors that are null or zero or hold null or non-finite components take no part. Ties go
    to the smaller key. The tree is fitted on about ``sample`` vectors; the number of visited
    leaves is the least that finds the share ``recall`` of the true neighbours of 200 vectors.
    Returns ``query_id``, ``rank`` (from 1), the neighbour's key and its cosine as ``score``.
    """
    spark = vectors.sparkSession
    value = F.col("vector")
    usable = value.isNotNull() & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.expr(queries).alias("asks")).where(usable)
    same = Window.partitionBy("vector").orderBy("id")
    few = rows.withColumn("place", F.row_number().over(same)).where(F.col("place") <= count + 1)
    path = work_path(spark, "vectors")
    few.groupBy("vector").agg(F.min("id").alias("first"), F.sort_array(F.collect_list("id")).alias("members")).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")

    total = distinct.count()
    place = lambda salt: F.pmod(F.xxhash64("first", F.lit(salt)), F.lit(1 << 30)) / (1 << 30)
    taken = lambda n, salt: distinct.where(place(salt) < n / max(total, 1)).orderBy("first").select("first", "vector").toPandas()  # about n rows
    fitted = taken(sample, "tree")
    tree = Tree.fit(unit(np.vstack(fitted["vector"]))) if len(fitted) else Tree(leaves=1)

    def put(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part.assign(leaf=tree.leaf_of(unit(np.vstack(part["vector"])))) if len(part) else part.assign(leaf=[])

    distinct.mapInPandas(put, "vector array<double>, first long, members array<long>, leaf int").write.parquet(f"{path}/placed")
    placed = spark.read.parquet(f"{path}/placed")
    sizes = {r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()}  # one row a leaf

    visits = _calibrated(tree, placed, taken(200, "calibration"), count, recall)
    asked = rows.where("asks").select("id", "vector").join(distinct.select("vector", "first"), "vector").select("id", "first")
    asking = asked.select("first").distinct().join(distinct.select("first", "vector"), "first")

    def plan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = []
            for first, vector in zip(part["first"], part["vector"]):
                seen = 0
                for n, leaf in enumerate(tree.walk(unit(vector[None])[0])):
                    if n >= visits and seen > count:
                        break
                    seen += sizes.get(leaf, 0)
                    found.append((first, vector, leaf))
            yield pd.DataFrame(found, columns=["first", "vector", "leaf"])

    asking.mapInPandas(plan, "first long, vector array<double>, leaf int").write.parquet(f"{path}/visits")
    visiting = spark.read.parquet(f"{path}/visits")
    blocks = lambda frame, name: frame.groupBy("leaf").agg(F.ceil(F.count("leaf") / BLOCK).cast("int").alias(name))
    grid = F.broadcast(blocks(placed, "row_blocks").join(blocks(visiting, "query_blocks"), "leaf"))  # one row a leaf
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = lambda n: F.pmod(F.xxhash64("first"), F.col(n)).cast("int")
    targets = placed.join(grid, "leaf").select("leaf", "vector", "members", dealt("row_blocks").alias("row_block"), spread("query_blocks").alias("query_block"))
    sources = visiting.join(grid, "leaf").select("leaf", "first", "vector", dealt("query_blocks").alias("query_block"), spread("row_blocks").alias("row_block"))

    def compare(sources: pd.DataFrame, targets: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(sources) and len(targets):
            x, members = np.vstack(targets["vector"]), targets["members"].tolist()
            norms = np.sqrt((x**2).sum(axis=1))
            directions = unit(x)
            asked = np.vstack(sources["vector"])
            for first, vector, near in zip(sources["first"], asked, unit(asked) @ directions.T):
                found += [(first, *f) for f in best_of(vector, np.sqrt((vector**2).sum()), x, norms, near, members, count + 1)]
        return pd.DataFrame(found, columns=["first", "other", "score"])

    cells = ["leaf", "row_block", "query_block"]
    compared = sources.groupBy(*cells).cogroup(targets.groupBy(*cells)).applyInPandas(compare, "first long, other long, score double")
    order = [F.desc("score"), "other"]
    best = compared.withColumn("place", F.row_number().over(Window.partitionBy("first").orderBy(*order))).where(F.col("place") <= count + 1)
    ranked = asked.join(best, "first").where("id <> other").withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy(*order)))
    return ranked.where(F.col("rank") <= count).select(F.col("id").alias("query_id"), "rank", F.col("other").alias(key), "score")


def _calibrated(tree: Tree, placed: DataFrame, sample: pd.DataFrame, count: int, recall: float) -> int:
    """Leaves to visit so that the wanted share of the sample's true neighbours is found."""
    if not len(sample):
        return 1
    directions, firsts = unit(np.vstack(sample["vector"])), sample["first"].to_numpy()

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                near = directions @ unit(np.vstack(part["vector"])).T
                near[firsts[:, None] == part["first"].to_numpy()[None]] = -2
                top = np.argsort(-near, axis=1)[:, :count]
                yield pd.DataFrame({"query": np.repeat(np.arange(len(firsts)), top.shape[1]), "leaf": part["leaf"].to_numpy()[top].ravel(), "near": np.take_along_axis(near, top, 1).ravel()})

    found = placed.select("first", "vector", "leaf").mapInPandas(search, "query int, leaf int, near double").where("near > -2")
    best = found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("near")))).where(F.col("place") <= count).select("query", "leaf").collect()
    places = [{leaf: n + 1 for n, leaf in enumerate(tree.walk(d))} for d in directions]
    needed = sorted(places[r["query"]][r["leaf"]] for r in best)
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] if needed else 1


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "vec_id % 50 = 0")
