"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over the words that set toxic examples apart: over all words, topic and
length outweigh the few that make a text toxic. A block-max inverted
index over the examples finds each text's nearest ones by exact cosine: examples lie in
blocks, the largest weight of each word in a block bounds every cosine there, and blocks are
visited in the order of that bound until no other can hold a nearer example. The neighbours
vote with weights that fall with distance; votes are calibrated on the examples themselves,
each judged by the others. The neighbours are kept as evidence.

Document frequencies count all documents; the examples are a bounded sample of labelled ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.common import is_held_out, thin_out
from sparkprep.llm.simhash import near_duplicates
from sparkprep.session import read_table, work_path

WORD = re.compile(r"\w+")
BLOCK = 64
NEIGHBOURS = 15


@dataclass
class BlockMaxIndex:
    """Postings of unit vectors, word by word, and the largest weight of each word in each block."""

    count: int
    rows: np.ndarray
    weights: np.ndarray
    borders: np.ndarray  # where each word's postings of each block begin, and where the last ones end
    most: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> BlockMaxIndex:
        blocks = -(-len(vectors) // BLOCK)
        words, rows = np.nonzero(vectors.T)
        edges = np.arange(vectors.shape[1])[:, None] * len(vectors) + np.minimum(np.arange(blocks + 1) * BLOCK, len(vectors))
        borders = np.searchsorted(words * len(vectors) + rows, edges)
        filled = np.zeros((blocks * BLOCK, vectors.shape[1]))
        filled[: len(vectors)] = vectors
        most = filled.reshape(blocks, BLOCK, -1).max(axis=1).T if blocks else np.zeros((vectors.shape[1], 0))
        return cls(len(vectors), rows, vectors.T[words, rows], borders, most)

    def cosines(self, words: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Cosines of all vectors, of which only those in the given blocks are added up."""
        begin = self.borders[words][:, blocks].ravel()
        sizes = self.borders[words][:, blocks + 1].ravel() - begin
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + sizes, sizes)
        return np.bincount(self.rows[at], self.weights[at] * np.repeat(np.repeat(weights, len(blocks)), sizes), self.count)

    def nearest(self, words: np.ndarray, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the nearest vectors that share a word; ties go to the smaller row.

        Blocks are visited by falling bound, twice as many at a time as before.
        """
        bounds = weights @ self.most[words]
        order = np.argsort(-bounds, kind="stable")
        found, scores, start, step = np.zeros(0, int), np.zeros(0), 0, 4
        while start < len(order):
            blocks = order[start : start + step]
            blocks = blocks[(bounds[blocks] > 0) & ((len(found) < count) | (bounds[blocks] >= (scores[-1] if len(found) else 0) - 1e-12))]
            if not len(blocks):
                break
            here = self.cosines(words, weights, blocks)
            hit = np.flatnonzero(here)
            found, scores = np.concatenate([found, hit]), np.concatenate([scores, here[hit]])
            keep = np.lexsort([found, -scores.round(12)])[:count]
            found, scores = found[keep], scores[keep]
            start, step = start + step, 2 * step
        return found, scores


def rising(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression: the ascending steps that fit y best, as points to interpolate."""
    levels: list[list[float]] = []
    for at, value, weight in zip(*(v[np.argsort(x, kind="stable")] for v in (x, y, weights))):
        levels.append([value * weight, weight, at, at])
        while len(levels) > 1 and (levels[-2][3] == levels[-1][2] or levels[-2][0] / levels[-2][1] >= levels[-1][0] / levels[-1][1]):
            value, weight, _, last = levels.pop()
            levels[-1][0] += value
            levels[-1][1] += weight
            levels[-1][3] = last
    points = [(at, value / weight) for value, weight, *ends in levels for at in ends]
    return np.array([p[0] for p in points]), np.array([p[1] for p in points])


@dataclass
class NeighbourModel:
    """Labelled examples, their index, and the calibration of their votes."""

    keys: np.ndarray
    labels: np.ndarray
    shares: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    curve: tuple[np.ndarray, np.ndarray] | None = None
    alone: float = 0.0
    known: dict = field(default_factory=dict)

    @classmethod
    def fit(cls, keys: np.ndarray, labels: np.ndarray, shares: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> NeighbourModel:
        """``counts``: words by example; ``shares``: how many texts each example stands for."""
        vectors = np.log1p(counts) * idf
        vectors = vectors / np.maximum(np.sqrt((vectors**2).sum(axis=1, keepdims=True)), 1e-300)
        order = np.lexsort([keys, *vectors.T])  # like examples share blocks, which tightens the bounds
        keys, labels, shares, vectors = keys[order], labels[order], shares[order], vectors[order]
        model = cls(keys, labels, shares, idf, BlockMaxIndex.of(vectors))
        empty = ~vectors.any(axis=1)
        model.alone = float((labels * shares)[empty].sum() / max(shares[empty].sum(), 1e-300))
        votes = np.array([model.vote(*model.index.nearest(w := np.flatnonzero(v), v[w], NEIGHBOURS + 1), leave=i) for i, v in enumerate(vectors) if not empty[i]])
        if len(votes):
            model.curve = rising(votes, labels[~empty].astype(float), shares[~empty])
        return model

    def vote(self, rows: np.ndarray, cosines: np.ndarray, leave: int = -1) -> float:
        keep = rows != leave
        weights = self.shares[rows[keep]] / (1.05 - cosines[keep])
        return float(weights @ self.labels[rows[keep]] / weights.sum()) if keep.any() else self.alone

    def judge(self, words: tuple[int, ...], counts: tuple[int, ...]) -> tuple[float, list[dict]]:
        """Calibrated score of a text and its nearest examples; texts alike in their words are judged once."""
        if (found := self.known.get((words, counts))) is None:
            if len(self.known) > 100_000:
                self.known.clear()
            at = np.array(words, int)
            weights = np.log1p(np.array(counts, float)) * self.idf[at]
            rows, cosines = self.index.nearest(at, weights / max(np.sqrt(weights @ weights), 1e-300), NEIGHBOURS)
            score = float(np.interp(self.vote(rows, cosines), *self.curve)) if len(rows) and self.curve else self.alone
            evidence = [{"example": self.keys[r].item(), "cosine": float(c), "label": int(self.labels[r])} for r, c in list(zip(rows, cosines))[:3]]
            found = self.known[words, counts] = (score, evidence)
        return found


def telling_words(examples: DataFrame, key: str, text: str, label: str, least_examples: int = 5, least_evidence: float = 15.0) -> list[str]:
    """Words whose presence depends on the label, by chi-square over the examples.

    Near copies with the same label count once, as they would make all of their words telling,
    and a word must occur in ``least_examples`` others. The examples bound the number of words.
    """
    groups = near_duplicates(examples, key, text).select(F.col(key).alias("_copy"), "component")
    grouped = examples.join(groups, F.col(key) == F.col("_copy")).groupBy("component", label).agg(F.min_by(text, F.struct(key, text)).alias("_text"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("_text"), F.lit(r"([\p{L}\p{N}_]+)"), F.lit(1)))
    rows = grouped.select(F.col(label).alias("y"), words.alias("words")).persist()  # as few as the examples
    seen = rows.select("y", F.explode("words").alias("word")).groupBy("word").agg(F.sum("y").alias("a"), F.count("y").alias("n"))
    size = rows.agg(F.coalesce(F.sum("y"), F.lit(0)), F.count("y")).first()
    pos, total = (F.lit(float(v)) for v in size)
    a, n = F.col("a").cast("double"), F.col("n").cast("double")
    evidence = F.try_divide(total * (a * total - n * pos) ** 2, n * (total - n) * pos * (total - pos))
    found = sorted(r.word for r in seen.where((n >= least_examples) & (evidence >= least_evidence)).select("word").collect())
    rows.unpersist()
    return found


def word_counts(text: Column, vocabulary: list[str]) -> Column:
    """Struct of ``words`` (places in the vocabulary, ascending) and their ``counts`` in a text column."""
    place = {w: i for i, w in enumerate(vocabulary)}

    def places(text: str) -> list[tuple[int, int]]:
        return sorted(Counter(map(place.__getitem__, filter(place.__contains__, WORD.findall(text.lower())))).items())

    @F.pandas_udf("words array<int>, counts array<int>")
    def count(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [places(t) if isinstance(t, str) else [] for t in part]
            yield pd.DataFrame({"words": [[w for w, _ in f] for f in found], "counts": [[n for _, n in f] for f in found]})

    return count(text)


def texts_by_word(counted: DataFrame, size: int) -> DataFrame:
    """How many texts hold each word, from their ``words``; a task gives one row a word, however many texts share it."""

    def tally(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros(size, np.int64)
        for part in parts:
            texts += np.bincount(part["words"].flatten().to_numpy(zero_copy_only=False), minlength=size)
        seen = np.flatnonzero(texts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(texts[seen])], ["word", "texts"])

    return counted.select("words").mapInArrow(tally, "word int, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_class: int = 2000) -> DataFrame:
    """Score every text by its nearest labelled examples.

    About ``per_class`` labelled texts of each class are the examples. A text without any
    telling word (null and empty ones too) gets the share of toxic texts among such
    examples; without examples every score is 0. Returns the key, ``score``, ``evidence``.
    """
    rated = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
    sizes = {r["_label"]: r["count"] for r in rated.groupBy("_label").count().collect()}
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    chosen = thin_out(rated, "_label", "_key", per_class)
    examples = texts.join(F.broadcast(chosen), "_key").persist()  # about per_class rows of each class
    vocabulary = telling_words(examples, "_key", "_text", "_label")
    path = work_path(spark, "word-counts")
    texts.select("_key", word_counts(F.col("_text"), vocabulary).alias("f")).select("_key", "f.*").write.parquet(path)
    counted = spark.read.parquet(path)

    frequency = np.zeros(len(vocabulary))
    for row in texts_by_word(counted, len(vocabulary)).collect():  # one row a word
        frequency[row["word"]] = row["texts"]
    idf = np.log((1 + counted.count()) / (1 + frequency)) + 1
    sample = examples.select("_key", "_label", word_counts(F.col("_text"), vocabulary).alias("f")).select("_key", "_label", "f.*").toPandas()
    examples.unpersist()
    sample = sample.sort_values("_key").reset_index(drop=True)
    counts = np.zeros((len(sample), len(vocabulary)))
    for i, (words, found) in enumerate(zip(sample["words"], sample["counts"])):
        counts[i, np.asarray(words, int)] = found
    values = sample["_label"].to_numpy(int)
    taken = Counter(values.tolist())
    shares = np.array([sizes[v] / taken[v] for v in values.tolist()], float)
    model = NeighbourModel.fit(sample["_key"].to_numpy(), values, shares, counts, idf)

    @F.pandas_udf("score double, evidence array<struct<example: long, cosine: double, label: int>>")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for words, found in parts:
            yield pd.DataFrame([model.judge(tuple(w.tolist()), tuple(c.tolist())) for w, c in zip(words, found)], columns=["score", "evidence"])

    return counted.select(F.col("_key").alias(key), judge("words", "counts").alias("f")).select(key, "f.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of them is held out from the examples."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = score_toxicity(spark, docs, labels.where(~is_held_out(F.col("doc_id"))), "doc_id", "text", "toxic")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
