"""Text quality by ordinal regression on graded ratings.

A cumulative-link model: one weight vector over hashed byte trigrams gives a text its
position on a scale, and ordered thresholds cut that scale into the grades. It yields the
expected grade and the probability of reaching a wanted grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.common import is_held_out, thin_out
from sparkprep.session import read_table

BUCKETS = 4096
#: The buckets, and how often two trigrams of a text are alike.
WIDTH = BUCKETS + 1
#: Trigrams without any evidence that a text is taken to have, so that short texts stay near the middle.
PRIOR = 100
#: Probability of the wanted grade from which a text is selected: only clear evidence rejects it.
ACCEPT = 0.3
#: Odd multipliers of the trigram hash, one for each byte.
MIX = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


def features(text: str | None) -> np.ndarray:
    """Square roots of hashed trigram shares and of their repetition; zeros for an empty text."""
    found = np.zeros(WIDTH, np.float32)
    if text:
        data = np.frombuffer(f"  {text} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
        mixed = data[:-2] * np.uint32(MIX[0]) + data[1:-1] * np.uint32(MIX[1]) + data[2:] * np.uint32(MIX[2])
        counts = np.bincount(mixed >> np.uint32(20), minlength=BUCKETS).astype(float)
        size = len(mixed) + PRIOR
        found[:BUCKETS] = np.sqrt(counts / size)
        found[BUCKETS] = np.sqrt(counts @ (counts - 1)) / size * 4
    return found


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """P(grade >= grades[k + 1]) = sigmoid(weights . x - thresholds[k]); thresholds ascend."""

    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, ratings: np.ndarray, steps: int = 400, penalty: float = 1e-4, rate: float = 0.05) -> OrdinalModel:
        """Adam on the mean negative log-likelihood; every grade counts alike."""
        grades = sorted({int(r) for r in ratings})
        if len(grades) < 2:
            return cls(grades, np.zeros(x.shape[1]), np.zeros(0))
        level = np.searchsorted(grades, ratings)
        share = 1.0 / (len(grades) * np.bincount(level)[level])
        params = np.concatenate([np.zeros(x.shape[1]), [-1.0], np.zeros(len(grades) - 2)])
        width, rows = x.shape[1], np.arange(len(x))
        first, second = np.zeros_like(params), np.zeros_like(params)
        for step in range(1, steps + 1):
            # Thresholds are a first value and positive gaps, so they stay in order.
            gaps = np.exp(params[width + 1 :])
            cuts = params[width] + np.concatenate([[0.0], np.cumsum(gaps)])
            reach = sigmoid((x @ params[:width].astype(np.float32))[:, None] - cuts)
            ends = np.hstack([np.ones((len(x), 1)), reach, np.zeros((len(x), 1))])
            bends = ends * (1 - ends)
            likely = np.maximum(ends[rows, level] - ends[rows, level + 1], 1e-12)
            by_row = -share * (bends[rows, level] - bends[rows, level + 1]) / likely
            by_cut = np.zeros((len(x), len(grades) + 1))
            by_cut[rows, level] += share * bends[rows, level] / likely
            by_cut[rows, level + 1] -= share * bends[rows, level + 1] / likely
            cut_slopes = by_cut[:, 1:-1].sum(axis=0)
            slope = np.concatenate([by_row.astype(np.float32) @ x + penalty * params[:width], [cut_slopes.sum()], [gaps[k] * cut_slopes[k + 1 :].sum() for k in range(len(gaps))]])
            first += 0.1 * (slope - first)
            second += 0.001 * (slope * slope - second)
            params -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        cuts = params[width] + np.concatenate([[0.0], np.cumsum(np.exp(params[width + 1 :]))])
        return cls(grades, params[:width], cuts)

    def reach(self, x: np.ndarray) -> np.ndarray:
        """Chance of each row to reach each grade but the lowest."""
        return sigmoid((x @ self.weights)[:, None] - self.thresholds)


def fit_quality(labelled: DataFrame, key: str, text: str, grade: str, per_grade: int = 1500) -> OrdinalModel:
    """Fit on about ``per_grade`` rated texts of each grade. Null grades are left out."""
    rows = thin_out(labelled.where(F.col(grade).isNotNull()).select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.col(grade).cast("int").alias("_grade")), "_grade", "_key", per_grade)
    turn = F.pandas_udf(lambda part: pd.Series([features(t).tobytes() for t in part]), "binary")
    sample = rows.select("_key", "_grade", turn("_text").alias("_features")).toPandas().sort_values(["_key", "_grade"])
    x = np.frombuffer(b"".join(sample["_features"]), np.float32).reshape(-1, WIDTH)
    return OrdinalModel.fit(x, sample["_grade"].to_numpy())


def quality_of(model: OrdinalModel, text: Column, wanted: int) -> Column:
    """Struct of ``expected_grade`` and ``tail_probability`` (of reaching ``wanted``) for a text column.

    Null texts count as empty. A model that saw one grade answers it for every text, one
    that saw none gives null.
    """
    grades = np.array(model.grades, float)

    @F.pandas_udf("expected_grade double, tail_probability double")
    def rate(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if not len(grades):
                yield pd.DataFrame({"expected_grade": [None] * len(part), "tail_probability": [None] * len(part)}, dtype=float)
                continue
            at = np.array([features(t if isinstance(t, str) else None) @ model.weights for t in part])
            reach = np.hstack([np.ones((len(part), 1)), sigmoid(at[:, None] - model.thresholds), np.zeros((len(part), 1))])
            first = int(np.searchsorted(grades, wanted))
            yield pd.DataFrame({"expected_grade": grades[0] + reach[:, 1:-1] @ np.diff(grades), "tail_probability": reach[:, first]})

    return rate(text)


def rated_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that carry a quality rating and may be learnt from."""
    known = labels.where(~is_held_out(F.col("doc_id")) & F.col("quality").isNotNull()).select("doc_id", "quality")
    return docs.select("doc_id", "text").join(F.broadcast(thin_out(known, "quality", "doc_id", 1500)), "doc_id")  # about 1,500 ids a grade


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document and whether it is selected for training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(rated_documents(docs, read_table(spark, data_dir, "labels")), "doc_id", "text", "quality")
    found = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), quality_of(model, F.col("text"), 1).alias("found"))
    return found.select("doc_id", "held_out", "found.*", F.coalesce(F.col("found.tail_probability") >= ACCEPT, F.lit(True)).alias("selected"))
