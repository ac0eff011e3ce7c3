"""Language identification with a byte-level convolutional network.

The network reads fixed windows of UTF-8 bytes. Filters of several widths slide over a
window, the strongest response of each filter is kept (max pooling), and a softmax layer
turns the responses into language probabilities. It is trained in numpy on a bounded sample
of labelled windows. A text is judged by all of its windows, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.common import is_held_out, thin_out
from sparkprep.session import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
UNKNOWN = "und"
#: Padding never wins the pooling: its response is far below the floor of zero.
PADDING = np.float32(-1e4)
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
LETTER = regex.compile(r"\p{L}")


def windows_of(text: str) -> np.ndarray:
    """All windows of a text, one per row; the last is padded with zero bytes."""
    data = text.encode("utf-8", "replace").translate(LOWER)
    rows = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


@dataclass
class ByteNetwork:
    """Filter tables by width (offset, byte, filter), and the softmax layer over their maxima."""

    languages: list[str]
    tables: list[np.ndarray]
    biases: list[np.ndarray]
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 7) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        for table in tables:
            table[:, 0] = PADDING
        return cls(
            languages,
            tables,
            [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
            rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
            np.zeros(len(languages), np.float32),
        )

    def responses(self, windows: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Response of each filter of one width at each position: (window, position, filter)."""
        positions = WINDOW - len(table) + 1
        total = np.take(table[0], windows[:, :positions], axis=0)
        for offset in range(1, len(table)):
            total += np.take(table[offset], windows[:, offset : offset + positions], axis=0)
        return total

    def logits(self, windows: np.ndarray) -> np.ndarray:
        found = []
        for start in range(0, len(windows), 16):  # few at a time, so that they stay in the cache
            part = windows[start : start + 16]
            found.append(np.hstack([self.responses(part, t).max(axis=1) + b for t, b in zip(self.tables, self.biases)]))
        return np.maximum(np.vstack(found), 0) @ self.weights + self.offsets

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01) -> None:
        """Adam on the cross-entropy; only the winning position of a filter gets its gradient."""
        rng = np.random.default_rng(11)
        params = [*self.tables, *self.biases, self.weights, self.offsets]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        n, step = len(WIDTHS), 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // batch)):
                x, step = windows[rows], step + 1
                every = [self.responses(x, t) for t in self.tables]
                best = [r.argmax(axis=1) for r in every]
                pooled = np.hstack([np.take_along_axis(r, p[:, None], 1)[:, 0] + b for r, p, b in zip(every, best, self.biases)])
                hidden = np.maximum(pooled, 0)
                error = softmax(hidden @ self.weights + self.offsets)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = (error @ self.weights.T) * (pooled > 0)
                slopes = [np.zeros_like(t) for t in self.tables]
                for k, slope in enumerate(slopes):
                    own = back[:, k * FILTERS : (k + 1) * FILTERS]
                    for offset in range(len(slope)):
                        seen = np.take_along_axis(x, best[k] + offset, 1)
                        np.add.at(slope[offset], (seen, np.arange(FILTERS)[None]), own)
                    slope[:, 0] = 0
                slopes += [back[:, k * FILTERS : (k + 1) * FILTERS].sum(axis=0) for k in range(n)]
                slopes += [hidden.T @ error + 1e-4 * self.weights, error.sum(axis=0)]
                for p, m, v, g in zip(params, first, second, slopes):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text; no letter or no text: unknown, 0."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if t is not None and LETTER.search(t)] if self.languages else []
        for i in known:
            windows = windows_of(texts[i])
            filled = (windows != 0).sum(axis=1)
            chance = softmax((filled @ self.logits(windows) / filled.sum())[None])[0]
            names[i], scores[i] = self.languages[int(chance.argmax())], float(chance.max())
        return names, scores


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_language_network(labelled: DataFrame, key: str, text: str, language: str, per_language: int = 1500) -> ByteNetwork:
    """Train a network on about ``per_language`` rows of each language, one window of each row.

    The window starts at a hashed place of the whole text. Rows with a null text or language
    teach nothing; without any row the network knows no language and answers ``und``.
    """
    rows = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    size = F.char_length(text)
    place = F.pmod(F.xxhash64(F.col(key), F.lit("window")), F.greatest(size - WINDOW + 1, F.lit(1))).cast("int") + 1
    rows = thin_out(rows.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.col(language).alias("_language"), place.alias("_place")), "_language", "_key", per_language)
    sample = rows.select("_key", "_language", F.substring("_text", F.col("_place"), F.lit(WINDOW)).alias("_part")).toPandas()
    sample = sample[np.array([bool(LETTER.search(t)) for t in sample["_part"]], bool)].sort_values(["_key", "_part"])
    languages = sorted(sample["_language"].unique())
    network = ByteNetwork.fresh(languages)
    if languages:
        windows = np.vstack([windows_of(t)[:1] for t in sample["_part"]])
        network.train(windows, np.searchsorted(languages, sample["_language"]))
    return network


def language_of(network: ByteNetwork, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text column.

    The whole text counts, however long. Null, empty and letterless texts give ``und`` with
    score 0. Equal texts get equal answers.
    """

    @F.pandas_udf("lang_pred string, score double")
    def identify(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            names, scores = network.predict([t if isinstance(t, str) else None for t in part])
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return identify(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a fifth of them is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    network = fit_language_network(docs.where(~is_held_out(F.col("doc_id"))), "doc_id", "text", "lang")
    found = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), language_of(network, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
