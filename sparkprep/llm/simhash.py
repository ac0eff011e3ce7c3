"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's word shingles.
To find fingerprints that differ in few bits, the 64 bits are cut into segments. If two
fingerprints are near, at least one segment nearly agrees; so every value in a small Hamming
ball around each segment is looked up in a table of segments, and the whole distance is
verified. Copies share a fingerprint and are looked up once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.components import components
from sparkprep.session import read_table, work_path

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SEED = 42
BITS = 64


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit fingerprint; a text with fewer words than a shingle is one shingle, one without words gives 0."""
    words = WORD.findall((text or "").encode("utf-8", "replace").translate(LOWER))
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    stops = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *stops[: max(0, len(words) - shingle)].tolist()]
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts, stops[shingle - 1 :].tolist() or [len(joined) + 1])], "<u8")
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_of(text: Column, shingle: int) -> Column:
    """Fingerprint (long) of a text column; null counts as empty."""

    @F.pandas_udf("long")
    def simhash(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([fingerprint(t if isinstance(t, str) else None, shingle) for t in part], dtype="int64")

    return simhash(text)


def segments(distance: int) -> list[tuple[int, int, int]]:
    """First bit, width and ball radius of each segment.

    With radii that sum to ``distance - segments + 1``, differences larger than the radius in
    every segment would exceed the distance, so no near pair escapes.
    """
    count = min(BITS, max(1, distance // 2 + 1))
    borders = [BITS * k // count for k in range(count + 1)]
    spare = distance - count + 1
    return [(a, b - a, spare // count + (k < spare % count)) for k, (a, b) in enumerate(zip(borders, borders[1:]))]


def near_pairs(marks: DataFrame, mark: str, distance: int) -> DataFrame:
    """Pairs of marks (``one``, ``other``) that differ in 1 to ``distance`` bits; marks must be distinct."""
    parts = segments(distance)
    value = [F.shiftrightunsigned(F.col(mark), first).bitwiseAND(F.lit((1 << width) - 1 if width < BITS else -1)) for first, width, _ in parts]
    table = marks.select(F.col(mark).alias("other"), F.posexplode(F.array(*value)).alias("segment", "value"))
    balls = [[sum(1 << i for i in flips) for n in range(radius + 1) for flips in combinations(range(width), n)] for _, width, radius in parts]

    def around(k: int) -> Column:
        flips = F.array(*(F.lit(m).cast("long") for m in balls[k]))
        return F.transform(flips, lambda m: F.struct(F.lit(k).alias("segment"), value[k].bitwiseXOR(m).alias("value")))

    probes = marks.select(F.col(mark).alias("one"), F.inline(F.concat(*map(around, range(len(parts))))))
    near = (F.col("one") < F.col("other")) & (F.bit_count(F.col("one").bitwiseXOR(F.col("other"))) <= distance)
    return probes.join(table, ["segment", "value"]).where(near).select("one", "other")


def join_hot(rows: DataFrame, table: DataFrame, on: str, share: int = 1024) -> DataFrame:
    """Join rows to a table with one row for each value of ``on``, where few values may hold most rows.

    Fewer than ``share`` values can hold more than one in ``share`` rows each; their part of the
    table goes to every task, so their rows stay where they are.
    """
    often = rows.groupBy(on).count().where(F.col("count") * share > rows.count()).select(on)
    hot = F.broadcast(table.join(F.broadcast(often), on, "left_semi"))
    return rows.join(hot, on).unionByName(rows.join(F.broadcast(often), on, "left_anti").join(table, on))


def near_duplicates(docs: DataFrame, key: str, text: str, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``distance`` differing bits.

    Returns the key, ``fingerprint`` (long) and ``component``, the smallest key of the group.
    Null and empty texts have fingerprint 0, which is linked like any other. A repeated key
    gives a row each time. A null key links others but names no group; a group without any
    other key gets a null component.
    """
    spark = docs.sparkSession
    path = work_path(spark, "fingerprints")
    docs.select(F.col(key).alias("key"), fingerprint_of(F.col(text), shingle).alias("mark")).write.parquet(path)
    marked = spark.read.parquet(path)
    linked = components(near_pairs(marked.select("mark").distinct(), "mark", distance))
    first = marked.groupBy("mark").agg(F.min("key").alias("first"))
    path = work_path(spark, "groups")
    first.join(linked, F.col("mark") == F.col("node"), "left").select("mark", "first", F.coalesce("least", "mark").alias("group")).write.parquet(path)
    groups = spark.read.parquet(path)
    named = join_hot(groups.select("mark", "group"), groups.groupBy("group").agg(F.min("first").alias("component")), "group")
    return join_hot(marked, named.select("mark", "component"), "mark").select(F.col("key").alias(key), F.col("mark").alias("fingerprint"), "component")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), "doc_id", "text")
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))
