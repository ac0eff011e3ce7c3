"""How the sources of each language differ in their words.

A first pass counts in how many documents of a language each term occurs and keeps the frequent
ones. Their keys are dealt to shards, and each shard gets a minimal perfect hash: every key has a
slot of its own, as many slots as keys. The hashes go to all tasks, as many shards at a time as a
bound allows, and a second pass counts every kept term of every text in dense arrays, one for
each source. The key stored in a slot tells a kept term from any other that lands there. Last,
each shard compares its counts source by source.

All arithmetic is in whole numbers, so results do not depend on partitions or order.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.session import read_table, work_path

#: Runs of Latin letters and of anything beyond ASCII, in lower-cased UTF-8.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Keys of a shard, keys that go to the tasks at a time, and numbers that a task holds before it hands them on.
SHARD, SENT, HELD = 4096, 4_000_000, 1 << 24
ONE = 1_000_000_000


def digests(keys: list[bytes]) -> np.ndarray:
    """Two 64-bit hashes of each key."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), "<u8").reshape(-1, 2)


def turned(hashes: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """Another hash for each turn."""
    mixed = hashes ^ turns.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def perfect_hash(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Turns by bucket, and the slot of each distinct key.

    Keys that share a bucket take the first turn that leads all of them to free slots; a key
    alone in its bucket takes a slot that is left, written as a negative turn.
    """
    size = len(keys)
    first, second = digests(keys).T
    bucket = (first >> np.uint64(32)) % np.uint64(size)
    order = np.argsort(bucket, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
    turns, slots, free = np.zeros(size, np.int64), np.zeros(size, np.int64), np.ones(size, bool)
    for group in sorted((g for g in groups if len(g) > 1), key=len, reverse=True):
        turn = 1
        while True:
            tries = np.arange(turn, turn + 32)
            at = np.sort(turned(second[group], tries[:, None]) % np.uint64(size), axis=1)
            fits = free[at].all(axis=1) & (np.diff(at.astype(np.int64), axis=1) > 0).all(axis=1)
            if fits.any():
                break
            turn += 32
        turn += int(fits.argmax())
        turns[bucket[group[0]]] = turn
        slots[group] = turned(second[group], np.array(turn)) % np.uint64(size)
        free[slots[group]] = False
    alone = np.array([g[0] for g in groups if len(g) == 1], int)
    slots[alone] = np.flatnonzero(free)
    turns[bucket[alone]] = -1 - slots[alone]
    return turns, slots


@dataclass
class Lexicon:
    """Perfect hashes of some of the shards, with their keys in the order of the slots."""

    shards: int
    sizes: np.ndarray  # of every shard; 0 for those that are not here
    turns: np.ndarray
    keys: pa.Array

    def places(self, keys: list[bytes]) -> np.ndarray:
        """The place of each key among those of all shards here, or -1."""
        if not keys or not len(self.turns):
            return np.full(len(keys), -1)
        first, second = digests(keys).T
        shard = (first % np.uint64(self.shards)).astype(np.int64)
        size = self.sizes[shard]
        begin, known = (np.cumsum(self.sizes) - self.sizes)[shard], np.maximum(size, 1).astype(np.uint64)
        turn = self.turns[np.minimum(begin + ((first >> np.uint64(32)) % known).astype(np.int64), len(self.turns) - 1)]
        slot = np.where(turn < 0, -1 - turn, (turned(second, turn) % known).astype(np.int64))
        place = np.minimum(begin + slot, len(self.turns) - 1)
        same = pc.equal(self.keys.take(pa.array(place)), pa.array(keys, self.keys.type)).to_numpy(zero_copy_only=False)
        return np.where(same & (size > 0), place, -1)


def share(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(10**9 * counts / total), three digits at a time so that no product overflows."""
    left, found = counts, np.zeros_like(counts)
    for _ in range(3):
        left = left * 1000
        found, left = found * 1000 + left // total, left % total
    return 1 + found


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _document_frequencies(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: dict[str, Counter] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, terms in seen.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(terms), pa.string()), pa.array(list(terms), pa.binary()), pa.array(terms.values(), pa.int64())], ["lang", "term", "docs"])
        seen.clear()

    for part in parts:
        for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist()):
            seen.setdefault(lang, Counter()).update(set(TERM.findall(text.lower())))
        if sum(map(len, seen.values())) > HELD >> 3:
            yield from rows()
    yield from rows()


def _key(lang: str, term: bytes) -> bytes:
    return lang.encode() + b"\0" + term


def _sharded(terms: DataFrame, shards: int) -> DataFrame:
    """A row for each shard: its ``turns``, and ``langs`` and ``terms`` in the order of the slots."""

    def deal(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            keys = [_key(*k) for k in zip(part["lang"].to_pylist(), part["term"].to_pylist())]
            yield part.append_column("shard", pa.array((digests(keys)[:, 0] % np.uint64(shards)).astype(np.int32)))

    def build(rows: pa.Table) -> pa.Table:
        langs, terms = rows["lang"].to_pylist(), rows["term"].to_pylist()
        turns, slots = perfect_hash([_key(*k) for k in zip(langs, terms)])
        order = np.argsort(slots).tolist()
        return pa.table({"shard": rows["shard"][:1], "turns": pa.array([turns]), "langs": [[langs[i] for i in order]], "terms": pa.array([[terms[i] for i in order]], pa.list_(pa.binary()))})

    dealt = terms.mapInArrow(deal, "lang string, term binary, shard int")
    return dealt.groupBy("shard").applyInArrow(build, "shard int, turns array<long>, langs array<string>, terms array<binary>")


def _recount(texts: DataFrame, groups: dict[tuple[str, str], int], shards: int, lexicon: DataFrame) -> DataFrame:
    """Occurrences of the terms of some shards by group: ``grp``, ``shard``, ``slot``, ``n``, partly added up."""
    rows = lexicon.select("shard", "turns", "langs", "terms").orderBy("shard").toArrow().to_pydict()  # at most SENT keys
    sizes = np.zeros(shards, np.int64)
    sizes[rows["shard"]] = [len(t) for t in rows["turns"]]
    keys = pa.array([_key(*k) for langs, terms in zip(rows["langs"], rows["terms"]) for k in zip(langs, terms)], pa.large_binary())
    sent = texts.sparkSession.sparkContext.broadcast(Lexicon(shards, sizes, np.concatenate([np.zeros(0, int), *rows["turns"]]).astype(np.int64), keys))

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, slots = sent.value, {}
        ends = np.cumsum(known.sizes)

        def added() -> Iterator[pa.RecordBatch]:
            for group, counts in slots.items():
                at = np.flatnonzero(counts)
                shard = np.searchsorted(ends, at, side="right")
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), group, np.int32)), pa.array(shard.astype(np.int32)), pa.array((at - ends[shard] + known.sizes[shard]).astype(np.int32)), pa.array(counts[at])], ["grp", "shard", "slot", "n"])
            slots.clear()

        for part in parts:
            met: dict[tuple[str, str], Counter] = {}
            for lang, source, text in zip(part["lang"].to_pylist(), part["source"].to_pylist(), part["text"].to_pylist()):
                met.setdefault((lang, source), Counter()).update(TERM.findall(text.lower()))
            for (lang, source), terms in met.items():
                places, counts = known.places([_key(lang, t) for t in terms]), np.fromiter(terms.values(), np.int64, len(terms))
                group = groups[lang, source]
                if group not in slots:
                    if (len(slots) + 1) * len(known.turns) > HELD:
                        yield from added()
                    slots[group] = np.zeros(len(known.turns), np.int64)
                slots[group][places[places >= 0]] += counts[places >= 0]
        yield from added()

    return texts.mapInArrow(count, "grp int, shard int, slot int, n long")


def source_divergence(docs: DataFrame, text: str, lang: str, source: str, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of each language by the terms in at least ``least_docs`` of its documents.

    A term's share in a source is 1 + floor(10**9 (n + 2) / (N + 2 V)): n occurrences of N there,
    V terms in the language. Two shares p and q differ by floor((p - q)**2 / (p + q)). Part
    ``pair`` has, for each other source of the language, the differences summed over all terms;
    part ``term`` has the ``top`` terms that a source uses more than its language as a whole.
    Ranks go by falling value, ties by item. Null texts, languages and sources count as empty; a
    source without terms takes part with n = 0, and a language without terms has values of 0.

    The list of sources goes to every task; it is far smaller than the result, which has a row
    for each pair of them.
    """
    spark = docs.sparkSession
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    texts = docs.select(empty(lang).alias("lang"), empty(source).alias("source"), empty(text).cast("binary").alias("text"))
    named = [tuple(r) for r in texts.select("lang", "source").distinct().orderBy("lang", "source").collect()]
    groups = {name: i for i, name in enumerate(named)}
    everyone = spark.createDataFrame([(i, *name) for name, i in groups.items()], "grp int, lang string, source string")

    path = work_path(spark, "terms")
    frequencies = texts.select("lang", "text").mapInArrow(_document_frequencies, "lang string, term binary, docs long")
    frequencies.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).select("lang", "term").write.parquet(path)
    terms = spark.read.parquet(path)
    kept = {r["lang"]: r["count"] for r in terms.groupBy("lang").count().collect()}
    shards = max(1, -(-sum(kept.values()) // SHARD))
    path = work_path(spark, "term-shards")
    _sharded(terms, shards).write.parquet(path)
    lexicon = spark.read.parquet(path)

    path = work_path(spark, "term-counts")
    step = max(1, SENT // SHARD)
    for begin in range(0, shards, step):
        here = lexicon.where(F.col("shard").between(begin, begin + step - 1))
        _recount(texts, groups, shards, here).groupBy("grp", "shard", "slot").agg(F.sum("n").alias("n")).write.mode("append").parquet(path)
    counts = spark.read.parquet(path)
    totals = np.zeros(len(named), np.int64)
    for row in counts.groupBy("grp").agg(F.sum("n").alias("n")).collect():
        totals[row["grp"]] = row["n"]

    def compare(found: pa.Table, shard: pa.Table) -> pa.Table:
        rows: list[tuple[int, str, str, int]] = []
        langs, names = np.array(shard["langs"][0].as_py(), object), shard["terms"][0].as_py()
        table = np.zeros((len(named), len(names)), np.int64)
        table[found["grp"].to_numpy(), found["slot"].to_numpy()] = found["n"].to_numpy()
        for lang in sorted(set(langs.tolist())):
            own, at = [i for i, name in enumerate(named) if name[0] == lang], np.flatnonzero(langs == lang)
            at = at[sorted(range(len(at)), key=lambda i: names[at[i]])]
            n, smooth = table[np.ix_(own, at)], 2 * kept[lang]
            p = share(n + 2, totals[own][:, None] + smooth)
            q = share(n.sum(axis=0) + 2, totals[own].sum() + smooth)
            for i, group in enumerate(own):
                rows += [(group, "pair", named[o][1], v) for o, v in zip(own, gap(p[i], p).sum(axis=1).tolist()) if o != group]
                more = np.flatnonzero((n[i] > 0) & (p[i] > q))
                value = gap(p[i, more], q[more])
                best = np.argsort(-value, kind="stable")[:top]
                rows += [(group, "term", names[at[more[b]]].decode(), int(value[b])) for b in best]
        return pa.table(dict(zip(["grp", "part", "item", "value"], map(list, zip(*rows)))) if rows else {"grp": [], "part": [], "item": [], "value": []}, pa.schema([("grp", pa.int32()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())]))

    found = counts.groupBy("shard").cogroup(lexicon.groupBy("shard")).applyInArrow(compare, "grp int, part string, item string, value long")
    other = everyone.select("lang", F.col("source").alias("item"))
    pairs = everyone.join(other, "lang").where("source <> item").select("grp", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    whole = found.union(pairs).groupBy("grp", "part", "item").agg(F.sum("value").alias("value"))
    place = F.row_number().over(Window.partitionBy("grp", "part").orderBy(F.desc("value"), "item"))
    ranked = whole.withColumn("rank", place).where((F.col("part") == "pair") | (F.col("rank") <= top))
    return ranked.join(F.broadcast(everyone), "grp").select("lang", "source", "part", "item", "value", "rank")


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources of each language in the documents."""
    return source_divergence(read_table(spark, data_dir, "documents"), "text", "lang", "source")
