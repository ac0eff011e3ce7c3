"""Packing documents into training sequences of equal length with little padding.

Each task packs the documents that it reads, so nothing is shuffled. A document fills whole
sequences first; what is left of it waits in a pool, now and then in small pieces. When the
pool holds enough tokens, Karmarkar-Karp differencing spreads the pieces over windows of
near-equal length.
"""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from bisect import insort
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.bpe import SPLIT
from sparkprep.session import read_table

#: The id that ends each document.
END = 0
#: Windows' worth of tokens that are spread together.
POOL_WINDOWS = 256
#: Of so many remainders one is cut into pieces of at most so many tokens, which level the windows.
CUT_EVERY, SMALL_PIECE = 8, 32

PIECES = "{key} {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

by_length = itemgetter(0)


def merge(a: list, b: list, windows: int) -> list:
    """Join two partial partitions, the fullest windows of one with the emptiest of the other.

    A partition is the ascending list of its windows that hold anything, each as its length
    and what is in it: a piece, or a pair of such contents.
    """
    if len(a) < len(b):
        a, b = b, a
    alone = min(len(b), windows - len(a))  # these meet empty windows
    paired = len(b) - alone
    joined = b[paired:] + [(x + y, (p, q)) for (x, p), (y, q) in zip(a, reversed(b[:paired]))]
    merged = a[paired:]
    if len(joined) < 8:
        for window in joined:
            insort(merged, window, key=by_length)
        return merged
    return sorted(merged + joined, key=by_length)


def spread(partition: list, windows: int) -> int:
    return partition[-1][0] - (partition[0][0] if len(partition) == windows else 0)


def differencing(lengths: list[int], windows: int) -> list:
    """Karmarkar-Karp: always merge the two partial partitions with the largest imbalances."""
    heap = [(-length, i, [(length, i)]) for i, length in enumerate(lengths)]
    heapq.heapify(heap)
    order = len(heap)
    while len(heap) > 1:
        a = heapq.heappop(heap)[2]
        b = heap[0][2]
        merged = merge(a, b, windows)
        heapq.heapreplace(heap, (-spread(merged, windows), order, merged))
        order += 1
    return heap[0][2] if heap else []


def contents(window) -> list[int]:
    """The pieces in a window."""
    found, open_ = [], [window]
    while open_:
        x = open_.pop()
        if isinstance(x, tuple):
            open_ += x
        else:
            found.append(x)
    return found


def near_equal_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Spread pieces over the fewest windows that differencing keeps within the capacity."""
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        found = differencing(lengths, windows)
        if not found or found[-1][0] <= capacity:
            return [contents(c) for _, c in found]
        windows += 1


def packed(documents: Iterable[tuple[object, np.ndarray]], capacity: int, first_sequence: int) -> Iterator[list[tuple]]:
    """Pack (key, ids) pairs; yields rows of key, start, length, CRC, document length, sequence, offset."""
    sequence, rows = first_sequence, []
    pool: list[tuple] = []
    waiting = remainders = 0

    def release() -> None:
        nonlocal sequence, waiting
        for window in near_equal_windows([p[2] for p in pool], capacity):
            offset = 0
            for piece in window:
                rows.append((*pool[piece], sequence, offset))
                offset += pool[piece][2]
            sequence += 1
        pool.clear()
        waiting = 0

    for key, ids in documents:
        size, data = len(ids), memoryview(ids.astype("<u4", copy=False)).cast("B")
        whole = size - size % capacity
        for start in range(0, whole, capacity):
            rows.append((key, start, capacity, zlib.crc32(data[4 * start : 4 * (start + capacity)]), size, sequence, 0))
            sequence += 1
        if rest := size - whole:
            remainders += 1
            count = 1 if remainders % CUT_EVERY else -(-rest // SMALL_PIECE)
            cuts = [whole + rest * k // count for k in range(count + 1)]
            for start, stop in zip(cuts, cuts[1:]):
                pool.append((key, start, stop - start, zlib.crc32(data[4 * start : 4 * stop]), size))
            waiting += rest
        if waiting >= POOL_WINDOWS * capacity:
            release()
        if len(rows) >= 10_000:
            yield rows
            rows = []
    if pool:
        release()
    if rows:
        yield rows


@lru_cache(maxsize=1)
def encoder_of(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def pack_documents(docs: DataFrame, key: str, text: str, rank_file: str, capacity: int = 1024) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens, one row per piece.

    A document is its ids and an end id; a null or empty text is the end id alone. Pieces
    of a document cover it without gaps or overlaps. Repeated rows are packed as often as
    they come. ``sequence_id`` is unique over all tasks.
    """
    with open(rank_file, "rb") as f:
        ranks = f.read()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = PIECES.format(key=key, kind=rows.schema["key"].dataType.simpleString())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(ranks)
        end = np.array([END], np.uint32)

        def documents() -> Iterator[tuple[object, np.ndarray]]:
            for batch in batches:
                keys = batch.column(0)
                for k, text in enumerate(batch.column(1)):
                    ids = encoder.encode_to_numpy(text.as_py() or "", disallowed_special=())
                    yield keys[k].as_py(), np.concatenate([ids, end])

        kind = None
        for found in packed(documents(), capacity, TaskContext.get().partitionId() << 40):
            columns = list(zip(*found))
            kind = kind or pa.array(columns[0]).type
            yield pa.RecordBatch.from_arrays([pa.array(columns[0]), *(pa.array(c, pa.int64()) for c in columns[1:])], names=[key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return rows.mapInArrow(pack, schema)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of 1,024 tokens."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, data_dir, "documents"), "doc_id", "text", rank_file)
