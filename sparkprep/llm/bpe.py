"""Byte-level BPE encoding and decoding with an automaton over the vocabulary.

A text is split by a pattern and each part encoded on its own. The bytes of a part are read
as Latin-1 characters, so that an Aho-Corasick automaton can hold the vocabulary and find the
longest entry at a place. The encoder keeps that entry if it is compatible with the one
before it, and otherwise backtracks to shorter ones. Two adjacent tokens are compatible if
merging their joint bytes by rank gives the same two back; a sequence whose neighbours are
all compatible is exactly what the merges produce. Places that lead nowhere are marked, so
the work stays linear in the length of a part.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.session import read_table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same pattern for the quicker standard module, right for texts without UNUSUAL characters.
PLAIN_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Anything but Latin letters, ASCII digits, common punctuation and white space.
UNUSUAL = re.compile("[^\0-\x1b -\xb1\xb4-\xb8\xba\xbb\xbf-ɏ‐-‧‰-›€]")
#: Parts whose ids are remembered in a Python worker before it starts afresh.
REMEMBERED = 1_200_000


class Codec(dict):
    """Maps a part of a text to its ids, as little-endian unsigned 32-bit bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.split = regex.compile(SPLIT)
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.longest_token = max(map(len, ranks), default=0)
        self.tokens = np.empty(max(ranks.values(), default=-1) + 1, object)
        self.sizes = [0] * len(self.tokens)
        #: The longest other token that each token starts with, or -1.
        self.shorter = [-1] * len(self.tokens)
        for token, rank in ranks.items():
            self.tokens[rank], self.sizes[rank] = token, len(token)
            self.shorter[rank] = next((ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ranks), -1)
        self.fits: dict[tuple[int, int], bool] = {}

    def merged(self, data: bytes) -> list[int]:
        """Plain merging of a few bytes, the lowest rank first."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 40:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging by rank keeps this border between two tokens; remembered by pair."""
        pair = (left, right)
        if (known := self.fits.get(pair)) is None:
            if len(self.fits) > 2 * REMEMBERED:
                self.fits.clear()
            known = self.fits[pair] = self.merged(self.tokens[left] + self.tokens[right]) == [left, right]
        return known

    def longest_at(self, chars: str, at: int) -> int:
        """The longest token that starts at a place."""
        near = chars[at : at + self.longest_token]
        size = self.automaton.longest_prefix(near)
        while (rank := self.automaton.get(near[:size], -1)) < 0 and size > 1:
            size -= 1
        return rank

    def ids_of(self, data: bytes) -> list[int]:
        """Ids of one part of a text."""
        if (whole := self.ranks.get(data)) is not None:
            return [whole]
        sizes, shorter, fits, end, chars = self.sizes, self.shorter, self.fits, len(data), data.decode("latin-1")
        ids: list[int] = []
        dead: set[int] = set()
        at, before, rank = 0, -1, self.longest_at(chars, 0) if end else -1
        while at < end:
            while rank >= 0:
                after = at + sizes[rank]
                if after not in dead and (before < 0 or (fits[before, rank] if (before, rank) in fits else self.compatible(before, rank))):
                    break
                rank = shorter[rank]
            if rank >= 0:
                ids.append(rank)
                at, before = after, rank
                rank = self.longest_at(chars, at) if at < end else -1
            else:  # no token leads on from here: take the last one back and try a shorter one
                dead.add(at)
                last = ids.pop()
                at, before, rank = at - sizes[last], ids[-1] if ids else -1, shorter[last]
        return ids

    @staticmethod
    def packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, part: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self.packed(self.ids_of(part.encode("utf-8", "replace")))
        if len(part) < 64:
            self[part] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        parts = self.split.findall(text) if UNUSUAL.search(text) else PLAIN_SPLIT.findall(text)
        return b"".join(map(self.__getitem__, parts))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(self.tokens[np.frombuffer(ids, "<u4")].tolist())


@lru_cache(maxsize=1)
def codec_of(ranks: bytes) -> Codec:
    """One codec for each Python worker, from the contents of a rank file."""
    return Codec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token})


def encoded(text: Column, rank_file: str) -> Column:
    """Struct of ``n_tokens``, ``ids`` (little-endian unsigned 32-bit) and ``decoded`` bytes of a text column.

    Null texts count as empty and have no ids. Decoding gives back the UTF-8 text exactly.
    """
    with open(rank_file, "rb") as f:
        ranks = f.read()

    @F.pandas_udf("n_tokens long, ids binary, decoded binary")
    def encode(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = codec_of(ranks)
        for part in parts:
            ids = [codec.encode(t) if isinstance(t, str) else b"" for t in part]
            yield pd.DataFrame({"n_tokens": [len(i) // 4 for i in ids], "ids": ids, "decoded": [codec.decode(i) for i in ids]})

    return encode(text)


def encoding_digests(text: Column, rank_file: str) -> Column:
    """Struct of ``n_tokens`` and the SHA-256 of ids and of decoded bytes; texts as in ``encoded``.

    The digests are taken where the ids are made, so that no ids travel.
    """
    with open(rank_file, "rb") as f:
        ranks = f.read()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = codec_of(ranks)
        for part in parts:
            rows = []
            for text in part:
                ids = codec.encode(text) if isinstance(text, str) else b""
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again and report digests of both."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return read_table(spark, data_dir, "documents").select("doc_id", encoding_digests(F.col("text"), rank_file).alias("found")).select("doc_id", "found.*")
