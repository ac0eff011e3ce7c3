"""Word-level BPE: a lexicon of frequent words as a transducer, exact merges for the rest.

The tokenizer lower-cases a text, cuts it into words and merges the bytes of each word on its
own, so a word always has the same ids. The most frequent words of the corpus are merged once
and compiled into a minimal acyclic transducer: words share prefixes and suffixes, and the
numbers on a word's transitions add up to its place in the table of ids. The transducer is one
flat file, which Spark hands to the executors and every Python worker maps into memory. All
distinct words of a block of texts walk through it together; those that it does not know are
merged by rank. Which words are in the lexicon changes the speed, never a result.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.session import file_system_of, read_table, work_path

WORD_END = "</w>"
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: The same pattern for the quicker standard module, right for texts without UNUSUAL characters.
PLAIN_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
#: Anything but Latin letters, ASCII digits, common punctuation and white space.
UNUSUAL = re.compile("[^\0-\x1b -\x84\x86-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ‐-‧‰-›€]")
#: Characters of text whose words are looked up together.
BLOCK = 1 << 22


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class Transducer:
    """Maps words to ids through transitions kept in one flat array of numbers.

    The array holds the counts of transitions, states and words, then the transitions (state
    and byte in one number, next state, words passed over), whether each state ends a word,
    where each word's ids start, and the ids.
    """

    def __init__(self, data: np.ndarray):
        edges, states, words = data[:3].tolist()
        self.steps, self.targets, self.passed, self.ends, self.starts, self.ids = np.split(data[3:], np.cumsum([edges, edges, edges, states, words + 1]))

    @staticmethod
    def compiled(words: list[bytes], ids: list[list[int]]) -> np.ndarray:
        """Compile distinct words in ascending order; states with equal futures are one state."""
        known: dict[tuple, int] = {}
        path: list[tuple[list, list]] = [([False], [])]
        last = b""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                (end,), edges = path.pop()
                path[-1][1].append((last[len(path) - 1], known.setdefault((end, *edges), len(known))))

        for word in words:
            close(len(os.path.commonprefix([last, word])))
            path.extend(([False], []) for _ in range(len(path) - 1, len(word)))
            path[-1][0][0] = True
            last = word
        close(0)
        states = [*known, (path[0][0][0], *path[0][1])]  # the start comes last
        sizes: list[int] = []
        edges: list[tuple[int, int, int]] = []
        for state, (end, *steps) in enumerate(states):
            passed = int(end)
            for byte, target in steps:
                edges.append((state << 8 | byte, target, passed))
                passed += sizes[target]
            sizes.append(passed)
        columns = np.array(edges, np.int64).reshape(-1, 3).T
        starts = np.cumsum([0, *map(len, ids)])
        return np.concatenate([[len(edges), len(states), len(words)], *columns, [s[0] for s in states], starts, np.array([i for own in ids for i in own], int)]).astype(np.int64)

    def places(self, words: list[bytes]) -> np.ndarray:
        """The place of each word in the lexicon, or -1; all words take their steps together."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters, begin = np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes
        state, place = np.full(len(words), len(self.ends) - 1), np.zeros(len(words), np.int64)
        alive = np.arange(len(words)) if len(self.steps) else np.zeros(0, int)
        if not len(alive):
            return np.full(len(words), -1)
        for depth in range(int(sizes.max(initial=0))):
            alive = alive[(sizes[alive] > depth) & (state[alive] >= 0)]
            if not len(alive):
                break
            step = state[alive] << 8 | letters[begin[alive] + depth]
            at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            place[alive] += self.passed[at]
            state[alive] = np.where(self.steps[at] == step, self.targets[at], -1)
        return np.where((state >= 0) & (self.ends[state] == 1), place, -1)


class WordCodec:
    """Encodes texts by the vocabulary and merges of a tokenizer file, and decodes ids."""

    def __init__(self, tokenizer: bytes):
        spec = json.loads(tokenizer)
        vocabulary: dict[str, int] = spec["model"]["vocab"]
        letters = byte_letters()
        self.inner = [vocabulary[c] for c in letters]
        self.last = [vocabulary[c + WORD_END] for c in letters]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        named = vocabulary | self.special
        self.tokens = np.full(max(named.values(), default=-1) + 1, "", object)
        for token, i in named.items():
            self.tokens[i] = token

    def merged(self, word: str) -> list[int]:
        """Ids of one word: the joint of lowest rank is merged first, the leftmost among equals."""
        if word in self.special:
            return [self.special[word]]
        data = word.encode("utf-8", "replace")
        ids = [*map(self.inner.__getitem__, data[:-1]), self.last[data[-1]]]
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        joints = [(self.merges[pair][0], at) for at, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        heapq.heapify(joints)
        while joints:
            rank, at = heapq.heappop(joints)
            right = after[at]
            found = self.merges.get((ids[at], ids[right])) if right >= 0 and ids[at] >= 0 else None
            if found is None or found[0] != rank:
                continue  # one of the two has been merged since
            ids[at], ids[right], after[at] = found[1], -1, after[right]
            if after[at] >= 0:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] >= 0 and (joint := self.merges.get((ids[left], ids[after[left]]))):
                    heapq.heappush(joints, (joint[0], left))
        return [i for i in ids if i >= 0]

    def words(self, text: str) -> list[str]:
        """Lower-case words of a text; special tokens stay whole."""
        if self.special_split and len(parts := self.special_split.split(text)) > 1:
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.words(part))]
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # each letter is lowered by itself
        text = text.lower()
        return (SPLIT if UNUSUAL.search(text) else PLAIN_SPLIT).findall(text)

    def encode(self, texts: list[str], lexicon: Transducer) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where those of each text end."""
        place: dict[str, int] = {}
        codes: list[int] = []
        ends = [0]
        for text in texts:
            codes.extend([place.setdefault(w, len(place)) for w in self.words(text)])
            ends.append(len(codes))
        found = lexicon.places([w.encode("utf-8", "replace") for w in place])
        ids = [lexicon.ids[lexicon.starts[p] : lexicon.starts[p + 1]] if p >= 0 else self.merged(w) for w, p in zip(place, found.tolist())]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        table = np.concatenate([np.zeros(0, np.int32), *ids]).astype(np.int32)
        used = np.array(codes, np.int64)
        total = np.concatenate([[0], np.cumsum(sizes[used])])
        shift = (np.cumsum(sizes) - sizes)[used] - total[:-1]
        return table[np.arange(total[-1]) + np.repeat(shift, sizes[used])], total[ends[1:]]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids, joined by a space each, as the tokenizer has no decoder of its own."""
        return " ".join(self.tokens[ids].tolist())


@lru_cache(maxsize=1)
def codec_of(tokenizer: bytes) -> WordCodec:
    """One codec for each Python worker, from the contents of a tokenizer file."""
    return WordCodec(tokenizer)


@lru_cache(maxsize=2)
def lexicon_of(name: str) -> Transducer:
    """The transducer in a file that Spark has handed to this worker, mapped into memory."""
    return Transducer(np.memmap(SparkFiles.get(name), np.int64, "r"))


def _contents(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def frequent_words(docs: DataFrame, text: str, most: int) -> DataFrame:
    """The ``most`` frequent words of all texts, up to 64 characters each, as a column ``word``."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    return words.where(F.char_length("word") <= 64).groupBy("word").count().orderBy(F.desc("count"), "word").limit(most).select("word")


def share_lexicon(words: DataFrame, tokenizer_file: str) -> str:
    """Merge the words of a column ``word``, compile them, and hand the file to all workers by name.

    The words pass through the driver, so their number must be bounded, as ``frequent_words`` does.
    """
    tokenizer = _contents(tokenizer_file)

    @F.arrow_udf("array<int>")
    def merged(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_of(tokenizer)
        for part in parts:
            yield pa.array([codec.merged(w) for w in part.to_pylist()], pa.list_(pa.int32()))

    rows = words.where("word <> ''").distinct().select("word", merged("word").alias("ids")).toArrow().to_pydict()
    pairs = sorted(zip([w.encode() for w in rows["word"]], rows["ids"]))
    path = work_path(words.sparkSession, "lexicon")
    system, target = file_system_of(path)
    system.create_dir(os.path.dirname(target), recursive=True)
    with system.open_output_stream(target) as out:
        out.write(Transducer.compiled([w for w, _ in pairs], [i for _, i in pairs]).tobytes())
    words.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_words(docs: DataFrame, key: str, text: str, tokenizer_file: str, lexicon_size: int = 100_000) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns the key, ``n_tokens``, ``ids`` and ``decoded``. Null and empty texts have no ids and
    decode to an empty text. Names of special tokens in a text become those tokens, as the
    tokenizer does it. ``lexicon_size`` bounds the words that are merged beforehand.
    """
    lexicon = share_lexicon(frequent_words(docs, text, lexicon_size), tokenizer_file)
    tokenizer = _contents(tokenizer_file)

    def blocks(texts: list[str | None]) -> Iterator[list[str]]:
        block, size = [], 0
        for value in texts:
            block.append(value or "")
            size += len(block[-1])
            if size >= BLOCK:
                yield block
                block, size = [], 0
        yield block

    @F.arrow_udf("ids array<int>, decoded string")
    def encode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec, known = codec_of(tokenizer), lexicon_of(lexicon)
        for part in parts:
            ids, ends, decoded, total = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], [], 0
            for block in blocks(part.to_pylist()):
                found, stops = codec.encode(block, known)
                decoded += [codec.decode(found[a:b]) for a, b in zip([0, *stops.tolist()], stops.tolist())]
                ids.append(found)
                ends.append(stops + total)
                total += len(found)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
            yield pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["ids", "decoded"])

    found = docs.select(F.col(key).alias("_key"), encode(text).alias("_found"))
    return found.select(F.col("_key").alias(key), F.size("_found.ids").cast("long").alias("n_tokens"), "_found.ids", "_found.decoded")


def document_word_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document by words, decode it again and report digests of both."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = encode_words(read_table(spark, data_dir, "documents"), "doc_id", "text", tokenizer_file)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return found.select("doc_id", "n_tokens", F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
