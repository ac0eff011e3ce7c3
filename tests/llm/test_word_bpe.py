"""Word-level BPE against the tokenizers library, with and without a lexicon."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from sparkprep.llm import word_bpe

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
#: Pieces of made-up texts: contractions, other scripts, odd white space, names of special tokens.
PIECES = ["the", "running", "Straße", " ", "  ", "é", "漢字", "!", "12", "'s", "'LL", "\n", "qzx", "²", "İ", "ΑΣ", "\x1c", "\x85", "<|endoftext|>", "<|startoftext|>", "<|", "😀👍🏽", "x" * 300, "_a_", "　", "Å", "​", "Ⅷ"]


def test_encoding_equals_the_library_and_decodes(spark):
    r = random.Random(1)
    texts = [None, "", " ", "word " * 50_000, *("".join(r.choices(PIECES, k=r.randint(1, 15))) for _ in range(800))]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "id long, text string, ids string, _key int").repartition(3)
    tokenizer = Tokenizer.from_file(FILE)
    for size in (1, 1000):
        rows = word_bpe.encode_words(docs, "id", "text", FILE, lexicon_size=size).collect()
        assert len(rows) == len(texts)
        for row in rows:
            ids = tokenizer.encode(texts[row.id] or "", add_special_tokens=False).ids
            assert row.ids == ids and row.n_tokens == len(ids)
            assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert word_bpe.encode_words(docs.limit(0), "id", "text", FILE).count() == 0


def test_transducer_finds_exactly_its_words_and_shares_suffixes():
    r = random.Random(2)
    stems = sorted({"".join(r.choices("abc", k=r.randint(1, 6))) for _ in range(200)})
    words = sorted({(s + end).encode() for s in stems for end in ("", "ing", "ings")})
    ids = [[i, i + 1][: 1 + i % 2] for i in range(len(words))]
    lexicon = word_bpe.Transducer(word_bpe.Transducer.compiled(words, ids))
    asked = words + [b"", b"zzz", words[0] + b"q", *(w[:-1] for w in words), b"a" * 500]
    known = {w: i for i, w in enumerate(words)}
    assert lexicon.places(asked).tolist() == [known.get(w, -1) for w in asked]
    assert [lexicon.ids[a:b].tolist() for a, b in zip(lexicon.starts, lexicon.starts[1:])] == ids
    prefixes = {w[:n] for w in words for n in range(len(w) + 1)}
    assert len(lexicon.ends) < len(prefixes) / 2
    assert word_bpe.Transducer(word_bpe.Transducer.compiled([], [])).places([b"a", b""]).tolist() == [-1, -1]
    assert np.array_equal(word_bpe.Transducer(word_bpe.Transducer.compiled([b"a"], [[7]])).places([b"a", b"b"]), [0, -1])
