"""Source divergence against a plain recount in whole numbers of any size."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from sparkprep.llm import divergence


def brute_force(rows, least_docs=10, top=10):
    terms = lambda text: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        docs[lang or ""].update(set(terms(text)))
        counts[lang or "", source or ""].update(terms(text))
    found = set()
    for (lang, source), n in counts.items():
        kept = [t for t, d in docs[lang].items() if d >= least_docs]
        own = {s: c for (other, s), c in counts.items() if other == lang}

        def share(counters, term):
            total = sum(c[t] for c in counters for t in kept)
            return 1 + 1_000_000_000 * (sum(c[term] for c in counters) + 2) // (total + 2 * len(kept))

        gap = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = {t: share([n], t) for t in kept}, {t: share(own.values(), t) for t in kept}
        pairs = [(sum(gap(p[t], share([c], t)) for t in kept), s) for s, c in own.items() if s != source]
        words = [(gap(p[t], q[t]), t) for t in kept if n[t] and p[t] > q[t]]
        for part, values, most in (("pair", pairs, len(pairs)), ("term", words, top)):
            ranked = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:most]
            found |= {(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return found


def test_equals_a_plain_recount(spark, monkeypatch):
    r = random.Random(4)
    pool = ["one", "Two", "ÉTÉ", "été", "漢字", "x1y", "a-b", "ÄB", "zz", "don't"] + ["".join(r.choices("abcdef", k=4)) for _ in range(150)]
    rows = [(i, " ".join(r.choices(pool[: 20 + 8 * (i % 20)], k=r.randint(0, 60))), r.choice(["en", "de", None]), r.choice(["a", "b", "é", None])) for i in range(400)]
    rows += [(400, None, "en", "silent"), (401, "solitary words", "it", "a"), (402, "123", "it", "b"), (403, "one " * 20_000, "en", "a"), (403, "one", "en", "a")]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "id long, text string, lang string, source string, grp int, term string").repartition(5)
    expected = brute_force(rows)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(x) for x in divergence.source_divergence(docs, "text", "lang", "source").select(columns).collect()} == expected
    for name, small in {"SHARD": 16, "SENT": 64, "HELD": 100}.items():  # many shards, several passes, frequent handing on
        monkeypatch.setattr(divergence, name, small)
    found = divergence.source_divergence(docs, "text", "lang", "source").collect()
    assert {tuple(x) for x in found} == expected and len(found) == len(expected)
    assert divergence.source_divergence(docs.limit(0), "text", "lang", "source").count() == 0


def test_perfect_hash_gives_each_key_a_slot():
    for size in (1, 2, 3, 500, 4096):
        _, slots = divergence.perfect_hash([b"key%d" % i for i in range(size)])
        assert sorted(slots.tolist()) == list(range(size))


def test_shares_do_not_overflow():
    counts, total = np.array([0, 5, 10**15 - 7]), 10**15
    assert divergence.share(counts, total).tolist() == [1 + 10**9 * c // total for c in counts.tolist()]
