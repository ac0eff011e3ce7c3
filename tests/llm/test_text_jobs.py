"""Text jobs against brute force, round trips and held-out accuracy, on small made-up rows."""

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkprep.llm import bpe, components, language, neighbours, order_minhash, packing, personal_data, quality, simhash, toxicity, warc

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
#: Odd texts: nothing, white space, other scripts, control characters, a special token's name.
ODD = [None, "", " ", "\n\n \t", "a", "漢字かな", "½ Ⅷ ٣ é", "\x1c\x00", "😀👍🏽", "<|endoftext|>", "x" * 5_000, "it's  we'll\r\n"]


def texts(spark, values):
    """Rows with an extra column whose name clashes with those that jobs use inside."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(values)], "id long, text string, key string")


def words(n, seed, pool="abcdefgh"):
    r = random.Random(seed)
    return " ".join("".join(r.choice(pool) for _ in range(4)) for _ in range(n))


def test_bpe_equals_the_reference_encoder_and_decodes(spark):
    codec = bpe.codec_of(open(RANKS, "rb").read())
    encoder = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=codec.ranks, special_tokens={})
    r = random.Random(3)
    mixed = ["".join(r.choice(["the", "ing", " ", "  ", "é", "漢", "!", "12", "'s", "ß", "\n", "qzx", "²"]) for _ in range(30)) for _ in range(500)]
    rows = texts(spark, ODD + mixed).select("text", bpe.encoded(F.col("text"), RANKS).alias("f")).select("text", "f.*").collect()
    for row in rows:
        text = row.text or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == encoder.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode() and row.n_tokens * 4 == len(row.ids)


def test_packing_covers_every_id_once(spark):
    values = ODD + [words(r, r) for r in range(0, 900, 7)]
    rows = packing.pack_documents(texts(spark, values).repartition(3), "id", "text", RANKS, 256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(RANKS), "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row.id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append(row)
    for i, text in enumerate(values):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], 0
        for p in sorted(pieces[i], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at : at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert sum(p.length for p in own) <= 256
    assert sum(p.length for p in rows) > 0.97 * 256 * len(sequences)


def test_differencing_levels_windows():
    found = packing.near_equal_windows([40, 30, 30, 20, 20, 20, 10, 10], 100)
    assert sorted(i for w in found for i in w) == list(range(8)) and len(found) == 2
    assert len(packing.near_equal_windows([60, 60, 60], 100)) == 3  # two windows would overflow


def test_simhash_groups_equal_brute_force(spark):
    base = words(300, 1).split()
    copies = []
    for i in range(40):
        changed = list(base)
        changed[7 * i % 300] = f"new{i}"
        copies.append(" ".join(changed))
    values = [None, "", "one two", "ONE two", *copies, *copies[:5], *(words(n + 5, n) for n in range(60))]
    rows = simhash.near_duplicates(texts(spark, values), "id", "text").collect()

    def mark(text):
        parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(parts[i : i + 4]), 42) for i in range(max(1, len(parts) - 3))] if parts else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks, group = [mark(t) for t in values], list(range(len(values)))
    for _ in values:
        for i, a in enumerate(marks):
            group[i] = min(group[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 4)
    assert {r.id: (r.fingerprint % (1 << 64), r.component) for r in rows} == {i: (marks[i], group[i]) for i in range(len(values))}


def test_links_through_texts_without_a_key(spark):
    base = words(400, 1).split()
    step = lambda n: " ".join(w if i >= n else f"new{i}" for i, w in enumerate(base))
    values = [step(n) for n in range(0, 60)]
    keyed = simhash.near_duplicates(texts(spark, values), "id", "text").collect()
    gaps = texts(spark, values).withColumn("id", F.when((F.col("id") % 3 == 0) | (F.col("id") == 59), F.col("id")))
    found = {r.id: r.component for r in simhash.near_duplicates(gaps, "id", "text").where("id is not null").collect()}
    group = {r.id: r.component for r in keyed}
    least = {i: min(j for j in found if group[j] == group[i]) for i in found}
    assert found == least


def test_hot_keys_join_like_others(spark):
    rows = spark.createDataFrame([(0 if i % 2 else i, i) for i in range(5000)], "k long, i long")
    table = spark.range(4000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    same = lambda found: sorted(map(tuple, found.select("k", "i", "v").collect()))
    assert same(simhash.join_hot(rows, table, "k")) == same(rows.join(table, "k"))
    assert simhash.join_hot(rows.limit(0), table, "k").count() == 0


def test_components_of_a_long_path(spark):
    links = spark.range(1, 200).select((F.col("id") - 1).alias("a"), F.col("id").alias("b")).where("a <> 99")
    found = {r.node: r.least for r in components.components(links).collect()}
    assert found == {i: 0 if i < 100 else 100 for i in range(200) if i not in (0, 100)}


def test_fingerprints_follow_edits_and_order(spark):
    a, b = words(200, 1), words(200, 2)
    rows = spark.createDataFrame([(a, a), (a, a[: len(a) * 3 // 4] + b[: len(a) // 4]), (a, b), (a, " ".join(reversed(a.split()))), ("", ""), ("", a), ("go go go go", "go go")], "a string, b string")
    near = [r[0] for r in rows.select(order_minhash.likeness(order_minhash.order_minhash(F.col("a")), order_minhash.order_minhash(F.col("b")))).collect()]
    assert near[0] == 1 and near[1] > 0.4 and near[2] < 0.05 and near[3] < 0.05 and near[4] == 1 and near[5] == 0 and near[6] < 1


def test_fingerprints_of_texts_without_spaces_follow_edits(spark):
    r = random.Random(3)
    for letters in ("".join(map(chr, range(0x4E00, 0x5200))), "abcdefgh"):
        a, b = ("".join(r.choice(letters) for _ in range(500)) for _ in range(2))
        rows = spark.createDataFrame([(a, a[:3] + letters[0] + a[3:]), (a, b)], "a string, b string")
        near = [r[0] for r in rows.select(order_minhash.likeness(order_minhash.order_minhash(F.col("a")), order_minhash.order_minhash(F.col("b")))).collect()]
        assert near[0] > 0.6 and near[1] < 0.05


def test_next_row_in_order_of_keys(spark):
    keys = [5, 1, 900, 7, 7, -3, 10**12]
    rows = spark.createDataFrame([(k, f"t{i}") for i, k in enumerate(keys)], "id long, text string").repartition(3)
    found = {r.text: r.next_text for r in order_minhash.with_next(rows, "id", ["text"]).collect()}
    order = [t for _, t in sorted((k, f"t{i}") for i, k in enumerate(keys))]
    assert found == dict(zip(order, order[1:] + order[:1]))
    assert order_minhash.with_next(rows.limit(0), "id", ["text"]).count() == 0


def test_personal_data_spans_and_redaction(spark):
    # Made-up addresses and numbers.
    values = [None, "", "é mail a.b@mail.example.com+x@d.e now", "ip 1.2.3.4.5.6.7.8 and 256.1.1.1", "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "+1 (301) 555-0346", "1" * 30_000, "a@" + "b." * 20_000 + "c"]
    rows = texts(spark, values)
    found = [r[0] for r in rows.select(personal_data.written(personal_data.candidates(F.coalesce("text", F.lit(""))), personal_data.STRICT)).collect()]
    assert found == ["", "", "email:7:27,email:27:33", "ip:3:10,ip:11:18", "card:5:24", "phone:0:17", "", f"email:0:{len(values[7])}"]
    clean = personal_data.redact_documents(rows, "text").orderBy("id").collect()
    assert clean[0].text is None and clean[2].text == "é mail [EMAIL][EMAIL] now" and clean[5].text == "[PHONE]" and clean[2].key == "x"


def test_cued_numbers_are_personal_data_and_plain_ones_are_not(spark):
    # Made-up numbers.
    cued = ["account number 12345678", "My phone is 555 123 4567.", "order by phone (030) 1234567", "ssn: 078-05-1120", "call us at 555-0134-22"]
    plain = ["about 12345678 people", "phone order 12345678", "a hotel with 7654321 beds", "on 2024-01-15 it rained", "1 2 3 4 5 6 7 8 9"]
    secret = 'token = "9c8b45435718f595f646cf9b8bcc04db2abc3ff2"'
    for copies in (1, 400):  # many strict matches and plain numbers do not change the verdicts
        filler = ["write to a.b@mail.example.com", "about 87654321 people"] * copies
        clean = [r.text for r in personal_data.redact_documents(texts(spark, cued + plain + [secret] + filler), "text").orderBy("id").limit(11).collect()]
        assert clean[:5] == ["account number [NUMBER]", "My phone is [NUMBER].", "order by phone [NUMBER]", "ssn: [NUMBER]", "call us at [NUMBER]"]
        assert clean[5:] == plain + ['token = "[KEY]"']


def test_names_need_a_listed_name_and_a_cue(spark):
    # Made-up names and addresses.
    values = ["my name is Laura Q. Fielding and", "Dear Peter Hallow,", "the painter Laura Fielding", "my name is Zorblax Prime", "dear Mary Street"]
    filler = ["contact a.b@mail.example.com", "call +1 301 555 0346"] * 50
    clean = [r.text for r in personal_data.redact_documents(texts(spark, values + filler), "text").orderBy("id").limit(5).collect()]
    assert clean == ["my name is [NAME] and", "Dear [NAME],", *values[2:]]


def test_a_labeler_that_is_mostly_wrong_loses_its_say(spark):
    votes = "kind string, form int, list int, context int, shape int"
    lone = [("number", 0, 0, 1, 1)] * 20 + [("number", 0, 0, 0, 1)] * 20
    takes = lambda certain: personal_data.fit_span_classifier(spark.createDataFrame(certain + lone, votes))
    score = lambda weights: sum(weights.get(f, 0) for f in [("kind", "number"), ("shape", 1), ("form", 0), ("list", 0), ("context", 1)])
    assert score(takes([("email", 1, 1, 1, 2)] * 500)) > 0 > score(takes([("email", 1, 1, -1, 2)] * 500))


def test_overlaps_and_running_results_equal_brute_force(spark):
    r = random.Random(5)
    spans = lambda n: [(a, a + r.randint(1, 9)) for a in (r.randrange(300) for _ in range(n))]
    rows = [(spans(n), spans(20)) for n in (0, 1, 2, 3, 7, 8, 33)]
    kind = "array<struct<start:int,stop:int>>"
    found = spark.createDataFrame(rows, f"a {kind}, b {kind}").select(
        "a", "b", order_minhash.let(personal_data.covering(F.col("a")), lambda c: F.transform("b", lambda x: personal_data.overlaps(x, c))).alias("hit"),
        personal_data.running(F.col("a")["stop"], lambda x, y: x + y).alias("sums")).collect()
    for row in found:
        assert row.hit == [any(a.start < b.stop and b.start < a.stop for a in row.a) for b in row.b]
        assert row.sums == np.cumsum([a.stop for a in row.a]).astype(int).tolist()


def test_texts_full_of_numbers_take_time_in_proportion(spark):
    # Made-up numbers and addresses; with work that grew with the square of the matches this would take an hour.
    text = "é " + ", ".join(str(10**7 + 37 * i) for i in range(150_000)) + " a.b@mail.example.com, phone 555 123 4567"
    assert personal_data.redact_documents(texts(spark, [text]), "text").first().text == text[: -len("a.b@mail.example.com, phone 555 123 4567")] + "[EMAIL], phone [NUMBER]"


def test_archives_round_trip_and_whole_file_gzip(spark, tmp_path):
    html = [None, "", "<p>é</p>", "<p>é</p>", "x\r\n\r\ny" * 1000, "<p>é</p>"]
    pages = spark.createDataFrame([(i, f"http://a/{i}", h) for i, h in enumerate(html)], "id long, url string, html string")
    rows = {r.id: r for r in warc.archive_pages(pages, "id", "url", "html", "2024-01-01T00:00:00Z").collect()}
    for i, h in enumerate(html):
        data = (h or "").encode()
        last = max(j for j, other in enumerate(html) if (other or "").encode() == data)
        assert rows[i].payload_bytes == len(data) and rows[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if i == last else ("revisit", last))
    assert warc.archive_pages(pages.limit(0), "id", "url", "html", "2024-01-01T00:00:00Z").count() == 0


def test_neighbours_find_nearly_all_and_order_ties(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 8)).astype("float32").astype(float)
    x[100:900] = x[100]  # one vector fills half of the table
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5050, [0.0] * 8), (5100, [float("nan")] * 8)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "id long, v array<float>"), "id", "v", "id % 50 = 0").collect()
    norms, got, hits = np.sqrt((x**2).sum(axis=1)), {}, 0
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.id)
        assert r.score == pytest.approx((x[r.id] * x[r.query_id]).sum() / norms[r.id] / norms[r.query_id], abs=1e-12)
    assert set(got) == set(range(0, 1500, 50))
    for q, ids in got.items():
        near = (x * x[q]).sum(axis=1) / norms / norms[q]
        near[q] = -2
        hits += len(set(ids) & set(np.lexsort([np.arange(1500), -near.round(12)])[:5].tolist()))
    assert got[150] == [100, 101, 102, 103, 104] and hits >= 0.9 * 5 * len(got)


def test_languages_of_unseen_texts(spark):
    sides = {"aa": "abcdefgh", "bb": "mnopqrst"}
    known = [(i, words(60, i, sides[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    network = language.fit_language_network(spark.createDataFrame(known + [(999, None, "aa"), (998, "z", None)], "id long, text string, lang string"), "id", "text", "lang")
    values = [words(80, 500 + i, sides[lang]) for i, lang in enumerate(["aa", "bb"] * 10)] + [None, "", "12 !"]
    found = [r[0].lang_pred for r in texts(spark, values).select(language.language_of(network, F.col("text"))).collect()]
    assert found == ["aa", "bb"] * 10 + ["und"] * 3


def test_ordinal_grades_rise(spark):
    mixed = lambda grade, seed: " ".join(words(20, seed + k, "abcd" if k >= grade else "wxyz") for k in range(2))
    rated = spark.createDataFrame([(i, mixed(i % 3, 10 * i), i % 3) for i in range(240)] + [(999, "a", None)], "id long, text string, grade int")
    model = quality.fit_quality(rated, "id", "text", "grade")
    assert model.grades == [0, 1, 2] and model.thresholds[0] < model.thresholds[1]
    values = [mixed(g, 90_000 + 10 * s) for s in range(10) for g in range(3)] + [None, ""]
    found = [r[0] for r in texts(spark, values).select(quality.quality_of(model, F.col("text"), 2)).collect()]
    assert [round(r.expected_grade) for r in found[:30]] == [0, 1, 2] * 10
    assert [r.tail_probability > 0.5 for r in found[:30]] == [False, False, True] * 10 and found[30] == found[31]


def test_block_max_search_is_exact():
    rng = np.random.default_rng(2)
    vectors = rng.random((700, 30)) * (rng.random((700, 30)) < 0.15)
    vectors /= np.maximum(np.sqrt((vectors**2).sum(axis=1, keepdims=True)), 1e-300)
    index = toxicity.BlockMaxIndex.of(vectors)
    for query in vectors[:60]:
        at = np.flatnonzero(query)
        rows, cosines = index.nearest(at, query[at], 9)
        true = (vectors @ query).round(12)
        expected = [i for i in np.lexsort([np.arange(700), -true])[:9] if true[i] > 0]
        assert rows.tolist() == expected and cosines == pytest.approx(true[expected], abs=1e-9)


def test_toxic_words_are_learnt(spark):
    # Made-up insults.
    docs = texts(spark, [words(30, i) + (" vile, words" if i % 4 == 0 else "") for i in range(400)] + [None, ""])
    labels = spark.range(300).select("id", (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    rows = toxicity.score_toxicity(spark, docs, labels, "id", "text", "toxic").collect()
    assert len(rows) == 402 and all((r.score >= 0.5) == (r.id % 4 == 0 and r.id < 400) for r in rows)
    assert all(toxicity_row.score == 0 for toxicity_row in toxicity.score_toxicity(spark, docs, labels.limit(0), "id", "text", "toxic").collect())


def test_many_rare_insults_are_learnt(spark):
    # Made-up insults, each in few examples; some examples are repeated with and without the label.
    insults = [f"vile{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)]
    values = [words(30, i) + (f" {insults[i // 2 % 60]} {words(5, 9 * i)}" if i % 2 else "") for i in range(2880)]
    docs = texts(spark, values + values[:2] * 60)
    labels = spark.range(3000).where("id < 2400 or id >= 2880").select("id", (F.col("id") % 2).cast("int").alias("toxic"))
    rows = toxicity.score_toxicity(spark, docs, labels, "id", "text", "toxic").where("id between 2400 and 2879").collect()
    assert np.mean([(r.score >= 0.5) == (r.id % 2 == 1) for r in rows]) > 0.98


def test_tables_without_rows_or_languages(spark):
    none = texts(spark, [])
    assert toxicity.score_toxicity(spark, none, spark.range(0).select("id", F.lit(1).alias("toxic")), "id", "text", "toxic").count() == 0
    for known in (none, texts(spark, ["a b", "c"]).withColumn("key", F.lit(None).cast("string"))):
        network = language.fit_language_network(known, "id", "text", "key")
        assert [r[0].lang_pred for r in known.select(language.language_of(network, F.col("text"))).collect()] == ["und"] * known.count()


def test_texts_by_word_gives_a_row_a_word_from_each_task(spark):
    rows = spark.range(0, 900, 1, 3).select(F.when(F.col("id") % 2 == 0, F.array(F.lit(0), F.lit(2))).otherwise(F.array().cast("array<int>")).alias("words"))
    found = toxicity.texts_by_word(rows, 4)
    assert {r.word: r.texts for r in found.collect()} == {0: 450, 2: 450}
    assert "Generate" not in found._jdf.queryExecution().toString()  # no row for each word of each text
