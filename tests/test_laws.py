"""Laws of the jobs whose exact rows are open: counts, disjointness, reproducibility,
independence from partitioning, accuracy floors, restarts and save/load round trips."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkprep.functions.sampling import round_half_up
from sparkprep.operators import sampling
from sparkprep.plans import cards, collider, compressor, feeds, loans, machines
from sparkprep.sources import delimited


def test_stratified_split_exact_and_reproducible(spark, sf001):
    out = loans.loan_split_stratified(spark, sf001).cache()
    src = loans.loans(spark, sf001).filter(F.col("loan_status").isNotNull())
    assert out.count() == src.count()
    for r in src.groupBy("loan_status").count().collect():
        n_test = out.filter((F.col("loan_status") == r["loan_status"]) & (F.col("split") == "test")).count()
        assert n_test == round_half_up(0.2 * r["count"])
    again = loans.loan_split_stratified(spark, sf001).repartition(7)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))


def test_random_split_fraction(spark, sf001):
    out = loans.loan_split_random(spark, sf001)
    n = out.count()
    t = out.filter(F.col("split") == "test").count()
    assert abs(t - 0.25 * n) <= 4 * math.sqrt(0.1875 * n) + 1


def test_inject_nulls_exact_per_column(spark, sf001):
    src = compressor.readings(spark, sf001).select("reading_id", *compressor.EM_COLS)
    out = compressor.compressor_inject_nulls(spark, sf001)
    n = src.count()
    assert out.count() == n
    m = round_half_up(0.15 * n)
    for c in compressor.EM_COLS:
        before = src.filter(F.col(c).isNull() | F.isnan(c)).count()
        after = out.filter(F.col(c).isNull() | F.isnan(c)).count()
        share = 1 - before / n
        assert 0 <= after - before <= m
        assert after - before >= m * share - 4 * math.sqrt(n) - 1


def test_choice_does_not_depend_on_partitioning(spark):
    df = spark.range(5000).select(F.col("id").alias("k"), (F.col("id") % 3).alias("g"))
    a = sampling.split_stratified(df, "g", "k", 0.3, seed=7)
    b = sampling.split_stratified(df.repartition(11), "g", "k", 0.3, seed=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_flip_labels_exact(spark, sf001):
    out = cards.card_flip_labels(spark, sf001).cache()
    for c in (0, 1):
        n_c = out.filter(F.col("class_orig") == c).count()
        flipped = out.filter((F.col("class_orig") == c) & (F.col("Class") != F.col("class_orig"))).count()
        assert flipped == round_half_up(0.1 * n_c)


def test_oversample_random(spark, sf001):
    out = cards.card_oversample_random(spark, sf001).cache()
    n0 = out.filter(F.col("Class") == 0).count()
    assert out.filter(F.col("Class") == 1).count() == n0
    src = cards.payments(spark, sf001).filter(F.col("Class") == 1).select("payment_id", "V14", "Amount", "Class")
    assert out.filter(F.col("Class") == 1).join(src.distinct(), ["payment_id", "V14", "Amount", "Class"], "left_anti").count() == 0


def test_smote_count_and_segment(spark, sf001):
    out = cards.card_smote(spark, sf001).cache()
    orig = out.filter(~F.col("synthetic"))
    n0 = orig.filter(F.col("Class") == 0).count()
    n1 = orig.filter(F.col("Class") == 1).count()
    synth = out.filter(F.col("synthetic"))
    assert synth.count() == max(0, math.floor(0.15 * n0) - n1)
    assert synth.filter(F.col("payment_id").isNotNull() | (F.col("Class") != 1)).count() == 0
    lo, hi = orig.filter(F.col("Class") == 1).agg(F.min("V14"), F.max("V14")).first()
    assert synth.filter((F.col("V14") < lo) | (F.col("V14") > hi)).count() == 0


def test_qq_table_matches_numpy(spark, sf001):
    from statistics import NormalDist

    got = cards.card_amount_qq(spark, sf001).orderBy("p").collect()
    x = np.array([r[0] for r in cards.payments(spark, sf001).select("Amount").collect() if r[0] is not None and not math.isnan(r[0])])
    assert len(got) == 99
    for r in got:
        assert r.sample_q == pytest.approx(np.quantile(x, r.p), rel=1e-9, abs=1e-9)
        assert r.normal_q == pytest.approx(NormalDist().inv_cdf(r.p), abs=1e-9)


def test_approximate_quartiles_within_rank_tolerance(spark, sf001):
    got = {r.column: r for r in compressor.compressor_iqr_bounds_approx(spark, sf001).collect()}
    df = compressor.readings(spark, sf001)
    for c in compressor.ANALOG:
        x = np.sort([v for (v,) in df.select(c).collect() if v is not None and not math.isnan(v)])
        n = len(x)
        for p, q in ((0.25, got[c].q1), (0.5, got[c].median), (0.75, got[c].q3)):
            ranks = np.nonzero(x == q)[0]
            assert len(ranks) and min(abs(ranks - p * (n - 1))) <= 0.001 * n + 1


def test_fixed_float_bins_by_brute_force(spark, sf001):
    out = compressor.compressor_bin_fixed_float(spark, sf001).collect()
    vals = [r.DV_pressure for r in out if r.DV_pressure is not None]
    m = min(v for v in vals if v > 0)
    e = 0
    while m < 1:
        m *= 10.0
        e += 1
    for r in out:
        if r.DV_pressure is None:
            assert r.DV_pressure_bin is None
        else:
            v = r.DV_pressure
            for _ in range(e):
                v *= 10.0
            assert r.DV_pressure_bin == int(v)


def test_branch_codes_by_brute_force(spark, sf001):
    def parse(s):
        if s is None:
            return None
        t = s.strip().lower()
        import re
        if re.fullmatch(r"0b[01]+", t):
            v = int(t[2:], 2)
        elif re.fullmatch(r"0x[0-9a-f]+", t):
            v = int(t[2:], 16)
        elif re.fullmatch(r"[0-9]+", t):
            v = int(t)
        else:
            return None
        return v if v < 2 ** 63 else None

    for r in loans.loan_parse_branch_code(spark, sf001).collect():
        assert r.dec_branch_code == parse(r.branch_code)


def test_yeojohnson_lambda(spark, sf001):
    out = machines.machine_yeojohnson_torque(spark, sf001)
    lam = out.first()["lambda"]
    x = np.array([v for (v,) in machines.cycles(spark, sf001).select("torque_nm").collect() if v is not None])

    def ll(l):
        pos = x >= 0
        y = np.empty_like(x)
        y[pos] = np.log1p(x[pos]) if l == 0 else ((x[pos] + 1) ** l - 1) / l
        y[~pos] = -np.log1p(-x[~pos]) if l == 2 else -((1 - x[~pos]) ** (2 - l) - 1) / (2 - l)
        return -len(x) / 2 * math.log(y.var()) + (l - 1) * (np.sign(x) * np.log1p(np.abs(x))).sum()

    assert ll(lam) >= max(ll(lam - 1e-5), ll(lam + 1e-5)) - 1e-7


def test_heat_typed_scan_by_brute_force(spark, sf0001):
    import datetime as dt

    rows = feeds.heat_feed_typed_scan(spark, sf0001).collect()
    expected = 0
    for f in feeds.heat_files(spark, sf0001).collect():
        body = f.body.lstrip("﻿")
        lines = body.split("\n")
        if lines and lines[-1] in ("", "\r"):
            lines = lines[:-1]
        for line in lines[1:]:
            parts = line.rstrip("\r").split(",")
            if len(parts) != 7:
                continue
            try:
                dt.datetime.strptime(parts[0], "%Y-%m-%d %H:%M:%S")
                dt.datetime.strptime(parts[5], "%Y-%m-%d %H:%M:%S")
            except ValueError:
                continue
            expected += 1
    assert len(rows) == expected


def test_media_catalog_kinds(spark, sf001):
    got = {r.file_id: r.kind for r in feeds.media_file_catalog(spark, sf001).collect()}
    for r in feeds.media(spark, sf001).collect():
        c = bytes(r.content)
        if c.startswith(b"\x89PNG\r\n\x1a\n"):
            assert got[r.file_id] == "image"
        elif c[4:8] == b"ftyp":
            assert got[r.file_id] == "video"
        elif c.startswith(b"RIFF") and c[8:12] == b"WAVE":
            assert got[r.file_id] == "audio"
        elif not c or c.startswith(b"PK"):
            assert got[r.file_id] is None


def test_image_metadata_header(spark, sf001):
    import struct

    got = {r.file_id: r for r in feeds.image_metadata(spark, sf001).collect()}
    for r in feeds.media(spark, sf001).collect():
        c = bytes(r.content)
        if c.startswith(b"\x89PNG\r\n\x1a\n") and c[12:16] == b"IHDR":
            w, h = struct.unpack(">II", c[16:24])
            assert (got[r.file_id].width, got[r.file_id].height) == (w, h)


def test_meter_documents_round_trip(spark, sf001):
    import json

    docs = {r.doc_id: json.loads(r.doc) for r in feeds.meter_day_documents(spark, sf001).collect()}
    for r in feeds.meter_days(spark, sf001).collect():
        d = docs[r.rec_id]
        assert d["meter_id"] == r.meter_id and d["dt"] == r.DT.isoformat()
        assert ("kwh_total" in d) == (r.kwh_total is not None)


def test_vibration_records_complete(spark, sf001):
    out = feeds.vibration_channel_records(spark, sf001).collect()
    n = feeds.table(spark, sf001, "vibration_channels").count()
    assert sum(r.n_records for r in out) == n
    for r in out:
        ids = [x.vibe_id for x in r.records]
        assert ids == sorted(ids) and len(ids) == r.n_records


def test_locf_window_blocks_match_single_window(spark, sf001):
    from sparkprep.operators import impute

    df = compressor.distinct_readings(compressor.readings(spark, sf001).select("reading_id", "unit_id", "ts", "TP2"))
    a = impute.impute_locf(df, ["TP2"], ["ts", "reading_id"], ["unit_id"], block="day")
    b = impute.impute_locf(df, ["TP2"], ["ts", "reading_id"], ["unit_id"], block=None)
    assert sorted(map(tuple, a.select("reading_id", "TP2").collect())) == sorted(map(tuple, b.select("reading_id", "TP2").collect()))


def test_boosted_trees_beat_floor(spark, sf001):
    out = collider.collider_train_boosted(spark, sf001)
    truth = collider.events(spark, sf001).select("EventId", "Label")
    rows = out.join(truth, "EventId").filter(F.col("Label").isNotNull()).collect()
    acc = np.mean([r.prediction == r.Label for r in rows])
    share_b = np.mean([r.Label == "b" for r in rows])
    assert acc >= share_b
    pos = [r.probability_s for r in rows if r.Label == "s"]
    neg = [r.probability_s for r in rows if r.Label == "b"]
    auc = np.mean([(p > q) + 0.5 * (p == q) for p in pos for q in neg])
    assert auc >= 0.70


def test_batch_predict_round_trip(spark, sf001):
    out = loans.loan_batch_predict(spark, sf001).collect()
    hold = loans.loans(spark, sf001).filter(F.col("submitted_at") >= F.lit("2022-01-01").cast("timestamp_ntz")).count()
    assert len(out) == hold
    assert all(0.0 <= r.probability_default <= 1.0 for r in out)
    d = [r.probability_default for r in out if r.prediction == "default"]
    p = [r.probability_default for r in out if r.prediction == "paid"]
    assert not d or not p or min(d) >= max(p)


def test_stream_restart_adds_nothing(spark, sf0001, tmp_path):
    from sparkprep.streaming.ingest import ingest_heat_feed, ingested_documents

    src = tmp_path / "in"
    src.mkdir()
    for r in feeds.heat_files(spark, sf0001).collect():
        (src / r.file_name).write_text(r.body, encoding="utf-8")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    ingest_heat_feed(spark, str(src), sink, ckpt, max_files_per_trigger=1)
    first = sorted(map(tuple, ingested_documents(spark, sink).collect()))
    ingest_heat_feed(spark, str(src), sink, ckpt, max_files_per_trigger=1)
    assert sorted(map(tuple, ingested_documents(spark, sink).collect())) == first
    batch_rows, _bad = delimited.heat_documents(feeds.heat_files(spark, sf0001))
    assert sorted(map(tuple, batch_rows.collect())) == first


def test_stream_prepare_restart(spark, sf0001, tmp_path):
    root = str(tmp_path / "sp")
    first = sorted(map(tuple, compressor.compressor_stream_prepare(spark, sf0001, work=root).collect()))
    again = sorted(map(tuple, compressor.compressor_stream_prepare(spark, sf0001, work=root).collect()))
    assert first == again
    assert len(first) == compressor.readings(spark, sf0001).select("reading_id").distinct().count()
