"""Tables that later batches correct: batches, order, repeats and restarts change nothing."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from sparkprep.functions.ordered import group_quantiles, ordered_values
from sparkprep.plans import compressor, feeds
from sparkprep.streaming import history, hourly, upserts


def test_batches_and_restarts_do_not_change_hours(spark, sf0001, tmp_path):
    rows = spark.read.parquet(os.path.join(sf0001, "compressor_readings.parquet"))
    name = "compressor_readings.parquet"
    rows.coalesce(1).write.parquet(str(tmp_path / "one" / name))
    whole = compressor.compressor_hourly_feed(spark, str(tmp_path / "one")).collect()
    source, root = str(tmp_path / "many" / name), str(tmp_path / "root")
    shuffled = rows.orderBy(F.hash("reading_id", F.lit(5)))
    parts = shuffled.randomSplit([1.0, 1.0, 1.0], 3)
    for part in [parts[0], parts[1], parts[0].union(parts[2])]:  # the last file sends old readings again
        part.coalesce(2).write.mode("append").parquet(source)
        found = compressor.compressor_hourly_feed(spark, str(tmp_path / "many"), root)
        upserts.fold_rows(spark, root, ["unit_id", "hour", "column"], ["version"])
    again = compressor.compressor_hourly_feed(spark, str(tmp_path / "many"), root)
    assert rows_of(found.collect()) == rows_of(whole) == rows_of(again.collect())


def test_small_files_share_a_batch(spark, sf0001, tmp_path):
    name = "compressor_readings.parquet"
    rows = spark.read.parquet(os.path.join(sf0001, name))
    rows.limit(300).repartition(6).write.parquet(str(tmp_path / name))
    results = []
    for run, size in enumerate([1, 1 << 20]):
        root = str(tmp_path / str(run))
        hourly.feed_hours(spark, str(tmp_path / name), root, "reading_id", "unit_id", "ts", ["TP2"], size)
        assert len(os.listdir(f"{root}/rows")) == (1 if run else 6)
        results.append(rows_of(hourly.hourly_figures(spark, root, "unit_id").collect()))
    assert results[0] == results[1]


def test_hours_without_values_and_totals_beyond_decimals(spark, tmp_path):
    start = dt.datetime(2021, 3, 14, 2, 59, 59, 999999)
    rows = [(1, 7, start, None), (2, 7, start, float("nan")), (3, 7, start + dt.timedelta(seconds=1), 1e300), (4, 7, start + dt.timedelta(hours=1), 2.5)]
    spark.createDataFrame(rows, "id long, unit int, ts timestamp_ntz, v double").write.parquet(str(tmp_path / "t"))
    hourly.feed_hours(spark, str(tmp_path / "t"), str(tmp_path / "root"), "id", "unit", "ts", ["v"])
    found = {r.hour.hour: (r.n, r.hour_mean, r.hour_max, r.hour_min, r.hour_total) for r in hourly.hourly_figures(spark, str(tmp_path / "root"), "unit").collect()}
    assert found[2] == (0, None, None, None, None) and found[3][0] == 2 and found[3][4] == pytest.approx(1e300)


def heat_file(site, day, lines):
    header = "DATE,HEAT_DEMAND_HOUR_MEAN,HEAT_DEMAND_HOUR_MAX,HEAT_DEMAND_HOUR_MIN,HEAT_DEMAND_HOUR_TOTAL,REG_DT,QUALITY"
    return site, f"HD_{site}_{day}.csv", "\n".join([header, *lines]) + "\n"


def test_files_in_any_order_and_twice_give_one_history(spark, tmp_path):
    line = "2021-01-01 {:02}:00:00,{},2,1,,{},ok"
    files = [
        heat_file(1, "a", [line.format(0, 1.5, "2021-01-02 00:00:00"), line.format(1, 3, "2021-01-02 00:00:00"), "short,line,x"]),
        heat_file(1, "b", [line.format(1, "NaN", "2021-01-03 00:00:00"), line.format(1, 9, "2021-01-01 00:00:00")]),  # a later correction without a value
        heat_file(1, "c", [line.format(0, 7, "2021-01-02 00:00:00"), line.format(0, 8, "2021-01-02 00:00:00"), "2021-02-30 00:00:00,1,1,1,1,2021-01-02 00:00:00,"]),
        heat_file(2, "a", []),
    ]
    results = []
    for run in range(4):
        order = random.Random(run).sample(files, len(files)) + files[:run]
        root = str(tmp_path / str(run))
        for batch, file in enumerate(order):
            history.merge_heat_files(spark.createDataFrame([file], "site_id long, file_name string, body string"), root, batch)
            if run % 2:
                upserts.fold_rows(spark, f"{root}/history", history.KEYS, history.VERSION)
        results.append((rows_of(history.heat_history(spark, root).collect()), rows_of(history.rejected_heat_lines(spark, root).collect())))
    assert all(r == results[0] for r in results)
    kept, rejected = results[0]
    assert [(r[1].hour, r[2], r[-1]) for r in kept] == [(0, 8.0, "HD_1_c.csv"), (1, None, "HD_1_b.csv")]
    assert [(r[1], r[3][:10]) for r in rejected] == [("HD_1_a.csv", "short,line"), ("HD_1_c.csv", "2021-02-30")]


def test_history_reads_only_new_files(spark, sf0001, tmp_path):
    files = spark.read.parquet(os.path.join(sf0001, "heat_feed_files.parquet"))
    source = str(tmp_path / "heat_feed_files.parquet")
    for part in files.randomSplit([1.0, 1.0], 1):
        part.write.mode("append").parquet(source)
        found = feeds.heat_demand_history(spark, str(tmp_path), str(tmp_path / "root"))
    assert rows_of(found.collect()) == rows_of(feeds.heat_demand_history(spark, sf0001).collect())


def test_group_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(2)
    busy = rng.normal(size=3000).round(2)  # one group holds most rows, many of them equal
    groups = {"busy": busy, "one": [4.0], "pair": [1.0, 2.0], "flat": [3.0] * 50, "wide": [-1e300, 0.0, -0.0, 1e300, 5.0], "none": [None, float("nan")]}
    rows = [(g, float(v) if v is not None else None, 7) for g, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "g string, v double, w long").repartition(4)
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    found = {(r.g, r.column): r.quantiles for r in group_quantiles(df, ["v", "w"], ["g"], probs).collect()}
    for g, values in groups.items():
        if g != "none":
            assert found.pop((g, "v")) == pytest.approx(np.quantile(np.array(values, float), probs).tolist(), rel=1e-12)
        assert found.pop((g, "w")) == [7.0] * 5
    assert not found
    places = ordered_values(df.where("g = 'busy'"), ["v"], ranges=8).orderBy("x").collect()
    values, counts = np.unique(busy + 0.0, return_counts=True)
    assert [(r.x, r["count"], r.before) for r in places] == list(zip(values.tolist(), counts.tolist(), (np.cumsum(counts) - counts).tolist()))


def test_degraded_faults_lose_exactly_their_share(spark, sf0001):
    found = compressor.compressor_degrade_faults(spark, sf0001).toPandas()
    before = compressor.distinct_readings(compressor.labelled_readings(spark, sf0001)).toPandas().set_index("reading_id")
    n = len(found)
    assert n == len(before) and (found.y_true.to_numpy() == before.y[found.reading_id].to_numpy()).all()
    for value, rate in ((1, 0.1), (0, 0.25)):
        own = found[found.y_true == value]
        assert abs((own.y != value).sum() - rate * len(own)) <= 0.5
    for c in compressor.SENSORS:
        old = before[c][found.reading_id].to_numpy(float)
        rate = 0 if c in compressor.ANALOG[:3] else 0.6 if c in compressor.ANALOG + compressor.SWITCHES[:2] else 0.65
        kept = ~np.isnan(found[c].to_numpy(float))
        known = ~np.isnan(old)
        assert (old[kept] == found[c].to_numpy(float)[kept]).all()
        assert abs((known & ~kept).sum() - rate * known.sum()) <= (2 * n**0.5 + 1 if rate else 0)


def test_fault_signatures_equal_their_definition(spark, sf0001):
    rows = compressor.distinct_readings(compressor.readings(spark, sf0001)).toPandas()
    log = spark.read.parquet(os.path.join(sf0001, "fault_windows.parquet")).collect()
    spans = []
    for r in log:
        try:
            start, end = (dt.datetime.strptime(t.strip(), "%m/%d/%Y %H:%M") for t in (r.starts, r.ends))
        except ValueError:
            continue
        if end >= start:
            spans.append((start, end, r.note))
    periods = []
    for start, end, note in sorted(spans, key=lambda s: s[:2]):
        if periods and start <= periods[-1][1] + dt.timedelta(minutes=1):
            periods[-1][1] = max(periods[-1][1], end)
        else:
            periods.append([start, end, set()])
        periods[-1][2] |= {note} - {None}
    inside = [(rows.ts >= s) & (rows.ts <= e) for s, e, _ in periods]
    normal = ~np.any(inside, axis=0)
    found = {(r.period_start, r.column): r for r in compressor.compressor_fault_signature(spark, sf0001).collect()}
    assert len(found) == len(periods) * len(compressor.SENSORS)
    for (start, end, notes), own in zip(periods, inside):
        for c in compressor.SENSORS:
            r, a, b = found[start, c], np.sort(rows[c][own].dropna()), np.sort(rows[c][normal].dropna())
            assert (r.period_end, r.notes, r.n_fault) == (end, sorted(notes), len(a)) and r.mean_normal == pytest.approx(b.mean())
            at = np.concatenate([a, b])
            share = lambda v: np.searchsorted(v, at, side="right") / len(v)
            assert r.distance == (pytest.approx(np.abs(share(a) - share(b)).max()) if len(a) else None)
            assert r.mean_fault == (pytest.approx(a.mean()) if len(a) else None)
