"""Readings labelled by maintenance windows, and the experiments that start from them."""

import datetime as dt

import numpy as np
import pytest
from sparkprep.plans import compressor

START = dt.datetime(2020, 4, 1)


@pytest.fixture(scope="module")
def plant(spark, tmp_path_factory):
    """1,500 readings a minute apart, made up for these tests; in a fault the pressures are higher."""
    folder = tmp_path_factory.mktemp("plant")
    windows = [(1, "4/1/2020 1:00", "4/1/2020 1:20"), (2, " 04/01/2020 01:10 ", "4/1/2020 1:29"), (3, "4/1/2020 23:50", "4/2/2020 0:09"), (4, "4/1/2020 5:00", "4/1/2020 4:00"), (5, "soon", "4/1/2020 9:00")]
    spark.createDataFrame([(*w, "air leak") for w in windows], "window_id long, starts string, ends string, note string").write.parquet(str(folder / "fault_windows.parquet"))
    noise = np.random.default_rng(1).normal(size=(1500, len(compressor.SENSORS)))
    rows = [(i, 1, START + dt.timedelta(minutes=i), START, *(float(v) + 4 * in_fault(i) for v in noise[i])) for i in range(1500)]
    columns = "reading_id long, unit_id long, ts timestamp_ntz, received_at timestamp_ntz, " + ", ".join(f"{c} double" for c in compressor.SENSORS)
    spark.createDataFrame(rows, columns).write.parquet(str(folder / "compressor_readings.parquet"))
    return str(folder)


def in_fault(minute):
    return 60 <= minute <= 89 or 1430 <= minute <= 1449


def test_overlapping_windows_label_each_reading_once(spark, plant):
    found = compressor.compressor_fault_labelling(spark, plant).select("reading_id", "y").collect()
    assert sorted(map(tuple, found)) == [(i, int(in_fault(i))) for i in range(1500)]


def test_degraded_readings_keep_their_true_labels(spark, plant):
    found = compressor.compressor_degrade_faults(spark, plant).collect()
    assert {r.reading_id: r.y_true for r in found} == {i: int(in_fault(i)) for i in range(1500)}
    assert sum(r.y != r.y_true for r in found if r.y_true) == 5
