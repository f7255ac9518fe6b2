"""Jobs over all readings, against plain Python over the same readings."""

import math
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from meterline.plans import meter_jobs
from meterline.plans.context import Inputs

QUARTER = timedelta(minutes=15)
EPOCH = datetime(1970, 1, 1)


def rounded_up(ts):
    return EPOCH - (EPOCH - ts) // QUARTER * QUARTER


def day_end(ts):
    end = datetime(ts.year, ts.month, ts.day, 22)
    return end if ts < end else end + timedelta(days=1)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def readings(spark, folder):
    return Inputs(spark, folder).readings().collect()


@pytest.fixture(scope="module")
def site_of(spark, folder):
    newest = {}
    for d in Inputs(spark, folder).devices().collect():
        newest[d.sensor_name] = max(newest.get(d.sensor_name, (datetime.min, -1, None)), (d.installed_at, d.sensor_id, d.site_id))
    return {name: d[2] for name, d in newest.items()}


def close(x):
    return None if x is None else pytest.approx(x, rel=1e-9, nan_ok=True)


def test_periods(spark, folder, readings):
    want = {}
    for r in readings:
        start = {"Mov1": EPOCH + (r.ts - EPOCH) // QUARTER * QUARTER, "Etot": r.ts, "Wtot": r.ts}.get(r.topic, r.ts - QUARTER)
        want[r.topic, r.partition, r.offset] = (start, start + QUARTER if r.topic == "Mov1" else r.ts)
    got = meter_jobs.period_alignment(spark, folder).collect()
    assert {(r.topic, r.partition, r.offset): (r.period_start, r.period_end) for r in got} == want


def device_at(devices, r):
    """Id of the newest device in service under the reading's name at its time."""
    there = [(d.installed_at, d.sensor_id) for d in devices if d.sensor_name == r.name and d.installed_at <= r.ts and (d.retired_at is None or r.ts < d.retired_at)]
    return max(there)[1] if there else None


def test_continuous_totals(spark, folder, readings):
    devices = sorted(Inputs(spark, folder).devices().collect(), key=lambda d: (d.installed_at, d.sensor_id))
    seeds = {d.sensor_id: d.meter_seed for d in devices if d.meter_seed is not None and math.isfinite(d.meter_seed)}
    use = defaultdict(list)
    for r in readings:
        if r.topic in ("Etot", "Wtot") and math.isfinite(r.value) and device_at(devices, r) in seeds:
            device = device_at(devices, r)
            use[device].append(((r.ts, r.arrived_at, r.topic, r.partition, r.offset), r.value - seeds[device]))
    want, stood = {}, defaultdict(float)
    for d in devices:
        for order, used in use[d.sensor_id]:
            want[order[2:]] = (d.sensor_name, d.sensor_id, close(stood[d.sensor_name] + used))
        stood[d.sensor_name] += max(use[d.sensor_id])[1] if use[d.sensor_id] else 0
    rows = meter_jobs.continuous_meter_totals(spark, folder).collect()
    assert {(r.topic, r.partition, r.offset): (r.name, r.sensor_id, r.total) for r in rows} == want and len(rows) == len(want) > 0


def test_continuous_total_goes_on_after_a_replacement(spark):
    """Made-up meter: seed 100 and readings up to 220, then two devices, one of them silent."""
    devices = spark.createDataFrame(
        [(1, "m", "2026-01-01", 100.0), (2, "m", "2026-01-05", 7.0), (3, "m", "2026-01-06", 5.0), (4, "x", "2026-01-01", None)],
        "sensor_id long, sensor_name string, installed_at string, meter_seed double",
    )
    rows = [(1, 160.0), (1, 220.0), (3, 45.0), (3, float("inf")), (4, 1.0)]
    readings = spark.createDataFrame([("Etot", 0, i, s, i, i, v) for i, (s, v) in enumerate(rows)], "topic string, partition int, offset long, sensor_id long, ts long, arrived_at long, value float")
    got = meter_jobs.continuous_totals(readings, devices).orderBy("offset").collect()
    assert [r.total for r in got] == [60.0, 120.0, 160.0]
