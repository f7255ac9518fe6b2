"""Operators on small hand-built tables, including a hot key and odd rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from meterline.operators.meters import meter_steps, running_total

SCHEMA = "topic string, partition int, offset long, name string, ts timestamp, value float, arrived_at timestamp"
T0 = dt.datetime(2020, 1, 1)


def _readings(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_running_total_from_seed(spark):
    rows = [("Wtot", 0, i, "w", T0 + dt.timedelta(days=i), v, T0 + dt.timedelta(days=i))
            for i, v in enumerate([110.0, 100.5, 0.0])]
    out = running_total(_readings(spark, rows), 850.8).orderBy("offset").collect()
    assert [r.total for r in out] == pytest.approx([960.8, 1061.3, 1061.3])


def test_meter_steps_band_and_first_reading(spark):
    rows = [("Wtot", 0, i, "w", T0 + dt.timedelta(days=i), v, T0 + dt.timedelta(days=i))
            for i, v in enumerate([960.0, 1070.0, 1070.0, 1190.0, 5.0])]
    out = meter_steps(_readings(spark, rows), F.lit(100.0), F.lit(120.0)).orderBy("offset").collect()
    assert [r.delta for r in out] == [None, 110.0, 0.0, 120.0, -1185.0]
    assert [r.in_band for r in out] == [None, True, False, False, False]
