"""Cumulative meters: running totals from increments, and steps between totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .prefix import PER_SENSOR_LEVELS, prefix_aggregate

EVENT_ORDER = ["ts", "arrived_at", "topic", "partition", "offset"]
ARRIVAL_ORDER = ["arrived_at", "topic", "partition", "offset"]


def running_total(readings: DataFrame, seed: float = 0.0, order: str = "event") -> DataFrame:
    """Add ``total``: seed plus the sum of this and all earlier values of the same name.

    ``order`` is ``event`` (ts, then arrival) or ``arrival``. NaN makes the
    total and all later ones NaN.
    """
    cols, time_col = (EVENT_ORDER, "ts") if order == "event" else (ARRIVAL_ORDER, "arrived_at")
    df = prefix_aggregate(
        readings, ["name"], cols, F.col("value").cast("double"), "sum", "_run",
        inclusive=True, time_col=time_col, levels=PER_SENSOR_LEVELS,
    )
    return df.withColumn("total", F.lit(float(seed)) + F.col("_run")).drop("_run")


def meter_steps(readings: DataFrame, lo, hi) -> DataFrame:
    """Add ``value`` as double, ``previous_value``, ``previous_ts``, ``delta`` and ``in_band``.

    The previous reading is the one before in (ts, arrival) order of the same
    name. ``lo``/``hi`` are columns with the band ``[lo, hi)``; a fall, a
    repeat or NaN are out of band; ``in_band`` is null for a first reading.
    """
    key = F.struct(*[F.col(c) for c in EVENT_ORDER], F.col("value").cast("double").alias("v"))
    df = prefix_aggregate(
        readings, ["name"], EVENT_ORDER, key, "max", "_prev",
        inclusive=False, time_col="ts", levels=PER_SENSOR_LEVELS,
    )
    delta = F.col("value") - F.col("previous_value")
    in_band = F.when(F.col("delta").isNull(), F.lit(None).cast("boolean")).when(
        F.isnan("delta"), F.lit(False)
    ).otherwise((F.col("delta") >= lo) & (F.col("delta") < hi))
    return (
        df.withColumns(
            {
                "value": F.col("value").cast("double"),
                "previous_value": F.col("_prev.v"),
                "previous_ts": F.col("_prev.ts"),
            }
        )
        .withColumn("delta", delta)
        .withColumn("in_band", in_band)
        .drop("_prev")
    )
