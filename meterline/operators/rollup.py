"""Daily rollups: each sensor's average or total per day window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefmt import DAY_OFFSET, DAY_SIZE, day_window, label


def with_day_window(readings: DataFrame, size: str = DAY_SIZE, offset: str = DAY_OFFSET) -> DataFrame:
    """Add ``window_start``, ``window_end`` and ``label`` (window end as text) for ``ts``."""
    w = day_window(F.col("ts"), size, offset)
    return (
        readings.withColumn("_w", w)
        .withColumns({"window_start": F.col("_w.start"), "window_end": F.col("_w.end")})
        .withColumn("label", label(F.col("window_end")))
        .drop("_w")
    )


def daily_rollup(
    readings: DataFrame,
    functions: dict[str, str],
    size: str = DAY_SIZE,
    offset: str = DAY_OFFSET,
) -> DataFrame:
    """Average or total of each topic's readings per name and day window.

    ``functions`` maps topic to ``avg`` or ``sum``. Values are summed as
    doubles (NaN propagates). One pass computes both the sum and the count, so
    the plan is one partial aggregate, one shuffle on (topic, name, window)
    and one final aggregate; a busy sensor-day is combined map-side.
    Output: topic, name, timestamp (window end label), value.
    """
    topics = sorted(functions)
    fn = F.lit(None).cast("string")
    for t in topics:
        fn = F.when(F.col("topic") == t, F.lit(functions[t])).otherwise(fn)
    agg = (
        readings.where(F.col("topic").isin(topics))
        .groupBy("topic", "name", day_window(F.col("ts"), size, offset).alias("w"))
        .agg(F.sum(F.col("value").cast("double")).alias("total"), F.count("value").alias("n"))
    )
    value = F.when(fn == "avg", F.col("total") / F.col("n")).otherwise(F.col("total"))
    return agg.select(
        "topic",
        "name",
        label(F.col("w.end")).alias("timestamp"),
        value.alias("value"),
    )


def restatements(readings: DataFrame, functions: dict[str, str]) -> DataFrame:
    """How each sensor's daily average or total changes as late readings arrive.

    A reading counts from the date of its arrival on, or from the date of its day's end if
    that is later. Each date's new readings are summed once; the sums of a day are then added
    up date by date, so only one row per sensor, day and date is sorted.
    Output: topic, name, timestamp (window end label), as_of, value, previous_value, n_new.
    """
    days = with_day_window(readings.where(F.col("topic").isin(sorted(functions))))
    known = F.greatest(F.to_date("arrived_at"), F.to_date("window_end"))
    new = days.groupBy("topic", "name", F.col("label").alias("timestamp"), known.alias("as_of")).agg(
        F.sum(F.col("value").cast("double")).alias("total"), F.count("value").alias("n"), F.count(F.lit(1)).alias("n_new")
    )
    dates = Window.partitionBy("topic", "name", "timestamp").orderBy("as_of")
    so_far = dates.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total, n = F.sum("total").over(so_far), F.sum("n").over(so_far)
    mean = F.col("topic").isin([t for t, fn in functions.items() if fn == "avg"])
    stated = new.withColumn("value", F.when(mean, total / n).otherwise(total))
    return stated.select(
        "topic", "name", "timestamp", "as_of", "value", F.lag("value").over(dates).alias("previous_value"), "n_new"
    )
