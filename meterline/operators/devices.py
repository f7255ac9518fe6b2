"""The device registry: which physical device, model and site stand behind a sensor name.

A sensor name is not unique: a replacement device keeps the name. Names
compare exactly (case, spaces and Unicode count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FAR_FUTURE = "9999-12-31 00:00:00"


def latest_by_name(devices: DataFrame) -> DataFrame:
    """One row per sensor name, from its device with the latest installed_at (then
    greatest sensor_id): sensor_name, sensor_id, model, site_id."""
    latest = F.max_by(
        F.struct("sensor_id", "model", "site_id"), F.struct("installed_at", "sensor_id")
    )
    return devices.groupBy("sensor_name").agg(latest.alias("d")).select(
        "sensor_name", "d.sensor_id", "d.model", "d.site_id"
    )


def service_segments(devices: DataFrame) -> DataFrame:
    """Time segments per name in which one device answers for it.

    Within [seg_start, seg_end) the device in service with the latest
    installed_at (then greatest sensor_id) is ``sensor_id``. Service intervals
    are [installed_at, retired_at), open-ended when retired_at is null. The
    table grows with the registry, not with the readings, so a reading needs
    one range-join match instead of a pick among all candidate devices.
    """
    far = F.to_timestamp(F.lit(FAR_FUTURE))
    d = devices.select(
        "sensor_name", "sensor_id", "installed_at", F.coalesce("retired_at", far).alias("until")
    )
    bounds = (
        d.select("sensor_name", F.col("installed_at").alias("t"))
        .union(d.select("sensor_name", F.col("until").alias("t")))
        .distinct()
    )
    w = Window.partitionBy("sensor_name").orderBy("t")
    segs = bounds.withColumn("seg_end", F.lead("t").over(w)).where(F.col("seg_end").isNotNull())
    segs = segs.withColumnRenamed("t", "seg_start")
    dd = d.withColumnRenamed("sensor_name", "_dn")
    cover = segs.join(
        dd,
        (F.col("sensor_name") == F.col("_dn"))
        & (F.col("installed_at") <= F.col("seg_start"))
        & (F.col("until") >= F.col("seg_end")),
    ).select("sensor_name", "seg_start", "seg_end", "sensor_id", "installed_at")
    pick = F.max_by(F.col("sensor_id"), F.struct("installed_at", "sensor_id"))
    return cover.groupBy("sensor_name", "seg_start", "seg_end").agg(pick.alias("sensor_id"))


def attribute_device(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Add ``sensor_id`` of the device in service under the reading's name at its ts (or null)."""
    segs = service_segments(devices).withColumnRenamed("sensor_name", "_sn")
    cond = (
        (F.col("name") == F.col("_sn"))
        & (F.col("ts") >= F.col("seg_start"))
        & (F.col("ts") < F.col("seg_end"))
    )
    return readings.join(segs, cond, "left").drop("_sn", "seg_start", "seg_end")


def with_site(readings: DataFrame, devices: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``site_id`` and ``model`` of the name's latest-installed device; ``inner`` leaves
    out unknown names."""
    names = latest_by_name(devices).select(
        F.col("sensor_name").alias("name"), "site_id", F.col("model").alias("device_model")
    )
    return readings.join(names, "name", how)
