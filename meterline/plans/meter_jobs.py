"""Jobs on cumulative meters, lateness and watermark behaviour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import devices as dev
from ..operators.lateness import late_arrival_audit as audit_lateness
from ..operators.lateness import split_by_lateness, watermark_drops
from ..operators.meters import EVENT_ORDER, meter_steps, running_total
from ..operators.rollup import daily_rollup
from ..session import run_dir, stored
from .context import Inputs

INCREMENT_TOPICS = ["W1", "HVAC1", "HVAC2", "MiAC1", "MiAC2"]
METER_TOPICS = ["Etot", "Wtot"]
DEFAULT_LATENESS_LIMIT_S = 3 * 24 * 3600
READING_KEY = ["topic", "partition", "offset"]


def meter_running_total(spark: SparkSession, folder: str, seed: float = 0.0) -> DataFrame:
    """Running total per name of increment readings, in event-time order, from ``seed``."""
    r = Inputs(spark, folder).stored_readings(INCREMENT_TOPICS)
    return running_total(r, seed, "event").select(*READING_KEY, "name", "ts", "total")


def _steps(inp: Inputs) -> DataFrame:
    r = inp.stored_readings(METER_TOPICS)
    cat = inp.catalog
    lo = cat.lookup(F.col("topic"), "lo", "double")
    hi = cat.lookup(F.col("topic"), "hi", "double")
    return meter_steps(r, lo, hi)


def meter_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Steps between consecutive meter totals, flagged when outside the daily band."""
    s = _steps(Inputs(spark, folder))
    return s.select(*READING_KEY, "name", "ts", "value", "delta", "in_band")


def meter_reset_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Meter totals that fell, and whether a device installed since explains each fall."""
    inp = Inputs(spark, folder)
    resets = _steps(inp).where(F.col("delta") < 0)
    d = inp.devices().select(F.col("sensor_name").alias("_sn"), "installed_at")
    cond = (
        (F.col("name") == F.col("_sn"))
        & (F.col("installed_at") > F.col("previous_ts"))
        & (F.col("installed_at") <= F.col("ts"))
    )
    replaced = resets.join(d, cond, "left_semi").select(*READING_KEY).withColumn("replaced", F.lit(True))
    return (
        resets.join(replaced, READING_KEY, "left")
        .select(*READING_KEY, "name", "ts", "previous_value", "value",
                F.coalesce("replaced", F.lit(False)).alias("replaced"))
    )


def meter_daily_consumption_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Daily energy and water meter consumption per site; falls count as resets."""
    inp = Inputs(spark, folder)
    s = _steps(inp).where(F.col("delta").isNotNull())
    s = dev.with_site(s, inp.devices())
    return s.groupBy("site_id", "topic", F.to_date("ts").alias("date")).agg(
        F.coalesce(F.sum(F.when(F.col("delta") >= 0, F.col("delta"))), F.lit(0.0)).alias("consumption"),
        F.count_if(F.col("delta") < 0).alias("n_resets"),
    )


def continuous_totals(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Add ``total``: what a meter has counted since its first device started, replacements included.

    ``readings`` have a ``sensor_id``. A device counts from its ``meter_seed``, and starts where the
    devices installed before it under the same name stood at their last reading. Without a finite
    value or seed a reading has no total and is left out. Only one row per device is put in
    order, however many readings a meter sent.
    """
    seed = F.col("meter_seed")
    d = devices.where(seed.isNotNull() & _finite(seed)).select("sensor_id", "sensor_name", "installed_at", "meter_seed")
    use = (F.col("value").cast("double") - seed).alias("use")
    r = readings.where(_finite(F.col("value"))).join(d.select("sensor_id", "meter_seed"), "sensor_id").select(readings["*"], use)
    last = r.groupBy("sensor_id").agg(F.max_by("use", F.struct(*EVENT_ORDER)).alias("last"))
    earlier = Window.partitionBy("sensor_name").orderBy("installed_at", "sensor_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("last").over(earlier), F.lit(0.0)).alias("start")
    starts = d.join(last, "sensor_id", "left").select("sensor_id", start)
    return r.join(starts, "sensor_id").withColumn("total", F.col("start") + F.col("use")).drop("start", "use")


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) < float("inf"))


def continuous_meter_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One unbroken running total for each site meter, across device replacements."""
    inp = Inputs(spark, folder)
    r = dev.attribute_device(inp.readings(METER_TOPICS), inp.devices()).where("sensor_id is not null")
    r = stored(r.select(*READING_KEY, "name", "sensor_id", "ts", "value", "arrived_at"), "meter-readings")
    return continuous_totals(r, inp.devices()).select(*READING_KEY, "name", "sensor_id", "ts", "total")


def late_arrival_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far each reading trails the newest reading its sensor had already delivered."""
    r = Inputs(spark, folder).stored_readings()
    return audit_lateness(r).select(*READING_KEY, "name", "ts", "lateness_s")


def late_rejects(spark: SparkSession, folder: str, limit_s: int = DEFAULT_LATENESS_LIMIT_S) -> DataFrame:
    """Readings later than the limit, kept for inspection."""
    r = Inputs(spark, folder).stored_readings()
    _, rejected = split_by_lateness(audit_lateness(r), limit_s)
    return rejected.select(*READING_KEY, "name", "ts", "lateness_s")


def late_tolerant_daily_total(
    spark: SparkSession, folder: str, limit_s: int = DEFAULT_LATENESS_LIMIT_S, rejects: str | None = None
) -> DataFrame:
    """Daily rollups of readings up to the lateness limit, W1 summed too.

    Readings that are later, of any topic, are written to the table ``rejects``.
    """
    inp = Inputs(spark, folder)
    fns = {m.model: m.daily_fn for m in inp.catalog.models.values() if m.daily_fn in ("avg", "sum")}
    fns["W1"] = "sum"
    accepted, late = split_by_lateness(stored(audit_lateness(inp.stored_readings()), "lateness"), limit_s)
    late.select(*READING_KEY, "name", "ts", "lateness_s").write.parquet(rejects or run_dir(spark, "late_rejects"))
    return daily_rollup(accepted.where(F.col("topic").isin(sorted(fns))), fns)


def lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: readings, late readings, worst lateness and late share."""
    a = audit_lateness(Inputs(spark, folder).stored_readings())
    g = a.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("lateness_s") > 0).alias("n_late"),
        F.max("lateness_s").alias("max_lateness_s"),
    )
    return g.withColumn("late_share", F.col("n_late") / F.col("n_readings"))


def _arrivals(inp: Inputs, topics=None) -> DataFrame:
    r = inp.readings(topics).select(*READING_KEY, "name", "ts", "value", "arrived_at")
    return stored(r, "arrivals")


def stream_late_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Readings a one-second watermark per topic drops, messages arriving in order."""
    d = watermark_drops(_arrivals(Inputs(spark, folder)), ["topic"], 1)
    return d.where("dropped").select(*READING_KEY, "name", "ts", "label")


def stream_arrival_order_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The daily rollup a per-topic one-second watermark stream emits, with dropped counts."""
    inp = Inputs(spark, folder)
    fns = {m.model: m.daily_fn for m in inp.catalog.models.values() if m.daily_fn in ("avg", "sum")}
    d = watermark_drops(_arrivals(inp, sorted(fns)), ["topic"], 1)
    kept = ~F.col("dropped")
    g = d.groupBy("topic", "name", "window_end", "label").agg(
        F.sum(F.when(kept, F.col("value").cast("double"))).alias("total"),
        F.count_if(kept).alias("n_kept"),
        F.count_if(F.col("dropped")).alias("n_dropped"),
    )
    # One row per topic: its final watermark (bounded by the catalog's models).
    final = d.groupBy("topic").agg((F.max("ts") - F.make_dt_interval(secs=F.lit(1))).alias("wm"))
    fn = inp.catalog.lookup(F.col("topic"), "daily_fn", "string")
    out = g.join(F.broadcast(final), "topic").where((F.col("n_kept") > 0) & (F.col("window_end") <= F.col("wm")))
    value = F.when(fn == "avg", F.col("total") / F.col("n_kept")).otherwise(F.col("total"))
    return out.select("topic", "name", F.col("label").alias("timestamp"), value.alias("value"), "n_dropped")


def stream_shared_watermark_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Readings one shared watermark would drop that per-topic watermarks keep."""
    r = _arrivals(Inputs(spark, folder))
    dropped_anyway = watermark_drops(r, ["topic"], 1).where("dropped").select(*READING_KEY)
    shared = watermark_drops(r, [], 1).where("dropped").select(*READING_KEY, "name", "ts")
    return shared.join(dropped_anyway, READING_KEY, "left_anti")


def period_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """The period each reading describes: the quarter-hour ending at ts for periodic sensors,
    the quarter-hour holding it for motion events, the instant itself for meters."""
    r = Inputs(spark, folder).readings()
    quarter = F.make_dt_interval(mins=F.lit(15))
    floor_q = F.timestamp_micros(F.floor(F.unix_micros("ts") / (15 * 60 * 1_000_000)) * (15 * 60 * 1_000_000))
    start = (
        F.when(F.col("topic") == "Mov1", floor_q)
        .when(F.col("topic").isin(METER_TOPICS), F.col("ts"))
        .otherwise(F.col("ts") - quarter)
    )
    end = (
        F.when(F.col("topic") == "Mov1", floor_q + quarter)
        .otherwise(F.col("ts"))
    )
    return r.select(*READING_KEY, "ts", start.alias("period_start"), end.alias("period_end"))
