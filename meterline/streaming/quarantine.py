"""Win back quarantined messages whose frame header is wrong but whose payload is readable.

A replay tries every schema registered for a message's topic on its payload. What it wins
back is one new batch of the table ``won_back``, committed at once. Both other tables follow
from it: the readings are those ingested and those won back, the quarantine holds the rejects
not won back. So a message is never in both or in neither, and a second replay finds only
what was rejected since or has become readable through newly registered schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefmt import parse_event_time
from ..operators import ingest
from . import batches, pipeline

# Reasons that a wrong header can cause; the others leave nothing to read.
HEADER_REASONS = ("bad_magic", "unknown_schema", "bad_payload")
WON_BACK_SCHEMA = f"{pipeline.READINGS_SCHEMA}, reason string"


def readable(rejects: DataFrame, registry: ingest.Registry) -> DataFrame:
    """Rejects that one of their topic's schemas reads to the last byte, as readings with
    their old ``reason``. If several schemas do, the lowest schema id counts."""
    tried = rejects.where(F.col("reason").isin(*HEADER_REASONS)).join(
        registry.table(rejects.sparkSession), F.concat("topic", F.lit("-value")) == F.col("_subject")
    )
    tried = tried.withColumn("datum", registry.decode(F.col("value"), F.col("layout")))
    tried = tried.withColumn("ts", parse_event_time(F.col("datum.timestamp"))).where(F.col("datum.ok") & F.col("ts").isNotNull())
    read = F.struct(
        F.col("_id").alias("schema_id"), "datum.name", "ts", F.col("datum.value").cast("float").alias("value"), "datum.unit", "arrived_at", "reason"
    )
    best = tried.groupBy(*pipeline.RECORD).agg(F.min_by(read, F.col("_id")).alias("read"))
    return best.select(*pipeline.RECORD, "read.*").select(*pipeline.READINGS_COLUMNS, "reason")


def won_back(spark: SparkSession, out: str) -> DataFrame:
    """Readings that replays have won back so far, with the reason of their rejection."""
    return batches.read(spark, f"{out}/won_back", WON_BACK_SCHEMA)


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    """Messages still in quarantine, with reason and raw bytes."""
    rejects = batches.read(spark, f"{out}/rejects", pipeline.REJECTS_SCHEMA)
    return rejects.join(won_back(spark, out).select(*pipeline.RECORD), pipeline.RECORD, "left_anti")


def all_readings(spark: SparkSession, out: str) -> DataFrame:
    """Readings as ingested, and those won back."""
    ingested = batches.read(spark, f"{out}/readings", pipeline.READINGS_SCHEMA)
    return ingested.unionByName(won_back(spark, out).drop("reason"))


def replay(spark: SparkSession, out: str, registry: ingest.Registry) -> None:
    """Try the quarantine of the ingest tables under ``out`` again. Run one replay at a time."""
    table = f"{out}/won_back"
    number = max(batches.committed(spark, table), default=-1) + 1
    batches.commit(readable(quarantined(spark, out), registry), table, number)
