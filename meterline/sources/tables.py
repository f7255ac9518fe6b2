"""Reading the telemetry tables and the message stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Schema of a message as a message-bus source (Kafka) returns it.
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored messages with the message-bus schema, as a batch DataFrame."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(folder, "sensor_messages"))


def stream_messages(
    spark: SparkSession,
    path: str,
    *,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    kafka: dict[str, str] | None = None,
) -> DataFrame:
    """Messages as a stream.

    With ``kafka`` options (``kafka.bootstrap.servers``, ``subscribe``, ...)
    the stream comes from a Kafka cluster; otherwise from Parquet files with
    the message schema at ``path``: one file, or a folder of them (a table in parts, or a
    landing folder of exported topics).
    """
    if kafka is not None:
        reader = spark.readStream.format("kafka")
        for k, v in kafka.items():
            reader = reader.option(k, v)
        return reader.load()
    # Without recursive lookup, a stream can't read a single file.
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
