"""Session settings and shared storage locations for the jobs."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Event times, windows and labels are defined in UTC.
SESSION_TIME_ZONE = "UTC"
# Every micro-batch opens and writes each part of a stream's state, however little it holds.
STATE_PARTITIONS = 8


def use_utc(spark: SparkSession) -> SparkSession:
    """Prepare the session for the jobs, which define wall-clock times in UTC."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables that every executor can reach.

    Read from ``spark.checkpoint.dir`` (the cluster's shared folder). Only a
    local session, whose executors share the driver's disk, may leave it unset:
    a fresh local folder is then made and registered.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="meterline-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    Cuts the lineage: what follows neither repeats the work nor depends on the
    executors that did it, and knows the table's true size.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_state(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started inside keep their state in at most ``STATE_PARTITIONS`` parts.

    For states of one row per sensor and open day. A query keeps the number that it first
    started with, and the session gets its own back.
    """
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(usual), STATE_PARTITIONS)))
    try:
        yield
    finally:
        spark.conf.set(setting, usual)
