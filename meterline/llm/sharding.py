"""Shuffle a corpus into shards: a two-pass external shuffle.

Pass 1 scatters the records over memory-sized buckets with a seeded hash. Pass 2
shuffles each bucket (Fisher-Yates) and writes it. The buckets' row counts give each
bucket its place in the global order, which is cut into shards of equal row count:
sizes differ by one row at most, and slots count from 0 without gaps.

Null texts are records too. The scatter hashes id and text, and a bucket's rows are put in
the order of their hashes before they are shuffled. So the same rows, however partitioned,
always go to the same places; rows equal in all columns may trade theirs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import run_dir

BUCKET_BYTES = 32 << 20
GROUP = 10_000
RECORD_BYTES = 64  # what a record weighs beside its text


def _places(counts: DataFrame) -> DataFrame:
    """Rows in all buckets before each one (``begin``), summed group by group of buckets."""
    group = F.floor(F.col("bucket") / GROUP)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    groups = counts.groupBy(group.alias("group")).agg(F.sum("count").alias("rows"))
    earlier = F.coalesce(F.sum("rows").over(before.orderBy("group")), F.lit(0))  # a row for each GROUP buckets
    groups = groups.select("group", earlier.alias("earlier"))
    inside = F.coalesce(F.sum("count").over(before.partitionBy("group").orderBy("bucket")), F.lit(0))
    return counts.withColumn("group", group).withColumn("inside", inside).join(groups, "group").select(
        "bucket", (F.col("earlier") + F.col("inside")).alias("begin")
    )


def write_shards(documents: DataFrame, shards: int = 16, seed: int = 7, path: str | None = None) -> DataFrame:
    """Write all documents, shuffled, as a Parquet table partitioned by shard, and return it.

    Columns: row (the document's own columns), slot (place in the shard), shard.
    """
    spark = documents.sparkSession
    path = path or run_dir(spark, "shards")
    weight = F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES
    total, n = documents.agg(F.sum(weight.cast("long")), F.count(F.lit(1))).first()
    buckets = 1 + (total or 0) // BUCKET_BYTES
    rows = documents.select(
        F.struct("*").alias("row"), F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets)).alias("bucket"),
        F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in documents.columns]).alias("key"),
    )
    places = _places(rows.groupBy("bucket").count())
    cuts = [n * s // shards for s in range(shards + 1)]

    def shuffle(table: pa.Table) -> pa.Table:
        bucket, begin = table["bucket"][0].as_py(), table["begin"][0].as_py()
        order = np.random.default_rng([seed, bucket]).permutation(len(table))
        order = np.argsort(table["key"].to_numpy(), kind="stable")[order]
        place = begin + np.arange(len(table))
        shard = np.searchsorted(cuts, place, "right") - 1
        return pa.table({
            "row": table["row"].take(pa.array(order)),
            "slot": pa.array(place - np.asarray(cuts)[shard]),
            "shard": pa.array(shard.astype(np.int32)),
        })

    schema = T.StructType([
        T.StructField("row", rows.schema["row"].dataType), T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType()),
    ])
    shuffled = rows.join(places, "bucket").groupBy("bucket").applyInArrow(shuffle, schema)
    shuffled.write.partitionBy("shard").parquet(path)
    return spark.read.schema(schema).parquet(path)
