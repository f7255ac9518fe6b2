"""Mix sources to target weights by repeating and dropping whole documents.

Every source gets a target size in words. Each of its documents should be taken
target / size times; the fractional part is rounded by the pivotal method: two
documents trade fractional copies, weighted by their size, in a random direction
until one of them has a whole number. A trade keeps the number of words.

Trades run inside buckets of bounded size, among documents of about the same length and
the longest first. The last open one of a length is settled by a draw too, and the shorter
documents of the bucket make up for the words that this adds or takes away. So each bucket
leaves one open document, a short one; the open ones of many buckets meet in the next level
of a tree until one is left per source, which goes to the nearer whole number. A source
misses its target by about half a short document, unless its long ones outweigh all others.

Documents without words are taken whole times too, and change no total. Rows are
traded in an order fixed by their ids and sizes, so a rerun agrees.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import stored
from . import textscan

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
BUCKET_WORDS = 4_000_000
BUCKET_ROWS = 2_000
FAN_IN = 10_000


@F.arrow_udf(T.LongType())
def word_count(text: pa.Array) -> pa.Array:
    counts = [textscan.words(s).counts for s in textscan.scans(text)]
    return pa.array(np.concatenate(counts) if counts else np.zeros(0), pa.int64())


def targets(sizes: list[int], weights=WEIGHTS, max_repeats: float = MAX_REPEATS) -> list[float]:
    """Target of each source: all words shared by weight (``weights`` repeating), but at most
    ``max_repeats`` times its size; what a source can't take is shared among the others."""
    w = [weights[i % len(weights)] for i in range(len(sizes))]
    out: list[float] = [0.0] * len(sizes)
    free, left = [i for i, s in enumerate(sizes) if s], float(sum(sizes))
    while free:
        unit = left / sum(w[i] for i in free)
        full = [i for i in free if w[i] * unit > max_repeats * sizes[i]]
        for i in full or free:
            out[i] = max_repeats * sizes[i] if full else w[i] * unit
        left -= sum(out[i] for i in full)
        free = [i for i in free if i not in set(full)] if full else []
    return out


def _trade(size: np.ndarray, part: np.ndarray, seed: list[int]) -> tuple[np.ndarray, int, float]:
    """Round ``part`` (fractional copies) of rows in their order.

    Returns the whole copies, the row left open (-1: none) and its part.
    """
    draws = np.random.default_rng(seed).random(len(part)).tolist()
    weight = np.maximum(size, 1).tolist()
    taken = np.zeros(len(part), np.int64)
    held, p = -1, 0.0
    for j, (w, q) in enumerate(zip(weight, part.tolist())):
        if q <= 1e-12 or q >= 1 - 1e-12:
            taken[j] = round(q)
            continue
        if held < 0:
            held, p = j, q
            continue
        v = weight[held]
        up = min(v * (1 - p), w * q)  # words that the held row can gain from this one
        down = min(v * p, w * (1 - q))
        move = up if draws[j] * (up + down) < down else -down
        p, q = p + move / v, q - move / w
        if q <= 1e-9 or q >= 1 - 1e-9:
            taken[j] = round(q)
            if p <= 1e-9 or p >= 1 - 1e-9:
                taken[held], held = round(p), -1
        else:
            taken[held] = round(p)
            held, p = j, q
    return taken, held, p


def _round_bucket(size: np.ndarray, part: float, seed: list[int]) -> tuple[np.ndarray, int, float]:
    """Round the fraction ``part`` of a copy of each row; rows are sorted by falling size.

    Returns the whole copies, the row left open (-1: none) and its part.
    """
    taken = np.zeros(len(size), np.int64)
    left, wanted = float(size.sum()), part * float(size.sum())  # words to come, and to take of them
    draws = np.random.default_rng([*seed, 1])
    lengths = np.frexp(np.maximum(size, 1).astype(float))[1]  # rows within a factor of two
    cuts = [0, *(np.flatnonzero(np.diff(lengths)) + 1).tolist(), len(size)]
    for a, b in zip(cuts, cuts[1:]):
        share = min(1.0, max(0.0, wanted / left)) if left else part
        taken[a:b], held, p = _trade(size[a:b], np.full(b - a, share), [*seed, a])
        left -= float(size[a:b].sum())
        if b == len(size):
            return taken, (a + held if held >= 0 else -1), p
        wanted -= float((size[a:b] * taken[a:b]).sum())
        if held >= 0:
            # How far the shorter rows could not make up for either choice.
            short = [max(0.0, w - left, -w) for w in (wanted, wanted - float(size[a + held]))]
            up = draws.random() < p if short[0] == short[1] else short[1] < short[0]
            taken[a + held] = up
            wanted -= float(size[a + held]) * up
    return taken, -1, 0.0


def mix(documents: DataFrame, seed: int = 7, weights=WEIGHTS, max_repeats: float = MAX_REPEATS, carry: bool = True) -> DataFrame:
    """Every document with the number of times the mix takes it.

    Returns doc_id, size (words), source_size, target, copies and, with ``carry``, the
    document's own columns as the struct ``row``. Sources rank by code point, null last.
    """
    spark = documents.sparkSession
    rows = documents.select(
        "doc_id", "source", word_count("text").alias("size"), *([F.struct("*").alias("row")] if carry else [])
    )
    if not carry:
        rows = stored(rows, "mix-sizes")
    # One row per source.
    found = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    goal = targets([r["size"] for r in found], weights, max_repeats)
    plan = spark.createDataFrame(
        [
            (i, r["source"], r["size"], t, 1 + max(r["size"] // BUCKET_WORDS, r["n"] // BUCKET_ROWS))
            for i, (r, t) in enumerate(zip(found, goal))
        ],
        "source_no int, _source string, source_size long, target double, buckets long",
    )
    dealt = rows.join(plan, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), "buckets")
    )
    dealt = dealt.select("source_no", "bucket", "doc_id", "size", "source_size", "target", *(["row"] if carry else []))
    schema = T.StructType(dealt.schema.fields + [T.StructField("copies", T.LongType()), T.StructField("part", T.DoubleType())])

    def round_bucket(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_pandas()
        size = table["size"].to_numpy()
        order = np.lexsort((ids.fillna(-1).to_numpy(np.int64), ids.isna().to_numpy(), -size))
        table, size = table.take(pa.array(order)), size[order]
        total, target = table["source_size"][0].as_py(), table["target"][0].as_py()
        share = target / total if total else 0.0
        whole = int(share + 1e-9)
        taken, held, p = _round_bucket(size, max(0.0, share - whole), [seed, table["source_no"][0].as_py(), table["bucket"][0].as_py()])
        part = np.full(len(size), np.nan)
        if held >= 0:
            part[held] = p
        return table.append_column("copies", pa.array(taken + whole)).append_column("part", pa.array(part, from_pandas=True))

    rounded = stored(dealt.groupBy("source_no", "bucket").applyInArrow(round_bucket, schema), "mix-rounded")
    open_rows = rounded.where(F.col("part").isNotNull()).select(
        "source_no", "bucket", "size", "part", F.col("bucket").alias("node")
    )
    extra = _settle(open_rows, seed, max((1 + r["size"] // BUCKET_WORDS + r["n"] // BUCKET_ROWS for r in found), default=1))
    extra = extra.select(F.col("source_no").alias("_s"), F.col("bucket").alias("_b"), F.col("copies").alias("_more"))
    return rounded.join(
        extra, (F.col("source_no") == F.col("_s")) & (F.col("bucket") == F.col("_b")) & F.col("part").isNotNull(), "left"
    ).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") + F.coalesce("_more", F.lit(0))).alias("copies"),
        *(["row"] if carry else []),
    )


def _combiner(seed: int, level: int, last: bool):
    """Round the open documents of one node; the last level also rounds the one left."""

    def combine(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("bucket", "ascending")])
        part = table["part"].to_numpy()
        key = [seed, level, table["source_no"][0].as_py(), table["node"][0].as_py()]
        taken, held, p = _trade(table["size"].to_numpy(), part, key)
        left = np.full(len(part), np.nan)
        if held >= 0 and last:
            taken[held] = round(p)
        elif held >= 0:
            left[held] = p
        return table.set_column(table.schema.get_field_index("part"), "part", pa.array(left, from_pandas=True)).append_column(
            "copies", pa.array(taken)
        )

    return combine


def _settle(open_rows: DataFrame, seed: int, buckets: int) -> DataFrame:
    """Decide the buckets' open documents, ``FAN_IN`` of them at a time, level by level."""
    settled, level = None, 0
    while True:
        level += 1
        last = buckets <= FAN_IN
        done = stored(
            open_rows.withColumn("node", F.floor(F.col("node") / FAN_IN)).groupBy("source_no", "node").applyInArrow(
                _combiner(seed, level, last), "source_no int, bucket long, size long, part double, node long, copies long"
            ),
            "mix-level",
        )
        closed = done.where(F.col("part").isNull())
        settled = closed if settled is None else settled.unionByName(closed)
        if last:
            return settled
        open_rows, buckets = done.where(F.col("part").isNotNull()).drop("copies"), -(-buckets // FAN_IN)


def mixed(documents: DataFrame, seed: int = 7) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it, with its own columns."""
    return (
        mix(documents, seed)
        .where(F.col("copies") > 0)
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("row.*")
    )
