"""The byte network against a plain version of it, and its accuracy on texts it didn't see."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from meterline.llm import quality_cnn as cnn
from meterline.llm import textscan

from .rows import SCHEMA, documents, prose

SMALL = cnn.Training(texts_per_label=150, steps=300)


def plain_probability(net: cnn.Network, text: bytes) -> float:
    data = text + b"\0" * cnn.WIDTH
    response = [np.concatenate([net.bytes[b] for b in data[i : i + cnn.WIDTH]]) @ net.filters + net.bias for i in range(len(text) + 1)]
    chunks = [response[i : i + cnn.CHUNK] for i in range(0, max(len(response) - cnn.STEP, 1), cnn.STEP)]
    score = np.mean([np.maximum(np.max(c, axis=0), 0) @ net.weights for c in chunks]) + net.offset
    return 1 / (1 + np.exp(-score))


def test_whole_texts_are_scored_in_overlapping_chunks():
    rng = np.random.default_rng(3)
    net = cnn.Network(*(rng.normal(0, s, n).astype(np.float32) for s, n in ((1, (256, 4)), (0.2, (32, 5)), (0.1, 5), (0.5, 5))), 0.1)
    texts = ["", "a", "x" * 127, "y" * 128, prose(1, 40), prose(2, 900), "", "é" * 255, prose(3, 17)]
    got = np.concatenate([net.probabilities(s) for s in textscan.scans(pa.array(texts), 3000)])
    assert np.allclose(got, [plain_probability(net, t.encode()) for t in texts], atol=1e-4)


def labelled(spark, seed, n):
    # Made-up texts: half of them end in shouted words, which stands for bad quality here.
    rows = []
    for i in range(n):
        calm, loud = prose(seed + i, 30 + i % 200), prose(seed + n + i, 40 + i % 300).upper()
        rows.append((i, f"{calm} {loud}" if i % 2 else f"{calm} {loud.lower()}", *[None] * 7, 1 - i % 2))
    return spark.createDataFrame(rows, SCHEMA + ", quality int")


def test_learns_what_labels_mark(spark):
    net = cnn.learn(labelled(spark, 0, 300), labelled(spark, 0, 300), SMALL)
    score = cnn.quality(F.col("text"), spark.sparkContext.broadcast(net))
    held_out = labelled(spark, 10_000, 200).select("quality", score.alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in held_out]) > 0.95
    odd = documents(spark).select(score.alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in odd)


def test_without_two_kinds_of_labels(spark):
    rows = labelled(spark, 0, 10)
    for examples, share in ((rows.where("quality = 1"), 1.0), (rows.where("quality = 0"), 0.0), (rows.where("quality > 1"), 0.5)):
        net = cnn.learn(rows, examples, SMALL)
        score = rows.select(cnn.quality(F.col("text"), spark.sparkContext.broadcast(net)).alias("s")).collect()
        assert all(abs(r.s - share) < 1e-5 for r in score)
    assert rows.limit(0).select(cnn.quality(F.col("text"), spark.sparkContext.broadcast(net))).count() == 0
