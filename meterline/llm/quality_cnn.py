"""Quality of texts by a small convolutional network over their bytes.

Each byte has a learned vector, and each filter weighs the vectors of ``WIDTH`` neighbouring
bytes. A text is cut into chunks of ``CHUNK`` byte positions, each overlapping the next by
half, up to its end. The strongest response of each filter in a chunk, if positive, is that
chunk's pattern; the mean pattern of all chunks, weighed by learned weights, gives one
probability. So every part of a text counts, whatever its length.

Training takes a bounded sample (``Training``) of labelled texts, and of each text some
chunks spread over its whole length.

Null texts are treated as empty ones; an empty text has one chunk without bytes and gets a
probability like any other. With labels of one kind only, or none, there is nothing to tell
apart: every text then gets the share of good labels, or 0.5 without labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import textscan

WIDTH = 8
CHUNK = 256
STEP = CHUNK // 2
SLICE_BYTES = 1 << 16


@dataclass(frozen=True)
class Training:
    """Bounds of the sample and course of the training."""

    texts_per_label: int = 1500
    chunks_per_text: int = 6
    filters: int = 16
    byte_dims: int = 8
    steps: int = 1200
    batch: int = 32
    rate: float = 0.004
    seed: int = 7


@dataclass
class Network:
    """``offset`` is added to every text's score, for the sample may hold more bad texts than
    the labelled texts do."""

    bytes: np.ndarray  # (256, byte_dims)
    filters: np.ndarray  # (WIDTH * byte_dims, filters)
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Every filter at every position that has ``WIDTH`` bytes."""
        flat = self.bytes[data].ravel()
        dims, n = self.bytes.shape[1], len(data) - WIDTH + 1
        out = np.empty((n, self.filters.shape[1]), np.float32)
        for r in range(min(WIDTH, n)):  # positions r, r + WIDTH, ... don't overlap: no copies
            count = (n - r - 1) // WIDTH + 1
            out[r::WIDTH] = flat[r * dims : (r + count * WIDTH) * dims].reshape(count, -1) @ self.filters
        return out

    def probabilities(self, scan: textscan.Scan) -> np.ndarray:
        length = np.diff(scan.offsets)
        # Zero bytes after each text keep the filters from reaching into the next one.
        start = scan.offsets[:-1] + WIDTH * np.arange(len(scan))
        data = np.zeros(len(scan.data) + WIDTH * len(scan) + WIDTH, np.uint8)
        data[np.arange(len(scan.data)) + np.repeat(start - scan.offsets[:-1], length)] = scan.data
        # Half chunks: each text has length + 1 positions, the last one at its end.
        halves = -(-(length + 1) // STEP)
        first = np.concatenate(([0], np.cumsum(halves)))
        at = np.arange(first[-1]) - np.repeat(first[:-1], halves)
        begin = np.repeat(start, halves) + at * STEP
        end = np.minimum(begin + STEP, np.repeat(start + length + 1, halves))
        bounds = np.stack([begin, end], axis=1).ravel()
        half = np.maximum.reduceat(self.responses(data), bounds, axis=0)[::2]
        # A chunk is a half and the next one of its text; a text with one half has one chunk.
        alone = halves == 1
        chunk = np.maximum(half[:-1], half[1:]) if len(half) > 1 else half[:0]
        chunk = np.concatenate((chunk, half[-1:]))
        chunk[first[:-1][alone]] = half[first[:-1][alone]]
        chunk = np.maximum(chunk + self.bias, 0) @ self.weights
        chunk[first[1:][~alone] - 1] = 0
        score = np.add.reduceat(chunk.astype(np.float64), first[:-1]) / np.maximum(halves - 1, 1) + self.offset
        return 1 / (1 + np.exp(-np.clip(score, -700, 700)))


def fit(pieces: np.ndarray, text: np.ndarray, good: np.ndarray, training: Training = Training()) -> Network:
    """Learn from ``pieces`` (rows of CHUNK + WIDTH - 1 bytes); piece i is of text ``text[i]``
    (ascending), whose label is ``good[text[i]]``."""
    rng = np.random.default_rng(training.seed)
    dims, k = training.byte_dims, training.filters
    start = [
        rng.normal(0, 0.5, (256, dims)), rng.normal(0, (WIDTH * dims) ** -0.5, (WIDTH * dims, k)),
        np.zeros(k), rng.normal(0, 0.1, k), np.zeros(1),
    ]
    p = [a.astype(np.float32) for a in start]
    mean, spread = [np.zeros_like(a) for a in p], [np.zeros_like(a) for a in p]
    first = np.searchsorted(text, np.arange(len(good) + 1))
    queue = np.zeros(0, np.int64)
    for step in range(training.steps if len(good) else 0):
        if len(queue) < training.batch:
            queue = np.concatenate((queue, rng.permutation(len(good))))
        chosen, queue = queue[: training.batch], queue[training.batch :]
        rate = training.rate * (1 - step / training.steps)
        n = first[chosen + 1] - first[chosen]
        owner = np.repeat(np.arange(len(chosen)), n)
        data = pieces[np.concatenate([np.arange(first[i], first[i + 1]) for i in chosen])]
        vectors = p[0][data]
        windows = np.lib.stride_tricks.sliding_window_view(vectors.reshape(len(data), -1), WIDTH * dims, axis=1)[:, ::dims]
        response = (windows.reshape(-1, WIDTH * dims) @ p[1]).reshape(len(data), CHUNK, k)
        best = response.argmax(axis=1)
        top = np.take_along_axis(response, best[:, None], axis=1)[:, 0] + p[2]
        pattern = np.zeros((len(chosen), k), np.float32)
        np.add.at(pattern, owner, np.maximum(top, 0) / n[owner][:, None])
        guess = 1 / (1 + np.exp(-np.clip(pattern @ p[3] + p[4], -30, 30)))
        wrong = ((guess - good[chosen]) / len(chosen)).astype(np.float32)
        back = wrong[owner][:, None] * p[3] * (top > 0) / n[owner][:, None].astype(np.float32)
        seen = windows[np.arange(len(data))[:, None], best]  # what each filter responded to
        byte = np.zeros_like(p[0])
        hit = data[np.arange(len(data))[:, None, None], best[:, :, None] + np.arange(WIDTH)]
        np.add.at(byte, hit, (back[:, :, None] * p[1].T).reshape(*hit.shape, dims))
        slopes = [byte, np.einsum("pk,pkd->dk", back, seen), back.sum(axis=0), pattern.T @ wrong, wrong.sum(keepdims=True)]
        for a, slope, m, s in zip(p, slopes, mean, spread):  # Adam
            m += 0.1 * (slope - m)
            s += 0.001 * (slope**2 - s)
            a -= rate * (m / (1 - 0.9 ** (step + 1))) / (np.sqrt(s / (1 - 0.999 ** (step + 1))) + 1e-8)
    return Network(p[0], p[1], p[2], p[3], float(p[4][0]))


def _spread_pieces(count: int, seed: int):
    """Function that takes ``count`` pieces of each text, one at a random place in each
    ``count``-th part of it; a text of one chunk gives one piece."""
    size = CHUNK + WIDTH - 1

    def take(texts: pa.Array) -> pa.Array:
        rows = []
        for scan in textscan.scans(texts):
            for i in range(len(scan)):
                text = scan.text(i)
                room = len(text) + 1 - CHUNK
                places = [0]
                if room > 0:
                    draws = np.random.default_rng([seed, len(text)]).random(count)
                    places = ((np.arange(count) + draws) * (room + 1) / count).astype(int).tolist()
                rows.append([text[a : a + size].ljust(size, b"\0") for a in places])
        return pa.array(rows, pa.list_(pa.binary()))

    return F.arrow_udf(take, T.ArrayType(T.BinaryType()))


def learn(documents: DataFrame, labels: DataFrame, training: Training = Training()) -> Network:
    """Fit a network to the texts of ``documents`` (doc_id, text) that a sample of ``labels``
    (doc_id, quality: 1 good, 0 bad) judges."""
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    sizes = {int(r["quality"]): r["count"] for r in known.groupBy("quality").count().collect()}
    if len(sizes) < 2:
        share = float(next(iter(sizes), 0.5))
        odds = np.clip(share, 1e-6, 1 - 1e-6)
        none = np.zeros((256, 1), np.float32), np.zeros((WIDTH, 1), np.float32), np.zeros(1, np.float32), np.zeros(1, np.float32)
        return Network(*none, float(np.log(odds / (1 - odds))))
    share = F.when(F.col("quality") == 1, min(1.0, training.texts_per_label / sizes[1]))
    share = share.otherwise(min(1.0, training.texts_per_label / sizes[0]))
    drawn = F.pmod(F.xxhash64(F.lit(training.seed), "doc_id"), F.lit(1 << 20)) < share * (1 << 20)
    take = _spread_pieces(training.chunks_per_text, training.seed)
    sample = F.broadcast(known.where(drawn))  # about texts_per_label rows of each label at most
    rows = documents.select("doc_id", "text").join(sample, "doc_id").select(take("text").alias("pieces"), "quality").collect()
    rows = sorted((tuple(map(bytes, r["pieces"])), int(r["quality"])) for r in rows)  # any order gives the same network
    text = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    pieces = np.frombuffer(b"".join(b for r in rows for b in r[0]), np.uint8).reshape(len(text), CHUNK + WIDTH - 1)
    good = np.array([r[1] for r in rows], np.float32)
    network = fit(pieces, text, good, training)
    drawn_odds = max(good.sum(), 1) / max(len(good) - good.sum(), 1)
    network.offset += float(np.log(sizes[1] / sizes[0] / drawn_odds))
    return network


def quality(text: Column, network: Broadcast) -> Column:
    """Probability that each whole text is good."""

    def score(texts: pa.Array) -> pa.Array:
        parts = [network.value.probabilities(scan) for scan in textscan.scans(texts, SLICE_BYTES)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return F.arrow_udf(score, T.DoubleType())(text)
