"""Language of every word, and so of a text, by a linear-chain conditional random field.

A word is a run of letters. Its features are the word itself (the lexicon), its first
and last three bytes and its byte trigrams; each has a learned weight per language.
Learned transitions say how readily the language changes between neighbours. Forward-
backward gives each word's language probabilities in view of the whole text, so short
or shared words follow their surroundings and code-switched passages stand out. A text
gets the language with the largest mean probability over its words.

Training takes a bounded sample (``Training``) of texts with one known language each, of a
long text some pieces spread over its whole length, and splices parts of them together,
which shows the model how languages alternate.

Texts that are null or without letters are ``und`` with score 0; so is every text when
there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import textscan

UNKNOWN = "und"
BUCKETS = 1 << 17
GROUP_BYTES = 12 << 20

U = np.uint64
# Everything but A-Z, a-z and the bytes of other scripts' letters and signs.
_BREAK = np.array([not (chr(b).isalpha() and b < 128) and b < 128 for b in range(256)])


@dataclass(frozen=True)
class Training:
    """Bounds of the sample that the model learns from."""

    texts_per_language: int = 600
    pieces_per_text: int = 4
    chars_per_piece: int = 750
    sequences: int = 4000
    epochs: int = 6
    batch: int = 200
    rate: float = 0.5
    seed: int = 7


@dataclass
class Features:
    """Feature buckets of each word: three of its own, and those of its trigrams."""

    own: np.ndarray
    trigrams: np.ndarray
    first: np.ndarray  # of each word's trigrams; every word has one at least

    def __len__(self) -> int:
        return len(self.own)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        total = np.add.reduceat(weights[self.trigrams], self.first[:-1], axis=0) if len(self) else np.zeros((0, weights.shape[1]), weights.dtype)
        total /= np.diff(self.first)[:, None]
        for j in range(self.own.shape[1]):
            total += weights[self.own[:, j]]
        return total

    def take(self, at: np.ndarray) -> Features:
        n = np.diff(self.first)[at]
        first = np.concatenate(([0], np.cumsum(n)))
        return Features(self.own[at], self.trigrams[np.arange(first[-1]) + np.repeat(self.first[at] - first[:-1], n)], first)


def _bucket(code: np.ndarray, kind: int) -> np.ndarray:
    return (textscan.mix(code.astype(np.uint64) * U(8) + U(kind)) % U(BUCKETS)).astype(np.int32)


def features(scan: textscan.Scan) -> tuple[Features, np.ndarray]:
    """Features of all words, and where each row's words begin."""
    found = textscan.words(scan, _BREAK)
    data = textscan.LOWER[scan.data]
    padded = np.concatenate((data, np.zeros(3, np.uint8))).astype(np.uint32)
    triple = padded[:-3] | padded[1:-2] << np.uint32(8) | padded[2:-1] << np.uint32(16)
    length = found.end - found.start
    mask = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF], np.uint32)[np.minimum(length, 3)]
    head = triple[found.start] & mask
    tail = triple[np.maximum(found.end - 3, found.start)] & mask
    word = textscan.Scan.span_hash(scan.running_hash(data), found.start, found.end)
    own = np.stack([_bucket(word, 0), _bucket(head, 1), _bucket(tail, 2)], axis=1)
    n = np.maximum(length - 2, 1)
    first = np.concatenate(([0], np.cumsum(n)))
    at = np.arange(first[-1]) + np.repeat(found.start - first[:-1], n)
    code = triple[at] & np.repeat(mask, n)
    return Features(own, _bucket(code, 3), first), found.first


def forward_backward(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Label probabilities of each word, from all rows' words at once.

    Row i has the words first[i] .. first[i + 1]. Returns the forward messages, the
    potentials times the backward messages, and the probabilities.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begin = first[:-1][order]
    longest = int(counts.max(initial=0))
    active = np.searchsorted(-counts[order], -np.arange(longest), "left")
    step = np.exp(transitions)
    potential = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
    forward, onward, out = np.empty_like(potential), np.empty_like(potential), np.empty_like(potential)
    a = None
    for t in range(longest):
        at = begin[: active[t]] + t
        a = potential[at] if t == 0 else (a[: active[t]] @ step) * potential[at]
        a /= a.sum(axis=1, keepdims=True)
        forward[at] = a
    b = np.ones((len(counts), scores.shape[1]), potential.dtype)
    for t in range(longest - 1, -1, -1):
        at = begin[: active[t]] + t
        here = b[: active[t]]
        out[at] = forward[at] * here
        p = potential[at] * here
        onward[at] = p
        p = p @ step.T
        b[: active[t]] = p / p.sum(axis=1, keepdims=True)
    return forward, onward, out / np.maximum(out.sum(axis=1, keepdims=True), 1e-30)


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def word_probabilities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities of all words, and where each row's words begin."""
        parts, counts = [], [np.zeros(1, np.int64)]
        for scan in textscan.scans(texts):
            found, first = features(scan)
            parts.append(found.scores(self.weights))
            counts.append(np.diff(first))
        first = np.cumsum(np.concatenate(counts))
        scores = np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)
        return forward_backward(scores, first, self.transitions)[2], first


def fit(texts: list[str], languages: list[str], training: Training = Training()) -> Model:
    """Learn weights and transitions from texts of one language each."""
    names = sorted(set(languages))
    label = {name: i for i, name in enumerate(names)}
    rng = np.random.default_rng(training.seed)
    scan = next(textscan.scans(pa.array(texts), 1 << 40, len(texts)))
    found, first = features(scan)
    by_language = [[i for i, g in enumerate(languages) if g == name and first[i + 1] > first[i]] for name in names]
    by_language = [rows for rows in by_language if rows]

    # Sequences: one to three pieces of texts, of 3 to 60 words, in random languages.
    sequences, truth = [], []
    for _ in range(training.sequences if by_language else 0):
        at, gold = [], []
        for _ in range(rng.integers(1, 4)):
            rows = by_language[rng.integers(len(by_language))]
            i = rows[rng.integers(len(rows))]
            n = min(int(rng.integers(3, 61)), first[i + 1] - first[i])
            begin = rng.integers(first[i], first[i + 1] - n + 1)
            at.append(np.arange(begin, begin + n))
            gold.append(np.full(n, label[languages[i]]))
        sequences.append(np.concatenate(at))
        truth.append(np.concatenate(gold))

    k = len(names)
    weights, transitions = np.zeros((BUCKETS, k), np.float32), np.zeros((k, k), np.float32)
    seen_w, seen_t = np.full_like(weights, 1e-2), np.full_like(transitions, 1e-2)
    for _ in range(training.epochs):
        order = rng.permutation(len(sequences))
        for lo in range(0, len(order), training.batch):
            chosen = order[lo : lo + training.batch]
            at, gold = np.concatenate([sequences[i] for i in chosen]), np.concatenate([truth[i] for i in chosen])
            begin = np.concatenate(([0], np.cumsum([len(sequences[i]) for i in chosen])))
            part = found.take(at)
            forward, onward, p = forward_backward(part.scores(weights), begin, transitions)
            # Gradient: what the model expects less what is true.
            p[np.arange(len(gold)), gold] -= 1
            n = np.diff(part.first)
            step = np.empty_like(weights)
            for j in range(k):
                g = np.bincount(part.trigrams, np.repeat(p[:, j] / n, n), BUCKETS)
                for c in range(part.own.shape[1]):
                    g += np.bincount(part.own[:, c], p[:, j], BUCKETS)
                step[:, j] = g
            later = np.setdiff1d(np.arange(len(gold)), begin[:-1])
            pair = forward[later - 1][:, :, None] * np.exp(transitions) * onward[later][:, None, :]
            turn = (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            np.subtract.at(turn, (gold[later - 1], gold[later]), 1)
            seen_w += step**2
            seen_t += turn**2
            weights -= training.rate * step / np.sqrt(seen_w)
            transitions -= training.rate * turn / np.sqrt(seen_t)
    return Model(names, weights, transitions)


def _pieces(text: Column, training: Training) -> Column:
    """The text, or of a long one a piece from a random place in each of its equal parts."""
    n, size = training.pieces_per_text, training.chars_per_piece
    room = F.length(text) - size
    pieces = []
    for i in range(n):
        draw = F.pmod(F.xxhash64(F.lit(training.seed), F.lit(i), text), F.lit(1000)) / 1000
        pieces.append(F.substring(text, (room * (draw + i) / n).cast("int") + 1, F.lit(size)))
    return F.when(F.length(text) <= n * size, text).otherwise(F.concat_ws(" ", *pieces))


def learn(examples: DataFrame, training: Training = Training()) -> Model:
    """Fit a model to a sample of ``examples`` (doc_id, text, lang)."""
    known = examples.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for name, n in sizes.items():
        share = F.when(F.col("lang") == name, min(1.0, training.texts_per_language / n)).otherwise(share)
    drawn = F.pmod(F.xxhash64(F.lit(training.seed), "doc_id"), F.lit(1 << 20)) < share * (1 << 20)
    rows = known.where(drawn).select(_pieces(F.col("text"), training).alias("text"), "lang").collect()
    rows = sorted(rows)  # the same sample in any order gives the same model
    return fit([r["text"] for r in rows], [r["lang"] for r in rows], training) if rows else Model([], np.zeros((BUCKETS, 0), np.float32), np.zeros((0, 0), np.float32))


PREDICTION = T.StructType([
    T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("switches", T.LongType()),
])


def _groups(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive rows of about ``GROUP_BYTES``, whose words are labelled together."""
    for scan in textscan.scans(texts, GROUP_BYTES, len(texts)):
        yield texts[scan.first_row : scan.first_row + len(scan)]


def _detect(model: Model, texts: pa.Array) -> list[tuple[str, float, int]]:
    if not model.languages:
        return [(UNKNOWN, 0.0, 0)] * len(texts)
    p, first = model.word_probabilities(texts)
    out = []
    words = p.argmax(axis=1)
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        # Signs outside ASCII count as letters until here; few texts have nothing else.
        if a == b or (not any(c.isalpha() for c in texts[i].as_py())):
            out.append((UNKNOWN, 0.0, 0))
            continue
        mean = p[a:b].mean(axis=0, dtype=np.float64)
        best = int(mean.argmax())
        out.append((model.languages[best], min(1.0, float(mean[best])), int(np.count_nonzero(words[a + 1 : b] != words[a : b - 1]))))
    return out


def detect_language(text: Column, model: Broadcast) -> Column:
    """Language of each whole text: struct of lang, score (mean probability over its words)
    and switches (how often the language changes from one word to the next)."""

    def detect(texts: pa.Array) -> pa.Array:
        rows = [r for group in _groups(texts) for r in _detect(model.value, group)]
        lang, score, switches = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(switches, pa.int64())],
            ["lang", "score", "switches"],
        )

    return F.arrow_udf(detect, PREDICTION)(text)
