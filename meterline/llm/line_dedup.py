"""Drop lines that many documents share, keeping each in one document.

A line's key is the line without white space at its ends and with A-Z lower-cased.
Keys of at least ``min_chars`` code points found in at least ``min_documents``
documents lose all their lines, except in the document with the largest id that has
the key. Lines are cut at line feeds; a null or empty text is one empty line. Rows
that share an id count as one document; a null id counts as a document before all
others.

The keys to drop are held in minimal perfect hash tables, one per shard of the hash
space: a few bits per key place each key in arrays of fingerprints, document counts
and last documents. Documents probe those arrays in one pass over the texts. Tables
of up to ``VOLUME_BYTES`` are sent to the executors at a time; a larger index takes
one pass per volume.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from . import textscan

SHARD_KEYS = 500_000
VOLUME_BYTES = 64 << 20
KEY_BYTES = 26  # of one key in an index, with the bits that place it
GAMMA = 2.0  # bits per key and level
NO_DOCUMENT = np.iinfo(np.int64).min

U = np.uint64


class PerfectHash:
    """Places n distinct 64-bit keys at 0 .. n-1.

    Each level is a bit array; a key that hashes alone to a bit owns it, the others go
    to the next level. A key's place is the number of owned bits before its own.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        ones = np.bitwise_count(bits).astype(np.int64)
        self.before = np.cumsum(ones) - ones
        self.begin = np.concatenate(([0], np.cumsum([s // 8 for s in sizes]))).astype(np.int64)

    @staticmethod
    def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (textscan.mix(keys + U((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % U(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, bits = [], []
        while len(keys):
            sizes.append(8 * (1 + int(GAMMA * len(keys)) // 8))
            at = cls._bit(keys, len(sizes) - 1, sizes[-1])
            alone = np.bincount(at, minlength=sizes[-1]) == 1
            bits.append(np.packbits(alone, bitorder="little"))
            keys = keys[~alone[at]]
        return cls(sizes, np.concatenate(bits) if bits else np.zeros(0, np.uint8))

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key; a key that was not built in gets any place, or -1."""
        out = np.full(len(keys), -1, np.int64)
        rest = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = self._bit(keys[rest], level, size)
            byte = self.begin[level] + (at >> 3)
            bit = (at & 7).astype(np.uint8)
            owned = (self.bits[byte] >> bit) & 1 == 1
            below = self.bits[byte[owned]] & ((np.uint8(1) << bit[owned]) - np.uint8(1))
            out[rest[owned]] = self.before[byte[owned]] + np.bitwise_count(below)
            rest = rest[~owned]
        return out


class LineIndex:
    """Some shards of the index: which document keeps the lines of a key."""

    def __init__(self, shards: int, rows: list):
        self.shards = shards
        self.tables = {
            r["shard"]: (
                PerfectHash(r["sizes"], np.frombuffer(r["bits"], np.uint8)),
                np.frombuffer(r["fingerprints"], np.uint64),
                np.frombuffer(r["documents"], np.int64),
                np.frombuffer(r["keepers"], np.int64),
            )
            for r in rows
        }

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """In how many documents each key is (0: not in the index), and which one keeps it."""
        count, keeper = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        shard = keys.view(np.int64) % self.shards
        for s, (table, fingerprints, documents, keepers) in self.tables.items():
            mine = np.flatnonzero(shard == s)
            place = table.places(keys[mine])
            known = place >= 0
            known[known] = fingerprints[place[known]] == keys[mine[known]]
            count[mine[known]] = documents[place[known]]
            keeper[mine[known]] = keepers[place[known]]
        return count, keeper


def _line_keys(scan: textscan.Scan, min_chars: int) -> tuple[textscan.Lines, np.ndarray, np.ndarray]:
    """All lines; which of them have a key long enough; their key hashes."""
    cut, found = textscan.lines(scan), textscan.words(scan)
    a = np.searchsorted(found.start, cut.start)
    b = np.searchsorted(found.start, cut.end) - 1
    points = textscan.code_points(scan)
    long_ = np.flatnonzero(b >= a)
    start, end = found.start[a[long_]], found.end[b[long_]]
    enough = points[end] - points[start] >= min_chars
    sums = scan.running_hash(textscan.LOWER[scan.data])
    return cut, long_[enough], textscan.Scan.span_hash(sums, start[enough], end[enough])


def build_index(documents: DataFrame, min_chars: int = 40, min_documents: int = 5) -> tuple[DataFrame, int, int]:
    """Index of the keys to drop: one row per shard; the number of shards and of keys."""

    def keys(batches):
        for batch in batches:
            ids = batch["doc_id"].fill_null(NO_DOCUMENT).to_numpy()
            for scan in textscan.scans(batch["text"]):
                cut, at, key = _line_keys(scan, min_chars)
                both = np.unique(np.rec.fromarrays((key, ids[scan.first_row + cut.row[at]]), names="k,d"))
                yield pa.record_batch({"key": pa.array(both.k.view(np.int64)), "doc_id": pa.array(both.d)})

    held = documents.select("doc_id", "text").mapInArrow(keys, "key long, doc_id long")
    shared = stored(
        held.distinct().groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents),
        "shared-lines",
    )
    n = shared.count()
    shards = 1 + n // SHARD_KEYS

    def index(table: pa.Table) -> pa.Table:
        key = table["key"].to_numpy().view(np.uint64)
        placed = PerfectHash.build(key)
        order = np.argsort(placed.places(key))
        return pa.table({
            "shard": pa.array([int(key.view(np.int64)[0] % shards)]),
            "sizes": pa.array([placed.sizes], pa.list_(pa.int64())),
            "bits": pa.array([placed.bits.tobytes()]),
            "fingerprints": pa.array([key[order].tobytes()]),
            "documents": pa.array([table["documents"].to_numpy()[order].tobytes()]),
            "keepers": pa.array([table["keeper"].to_numpy()[order].tobytes()]),
        })

    tables = shared.groupBy(F.pmod("key", F.lit(shards)).alias("shard")).applyInArrow(
        index, "shard long, sizes array<long>, bits binary, fingerprints binary, documents binary, keepers binary"
    )
    return stored(tables, "line-index"), shards, n


def _without(scan: textscan.Scan, cut: textscan.Lines, gone: np.ndarray) -> pa.Array:
    """The rows' texts without the lines marked as gone; the others are joined by line feeds."""
    last = cut.first[1:] - 1
    edge = np.zeros(len(scan.data) + 2, np.int64)
    inner = gone.copy()
    inner[last] = False  # the last line of a row has no line feed after it
    for at, feed in ((np.flatnonzero(inner), 1), (last[gone[last]], 0)):
        np.add.at(edge, cut.start[at], 1)
        np.add.at(edge, cut.end[at] + feed, -1)
    # Where the last line is gone, the line feed after the last kept line goes too.
    kept = np.maximum.accumulate(np.where(gone, -1, np.arange(len(gone))))[last]
    tail = kept[gone[last] & (kept >= cut.first[:-1])]
    np.add.at(edge, cut.end[tail], 1)
    np.add.at(edge, cut.end[tail] + 1, -1)
    keep = np.cumsum(edge)[: len(scan.data)] == 0
    offsets = np.concatenate(([0], np.cumsum(keep)))[scan.offsets]
    return pa.LargeStringArray.from_buffers(len(scan), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(scan.data[keep]))


def drop_shared_lines(documents: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """Each document without the lines it shares: doc_id, text, n_lines (before), n_dropped
    and widest (documents that hold its most widespread dropped line; 0 if none)."""
    spark = documents.sparkSession
    tables, shards, keys = build_index(documents, min_chars, min_documents)
    per_volume = max(1, VOLUME_BYTES // (KEY_BYTES * min(SHARD_KEYS, keys + 1)))
    state = documents.select("doc_id", "text", F.lit(None).cast("binary").alias("gone"), F.lit(0).cast("long").alias("widest"))
    for first in range(0, shards, per_volume):
        final = first + per_volume >= shards
        volume = tables.where(F.col("shard").between(first, first + per_volume - 1)).collect()
        index = spark.sparkContext.broadcast(LineIndex(shards, volume))

        def probe(batches, index=index, final=final):
            for batch in batches:
                ids = batch["doc_id"].fill_null(NO_DOCUMENT).to_numpy()
                for scan in textscan.scans(batch["text"]):
                    here = slice(scan.first_row, scan.first_row + len(scan))
                    cut, at, key = _line_keys(scan, min_chars)
                    count, keeper = index.value.look_up(key)
                    row = cut.row
                    drop = (count > 0) & (keeper != ids[here][row[at]])
                    gone = np.zeros(len(row), bool)
                    before = [g for g in batch["gone"][here].to_pylist()]
                    if before and before[0] is not None:
                        gone = np.frombuffer(b"".join(before), bool).copy()
                    gone[at[drop]] = True
                    widest = batch["widest"][here].to_numpy().copy()
                    np.maximum.at(widest, row[at[drop]], count[drop])
                    out = {"doc_id": batch["doc_id"][here]}
                    if final:
                        out["text"] = _without(scan, cut, gone).cast(pa.string())
                        out["n_lines"] = pa.array(np.diff(cut.first))
                        out["n_dropped"] = pa.array(np.bincount(row[gone], minlength=len(scan)))
                    else:
                        out["text"] = batch["text"][here]
                        out["gone"] = pa.array([gone[a:b].tobytes() for a, b in zip(cut.first[:-1], cut.first[1:])], pa.binary())
                    yield pa.record_batch({**out, "widest": pa.array(widest)})

        if final:
            return state.mapInArrow(probe, "doc_id long, text string, n_lines long, n_dropped long, widest long")
        state = stored(state.mapInArrow(probe, "doc_id long, text string, gone binary, widest long"), "line-volume")
