"""Find benchmark items inside documents, also when they were slightly edited.

An item may differ by ``length // BYTES_PER_ERROR`` edits (inserted, deleted or replaced
bytes). It is split into one piece more than that, so at least one piece occurs unchanged.
All pieces are looked up in one pass over each text; where one is found, the whole item
is compared with the text around it by Myers' bit-parallel edit distance.

Case of A-Z and the width of white space don't count. An item so short that it may not
differ at all must stand there as whole words. Null and empty items match nothing. Null
texts hold no items. Items that repeat are reported under each of their ids.

An automaton takes some 50 times the memory of its items. A larger benchmark is therefore
searched for in volumes of about ``VOLUME_BYTES``, with one pass over the texts for each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import stored
from . import textscan

BYTES_PER_ERROR = 16
VOLUME_BYTES = 4 << 20
WORD_BYTES = frozenset(b"abcdefghijklmnopqrstuvwxyz0123456789_") | frozenset(range(128, 256))

HITS = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("distance", T.LongType())]))
_ARROW_HITS = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int64())]))


def normalized(scan: textscan.Scan) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes with one space for each run of white space, and the rows' offsets."""
    space = textscan.SPACE[scan.data]
    keep = np.ones(len(space), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    keep[scan.offsets[:-1][np.diff(scan.offsets) > 0]] = True
    data = textscan.LOWER[scan.data]
    data[space] = 32
    return data[keep], np.concatenate(([0], np.cumsum(keep)))[scan.offsets]


def distance(pattern: bytes, text: bytes) -> int:
    """Least number of edits between ``pattern`` and any part of ``text``."""
    m = len(pattern)
    masks: dict[int, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        masks[c] |= 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, score, best = full, 0, m, m
    for c in text:
        eq = masks.get(c, 0)
        x = eq | down
        d0 = ((((eq & up) + up) ^ up) | x) & full
        plus, minus = down | (~(d0 | up) & full), up & d0
        score += bool(plus & top) - bool(minus & top)
        best = min(best, score)
        plus, minus = (plus << 1) & full, (minus << 1) & full
        up, down = minus | (~(d0 | plus) & full), plus & d0
    return best


def _cuts_word(text: bytes, at: int) -> bool:
    """Whether a word goes on from before this place to after it."""
    return 0 < at < len(text) and text[at - 1] in WORD_BYTES and text[at] in WORD_BYTES


class Items:
    """Benchmark items and the automaton that finds their pieces."""

    def __init__(self, items: dict[bytes, list[int]]):
        self.items = [(text, ids, len(text) // BYTES_PER_ERROR) for text, ids in items.items()]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for k, (text, _, errors) in enumerate(self.items):
            cuts = [len(text) * i // (errors + 1) for i in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[text[a:b].decode("latin-1")].append((k, b))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: bytes) -> dict[int, int]:
        """Distance of every item that the text holds, by item id."""
        found: dict[int, int] = {}
        tried = set()
        for end, places in self.automaton.iter(text.decode("latin-1")):
            for k, piece_end in places:
                item, ids, errors = self.items[k]
                begin = end + 1 - piece_end  # of the item, but for insertions and deletions
                if (k, begin) in tried or found.get(ids[0], errors + 1) == 0:
                    continue
                tried.add((k, begin))
                if not errors and (_cuts_word(text, begin) or _cuts_word(text, end + 1)):
                    continue
                around = text[max(0, begin - errors) : begin + len(item) + errors]
                d = 0 if item in around else distance(item, around)
                if d <= errors:
                    for i in ids:
                        found[i] = min(d, found.get(i, d))
        return found


def _volumes(benchmark: DataFrame) -> Iterator[dict[bytes, list[int]]]:
    """Normalized items with their ids, about ``VOLUME_BYTES`` of text at a time. All texts
    of an id are in one volume."""
    items: dict[bytes, list[int]] = {}
    size, last = 0, None
    for r in benchmark.select("item_id", "text").where("text is not null and item_id is not null").orderBy("item_id").toLocalIterator():
        if size > VOLUME_BYTES and r["item_id"] != last:
            yield items
            items, size = {}, 0
        last = r["item_id"]
        for scan in textscan.scans(pa.array([r["text"]])):
            text = normalized(scan)[0].tobytes().strip(b" ")
            if text:
                ids = items.setdefault(text, [])
                if r["item_id"] not in ids:
                    ids.append(r["item_id"])
                size += len(text)
    yield items


def _searches(benchmark: DataFrame) -> Iterator[tuple[Callable[[str], Column], bool]]:
    """For each volume: the function from a text column to its hits, an array of (item_id,
    distance), and whether it is the last. The others must be used before the next is taken."""
    volumes = _volumes(benchmark)
    volume = next(volumes)
    while volume is not None:
        following = next(volumes, None)
        sent = benchmark.sparkSession.sparkContext.broadcast(volume)
        built: list[Items] = []

        def find(texts: pa.Array, sent=sent, built=built) -> pa.Array:
            if not built:
                built.append(Items(sent.value))
            out = []
            for scan in textscan.scans(texts):
                data, offsets = normalized(scan)
                for a, b in zip(offsets, offsets[1:]):
                    hits = built[0].find(data[a:b].tobytes()) if built[0].items else {}
                    out.append([{"item_id": i, "distance": d} for i, d in sorted(hits.items())])
            return pa.array(out, _ARROW_HITS)

        yield F.arrow_udf(lambda texts, find=find: find(texts), HITS), following is None
        if following is not None:
            sent.unpersist()
        volume = following


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item in it: doc_id, item_id, distance."""
    found = None
    for hits, last in _searches(benchmark):
        part = documents.select("doc_id", hits("text").alias("hits")).select("doc_id", F.inline("hits"))
        part = part if last else stored(part, "benchmark-hits")
        found = part if found is None else found.unionByName(part)
    return found


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns as they were."""
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("_d"), F.xxhash64("text").alias("_h"), "text")
    leaks = None
    for hits, last in _searches(benchmark):
        if last:
            break
        part = stored(rows.where(F.size(hits("text")) > 0).select("_d", "_h").distinct(), "benchmark-leaks")
        leaks = part if leaks is None else leaks.unionByName(part)
    if leaks is not None:
        leaks = leaks.distinct().select(F.col("_d").alias("leak"), F.col("_h").alias("leak_hash"))
        rows = rows.join(leaks, F.col("_d").eqNullSafe(F.col("leak")) & (F.col("_h") == F.col("leak_hash")), "left_anti")
    return rows.where(F.size(hits("text")) == 0).select("row.*")
