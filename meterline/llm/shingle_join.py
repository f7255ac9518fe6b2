"""Similarity join of documents on their sets of word shingles, by parity sketches.

Two documents link when the Jaccard similarity of their sets of distinct five-word
shingles is at least ``SIMILARITY`` percent. Words are lower-cased (A-Z). A text of fewer
words is one shingle; one without words, like a null text, links with nothing.

How links are found:

1. Documents with equal sets form a class; one of them stands for all.
2. Each shingle flips one bit of a long, sparse bit sketch, so the sketches of two sets
   differ in at most as many bits as the sets differ in elements. Linked sets of sizes a
   and b differ in at most (a + b) / 9 elements.
3. Sets are compared within bands of similar size. A band's sketches are cut into more
   segments than linked sets can differ in, so linked sets agree in whole segments. A set
   that may differ in d elements offers its d + 1 fullest segments: the fullest segment
   that two linked sets share is among those of both.
4. Sets that share a segment are compared, first with the best connected set of that
   segment. This joins groups of copies in one step, without comparing all their pairs.
   What the first step leaves in different components is then compared pair by pair, in
   blocks of bounded size. Parity sketches, whose distance never exceeds the true one, rule
   out what can't link before any text is read. They have at least one bit for each element,
   as shorter ones would look equally far apart for all sets.
5. Every candidate pair is verified on the full sets of both texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import stored
from . import textscan
from .components import components

WIDTH = 5
SIMILARITY = 80
BUCKET_KEYS = 1_000_000
LEAST_WORDS = 8  # 64-bit words of the shortest sketch
BLOCK_WORDS = 32  # longest sketch that travels with each shared segment
BLOCK_SETS = 2_000  # sets of one segment that are compared with as many others at a time
BUCKET_SETS = 20_000

U = np.uint64


def _band_starts() -> np.ndarray:
    """Smallest set size of each band. A linked set is at most 5/4 as large, so it lies in
    the same band or a neighbouring one."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, -(-starts[-1] * 25 // 16)))
    return np.array(starts, np.int64)


BANDS = _band_starts()


def _most_differences(a, b):
    """Elements in which linked sets of these sizes can differ."""
    return (a + b) * (100 - SIMILARITY) // (100 + SIMILARITY)


def shingle_sets(scan: textscan.Scan) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, and where each row's begin."""
    found = textscan.words(scan)
    hashes, first = textscan.shingle_hashes(textscan.word_hashes(scan, found, lower=True), found.first, WIDTH)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][np.diff(first) > 0]] = True
    return hashes[new], np.concatenate(([0], np.cumsum(new)))[first]


def _classes(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A number for each row's set: equal for equal sets."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(textscan.mix(sets ^ U(0x5851F42D4C957F2D)))))
    return textscan.mix(sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _sketches(sets: np.ndarray, first: np.ndarray) -> pa.Array:
    """Parity sketch of each row. Its length is a power of two with a bit or more for each
    element, so a longer sketch folds to the length of a shorter one."""
    size = np.diff(first)
    bits = np.int64(64 * LEAST_WORDS) << np.ceil(np.log2(np.maximum(size / (64 * LEAST_WORDS), 1))).astype(np.int64)
    begin = np.concatenate(([0], np.cumsum(bits)))
    at = np.repeat(begin[:-1], size) + (sets & np.repeat(bits - 1, size).astype(np.uint64)).astype(np.int64)
    odd = (np.bincount(at, minlength=begin[-1]) & 1).astype(bool)
    packed = np.packbits(odd, bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer((begin // 8).astype(np.int32)), pa.py_buffer(packed)])


def _sketch_words(sketch: pa.Array) -> np.ndarray:
    """Length of each sketch in 64-bit words."""
    return np.diff(np.frombuffer(sketch.buffers()[1], np.int32)[sketch.offset : sketch.offset + len(sketch) + 1]) // 8


def _folded(sketch: pa.Array, rows: np.ndarray, words: int) -> np.ndarray:
    """The sketches of some rows, folded to ``words`` words: one column for each row."""
    begin = np.frombuffer(sketch.buffers()[1], np.int32)[sketch.offset :][rows] // 8
    data, length = np.frombuffer(sketch.buffers()[2], np.uint64, sketch.buffers()[2].size // 8), _sketch_words(sketch)[rows]
    out = np.empty((words, len(rows)), np.uint64)
    for n in np.unique(length).tolist():
        mine = np.flatnonzero(length == n)
        whole = data[begin[mine, None] + np.arange(n)].reshape(len(mine), n // words, words)
        out[:, mine] = np.bitwise_xor.reduce(whole, axis=1).T
    return out


@F.arrow_udf(T.BinaryType())
def _block_sketch(sketch: pa.Array) -> pa.Array:
    """Sketches of more than ``BLOCK_WORDS`` words folded to that many."""
    words = _sketch_words(sketch)
    if not (words > BLOCK_WORDS).any():
        return sketch
    short = iter(_folded(sketch, np.flatnonzero(words > BLOCK_WORDS), BLOCK_WORDS).T)
    return pa.array([next(short).tobytes() if n > BLOCK_WORDS else s.as_py() for n, s in zip(words.tolist(), sketch)], pa.binary())


_DESCRIPTION = T.StructType(
    [T.StructField("n", T.LongType()), T.StructField("cls", T.LongType()), T.StructField("sketch", T.BinaryType())]
)


@F.arrow_udf(_DESCRIPTION)
def describe(text: pa.Array) -> pa.Array:
    """Size, class and sketch of each text's shingle set; no class without words."""
    parts = []
    for scan in textscan.scans(text):
        sets, first = shingle_sets(scan)
        parts.append((np.diff(first), _classes(sets, first), _sketches(sets, first)))
    if not parts:
        return pa.array([], pa.struct([("n", pa.int64()), ("cls", pa.int64()), ("sketch", pa.binary())]))
    n, cls, sketch = zip(*parts)
    n, cls = np.concatenate(n), np.concatenate(cls)
    return pa.StructArray.from_arrays([pa.array(n), pa.array(cls, mask=n == 0), pa.concat_arrays(sketch)], _DESCRIPTION.names)


def segment_keys(sets: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the sketch segments that each row offers, and the rows they belong to."""
    size = np.diff(first)
    own = np.searchsorted(BANDS, size, "right") - 1
    keys, rows = [], []
    for band in (own, own + 1):
        # The largest partner in this band, and the differences that it allows.
        partner = np.minimum(size * 100 // SIMILARITY, BANDS[band + 1] - 1)
        differences = _most_differences(size, partner)
        use = np.flatnonzero((size > 0) & (partner >= BANDS[band]) & (differences > 0))
        if not len(use):
            continue
        n, offered, band_of = size[use], differences[use] + 1, band[use]
        least = _most_differences(BANDS[band_of + 1] - 1, BANDS[band_of + 1] - 1) + 1
        segments = least + least // 8 + 1
        row = np.repeat(np.arange(len(use)), n)
        begin = np.cumsum(n) - n
        items = sets[np.arange(n.sum()) + np.repeat(first[use] - begin, n)]
        # Sorted hashes scaled to a segment number stay sorted.
        segment = ((items >> U(32)) * segments.astype(np.uint64)[row]) >> U(32)
        cut = np.concatenate(([0], np.flatnonzero((segment[1:] != segment[:-1]) | (row[1:] != row[:-1])) + 1))
        content = np.bitwise_xor.reduceat(textscan.mix(items + U(1)), cut)
        load = np.diff(np.append(cut, len(items)))
        rank = (255 - np.minimum(load, 255)).astype(np.uint64) << U(56) | content >> U(8)
        edges = np.searchsorted(row[cut], np.arange(len(use) + 1))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            rank[a:b].sort()
        full = np.diff(edges)
        take = np.minimum(offered, full)
        at = np.arange(take.sum()) + np.repeat(edges[:-1] - (np.cumsum(take) - take), take)
        salt = textscan.mix(band_of.astype(np.uint64))
        keys.append(textscan.mix(rank[at] ^ np.repeat(salt, take)))
        rows.append(np.repeat(use, take))
        # Too few segments hold anything: empty ones come next, in their order.
        for i in np.flatnonzero(offered > full):
            held = segment[cut[edges[i] : edges[i + 1]]].astype(np.int64)
            empty = np.setdiff1d(np.arange(segments[i]), held)[: offered[i] - full[i]]
            keys.append(textscan.mix(empty.astype(np.uint64) ^ U(0xFF << 56) ^ salt[i]))
            rows.append(np.full(len(empty), use[i]))
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(rows)


def _packed_keys(buckets: int):
    """Segment keys of whole batches, packed into one row for each bucket of the key space."""

    def pack(batches):
        for batch in batches:
            keys, owners, seen = [], [], np.zeros(0, np.int64)
            for scan in textscan.scans(batch["text"]):
                sets, first = shingle_sets(scan)
                cls = _classes(sets, first)
                # One row of each class is enough.
                new = np.zeros(len(cls), bool)
                new[np.unique(cls, return_index=True)[1]] = True
                new &= ~np.isin(cls, seen)
                seen = np.union1d(seen, cls)
                key, row = segment_keys(sets, first)
                mine = new[row]
                keys.append(key[mine])
                owners.append(cls[row[mine]])
            key, owner = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (keys, owners))
            if not len(key):
                continue
            order = np.argsort(key)
            key, owner = key[order], owner[order]
            bucket = ((key >> U(32)) * U(buckets)) >> U(32)
            edges = np.concatenate(([0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, [len(key)]))
            out = []
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                names, who = np.unique(owner[a:b], return_inverse=True)
                who = who.astype(np.uint16 if len(names) <= 1 << 16 else np.uint32)
                out.append((int(bucket[a]), key[a:b].tobytes(), who.tobytes(), names.tobytes()))
            yield pa.record_batch([pa.array(c) for c in zip(*out)], ["bucket", "keys", "who", "names"])

    return pack


def _shared_segments(table: pa.Table) -> pa.Table:
    """Of one bucket: the keys that several classes offer, each with all those classes and
    the one among them that shares most keys."""
    keys, owners = [], []
    for key, who, names in zip(*(table[c].to_pylist() for c in ("keys", "who", "names"))):
        key, names = np.frombuffer(key, np.uint64), np.frombuffer(names, np.int64)
        who = np.frombuffer(who, np.uint16 if len(names) <= 1 << 16 else np.uint32)
        keys.append(key)
        owners.append(names[who])
    key, owner = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(key)
    key, owner = key[order], owner[order]
    again = np.zeros(len(key), bool)
    again[1:] = key[1:] == key[:-1]
    again[:-1] |= again[1:]
    key, owner = key[again], owner[again]
    order = np.lexsort((owner, key))
    key, owner = key[order], owner[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
    key, owner = key[new], owner[new]
    start = np.flatnonzero(np.concatenate((np.ones(min(len(key), 1), bool), key[1:] != key[:-1])))
    count = np.diff(np.append(start, len(key)))
    several = np.repeat(count > 1, count)
    key, owner = key[several], owner[several]
    _, who, shared = np.unique(owner, return_inverse=True, return_counts=True)
    order = np.lexsort((owner, shared[who] if len(who) else who, key))
    key, owner = key[order], owner[order]
    last = np.flatnonzero(np.concatenate((key[1:] != key[:-1], np.ones(min(len(key), 1), bool))))
    hub = np.repeat(owner[last], np.diff(np.concatenate(([-1], last))))
    return pa.table({"key": pa.array(key.view(np.int64)), "cls": pa.array(owner), "hub": pa.array(hub)})


def _similar_size(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 100 * np.minimum(a, b) >= SIMILARITY * np.maximum(a, b)


def _may_link(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether sets of the sizes a and b with the sketches x and y can differ little enough."""
    return np.bitwise_count(x ^ y).sum(axis=0, dtype=np.int64) <= _most_differences(a, b)


def _possible(batches):
    """The pairs (a, b) whose sizes and whole sketches leave room for a link."""
    for batch in batches:
        batch = pa.Table.from_batches([batch]).combine_chunks()
        a_n, b_n = batch["a_n"].to_numpy(), batch["b_n"].to_numpy()
        x, y = (batch[c].combine_chunks() for c in ("a_sketch", "b_sketch"))
        keep = _similar_size(a_n, b_n)
        words = np.minimum(_sketch_words(x), _sketch_words(y))
        for n in np.unique(words[keep]).tolist():
            same = np.flatnonzero(keep & (words == n))
            for rows in np.array_split(same, 1 + len(same) * n // (1 << 20)):
                keep[rows] = _may_link(a_n[rows], b_n[rows], _folded(x, rows, n), _folded(y, rows, n))
        yield from batch.select(["a", "b"]).filter(pa.array(keep)).to_batches()


def _possible_pairs(pairs: DataFrame, sized: DataFrame) -> DataFrame:
    a, b = (sized.select(F.col("cls").alias(c), F.col("n").alias(f"{c}_n"), F.col("sketch").alias(f"{c}_sketch")) for c in "ab")
    return pairs.join(a, "a").join(b, "b").mapInArrow(_possible, "a long, b long")


def _block_pairs(table: pa.Table) -> pa.Table:
    """Of one bucket: the pairs of sets in a block that may link and are not joined yet."""
    table = table.sort_by("block").combine_chunks()
    block, side, root, cls, n = (table[c].to_numpy() for c in ("block", "side", "root", "cls", "n"))
    inner, sketch = table["inner"].to_numpy(), table["sketch"].combine_chunks()
    start = np.flatnonzero(np.diff(block, prepend=block[0] - 1))
    words = np.repeat(np.minimum.reduceat(_sketch_words(sketch), start), np.diff(np.append(start, len(block))))
    found = [np.zeros((2, 0), np.int64)]
    for length in np.unique(words).tolist():
        rows = np.flatnonzero(words == length)
        bits, end = _folded(sketch, rows, length), np.searchsorted(block[rows], block[rows], "right")
        at, step = np.arange(len(rows)), 0
        while len(at):
            step += 1
            at = at[at + step < end[at]]
            i, j = rows[at], rows[at + step]
            new = (root[i] != root[j]) & (inner[i] | (side[i] != side[j])) & _similar_size(n[i], n[j])
            i, j, k = i[new], j[new], at[new]
            near = _may_link(n[i], n[j], bits[:, k], bits[:, k + step])
            found.append(np.sort([cls[i[near]], cls[j[near]]], axis=0))
    a, b = np.unique(np.concatenate(found, axis=1), axis=1)
    return pa.table({"a": a, "b": b})


def _unjoined_pairs(labelled: DataFrame, sized: DataFrame) -> DataFrame:
    """Pairs (a, b) of classes that share a segment, may link and have different roots.

    The sets of a segment are dealt over blocks; each block meets each other one in one place.
    """
    split = stored(
        labelled.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi"), F.count(F.lit(1)).alias("held"))
        .where("lo < hi").select("key", "held", F.floor(1 + F.col("held") / BLOCK_SETS).alias("blocks")),
        "split-segments",
    )
    total = split.agg(F.sum(F.col("held") * F.col("blocks"))).first()[0] or 0
    side, other = F.col("side"), F.col("other")
    dealt = (
        labelled.join(split, "key").withColumn("side", F.pmod(F.xxhash64("cls"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("cls", "root", "side", (side == other).alias("inner"), F.xxhash64("key", F.least(side, other), F.greatest(side, other)).alias("block"))
    )
    return (
        dealt.join(sized.select("cls", "n", _block_sketch("sketch").alias("sketch")), "cls")
        .groupBy(F.pmod("block", F.lit(1 + total // BUCKET_SETS)).alias("bucket"))
        .applyInArrow(_block_pairs, "a long, b long").distinct()
    )


def _verified(batches):
    """The pairs (a, b) whose texts' sets are similar enough."""
    for batch in batches:
        a, b = (np.zeros(0, np.uint64), np.zeros(1, np.int64)), None
        left = textscan.scans(batch["a_text"], slice_rows=256)
        keep = []
        for scan in left:
            a = shingle_sets(scan)
            others = batch["b_text"][scan.first_row : scan.first_row + len(scan)]
            row = 0
            for other in textscan.scans(others):
                b = shingle_sets(other)
                for i in range(len(other)):
                    x, y = a[0][a[1][row] : a[1][row + 1]], b[0][b[1][i] : b[1][i + 1]]
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * both >= SIMILARITY * (len(x) + len(y) - both))
                    row += 1
        chosen = pa.array(keep, pa.bool_())
        yield pa.record_batch({"a": batch["a"].filter(chosen), "b": batch["b"].filter(chosen)})


def _verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    a = texts.select(F.col("cls").alias("a"), F.col("text").alias("a_text"))
    b = texts.select(F.col("cls").alias("b"), F.col("text").alias("b_text"))
    return pairs.join(b, "b").join(a, "a").select("a", "b", "a_text", "b_text").mapInArrow(_verified, "a long, b long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Every row's doc_id, text_hash, n_shingles, component (a number for its group; null
    without words) and component_id, the smallest doc_id that it reaches by links."""
    described = stored(
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), describe("text").alias("d"))
        .select("doc_id", "text_hash", "d.*"),
        "shingle-classes",
    )
    # One row for each distinct set, with one text that has it.
    classes = stored(
        described.where("cls is not null").groupBy("cls", "n", "sketch")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("example")),
        "distinct-sets",
    )
    total = classes.agg(F.sum("n")).first()[0] or 0
    shared = stored(
        documents.select("text").mapInArrow(_packed_keys(1 + total // (3 * BUCKET_KEYS)), "bucket long, keys binary, who binary, names binary")
        .groupBy("bucket").applyInArrow(_shared_segments, "key long, cls long, hub long"),
        "shared-segments",
    )
    wanted = shared.select("cls").distinct().join(classes, "cls").select("cls", "example")
    texts = stored(
        documents.select("doc_id", "text").join(
            wanted,
            F.col("doc_id").eqNullSafe(F.col("example.doc_id")) & (F.xxhash64("text") == F.col("example.text_hash")),
        ).select("cls", "text"),
        "candidate-texts",
    )

    sized = classes.drop("example")
    hubs = shared.where("cls != hub").select(F.col("hub").alias("a"), F.col("cls").alias("b")).distinct()
    first_links = stored(_verify(_possible_pairs(hubs, sized), texts), "hub-links")
    joined = components(first_links)

    # Then the classes that share a key but are still in different components.
    labelled = stored(
        shared.select("key", "cls").join(joined.withColumnRenamed("node", "cls"), "cls", "left")
        .select("key", "cls", F.coalesce("root", "cls").alias("root")),
        "labelled-segments",
    )
    others = _possible_pairs(_unjoined_pairs(labelled, sized), sized)
    links = stored(first_links.unionByName(_verify(others, texts)), "links")
    roots = components(links)

    placed = described.join(roots.withColumnRenamed("node", "cls"), "cls", "left").withColumn("root", F.coalesce("root", "cls"))
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "root", "left").select(
        "doc_id", "text_hash", F.col("n").alias("n_shingles"), F.col("root").alias("component"),
        F.coalesce("smallest", "doc_id").alias("component_id"),
    )


def one_per_group(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns as they were.

    The one with the smallest id stays (a null id comes last); of rows with that id, one. Documents without
    words all stay.
    """
    grouped = stored(near_duplicates(documents), "near-duplicates")
    worded = grouped.where("component is not null")
    first = worded.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_hash")).alias("k"))
    kept = stored(
        grouped.where("component is null").select("doc_id", "text_hash", F.lit(False).alias("repeats")).distinct().unionByName(
            first.select("k.*").join(
                worded.groupBy("doc_id", "text_hash").agg((F.count(F.lit(1)) > 1).alias("repeats"))
                .select(F.col("doc_id").alias("_d"), F.col("text_hash").alias("_h"), "repeats"),
                F.col("doc_id").eqNullSafe(F.col("_d")) & (F.col("text_hash") == F.col("_h")),
            ).select("doc_id", "text_hash", "repeats")
        ),
        "kept-documents",
    )
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("_d"), F.xxhash64("text").alias("_h")).join(
        kept, F.col("_d").eqNullSafe(F.col("doc_id")) & (F.col("_h") == F.col("text_hash"))
    )
    again = rows.where("repeats").groupBy("_d", "_h").agg(F.first("row").alias("row"))
    return rows.where("not repeats").select("row").unionByName(again.select("row")).select("row.*")
