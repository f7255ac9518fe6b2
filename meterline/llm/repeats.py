"""Remove passages that occur earlier in the corpus, to the byte.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts earlier: in a
document with a smaller id, or further up in the same one. Texts count as UTF-8 bytes
(null: none), strings never cross documents, and all are judged on the input. Rows that
share an id are compared by position, so repeated rows keep or lose the same bytes.

Sorting all strings of a whole corpus would not fit anywhere, so the work is cut by content:

1. Every string of ``LENGTH`` bytes contains an anchor, the ``GRAM`` bytes of it with the
   smallest hash. Equal strings have equal anchors in equal places, so only text around
   equal anchors can repeat. Anchors travel as packed hashes, together with a hash of all
   the text that any string with this anchor can cover (its surroundings).
2. Surroundings that occurred before repeat as a whole. This settles copies and the
   inside of shared passages. Each task settles its own repeats before anything is sent.
3. What is left are anchors with several different surroundings: the edges of passages
   and edited copies. Their texts are dealt into buckets by the anchor's hash. Each bucket
   sorts all of its strings, which shows where each one occurs first.
4. An anchor with very many different surroundings, such as the edge of a passage that a
   large part of the corpus shares, is dealt over several buckets. Each also returns its
   earliest strings by hash, and those that start earlier in another bucket go too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from . import textscan

LENGTH = 100
GRAM = 48
REACH = LENGTH - GRAM  # how far a string with an anchor can begin before it
BUCKET_ANCHORS = 1_000_000
BUCKET_TEXTS = 3_000
BUCKETS_PER_SLOT = 4
NO_DOCUMENT = np.iinfo(np.int64).min

U = np.uint64
SPANS = "doc_id long, text_hash long, begin long, end long, parts long"  # parts: of an open anchor, else 0
STRINGS = f"{SPANS}, slot long, strings binary"


def _sliding(values: np.ndarray, width: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over values[i : i + width] for each i."""
    n = len(values)
    blocks = np.full((-(-n // width) + 1) * width, fill, values.dtype)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    behind = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(behind[:n], ahead[width - 1 : width - 1 + n])


def anchors(scan: textscan.Scan, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all anchors of a scan, and the rows that they are in."""
    n = len(scan.data)
    room = np.repeat(scan.offsets[1:], np.diff(scan.offsets)) - np.arange(n)  # bytes to the row's end
    start = np.arange(n)
    value = textscan.Scan.span_hash(sums, start, np.minimum(start + GRAM, n)) | U(1)
    value[room < GRAM] = ~U(0)
    width = REACH + 1
    least = _sliding(value, width, np.minimum, 2**64 - 1)
    least[room < LENGTH] = 0  # no whole string begins here
    # The largest minimum of the strings that hold a position is its own value: an anchor.
    before = np.concatenate((np.zeros(width - 1, np.uint64), least))
    at = np.flatnonzero((_sliding(before, width, np.maximum, 0)[:n] == value) & (room >= GRAM))
    return at, np.searchsorted(scan.offsets, at, "right") - 1


def _firsts(key: np.ndarray, doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by (key, document, position), and which entries are the earliest of their key."""
    order = np.lexsort((at, doc, key))
    key, doc, at = key[order], doc[order], at[order]
    new = np.concatenate((np.ones(min(len(key), 1), bool), key[1:] != key[:-1]))
    lead = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    return order, (doc == doc[lead]) & (at == at[lead])


def _packed_anchors(buckets: int):
    """Anchors of whole batches in one row for each bucket; repeats inside a batch as spans."""

    def pack(batches):
        for batch in batches:
            ids = batch["doc_id"].fill_null(NO_DOCUMENT).to_numpy()
            hashes = batch["text_hash"].to_numpy()
            parts = []
            size = np.zeros(len(ids), np.int64)
            for scan in textscan.scans(batch["text"]):
                sums = scan.running_hash()
                at, row = anchors(scan, sums)
                a, b = scan.offsets[row], scan.offsets[row + 1]
                begin, end = np.maximum(at - REACH, a), np.minimum(at + LENGTH, b)
                around = textscan.Scan.span_hash(sums, begin, end) + textscan.mix((at - begin).astype(np.uint64))
                gram = textscan.mix(textscan.Scan.span_hash(sums, at, at + GRAM))  # anchors' own hashes are all small
                parts.append((gram, around, row + scan.first_row, at - a))
                size[scan.first_row : scan.first_row + len(scan)] = np.diff(scan.offsets)
            if not parts:
                continue
            gram, around, row, at = (np.concatenate(x) for x in zip(*parts))
            order, first = _firsts(around ^ gram, ids[row], at)
            later = order[~first]
            begin, end = np.maximum(at[later] - REACH, 0), np.minimum(at[later] + LENGTH, size[row[later]])
            begin, end, owner = _merged(begin, end, row[later])
            out = [(int(k) % buckets, *(x.tobytes() for x in (begin[m], end[m], ids[owner[m]], hashes[owner[m]])), None, None)
                   for k, m in _runs(owner // 64)]
            keep = order[first]
            gram, around, row, at = gram[keep], around[keep], row[keep], at[keep]
            bucket = (((gram >> U(32)) * U(buckets)) >> U(32)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            for k, m in _runs(bucket[order]):
                m = order[m]
                names, who = np.unique(row[m], return_inverse=True)
                table = np.stack([ids[names], hashes[names], size[names]])
                out.append((int(k), gram[m].tobytes(), around[m].view(np.uint8).reshape(-1, 8)[:, :6].tobytes(),
                            table.tobytes(), who.astype(np.uint32).tobytes(), at[m].astype(np.uint32).tobytes(), len(names)))
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 7, [pa.int64(), *[pa.binary()] * 5, pa.int64()])],
                ["bucket", "a", "b", "c", "d", "e", "names"],
            )

    return pack


def _runs(sorted_keys: np.ndarray):
    """(key, slice) of each run of equal keys."""
    cut = np.flatnonzero(sorted_keys[1:] != sorted_keys[:-1]) + 1
    for a, b in zip(np.concatenate(([0], cut)).tolist(), np.append(cut, len(sorted_keys)).tolist()):
        if b > a:
            yield sorted_keys[a], slice(a, b)


def _merged(begin: np.ndarray, end: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Union of the spans of each owner, sorted; spans that touch become one."""
    order = np.lexsort((begin, owner))
    begin, end, owner = begin[order], end[order], owner[order]
    if not len(begin):
        return begin, end, owner
    # One line for all owners: each gets its own stretch of numbers.
    shift = np.cumsum(np.concatenate(([0], owner[1:] != owner[:-1]))) * (int(end.max()) + 2)
    reach = np.maximum.accumulate(end + shift)
    new = np.concatenate(([True], begin[1:] + shift[1:] > reach[:-1]))
    last = np.append(np.flatnonzero(new)[1:] - 1, len(begin) - 1)
    return begin[new], reach[last] - shift[last], owner[new]


def _span_table(begin, end, doc, text_hash, parts) -> pa.Table:
    return pa.table({
        "doc_id": pa.array(doc, pa.int64()), "text_hash": pa.array(text_hash, pa.int64()),
        "begin": pa.array(begin, pa.int64()), "end": pa.array(end, pa.int64()), "parts": pa.array(parts, pa.int64()),
    })


def _settle(table: pa.Table, part_texts: int) -> pa.Table:
    """Of one bucket: spans that repeat as a whole, and (open) surroundings to be compared,
    with the number of buckets that their anchor needs."""
    parts, spans = [], []
    for a, b, c, d, e, names in zip(*(table[x].to_pylist() for x in ("a", "b", "c", "d", "e", "names"))):
        if names is None:
            spans.append([np.frombuffer(x, np.int64) for x in (a, b, c, d)])
            continue
        ids, hashes, size = np.frombuffer(c, np.int64).reshape(3, names)
        who, at = np.frombuffer(d, np.uint32), np.frombuffer(e, np.uint32).astype(np.int64)
        around = np.zeros((len(who), 8), np.uint8)
        around[:, :6] = np.frombuffer(b, np.uint8).reshape(-1, 6)
        parts.append((np.frombuffer(a, np.uint64), around.view(np.uint64).ravel(), ids[who], hashes[who], size[who], at))
    out = []
    if spans:
        begin, end, doc, text_hash = (np.concatenate(x) for x in zip(*spans))
        out.append(_span_table(begin, end, doc, text_hash, np.zeros(len(begin), np.int64)))
    if parts:
        gram, around, doc, text_hash, size, at = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(gram)
        same = gram[order[1:]] == gram[order[:-1]]
        again = np.concatenate((same, [False])) | np.concatenate(([False], same))
        order = order[again]
        gram, around, doc, text_hash, size, at = (x[order] for x in (gram, around, doc, text_hash, size, at))
        order, first = _firsts(textscan.mix(gram) ^ around, doc, at)
        # Anchors with more than one kind of surroundings.
        kinds = np.unique(np.rec.fromarrays((gram, around), names="g,a")).g
        several = kinds[1:][kinds[1:] == kinds[:-1]]
        open_ = np.zeros(len(gram), bool)
        open_[order[first]] = True
        settled = ~open_
        open_ &= np.isin(gram, several)
        use = settled | open_
        begin, end = np.maximum(at - REACH, 0), np.minimum(at + LENGTH, size)
        _, same, held = np.unique(gram[open_], return_inverse=True, return_counts=True)
        parts_ = np.zeros(len(gram), np.int64)
        parts_[open_] = 1 + held[same] // part_texts
        # An open entry is named by its anchor's position.
        out.append(_span_table(np.where(open_, at, begin)[use], end[use], doc[use], text_hash[use], parts_[use]))
    return pa.concat_tables(out)


def _earliest(strings: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The earliest place of an equal string, for each of the strings (rows of bytes)."""
    out = np.empty(len(strings), np.int64)
    if len(out):
        # A last byte that is never zero: numpy ignores zeros at the end of a string.
        padded = np.concatenate((strings, np.ones((len(strings), 1), np.uint8)), axis=1)
        order = np.argsort(padded.view(f"S{LENGTH + 1}").ravel())
        new = np.concatenate(([True], (strings[order[1:]] != strings[order[:-1]]).any(axis=1)))
        out[order] = np.minimum.reduceat(place[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    return out


def _packed_texts(buckets: int):
    """The surroundings of open anchors, in one row for each bucket of the hash space. Those of
    an anchor in several parts are dealt by document over as many further buckets."""

    def pack(batches):
        for batch in batches:
            ids, hashes = batch["doc_id"].to_numpy(), batch["text_hash"].to_numpy()
            asked = batch["anchors"]
            first, asked = asked.offsets.to_numpy() - asked.offsets[0].as_py(), asked.flatten()
            asked, parts = asked.field("begin").to_numpy(), asked.field("parts").to_numpy()
            out = []
            for scan in textscan.scans(batch["text"]):
                rows = np.arange(scan.first_row, scan.first_row + len(scan))
                n = np.diff(first)[rows]
                row = np.repeat(np.arange(len(rows)), n)
                here = slice(first[rows[0]], first[rows[-1] + 1])
                at, part = asked[here] + scan.offsets[row], parts[here].astype(np.uint64)
                begin, end = np.maximum(at - REACH, scan.offsets[row]), np.minimum(at + LENGTH, scan.offsets[row + 1])
                gram = textscan.mix(textscan.Scan.span_hash(scan.running_hash(), at, at + GRAM))
                dealt = textscan.mix(ids[rows[row]].view(np.uint64) ^ at.astype(np.uint64)) % part
                gram = np.where(part > 1, textscan.mix(gram + dealt), gram)
                bucket = (((gram >> U(32)) * U(buckets)) >> U(32)).astype(np.int64) + np.where(part > 1, buckets, 0)
                order = np.argsort(bucket, kind="stable")
                for k, m in _runs(bucket[order]):
                    m = order[m]
                    size = end[m] - begin[m]
                    data = scan.data[np.arange(size.sum()) + np.repeat(begin[m] - (np.cumsum(size) - size), size)]
                    who = rows[row[m]]
                    place = np.stack([ids[who], hashes[who], begin[m] - scan.offsets[row[m]], size])
                    out.append((int(k), data.tobytes(), place.tobytes()))
            if out:
                yield pa.record_batch([pa.array(c) for c in zip(*out)], ["bucket", "data", "places"])

    return pack


def _covered(start: np.ndarray, doc: np.ndarray, text_hash: np.ndarray) -> pa.Table:
    """The spans that strings starting at these places cover, overlapping ones as one."""
    texts, who = np.unique(np.rec.fromarrays((doc, text_hash), names="d,h"), return_inverse=True)
    a, b, who = _merged(start, start + LENGTH, who)
    return _span_table(a, b, texts.d[who], texts.h[who], np.zeros(len(a), np.int64))


def _repeated_strings(table: pa.Table, buckets: int) -> pa.Table:
    """Of one bucket: the spans covered by strings that start earlier elsewhere. Of a bucket
    with parts of anchors also each string where it starts first, packed by slot."""
    data = np.frombuffer(b"".join(table["data"].to_pylist()), np.uint8)
    doc, text_hash, begin, size = np.concatenate([np.frombuffer(p, np.int64).reshape(4, -1) for p in table["places"].to_pylist()], axis=1)
    # Every string of every text; its place is the rank of (document, start).
    n = size - LENGTH + 1
    owner = np.repeat(np.arange(len(n)), n)
    shift = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    at = np.repeat(np.cumsum(size) - size, n) + shift
    start = begin[owner] + shift
    order = np.lexsort((start, doc[owner]))
    new = (np.diff(doc[owner[order]]) != 0) | (np.diff(start[order]) != 0)
    place = np.empty(len(order), np.int64)
    place[order] = np.concatenate(([0], np.cumsum(new)))
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at]
    again = _earliest(strings, place) < place
    spans = _covered(start[again], doc[owner[again]], text_hash[owner[again]])
    spans = spans.append_column("slot", pa.nulls(len(spans), pa.int64())).append_column("strings", pa.nulls(len(spans), pa.binary()))
    if table["bucket"][0].as_py() < buckets:
        return spans
    at, owner, start = at[~again], owner[~again], start[~again]
    sums = textscan.Scan(0, np.array([0, len(data)]), data).running_hash()
    head, tail = (textscan.Scan.span_hash(sums, at + k, at + k + LENGTH // 2).view(np.int64) for k in (0, LENGTH // 2))
    # Equal strings of all buckets meet in the slot of their hash.
    firsts = np.stack([head, tail, doc[owner], text_hash[owner], start])
    slot = (head.view(np.uint64) % U(1 + buckets // BUCKETS_PER_SLOT)).astype(np.int64)
    order = np.argsort(slot, kind="stable")
    packed = [(int(k), firsts[:, order[m]].tobytes()) for k, m in _runs(slot[order])]
    nothing = _covered(start[:0], doc[:0], text_hash[:0])
    columns = [pa.nulls(len(packed), f.type) for f in nothing.schema] + [pa.array([p[0] for p in packed], pa.int64()), pa.array([p[1] for p in packed], pa.binary())]
    return pa.concat_tables([spans, pa.table(columns, names=spans.column_names)])


def _later_elsewhere(table: pa.Table) -> pa.Table:
    """Of one slot, with the strings that each bucket has first: the spans covered by those
    that another bucket has earlier."""
    head, tail, doc, text_hash, start = np.concatenate([np.frombuffer(s, np.int64).reshape(5, -1) for s in table["strings"].to_pylist()], axis=1)
    order = np.lexsort((start, doc, tail, head))
    head, tail, doc, text_hash, start = (c[order] for c in (head, tail, doc, text_hash, start))
    new = np.concatenate(([True], (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])))
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = (doc != doc[first]) | (start != start[first])
    return _covered(start[later], doc[later], text_hash[later])


def _cut(batches):
    for batch in batches:
        spans = batch["spans"]
        first = spans.offsets.to_numpy() - spans.offsets[0].as_py()
        flat = spans.flatten()
        begin, end = flat.field("begin").to_numpy(), flat.field("end").to_numpy()
        for scan in textscan.scans(batch["text"]):
            rows = slice(scan.first_row, scan.first_row + len(scan))
            a, b = first[scan.first_row], first[scan.first_row + len(scan)]
            row = np.repeat(np.arange(len(scan)), np.diff(first[scan.first_row : scan.first_row + len(scan) + 1]))
            size = len(scan.data)
            depth = np.bincount(begin[a:b] + scan.offsets[row], minlength=size + 1) - np.bincount(end[a:b] + scan.offsets[row], minlength=size + 1)
            gone = np.cumsum(depth)[:size] > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            full = scan.offsets[:-1][np.diff(scan.offsets) > 0]
            opens[full] = gone[full]
            removed = np.concatenate(([0], np.cumsum(gone)))[scan.offsets]
            runs = np.concatenate(([0], np.cumsum(opens)))[scan.offsets]
            kept = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(scan), [None, pa.py_buffer(scan.offsets - removed), pa.py_buffer(scan.data[~gone])]
            )
            yield pa.record_batch({
                "doc_id": batch["doc_id"][rows], "kept": kept.cast(pa.binary()), "n_bytes": pa.array(np.diff(scan.offsets)),
                "n_removed": pa.array(np.diff(removed)), "n_spans": pa.array(np.diff(runs)),
            })


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Each document without the bytes that repeat: doc_id, kept (binary; the cut may fall
    inside a character), n_bytes (before), n_removed, n_spans (maximal removed runs)."""
    rows = documents.select(
        F.coalesce("doc_id", F.lit(NO_DOCUMENT)).alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text"
    )
    total = documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = 1 + total // (BUCKET_ANCHORS * (REACH + 2) // 2)
    part_texts = BUCKET_TEXTS
    settled = stored(
        rows.mapInArrow(_packed_anchors(buckets), "bucket long, a binary, b binary, c binary, d binary, e binary, names long")
        .groupBy("bucket").applyInArrow(lambda table: _settle(table, part_texts), SPANS),
        "repeated-surroundings",
    )
    open_ = settled.where("parts > 0")
    asked = open_.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("begin", "parts")).alias("anchors"))
    sorted_buckets = 1 + open_.count() // BUCKET_TEXTS
    edges = stored(
        rows.join(asked, ["doc_id", "text_hash"]).mapInArrow(_packed_texts(sorted_buckets), "bucket long, data binary, places binary")
        .groupBy("bucket").applyInArrow(lambda table: _repeated_strings(table, sorted_buckets), STRINGS),
        "repeated-edges",
    )
    found = settled.where("parts = 0").select("doc_id", "text_hash", "begin", "end")
    elsewhere = edges.where("slot is not null").select("slot", "strings").groupBy("slot").applyInArrow(_later_elsewhere, SPANS)
    for more in (edges.where("slot is null"), elsewhere):
        found = found.unionByName(more.select(found.columns))
    spans = found.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    cut = rows.join(spans, ["doc_id", "text_hash"], "left").select(
        "doc_id", "text", F.coalesce("spans", F.array().cast("array<struct<begin:long,end:long>>")).alias("spans")
    ).mapInArrow(_cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_DOCUMENT)))
