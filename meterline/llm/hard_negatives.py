"""Hard negatives: for each anchor and positive, similar vectors of other labels.

Scores are inner products of vectors on an integer grid. An anchor's positives are the
best-scored other rows of its label. The negatives of a positive are the best-scored rows of
other labels whose score lies in a window, given in percent of the positive's score: close
enough to be hard, far enough not to be mislabelled positives.

The rows are dealt over cover trees of bounded size. Each vector gets one more component
that makes all norms of a tree equal, so that the largest inner product is the nearest
point. A node covers its rows within a radius; each level halves the radius and has centres
that lie farther apart than it. The radius bounds every score below a node. A search opens
the nodes with the highest bound first, skips those whose scores lie outside all of its
windows or below what it has already, and scores the rows of the leaves exactly.

All anchors meet all trees: the anchors stay in memory, block by block, while the trees of
one stripe pass by, and each stripe returns its best rows. In high dimensions without
clusters few nodes can be skipped; the work is then that of scoring every row.

Rows with a null id, label or vector, without components, or with a component that is null, not finite or over
2^20 on the grid, take no part. Rows that repeat an id count once. Vectors of different
length are never compared. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import stored

TREE_ROWS = 8192
STRIPES = 16
ANCHOR_ROWS = 2048
LEAF_ROWS = 16
OPENED = 128
LARGEST = 1 << 20
HEAD = 64

TREE_SCHEMA = "dims int, tree long, ids binary, labels binary, vectors binary, centres binary, radius binary, first binary, count binary"
FOUND_SCHEMA = "anchor_id long, part int, id long, score long"


@dataclass(frozen=True)
class Limits:
    """How many positives and negatives to take, and the window of a negative's score in
    percent of its positive's; vectors are multiplied by ``grid`` and rounded down."""

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    grid: int = 256


# ---------------------------------------------------------------------------
# trees


@dataclass
class Tree:
    """Rows in the order of the leaves. Node i has the centre vector ``centres[i]`` and covers
    its rows within ``radius[i]``; ``first`` and ``count`` are its children or, with a negative
    count, its rows."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    centres: np.ndarray
    radius: np.ndarray
    first: np.ndarray
    count: np.ndarray


def _net(points: np.ndarray, norm: float, radius: float) -> tuple[list[int], np.ndarray]:
    """Centres farther apart than ``radius``, the first point among them, and each point's
    centre, within ``radius`` of it."""
    centres: list[int] = []
    owner = np.empty(len(points), np.int64)
    left = np.arange(len(points))
    while len(left):
        head = left[:HEAD]
        # All points have the same norm, so their distance follows from the inner product.
        near = 2 * (norm - points[left] @ points[head].T) <= radius * radius
        near[np.arange(len(head)), np.arange(len(head))] = True
        chosen: list[int] = []
        for j in range(len(head)):
            if not near[j, chosen].any():
                chosen.append(j)
        near = near[:, chosen]
        hit = near.any(axis=1)
        owner[left[hit]] = len(centres) + near[hit].argmax(axis=1)
        centres += head[chosen].tolist()
        left = left[~hit]
    return centres, owner


def build_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    square = (vectors.astype(np.float64) ** 2).sum(axis=1)
    norm = float(square.max(initial=0))
    points = np.column_stack((vectors, np.sqrt(norm - square)))
    nodes: list[tuple[int, float, int, int]] = []  # centre row, radius, first, count
    order: list[np.ndarray] = []
    placed = 0

    def radius_of(rows: np.ndarray) -> float:
        return float(np.sqrt(((points[rows] - points[rows[0]]) ** 2).sum(axis=1).max()))

    # A node's centre is its first row. Children of a node lie side by side.
    waiting = [np.arange(len(ids))] if len(ids) else []
    nodes += [(int(rows[0]), radius_of(rows), 0, 0) for rows in waiting]
    at = 0
    while at < len(nodes):
        rows, (centre, radius, _, _) = waiting[at], nodes[at]
        waiting[at] = rows[:0]
        if len(rows) <= LEAF_ROWS or radius == 0:
            nodes[at] = (centre, radius, placed, -len(rows))
            order.append(rows)
            placed += len(rows)
        else:
            centres, owner = _net(points[rows], norm, radius / 2)
            nodes[at] = (centre, radius, len(nodes), len(centres))
            grouped = np.argsort(owner, kind="stable")
            cuts = np.searchsorted(owner[grouped], np.arange(len(centres) + 1))
            for i, c in enumerate(centres):
                child = rows[grouped[cuts[i] : cuts[i + 1]]]
                child = np.concatenate(([rows[c]], child[child != rows[c]]))
                nodes.append((int(rows[c]), radius_of(child), 0, 0))
                waiting.append(child)
        at += 1
    line = np.concatenate(order) if order else np.zeros(0, np.int64)
    centre, radius, first, count = (np.array(c) for c in zip(*nodes)) if nodes else [np.zeros(0, np.int64)] * 4
    return Tree(ids[line], labels[line], vectors[line], vectors[centre].astype(np.float32), radius.astype(np.float32), first, count)


def _pack(table: pa.Table) -> pa.Table:
    dims = table["dims"][0].as_py()
    ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
    vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), dims).astype(np.int32)
    order = np.argsort(ids)
    tree = build_tree(ids[order], labels[order], vectors[order])
    parts = [tree.ids, tree.labels, tree.vectors, tree.centres, tree.radius, tree.first, tree.count]
    columns = [pa.array([dims], pa.int32()), table["tree"][:1].combine_chunks(), *[pa.array([p.tobytes()], pa.binary()) for p in parts]]
    return pa.table(columns, names=[c.split()[0] for c in TREE_SCHEMA.split(", ")])


def _unpack(row: dict) -> Tree:
    kinds = {"ids": np.int64, "labels": np.int64, "vectors": np.int32, "centres": np.float32, "radius": np.float32, "first": np.int64, "count": np.int64}
    tree = Tree(**{name: np.frombuffer(row[name], kind) for name, kind in kinds.items()})
    tree.vectors = tree.vectors.reshape(len(tree.ids), row["dims"])
    tree.centres = tree.centres.reshape(len(tree.radius), row["dims"])
    return tree


# ---------------------------------------------------------------------------
# search


class Search:
    """One anchor's best rows so far, for each of its score windows."""

    def __init__(self, id_: int, label: int, vector: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, keep: int):
        self.id, self.label, self.same, self.keep = id_, label, same, keep
        self.vector, self.norm = vector, float(np.sqrt((vector.astype(np.float64) ** 2).sum()))
        self.low, self.high = low, high
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in low]
        self.floor = low.copy()

    def _useful(self, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        return ((most[:, None] >= self.floor) & (least[:, None] <= self.high)).any(axis=1)

    def _verify(self, tree: Tree, rows: np.ndarray) -> None:
        rows = rows[((tree.labels[rows] == self.label) == self.same) & (tree.ids[rows] != self.id)]
        score = (tree.vectors[rows].astype(np.float64) @ self.vector).astype(np.int64)
        for w, (ids, scores) in enumerate(self.found):
            fits = (score >= self.floor[w]) & (score <= self.high[w])
            if fits.any():
                ids, scores = np.concatenate((ids, tree.ids[rows[fits]])), np.concatenate((scores, score[fits]))
                best = np.lexsort((ids, -scores))[: self.keep]
                self.found[w] = ids[best], scores[best]
                if len(best) == self.keep:
                    self.floor[w] = max(self.floor[w], scores[best[-1]])

    def descend(self, tree: Tree) -> None:
        query = self.vector.astype(np.float32)
        slack = 1 + 1e-5 * self.norm * float(np.sqrt((tree.centres[:1].astype(np.float64) ** 2).sum()) + 2 * tree.radius[:1].sum())
        nodes, least, most = np.zeros(1, np.int64), np.array([-np.inf]), np.array([np.inf])
        while len(nodes):
            keep = self._useful(least, most)
            nodes, least, most = nodes[keep], least[keep], most[keep]
            if len(nodes) > OPENED:  # the nodes with the highest bound first
                order = np.argpartition(-most, OPENED)
                now, later = order[:OPENED], order[OPENED:]
            else:
                now, later = np.arange(len(nodes)), np.zeros(0, np.int64)
            opened = nodes[now]
            leaf = tree.count[opened] < 0
            if leaf.any():
                self._verify(tree, _ranges(tree.first[opened[leaf]], -tree.count[opened[leaf]]))
            inner = opened[~leaf]
            nodes, least, most = nodes[later], least[later], most[later]
            for node in inner.tolist():
                below = slice(tree.first[node], tree.first[node] + tree.count[node])
                score = (tree.centres[below] @ query).astype(np.float64)
                reach = self.norm * tree.radius[below] + slack
                nodes = np.concatenate((nodes, np.arange(below.start, below.stop)))
                least, most = np.concatenate((least, score - reach)), np.concatenate((most, score + reach))


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(count)))
    return np.arange(total[-1]) + np.repeat(first - total[:-1], count)


def _searcher(same: bool, keep: int):
    """Task over rows sorted by group and kind: the anchors of a group, then its trees."""

    def results(searches: list[Search]) -> pa.RecordBatch:
        parts = [(s.id, w, ids, scores) for s in searches for w, (ids, scores) in enumerate(s.found) if len(ids)]
        n = [len(p[2]) for p in parts]
        columns = [
            np.repeat(np.array([p[0] for p in parts], np.int64), n), np.repeat(np.array([p[1] for p in parts], np.int32), n),
            np.concatenate([p[2] for p in parts] or [np.zeros(0, np.int64)]), np.concatenate([p[3] for p in parts] or [np.zeros(0, np.int64)]),
        ]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in FOUND_SCHEMA.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, searches = None, []
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in ("block", "stripe", "dims")}
                if group != row:
                    yield results(searches)
                    group, searches = row, []
                if batch.column("ids")[i].is_valid:
                    tree = _unpack({name: batch.column(name)[i].as_py() for name in batch.schema.names})
                    for search in searches:
                        search.descend(tree)
                else:
                    low, high = (np.array(batch.column(c)[i].as_py(), np.int64) for c in ("low", "high"))
                    vector = np.array(batch.column("vector")[i].as_py(), np.int64)
                    searches.append(Search(batch.column("id")[i].as_py(), batch.column("label")[i].as_py(), vector, low, high, same, keep))
        yield results(searches)

    return run


def _search(anchors: DataFrame, blocks: int, trees: DataFrame, same: bool, keep: int) -> DataFrame:
    """Best ``keep`` rows of each anchor's score windows (low, high): anchor_id, part (number
    of the window), id, score and rank."""
    anchors = anchors.withColumns({
        "block": F.pmod(F.xxhash64("id"), F.lit(blocks)), "stripe": F.explode(F.sequence(F.lit(0), F.lit(STRIPES - 1))), "kind": F.lit(0),
    })
    trees = trees.withColumns({
        "block": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))), "stripe": (F.col("tree") % STRIPES).cast("int"), "kind": F.lit(1),
    }).drop("tree")
    both = anchors.unionByName(trees, allowMissingColumns=True)
    tasks = max(STRIPES, int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    both = both.repartition(tasks, "block", "stripe", "dims").sortWithinPartitions("block", "stripe", "dims", "kind")
    found = both.mapInArrow(_searcher(same, keep), FOUND_SCHEMA)
    best = Window.partitionBy("anchor_id", "part").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)


def on_grid(vectors: DataFrame, grid: int = Limits.grid) -> DataFrame:
    """The rows that take part, once each: id, label, vector (long array), dims."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * grid))
    fits = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * grid) < LARGEST))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & fits)
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*", F.size("row.vector").alias("dims"))


def mine(vectors: DataFrame, is_anchor: Column, limits: Limits = Limits()) -> DataFrame:
    """Negatives of every anchor and positive, best first. ``vectors`` has vec_id, embedding,
    label; ``is_anchor`` is a condition on ``id``.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    rows = stored(on_grid(vectors, limits.grid), "vectors")
    count = STRIPES * (1 + rows.count() // (STRIPES * TREE_ROWS))
    dealt = rows.withColumn("tree", F.pmod(F.xxhash64("id"), F.lit(count)))
    trees = stored(dealt.groupBy("dims", "tree").applyInArrow(_pack, TREE_SCHEMA), "cover-trees")
    anchors = rows.where(is_anchor)
    blocks = 1 + anchors.count() // ANCHOR_ROWS

    every = F.array(F.lit(-(1 << 62))), F.array(F.lit(1 << 62))
    open_ = anchors.withColumns({"low": every[0], "high": every[1]})
    positives = stored(_search(open_, blocks, trees, True, limits.positives), "positives")
    # One window for each positive: whole scores between the two shares of its own.
    near = positives.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("near"))
    low = F.transform("near", lambda p: F.ceil(p["score"] * limits.low_percent / 100))
    high = F.transform("near", lambda p: F.floor(p["score"] * limits.high_percent / 100))
    windows = anchors.join(near, F.col("id") == F.col("anchor_id")).select(anchors["*"], low.alias("low"), high.alias("high"))
    negatives = _search(windows, blocks, trees, False, limits.negatives)
    positives = positives.select(
        F.col("anchor_id").alias("_anchor"), (F.col("rank") - 1).alias("_part"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return negatives.join(positives, (F.col("anchor_id") == F.col("_anchor")) & (F.col("part") == F.col("_part"))).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
