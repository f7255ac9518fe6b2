"""Mined negatives against scoring every pair of rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, dims int, rank int, score string"


def expected(rows, limits, is_anchor):
    good = {}
    for r in rows:
        v = r[1]
        if r[0] is None or r[2] is None or not v or any(x is None or not math.isfinite(x) or abs(x * limits.grid) >= hn.LARGEST for x in v):
            continue
        good[r[0]] = min(good.get(r[0], (math.inf,)), (r[2], [math.floor(limits.grid * x) for x in v]))
    out = set()
    for a, (label, v) in good.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), b, other) for b, (other, w) in good.items() if b != a and len(w) == len(v))
        for minus, p, _ in [s for s in scored if s[2] == label][: limits.positives]:
            fits = [s for s in scored if s[2] != label and -limits.low_percent * minus <= -100 * s[0] <= -limits.high_percent * minus]
            out |= {(a, p, i + 1, n, -minus, -score) for i, (score, n, _) in enumerate(fits[: limits.negatives])}
    return out


@pytest.mark.parametrize("spread", [0.05, 0.3, 3.0])
def test_same_as_scoring_every_pair(spark, spread):
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.4, (12, 8))
    kind = rng.integers(0, 12, 1500)
    vectors = np.float32(centres[kind] + rng.normal(0, spread / 8, (1500, 8)))
    vectors[100:400] = vectors[7]  # one vector in a fifth of the rows: ties
    rows = [(i, v.tolist(), int(k % 4), 0, None, "x") for i, (v, k) in enumerate(zip(vectors, kind))]
    limits = hn.Limits()
    got = hn.mine(spark.createDataFrame(rows, SCHEMA), F.col("id") % 50 == 0, limits)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected(rows, limits, lambda i: i % 50 == 0))


def test_odd_rows(spark):
    nan, inf = math.nan, math.inf
    v = [0.5, -0.25, 1.0]
    rows = [
        (0, v, 1), (1, v, 1), (2, [0.25, -0.25, 0.5], 2), (3, v, None), (4, None, 1), (5, [0.5, None, 1.0], 2), (6, [nan, 0.0, 1.0], 2),
        (7, [inf, 0.0, 1.0], 2), (8, [1e30, 0.0, 0.0], 2), (9, [0.5, 0.5], 1), (10, [0.5, 0.25], 2), (None, v, 2), (11, [], 1),
        (12, [0.0, 0.0, 0.0], 3), (2, [0.25, -0.25, 0.5], 2), (2, [0.5, -0.25, 0.25], 2), (13, [-0.5, 0.25, -1.0], 1), (14, [0.5, 0.5], 1),
    ]
    rows = [(*r, 0, 1, "x") for r in rows]
    limits = hn.Limits(positives=3, negatives=2)
    frame = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in hn.mine(frame, F.lit(True), limits).collect())
    assert got == sorted(expected(rows, limits, lambda i: True)) and got
    assert hn.mine(frame.limit(0), F.lit(True)).count() == 0


def test_tree_covers_and_skips():
    rng = np.random.default_rng(1)
    vectors = np.int32(np.repeat(rng.normal(0, 200, (40, 6)), 100, axis=0) + rng.normal(0, 5, (4000, 6)))
    tree = hn.build_tree(np.arange(4000), np.zeros(4000, np.int64), vectors)
    assert sorted(tree.ids.tolist()) == list(range(4000))

    def rows_below(i):
        at = range(tree.first[i], tree.first[i] + abs(tree.count[i]))
        return list(at) if tree.count[i] < 0 else [r for child in at for r in rows_below(child)]

    for i in range(len(tree.radius)):
        far = np.sqrt(((tree.vectors[rows_below(i)] - tree.centres[i]) ** 2).sum(axis=1)).max()
        assert far <= tree.radius[i] * 1.0001 + 0.01
    search = hn.Search(0, 0, vectors[0].astype(np.int64), np.array([-(1 << 62)]), np.array([1 << 62]), True, 5)
    seen, verify = [], search._verify
    search._verify = lambda t, rows: (seen.append(len(rows)), verify(t, rows))
    search.descend(tree)
    assert sum(seen) < 2500
    best = np.argsort(-(vectors @ vectors[0].astype(np.int64)), kind="stable")
    assert search.found[0][1].tolist() == (vectors[best[best > 0][:5]] @ vectors[0].astype(np.int64)).tolist()
