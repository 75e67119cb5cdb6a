"""Hard negatives against a search of all pairs, on vectors built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridewire.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, query string, score string"


def by_hand(rows: list[tuple], anchors, positives: int = 5, negatives: int = 5) -> list[tuple]:
    whole = [(i, label, [int(np.floor(np.float64(np.float32(x)) * 256)) for x in v]) for i, label, v in rows
             if None not in (i, label, v) and v and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for anchor, label, own in whole:
        if anchor % anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, other, v in whole if len(v) == len(own))
        for score, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            near = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:negatives]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    made = [(i, int(rng.integers(3)), (centres[i % 6] + rng.normal(size=8) * 0.2).tolist()) for i in range(700)]
    made += [(1000 + i, int(i % 4), [0.5] * 8) for i in range(300)]  # one vector again and again
    nan, inf = float("nan"), float("inf")
    made += [(2000, None, [1.0] * 8), (2010, 1, None), (2020, 1, []), (2030, 1, [nan] + [1.0] * 7), (2040, 1, [inf] + [1.0] * 7),
             (2050, 1, [None] + [1.0] * 7), (None, 1, [1.0] * 8), (2060, 1, [1.0, 2.0]), (2061, 1, [1.0, 2.0]), (2062, 2, [1.0, 1.9]),
             (2070, 9, [0.0] * 8), (2080, 2, [0.0] * 8), (2081, 2, [-3.0] * 8), (2090, 8, [30000.0] * 8), (2091, 8, [29000.0] * 8)]
    return made


@pytest.mark.parametrize("numbers", [hard_negatives.PACKED_NUMBERS, 400])
def test_hard_negatives(spark, rows, numbers, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PACKED_NUMBERS", numbers)
    vectors = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA).repartition(4)
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = sorted(tuple(r) for r in found.collect())
    assert len(found) > 500 and found == by_hand(rows, 10)


def test_tree_covers_and_saves_products():
    rng = np.random.default_rng(1)
    vectors = np.floor(256 * (rng.normal(size=(40, 16))[rng.integers(40, size=4000)] + rng.normal(size=(4000, 16)) * 0.05))
    tree = hard_negatives.cover_tree(vectors)
    assert sorted(tree.order) == list(range(4000))
    order = np.concatenate([np.sort(tree.order[a:b]) for a, b in zip(tree.nodes["start"], tree.nodes["stop"]) if b > a])
    shard = hard_negatives.Candidates(order, order % 2, vectors[order], tree.nodes, tree.centres)
    windows = np.tile(np.array([hard_negatives.NONE + 1, 2**63 - 1]), (50, 1, 1))
    anchors = hard_negatives.Anchors(np.arange(50), np.arange(50) % 2, vectors[:50], windows)
    best = hard_negatives.Best(anchors, 3)
    assert hard_negatives.search(anchors, shard, best, True) < 50 * 4000 / 4
    for i in range(50):
        scores = vectors @ vectors[i]
        others = [j for j in np.lexsort((np.arange(4000), -scores)) if j % 2 == i % 2 and j != i][:3]
        assert best.ids[i, 0].tolist() == others


def test_no_vectors(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
