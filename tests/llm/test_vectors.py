"""Centroid clusters and hard negatives against plain versions of the same definitions."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import hard_negatives
from marketlens.llm.centroids import cluster_vectors
from marketlens.llm.hard_negatives import mine_hard_negatives
from marketlens.llm.hilbert import hilbert_positions
from marketlens.llm.storage import RunFolder

SCHEMA = "vec_id long, embedding array<double>, label int, id string, row string, cluster string"


def _rows(count: int, width: int, seed: int = 3) -> list[tuple]:
    random = np.random.default_rng(seed)
    centers = random.normal(size=(5, width))
    rows = []
    for i in range(count):
        vector = centers[i % 5] * 0.3 + random.normal(size=width) * 0.1
        rows.append((i, [round(float(x), 2) for x in vector], i % 4, "x", None, "y"))
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [None] * width, [nan] + [0.0] * (width - 1), [inf] * width, [0.0] * (width - 1)]
    rows += [(1000 + i, vector, 1, None, None, None) for i, vector in enumerate(odd)]
    # Equal vectors under different ids, and very large components.
    rows += [(2000 + i, rows[0][1], i % 2, None, None, None) for i in range(20)]
    rows += [(3000, [1e30] * width, 2, None, None, None), (3001, [0.5] * width, None, None, None, None)]
    return rows


def _whole(x: float, scale: int) -> int:
    return max(-(1 << 26) + 1, min((1 << 26) - 1, math.floor(scale * x)))


def _finite(vector) -> bool:
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


@pytest.mark.parametrize("n_clusters", [1, 6, 400])
def test_clusters_equal_plain_k_means(spark, n_clusters):
    rows, width = _rows(150, 8), 8
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), RunFolder(spark, "t"),
                          n_clusters=n_clusters, rounds=4, dimensions=width, scale=16)
    kept = sorted((hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[0],
                   [_whole(x, 16) for x in r[1]]) for r in rows if _finite(r[1]) and len(r[1]) == width)
    centroids = [v for _, _, v in kept[:n_clusters]]
    for turn in range(5):
        near = [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
                for _, _, v in kept]
        if turn < 4:
            for n in range(len(centroids)):
                mine = [v for (_, _, v), (_, m) in zip(kept, near) if m == n]
                if mine:
                    centroids[n] = [sum(x) // len(mine) for x in zip(*mine)]
    inertia = {n: sum(d for d, m in near if m == n) for _, n in near}
    want = {(i, n, d, inertia[n], sum(inertia.values()),
             hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
            for (_, i, _), (d, n) in zip(kept, near)}
    assert {tuple(r) for r in got.collect()} == want
    assert got.count() == len(kept)


def test_no_vectors_no_clusters_or_negatives(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert cluster_vectors(nothing, RunFolder(spark, "t")).collect() == []
    assert mine_hard_negatives(nothing, RunFolder(spark, "t"), F.lit(True)).collect() == []
    only_null = spark.createDataFrame([(1, None, 1, None, None, None)], SCHEMA)
    assert cluster_vectors(only_null, RunFolder(spark, "t")).collect() == []
    assert mine_hard_negatives(only_null, RunFolder(spark, "t"), F.lit(True)).collect() == []


@pytest.mark.parametrize("at_once", [1 << 14, 7])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    rows, width = _rows(150, 8), 8
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5),
                              RunFolder(spark, "t"), F.col("vec_id") % 5 == 0)
    kept = [(r[0], r[2], np.array([_whole(x, 256) for x in r[1]] + [0] * (width - len(r[1])), object))
            for r in rows if _finite(r[1]) and r[2] is not None]
    want = []
    for anchor, label, vector in kept:
        if anchor % 5:
            continue
        scores = sorted((-int(vector @ v), i, of) for i, of, v in kept if i != anchor)
        for positive, found, _ in [s for s in scores if s[2] == label][:5]:
            window = [s for s in scores if s[2] != label
                      and 30 * -positive <= 100 * -s[0] <= 90 * -positive]
            want += [(anchor, found, rank, i, -positive, -score)
                     for rank, (score, i, _) in enumerate(window[:10], 1)]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_zone_maps_rule_out_blocks_but_no_match():
    random = np.random.default_rng(5)
    block = random.integers(40, 60, (50, 6))
    anchors = random.integers(-9, 10, (30, 6))
    scores = anchors @ block.T
    window = np.full((30, 1), 200)
    search = hard_negatives.Anchors(np.arange(30), np.zeros(30, int), anchors, window, window + 50,
                                    False, 3)
    needed = search.needed(np.ones(50, int), block, window)
    matching = np.flatnonzero(((scores >= 200) & (scores <= 250)).any(1))
    assert set(matching) <= set(needed) and len(needed) < 30


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    positions = hilbert_positions(cells, 3)
    assert sorted(positions) == list(range(512))
    steps = np.abs(np.diff(cells[np.argsort(positions)], axis=0)).sum(1)
    assert (steps == 1).all()
