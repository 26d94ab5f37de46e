"""Clustering by bounds against measuring every distance."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from accesslens.llm import clustering


def brute(vectors, centroids, rounds):
    centroids = [list(c) for c in centroids]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for v in vectors:
            members.setdefault(nearest(v)[1], []).append(v)
        for i, rows in members.items():
            centroids[i] = [sum(column) // len(rows) for column in zip(*rows)]
    return [nearest(v) for v in vectors], centroids


@pytest.mark.parametrize("spread", [1, 3, 40, 100_000_000])
def test_clusters_equal_measuring_everything(spark, spread):
    """Small spreads give many ties and equal vectors."""
    draw = random.Random(spread)
    middles = [[draw.randint(-2 * spread, 2 * spread) for _ in range(5)] for _ in range(6)]
    vectors = [[m + draw.randint(-spread, spread) for m in draw.choice(middles)] for _ in range(600)]
    rows = spark.createDataFrame(list(enumerate(vectors)), "id long, vector array<long>").repartition(5)
    centroids = [*vectors[:7], vectors[0]]
    members, final = clustering.cluster_vectors(rows, centroids, rounds=5)
    want, want_final = brute(vectors, centroids, 5)
    assert final == want_final
    assert [(r["distance"], r["cluster"]) for r in members.orderBy("id").collect()] == want


def test_bounds_save_measurements():
    """Well separated clusters need no second look at far centroids."""
    draw = np.random.default_rng(1)
    centres = np.eye(8, dtype=np.int64) * 1000
    vectors = np.repeat(centres, 50, axis=0) + draw.integers(-20, 20, (400, 8))
    batch = pa.RecordBatch.from_arrays([pa.array(range(400)), clustering._lists(vectors)], ["id", "vector"])
    first = clustering._assign_batch(batch, np.array([centres]), final=False)
    moved = np.array([centres, centres + 3])
    second = clustering._assign_batch(first, moved, final=False)
    assert clustering._matrix(second.column("since"), 8).sum() == 0
    assert second.column("cluster").equals(first.column("cluster"))
    last = clustering._assign_batch(first, moved, final=True)
    assert clustering._matrix(last.column("since"), 8).sum() == 400


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None, [1, 1], 5), (None, [1, 1], 6), (3, [9, 9], 7)], "id long, vector array<long>, cluster int")
    members, centroids = clustering.cluster_vectors(rows, [[0, 0], [9, 9], [500, 500]], rounds=2)
    assert sorted((r["cluster"], r["distance"]) for r in members.collect()) == [(0, 0), (0, 0), (1, 0)]
    assert centroids == [[1, 1], [9, 9], [500, 500]]
    members, centroids = clustering.cluster_vectors(rows.limit(0), [[1, 2]], rounds=2)
    assert (members.collect(), centroids) == ([], [[1, 2]])
    assert clustering.cluster_vectors(rows.limit(0), [], rounds=1).members.collect() == []
