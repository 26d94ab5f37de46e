"""K-means over integer vectors that measures few distances.

Every distance between a vector and a centroid is kept with the round in which
it was measured.  Since then it can have changed by no more than the centroid
has moved.  That move is taken from the retained history of centroids, as the
distance from the centroid of that round to the present one: centroids that
wander to and fro loosen the bounds less than the sum of their steps would.
Only where such bounds leave a doubt are distances measured again, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.session import scratch_path

STATE = "vector array<long>, cluster int, squared array<long>, since array<int>"
#: Share by which bounds are widened, far above the rounding errors of square roots.
ROUNDING = 1e-9


class Clusters(NamedTuple):
    """``members`` has ``id``, ``cluster`` and ``distance`` (squared); ``centroids`` are the final ones."""

    members: DataFrame
    centroids: list[list[int]]


def cluster_vectors(vectors: DataFrame, centroids: Sequence[Sequence[int]], rounds: int) -> Clusters:
    """Move ``centroids`` for some rounds, then assign every vector of ``vectors(id, vector)`` to the nearest.

    Distances are squared Euclidean ones and exact for components below
    2**28 in size (up to 64 of them); of equally near centroids the first
    wins.  A centroid becomes the componentwise floor of its vectors' mean; one
    without vectors stays.  All vectors need as many components as the centroids,
    none of them null.  Ids may be null or repeated: every row is assigned by
    itself.  Without vectors ``members`` is empty and the centroids stay.

    Each round's state is written to the shared folder, so that a lost executor
    repeats a part of one round only.
    """
    folder = scratch_path(vectors.sparkSession, "clusters")
    key = vectors.select("id").schema[0]
    schema = f"id {key.dataType.simpleString()}, {STATE}"
    history = [[list(c) for c in centroids]]
    state = vectors.select("id", F.col("vector").cast("array<long>").alias("vector"))
    for turn in range(rounds + 1):
        assigned = state.mapInArrow(_assigner(history, final=turn == rounds), schema)
        if turn == rounds:
            own = F.element_at("squared", F.col("cluster") + 1)
            assigned = assigned.select("id", "cluster", own.alias("distance"))
        assigned.write.parquet(f"{folder}/{turn}")
        state = vectors.sparkSession.read.parquet(f"{folder}/{turn}")
        if turn < rounds:
            history.append(_means(state, history[-1]))
    return Clusters(state, history[-1])


def _means(state: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """New centroids: one row of exact sums per cluster reaches the driver."""
    moved = list(centroids)
    width = len(centroids[0]) if centroids else 0
    sums = state.groupBy("cluster").agg(F.count("*").alias("n"), *(F.sum(F.col("vector")[i]).alias(f"c{i}") for i in range(width)))
    for row in sums.collect():
        moved[row["cluster"]] = [row[f"c{i}"] // row["n"] for i in range(width)]
    return moved


def _assigner(history: list[list[list[int]]], final: bool):
    """A function that assigns batches of vectors to the last centroids of ``history``.

    ``final`` measures every vector's distance to its own centroid too.
    """

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _assign_batch(batch, np.array(history, dtype=np.int64), final)

    return assign


def _assign_batch(batch: pa.RecordBatch, history: np.ndarray, final: bool) -> pa.RecordBatch:
    n, (turns, k, width) = batch.num_rows, history.shape
    centroids, rows = history[-1], np.arange(n)
    vectors = _matrix(batch.column("vector"), width)
    if turns == 1:
        squared = np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)
        since = np.zeros((n, k), dtype=np.int32)
        cluster = squared.argmin(axis=1)
    else:
        squared, since = _matrix(batch.column("squared"), k).copy(), _matrix(batch.column("since"), k).copy()
        cluster = batch.column("cluster").to_numpy().astype(np.int64)
        moved = np.sqrt(((history - centroids) ** 2).sum(axis=2))[since, np.arange(k)]
        known = np.sqrt(squared)
        least, most = known - moved, (known + moved)[rows, cluster]

        def measure(row: np.ndarray, centroid: np.ndarray) -> None:
            squared[row, centroid] = ((vectors[row] - centroids[centroid]) ** 2).sum(axis=1)
            since[row, centroid] = turns - 1

        def doubtful() -> np.ndarray:
            open_ = least <= most[:, None] + ROUNDING * (1 + known + moved)
            open_[rows, cluster] = False
            return open_

        unsure = rows if final else np.flatnonzero(doubtful().any(axis=1))
        measure(unsure, cluster[unsure])
        most[unsure] = np.sqrt(squared[unsure, cluster[unsure]])
        measure(*np.nonzero(doubtful()))
        nearest = np.where(since == turns - 1, squared, np.iinfo(np.int64).max).argmin(axis=1)
        cluster[unsure] = nearest[unsure]
    return pa.RecordBatch.from_arrays(
        [batch.column("id"), batch.column("vector"), pa.array(cluster, pa.int32()), _lists(squared), _lists(since)],
        ["id", "vector", "cluster", "squared", "since"],
    )


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(matrix: np.ndarray) -> pa.ListArray:
    n, width = matrix.shape
    return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * width, pa.array(matrix.ravel()))
