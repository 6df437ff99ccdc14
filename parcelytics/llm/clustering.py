"""Exact k-means clusters of integer vectors, with bounds kept in heaps.

A vector can only change its cluster once the centroids have moved further than
the gap between its distances to the second nearest and to its own centroid.
Vectors are stored in blocks, and for each block every cluster keeps a heap of
these gaps, each offset by the drift that its cluster had gathered when the
vector came in. A round adds to the drift, pops the vectors whose gap is used up
and compares only those with all centroids again. Everyone else stays where they
are without being looked at, and the result is still exactly that of comparing
all vectors in every round.

Blocks and heaps are written in each round, and those of the round before are
removed. The driver gets one sum for each cluster and component.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.scratch import ScratchTables

BLOCK_VECTORS = 4096
EXACT = 1 << 22  # products of smaller components add up exactly as floating-point numbers
BLOCK = "ids array<long>, vectors binary, sizes array<int>, rows array<int>, gaps array<double>, change array<long>"


@dataclass
class Clusters:
    members: DataFrame  # id, cluster (from 0), squared distance from the centroid
    centroids: DataFrame  # cluster, centroid (its components); one row for each


def usable(vector: Column, dimensions: int) -> Column:
    """Of the wanted length, and all components are finite numbers."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & ~broken, F.lit(False))


def scaled(values: np.ndarray, scale: float) -> np.ndarray:
    return np.floor(values.astype(np.float64) * scale).astype(np.int64)


def to_blocks(scale: float):
    """Put vectors into blocks: their ids and all components as one string of
    32-bit integers, or 64-bit ones where a component needs them. There are no
    heaps yet."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_VECTORS):
                part = batch.slice(start, BLOCK_VECTORS)
                values = scaled(part.column("vector").flatten().to_numpy(zero_copy_only=False), scale)
                small = np.abs(values).max(initial=0) < 1 << 31
                yield row_batch({"ids": part.column("id").to_pylist(), "vectors": values.astype("<i4" if small else "<i8").tobytes(),
                                 "sizes": None, "rows": None, "gaps": None, "change": None})

    return blocks


def row_batch(row: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([row], pa.schema({
        "ids": pa.list_(pa.int64()), "vectors": pa.binary(), "sizes": pa.list_(pa.int32()), "rows": pa.list_(pa.int32()),
        "gaps": pa.list_(pa.float64()), "change": pa.list_(pa.int64())}))


def unpacked(vectors: bytes, count: int, dimensions: int) -> np.ndarray:
    return np.frombuffer(vectors, f"<i{len(vectors) // (count * dimensions)}").reshape(count, dimensions)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all pairs, as long as they fit 64 bits."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.float64 if largest < EXACT else np.int64
    a, b = vectors.astype(kind), centroids.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


class Heaps:
    """The clusters' heaps of one block: pairs of offset gap and row number."""

    def __init__(self, heaps: list[list[tuple[float, int]]]):
        self.heaps = heaps

    @classmethod
    def unpack(cls, sizes: list[int], rows: list[int], gaps: list[float]) -> Heaps:
        pairs = list(zip(gaps, rows))  # stored in heap order
        ends = np.cumsum([0, *sizes]).tolist()
        return cls([pairs[a:b] for a, b in zip(ends, ends[1:])])

    def pack(self) -> tuple[list[int], list[int], list[float]]:
        pairs = [p for heap in self.heaps for p in heap]
        return [len(h) for h in self.heaps], [row for _, row in pairs], [gap for gap, _ in pairs]

    def expired(self, drift: np.ndarray) -> tuple[list[int], list[int]]:
        """Pop the rows whose gap is used up, and the clusters they were in."""
        rows, clusters = [], []
        for cluster, heap in enumerate(self.heaps):
            while heap and heap[0][0] <= drift[cluster]:
                rows.append(heapq.heappop(heap)[1])
                clusters.append(cluster)
        return rows, clusters

    def assign(self, rows: list[int], vectors: np.ndarray, centroids: np.ndarray, drift: np.ndarray) -> np.ndarray:
        """Put rows to their nearest centroids, ties to the smaller number."""
        squares = squared_distances(vectors[rows], centroids)
        nearest = squares.argmin(axis=1)
        own = np.sqrt(squares[np.arange(len(rows)), nearest])
        squares[np.arange(len(rows)), nearest] = np.iinfo(np.int64).max
        other = np.sqrt(squares.min(axis=1)) if len(centroids) > 1 else np.full(len(rows), np.inf)
        # less than the true gap by more than rounding can add to it
        gaps = other - own - 1e-9 * (1 + own + np.where(np.isfinite(other), other, 0)) + drift[nearest]
        for row, cluster, gap in zip(rows, nearest.tolist(), gaps.tolist()):
            heapq.heappush(self.heaps[cluster], (gap, row))
        return nearest


def one_round(centroids: np.ndarray, drift: np.ndarray):
    """Bring the heaps up to the present centroids. ``change`` is what the
    moves add to each cluster's number of vectors and sum of components."""
    count, dimensions = centroids.shape

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                vectors = unpacked(block["vectors"], len(block["ids"]), dimensions)
                change = np.zeros((count, dimensions + 1), np.int64)
                first = block["sizes"] is None
                if first:
                    heaps, rows = Heaps([[] for _ in range(count)]), list(range(len(vectors)))
                else:
                    heaps = Heaps.unpack(block["sizes"], block["rows"], block["gaps"])
                    rows, before = heaps.expired(drift)
                if rows:
                    now = heaps.assign(rows, vectors, centroids, drift)
                    counted = np.column_stack([np.ones(len(rows), np.int64), vectors[rows]])
                    np.add.at(change, now, counted)
                    if not first:
                        np.subtract.at(change, before, counted)
                sizes, rows, gaps = heaps.pack()
                yield row_batch({**block, "sizes": sizes, "rows": rows, "gaps": gaps, "change": change.ravel().tolist()})

    return step


def members(centroids: np.ndarray):
    """Every vector's cluster and its squared distance from the centroid."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                vectors = unpacked(block["vectors"], len(block["ids"]), centroids.shape[1]).astype(np.int64)
                cluster = np.zeros(len(vectors), np.int32)
                cluster[block["rows"]] = np.repeat(np.arange(len(centroids)), block["sizes"])
                distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(block["ids"], pa.int64()), pa.array(cluster), pa.array(distance)],
                                                 ["id", "cluster", "distance"])

    return rows


def first_centroids(rows: DataFrame, clusters: int, seed: int, scale: float) -> np.ndarray:
    """The vectors whose seeded ids have the smallest SHA-256, in that order."""
    key = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    drawn = rows.orderBy(key, "vector").limit(clusters).select("vector").collect()
    return np.array([scaled(np.array(r.vector), scale) for r in drawn])


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, dimensions: int = 64,
                    scale: float = 256.0, id_col: str = "vec_id", vector_col: str = "embedding") -> Clusters:
    """Clusters of the vectors after ``rounds`` rounds of k-means on the
    integers floor(``scale`` x component).

    A vector goes to the nearest centroid, ties to the smaller number; then a
    centroid becomes the rounded-down mean of its vectors, or stays where it is
    without any. After the last round the vectors are assigned once more.

    Vectors that are NULL, of another length or have NULL or non-finite
    components take no part and have no row. Repeated rows count each. With
    fewer vectors than ``clusters``, each of them starts a cluster. Squared
    distances must fit 64 bits.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(F.col(vector_col), dimensions)).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    centroids = first_centroids(rows, clusters, seed, scale)
    if not len(centroids):
        return Clusters(spark.createDataFrame([], f"{id_col} long, cluster int, distance long"),
                        spark.createDataFrame([], "cluster int, centroid array<long>"))
    tables = ScratchTables(spark, work_dir(spark))
    blocks, before = rows.mapInArrow(to_blocks(scale), BLOCK), None
    totals, drift = np.zeros((len(centroids), dimensions + 1), np.int64), np.zeros(len(centroids))
    for number in range(rounds + 1):
        blocks = tables.store(blocks.mapInArrow(one_round(centroids, drift), BLOCK))
        if before:
            tables.drop(before)
        before = blocks
        if number == rounds:
            break
        changes = blocks.select(F.posexplode("change")).groupBy("pos").agg(F.sum("col").alias("change"))
        for r in changes.collect():  # one row for each cluster and component
            totals.flat[r.pos] += r.change
        sizes = totals[:, :1]
        moved = np.where(sizes > 0, totals[:, 1:] // np.maximum(sizes, 1), centroids)
        steps = np.sqrt(((moved - centroids).astype(np.float64) ** 2).sum(axis=1)) * (1 + 1e-9)
        # a gap shrinks by its own centroid's step and the largest of the others'
        others = np.array([np.delete(steps, i).max(initial=0) for i in range(len(steps))])
        centroids, drift = moved, drift + steps + others
    return Clusters(
        blocks.mapInArrow(members(centroids), "id long, cluster int, distance long").withColumnRenamed("id", id_col),
        spark.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<long>"))
