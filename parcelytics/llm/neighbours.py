"""Approximate nearest neighbours with a tree of k-means clusters.

The tree is fitted to a bounded sample; every vector then belongs to the leaf
that it reaches by going to the nearest centre. A query visits leaves best
first: a priority queue holds the clusters seen so far by their centre's score,
whatever level they are on. How many leaves a query visits is widened until a
sample of queries finds the wanted share of its true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lineage import settled


class ClusterTree:
    """Centres of all clusters, the root first, with their child clusters. A
    cluster without children is a leaf and has a number, and so has the part
    of the tree below each child of the root."""

    def __init__(self, sample: np.ndarray, leaves: int, branching: int = 12, rounds: int = 10, seed: int = 0):
        self.children: list[list[int]] = []
        self.leaf: list[int] = []
        self.part_of_leaf: list[int] = []
        centres: list[np.ndarray] = []
        random = np.random.default_rng(seed)
        most = max(1, len(sample) // max(1, leaves))

        def grow(points: np.ndarray, part: int) -> int:
            node = len(centres)
            centres.append(points.mean(axis=0) if len(points) else np.zeros(sample.shape[1]))
            self.children.append([])
            self.leaf.append(-1)
            groups = self.cluster(points, branching, rounds, random) if len(points) > most else []
            if len(groups) > 1:
                self.children[node] = [grow(g, i if node == 0 else part) for i, g in enumerate(groups)]
            else:
                self.leaf[node] = len(self.part_of_leaf)
                self.part_of_leaf.append(part)
            return node

        grow(sample.astype(np.float64), 0)
        self.centres = np.array(centres)

    @staticmethod
    def cluster(points: np.ndarray, number: int, rounds: int, random: np.random.Generator) -> list[np.ndarray]:
        centres = points[random.choice(len(points), min(number, len(points)), replace=False)]
        for _ in range(rounds):
            nearest = np.argmax(points @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)
            centres = np.array([points[nearest == i].mean(axis=0) for i in np.unique(nearest)])
        return [points[nearest == i] for i in np.unique(nearest)]

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        found = np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if not self.children[node]:
                found[rows] = self.leaf[node]
                continue
            centres = self.centres[self.children[node]]
            nearest = np.argmax(vectors[rows] @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)
            waiting += [(child, rows[nearest == i]) for i, child in enumerate(self.children[node]) if (nearest == i).any()]
        return found

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.children[node]:
                for score, child in zip(self.centres[self.children[node]] @ query, self.children[node]):
                    heapq.heappush(queue, (-score, child))
            else:
                yield self.leaf[node]


def matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))


def usable(vector: Column) -> Column:
    """Neither NULL nor zero, and all components are finite numbers."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~broken & F.exists(vector, lambda x: x != 0)


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` largest scores of each row, ties to
    smaller ids, for ids in ascending order."""
    count = min(count, scores.shape[1])
    limit = np.partition(scores, scores.shape[1] - count, axis=1)[:, -count][:, None]
    row, column = np.nonzero(scores >= limit)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < count], column[place < count]


def true_neighbours(points: DataFrame, queries: np.ndarray, count: int) -> dict[int, list[int]]:
    """The leaves of the exact nearest points of a few query vectors."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scores = queries @ matrix(batch.column("vector")).T
                row, column = best(scores, batch.column("point").to_numpy(), count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row), batch.column("point").take(pa.array(column)),
                     batch.column("leaf").take(pa.array(column)), pa.array(scores[row, column])],
                    ["query", "point", "leaf", "score"])

    found = points.mapInArrow(scan, "query long, point long, leaf int, score double").withColumn(
        "rank", F.expr("row_number() OVER (PARTITION BY query ORDER BY score DESC, point)")).where(F.col("rank") <= count)
    leaves: dict[int, list[int]] = {}
    for r in found.select("query", "leaf").collect():
        leaves.setdefault(r.query, []).append(r.leaf)
    return leaves


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", recall: float = 0.93, sample_rows: int = 20_000,
                       calibration_queries: int = 256, block_rows: int = 50_000) -> DataFrame:
    """For each row where ``is_query`` holds, the ``count`` rows with the
    largest inner products among all other rows.

    Returns ``query_id``, ``rank`` (from 1, ties to smaller ids), the found
    row's id and ``score``, the inner product in double precision. With fewer
    other rows, all are returned. Vectors that are NULL or zero or have NULL
    or non-finite components take no part; all others must be of one length.
    Equal vectors are searched and compared once; of theirs only the smallest
    ids can be among the nearest. A row that is there several times is searched
    for once, and can be found as often as it is there.

    ``sample_rows`` bounds the vectors that the tree is fitted to and
    ``calibration_queries`` the queries that are compared with all rows to
    learn how many leaves reach the wanted ``recall``.
    """
    rows = vectors.where(usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
    lowest = rows.withColumn("n", F.expr("row_number() OVER (PARTITION BY vector ORDER BY id)")).where(F.col("n") <= count + 1)
    points = settled(lowest.groupBy("vector").agg(F.min("id").alias("point"), F.sort_array(F.collect_list("id")).alias("ids")))
    asking = settled(rows.where("asks").groupBy("vector").agg(F.min("id").alias("query")))

    def sampled(df: DataFrame, key: str, most: int) -> np.ndarray:
        drawn = df.select("vector", F.xxhash64(key).alias("order")).orderBy("order").limit(most).select("vector").toArrow()
        return matrix(drawn.column("vector").combine_chunks())

    total = points.count()
    tree = ClusterTree(sampled(points, "point", sample_rows), leaves=int(total ** 0.5))

    @F.arrow_udf("int")
    def leaf(batch: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(matrix(batch)), pa.int32())

    points = settled(points.withColumn("leaf", leaf("vector")))
    held = {r.leaf: r["count"] for r in points.groupBy("leaf").count().collect()}

    tests = sampled(asking, "query", calibration_queries)
    truth = true_neighbours(points, tests, count + 1)
    needed = np.array([[*tree.visit(tests[q])].index(x) + 1 for q, leaves in truth.items() for x in leaves])
    visits = 1
    while len(needed) and (needed <= visits).mean() < recall:
        visits += 1

    parts = np.array(tree.part_of_leaf)

    @F.arrow_udf("array<struct<part: int, leaves: array<int>>>")
    def leaves_to_visit(batch: pa.Array) -> pa.Array:
        chosen = []
        for query in matrix(batch):
            seen, reached, leaves = 0, 0, {}
            for number in tree.visit(query):
                leaves.setdefault(int(parts[number]), []).append(number)
                reached += 1
                seen += held.get(number, 0)
                if reached >= visits and seen > count:
                    break
            chosen.append([{"part": part, "leaves": some} for part, some in leaves.items()])
        return pa.array(chosen, pa.list_(pa.struct({"part": pa.int32(), "leaves": pa.list_(pa.int32())})))

    # Queries meet points in blocks of one part of the tree, so that no task
    # holds more than a block of either, however large a cluster is.
    part = F.get(F.array(*map(F.lit, parts.tolist())), F.col("leaf"))
    point_blocks, query_blocks = (-(-n // block_rows) or 1 for n in (total, asking.count()))

    def blocked(df: DataFrame, key: str, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.withColumns({own: F.pmod(F.xxhash64(key), F.lit(own_blocks)),
                               other: F.explode(F.expr(f"sequence(0L, {other_blocks - 1}L)"))})

    visiting = asking.select("query", "vector", F.inline(leaves_to_visit("vector")))
    left = blocked(visiting, "query", "query_block", query_blocks, "point_block", point_blocks)
    right = blocked(points.withColumn("part", part), "point", "point_block", point_blocks, "query_block", query_blocks)

    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(queries) and len(candidates):
            candidates = candidates.sort_by([("leaf", "ascending"), ("point", "ascending")])
            ids, leaf = (candidates.column(c).to_numpy() for c in ("point", "leaf"))
            asked, at = matrix(queries.column("vector").combine_chunks()), matrix(candidates.column("vector").combine_chunks())
            visits = queries.column("leaves").combine_chunks()
            visitor = np.repeat(np.arange(len(queries)), visits.value_lengths().to_numpy())
            visited = visits.flatten().to_numpy()
            numbers, starts = np.unique(leaf, return_index=True)
            by_id = np.argsort(ids)
            for start in range(0, len(queries), 256):
                some = slice(start, start + 256)
                scores = np.full((len(asked[some]), len(ids)), -np.inf)
                own = (visitor >= start) & (visitor < start + 256)
                for number, first, last in zip(numbers, starts, [*starts[1:], len(ids)]):
                    here = visitor[own & (visited == number)] - start
                    if len(here):
                        scores[here, first:last] = asked[some][here] @ at[first:last].T
                row, column = best(scores[:, by_id], ids[by_id], count + 1)
                column = by_id[column]
                row, column = (x[np.isfinite(scores[row, column])] for x in (row, column))
                # summed in the same order for every pair
                exact = (asked[some][row] * at[column]).sum(axis=1)
                found.append((queries.column("query").to_numpy()[some][row], ids[column], exact))
        found = [np.concatenate(x) for x in zip(*found)]
        return pa.table(dict(zip(("query", "point", "score"), found)))

    key = ["part", "point_block", "query_block"]
    hits = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, "query long, point long, score double")

    def ranked(df: DataFrame, by: str, then: str, most: int) -> DataFrame:
        rank = F.expr(f"row_number() OVER (PARTITION BY {by} ORDER BY score DESC, {then})")
        return df.withColumn("rank", rank).where(F.col("rank") <= most)

    hits = ranked(hits, "query", "point", count + 1).drop("rank").join(points.select("point", "ids"), "point")
    hits = ranked(hits.select("query", "score", F.explode("ids").alias("id")), "query", "id", count + 1).drop("rank")
    members = rows.where("asks").select(F.col("id").alias("query_id"), "vector").distinct().join(asking, "vector")
    found = members.join(hits, "query").where("query_id != id")
    return ranked(found, "query_id", "id", count).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
