"""Exact top-k inner-product search with one KD-tree per shard.

Vectors are dealt into shards of bounded size and each shard builds a KD-tree:
median splits along the widest dimension, and for every node the tight
bounding box of its points. A query visits nodes in the order of the best score
their box allows and stops when that cannot beat its k-th best score so far.
All queries first search one pilot shard; the k-th score found there is handed
on to the other shards, which can then skip most of their boxes.

Vectors that are null or hold a null, NaN or infinite component take no part.
Vectors are only compared with vectors of the same length. Queries that share
an id are searched once, with the smallest of their vectors, and rows with the
query's id are never its results. Scaled components must stay below 2**31 in
size; scores are 64-bit.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.session import ensure_checkpoint_dir
from dimflow.sources.tables import read_table

SHARD_VECTORS = 16_384
QUERY_BLOCK = 2_048
LEAF = 128


class KDTree:
    """Points in leaf order, and per node its range, children and bounding box."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, leaf: int = LEAF):
        order = np.arange(len(points))
        self.ranges, self.children, boxes = [(0, len(points))], [None], []
        node = 0
        while node < len(self.ranges):
            begin, end = self.ranges[node]
            own = points[order[begin:end]]
            low, high = own.min(axis=0), own.max(axis=0)
            boxes.append((low, high))
            if end - begin > leaf:
                middle = (end - begin) // 2
                widest = own[:, np.argmax(high - low)]
                order[begin:end] = order[begin:end][np.argpartition(widest, middle)]
                self.children[node] = (len(self.ranges), len(self.ranges) + 1)
                self.ranges += [(begin, begin + middle), (begin + middle, end)]
                self.children += [None, None]
            node += 1
        self.low, self.high = (np.array(side) for side in zip(*boxes))
        self.points, self.ids = points[order], ids[order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product that each query can have with a point of each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, own_id: int, bounds: np.ndarray, k: int, floor: float) -> list[tuple]:
        """The k best (-score, id), best first; those below ``floor`` may be missing."""
        best: list[tuple] = []
        heap = [(-bounds[0], 0)]
        while heap and -heap[0][0] >= floor:
            _, node = heapq.heappop(heap)
            if self.children[node]:
                for child in self.children[node]:
                    if bounds[child] >= floor:
                        heapq.heappush(heap, (-bounds[child], child))
                continue
            begin, end = self.ranges[node]
            scores, ids = self.points[begin:end] @ query, self.ids[begin:end]
            good = np.flatnonzero((scores >= floor) & (ids != own_id))
            if len(good):
                good = good[np.lexsort((ids[good], -scores[good]))][:k]
                best = sorted(best + list(zip((-scores[good]).tolist(), ids[good].tolist())))[:k]
                if len(best) == k:
                    floor = max(floor, -best[-1][0])
        return best


def _matrix(table: pa.Table) -> np.ndarray:
    """The vectors as rows; as floats where all sums stay exact, which is far faster."""
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    matrix = flat.reshape(table.num_rows, -1)
    exact = not matrix.size or float(np.abs(matrix).max()) ** 2 * matrix.shape[1] < 2**52
    return matrix.astype(np.float64) if exact else matrix


def _search_shard(k: int):
    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if points.num_rows and queries.num_rows:
            tree = KDTree(_matrix(points), points.column("vec_id").to_numpy())
            asked = _matrix(queries)
            if asked.dtype != tree.points.dtype:  # one side is too large for floats
                asked, tree.points = asked.astype(np.int64), tree.points.astype(np.int64)
            bounds = tree.bounds(asked)
            floors = queries.column("floor").to_numpy()
            for place, own_id in enumerate(queries.column("query_id").to_pylist()):
                floor = floors[place] if floors[place] > -(2**62) else -np.inf
                found = tree.search(asked[place], own_id, bounds[place], k, floor)
                rows += [(own_id, vec_id, int(-score)) for score, vec_id in found]
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    return search


def scaled(vector: Column, factor: int = 256) -> Column:
    """Each component x as the integer floor(factor * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long"))


def usable(vector: Column) -> Column:
    """False for null vectors and those with a null, NaN or infinite component."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's k best vectors.

    Both inputs have ``vec_id`` and an integer array ``vector``. Ties go to
    the smaller id. Every query meets every shard, in blocks of bounded size.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    length = F.size("vector").alias("length")
    points = vectors.where(F.size("vector") > 0).select("vec_id", "vector", length)
    asked = queries.where(F.size("vector") > 0).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
    asked = asked.select("query_id", "vector", length).checkpoint()
    shards = max(1, -(-points.count() // SHARD_VECTORS))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    points = points.withColumn("shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    keys = ["length", "shard", "block"]

    def search(own: DataFrame, first: int, last: int) -> DataFrame:
        met = own.withColumn("shard", F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long"))))
        held = points.where(F.col("shard").between(first, last)).withColumn(
            "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
        )
        return held.groupBy(*keys).cogroup(met.groupBy(*keys)).applyInArrow(
            _search_shard(k), "query_id long, vec_id long, score long"
        )

    found = search(asked.withColumn("floor", F.lit(-(2**63))), 0, 0)
    if shards > 1:
        found = found.checkpoint()
        reached = found.groupBy("query_id").agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n"))
        floor = F.when(F.col("n") >= k, F.col("least")).otherwise(F.lit(-(2**63))).alias("floor")
        handed = asked.join(reached, "query_id", "left").select(*asked.columns, floor)
        found = found.unionByName(search(handed, 1, shards - 1))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all embeddings."""
    table = read_table(spark, base, "embeddings").where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    vectors = table.select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
