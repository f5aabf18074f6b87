"""Exact search for the largest inner products, by branch and bound over ball trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlens.llm.staging import staged

#: Vectors in one shard, which one task holds in memory, and in one leaf of its tree.
SHARD_ROWS = 8192
LEAF_ROWS = 256

_FOUND = "query_id long, vec_id long, score long"


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For each query, the ``k`` other vectors with the largest inner product.

    ``vectors`` has vec_id and vector, an array of integers; rows where ``is_query`` holds are the
    queries, each searched among all rows but those with its own vec_id. Returns query_id, rank
    (from 1), vec_id and score; ties go to the smaller vec_id. Fewer than ``k`` rows come back
    where there are fewer candidates, none where there is no other vector.

    Vectors are dealt to shards, and each shard builds a ball tree. A query first searches its own
    shard; its k-th best score then travels with it to all others, which skip every ball whose
    upper bound lies below. So only rows that can still enter a result leave a shard.

    A vector that is NULL or holds NULL takes no part. Vectors of different lengths are never
    compared. Sums of products must fit into 64 bits. Other columns are ignored.
    """
    usable = vectors.filter("vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL) AND vec_id IS NOT NULL")
    points = staged(
        usable.select("vec_id", F.col("vector").cast("array<long>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"), F.size("vector").alias("length")),
        "vectors",
    )
    shards = max(1, -(-points.count() // shard_rows))
    points = points.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    queries = points.filter("is_query")

    def search(asked: DataFrame) -> DataFrame:
        stored = points.select("length", "shard", F.lit(0).alias("role"), "vec_id", "vector", F.lit(None).cast("long").alias("least"))
        together = stored.unionByName(asked.select("length", "shard", F.lit(1).alias("role"), "vec_id", "vector", "least"))
        dealt = together.repartition("length", "shard").sortWithinPartitions("length", "shard", "role")
        return dealt.mapInArrow(lambda batches: _search(batches, k), _FOUND)

    near = staged(search(queries.withColumn("least", F.lit(None).cast("long"))), "near")
    reached = near.groupBy("query_id").agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("found"))
    least = F.when(F.col("found") >= k, F.col("least"))
    elsewhere = (
        queries.join(reached.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
        .select("length", "vec_id", "vector", least.alias("least"), F.col("shard").alias("home"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
        .filter("shard <> home")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        near.unionByName(search(elsewhere))
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Answer the queries of each shard, whose vectors come before them in the stream."""
    current, parts, tree = None, [], None
    for batch in batches:
        keys = np.stack([batch[name].to_numpy() for name in ("length", "shard", "role")], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
        for first, last in zip(cuts[:-1], cuts[1:]):
            if first == last:
                continue
            length, shard, role = keys[first].tolist()
            if (length, shard) != current:
                current, parts, tree = (length, shard), [], None
            rows = batch.slice(first, last - first)
            ids = rows["vec_id"].to_numpy()
            values = rows["vector"].flatten().to_numpy().reshape(len(ids), length)
            if role == 0:
                parts.append((ids, values))
                continue
            if tree is None and parts:
                tree, parts = BallTree(*(np.concatenate(x) for x in zip(*parts))), []
            if tree is not None:
                least = rows["least"].to_numpy(zero_copy_only=False).astype(float)
                found = tree.search(ids, values, k, np.where(np.isnan(least), -np.inf, least))
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found], ["query_id", "vec_id", "score"])


class BallTree:
    """Vectors split in halves along their widest dimension, each half inside a ball."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.points = values.astype(float)
        self.root = self._node(np.arange(len(ids)))

    def _node(self, rows: np.ndarray) -> tuple:
        points = self.points[rows]
        center = points.mean(axis=0)
        radius = np.sqrt(((points - center) ** 2).sum(axis=1).max())
        if len(rows) <= LEAF_ROWS or radius == 0:
            return center, radius, rows, ()
        order = np.argsort(points[:, points.var(axis=0).argmax()], kind="stable")
        half = len(rows) // 2
        return center, radius, None, (self._node(rows[order[:half]]), self._node(rows[order[half:]]))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, ...]:
        """(query_id, vec_id, score) of up to ``k`` best rows per query, none below its ``least``."""
        points = queries.astype(float)
        lengths = np.sqrt((points**2).sum(axis=1))
        # Sums below 2**53 are exact as floating-point numbers, which multiply much faster.
        widest = float(lengths.max(initial=0)) * float(np.sqrt((self.points**2).sum(axis=1)).max())
        exact = np.float64 if widest < 2**52 else np.int64
        asked, stored = queries.astype(exact), self.values.astype(exact)
        least = least.copy()
        best = tuple(np.empty(0, np.int64) for _ in range(3))

        def bound(node: tuple) -> np.ndarray:
            upper = points @ node[0] + lengths * node[1]
            return upper + 1e-9 * np.abs(upper) + 0.5

        waiting, count = [(0.0, 0, self.root)], 0
        while waiting:
            node = heapq.heappop(waiting)[2]
            active = np.flatnonzero(bound(node) >= least)
            if not len(active):
                continue
            if node[3]:
                for child in node[3]:
                    count += 1
                    heapq.heappush(waiting, (-float(bound(child)[active].max()), count, child))
                continue
            scores = asked[active] @ stored[node[2]].T
            row, column = np.nonzero((scores >= least[active, None]) & (query_ids[active, None] != self.ids[node[2]]))
            new = active[row], self.ids[node[2]][column], scores[row, column].astype(np.int64)
            query, ids, scores = (np.concatenate(x) for x in zip(best, new))
            order = np.lexsort((ids, -scores, query))
            query, ids, scores = query[order], ids[order], scores[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            best = query[rank < k], ids[rank < k], scores[rank < k]
            full = rank == k - 1
            least[query[full]] = np.maximum(least[query[full]], scores[full])
        return query_ids[best[0]], best[1], best[2]
