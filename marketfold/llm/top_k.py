"""Exact top-k search by inner product with the threshold algorithm.

A block of vectors keeps, for each dimension, a list of its rows in order of
that component. Queries read the lists from the ends that favour them, and
score every row they meet. No row still unmet can beat the sum of the products
at the depth reached, so a query stops once its k-th score lies above it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors in a block of candidates, and in a block of queries, about.
CANDIDATES, QUERIES = 8192, 4096


class SortedLists:
    """The rows of a block by each of their integer components."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        exact = float(np.abs(vectors).max(initial=0)) ** 2 * vectors.shape[1] * 2 * (len(ids) + 1) < 2**53
        self.vectors = vectors[order].astype(np.float64 if exact else object)  # Python's integers never overflow
        self.lists = np.argsort(vectors[order], axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.lists, axis=0)

    def top(self, own: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query position, id and score of each query's ``k`` best rows but those with its ``own`` id; ties to smaller ids."""
        n, queries = len(self.ids), queries.astype(self.vectors.dtype)
        # Score and id in one number: the rows are in order of id, and a smaller one ranks higher.
        best = np.full((len(queries), k), -np.inf, self.vectors.dtype)
        active, unmet, depth = np.arange(len(queries)), np.ones(n, bool), 0
        while len(active) and depth < n:
            reached = min(n, max(64, 2 * depth))
            ends = [self.lists[depth:reached], self.lists[n - reached : n - depth]]
            met = np.unique(np.concatenate(ends))
            met = met[unmet[met]]
            unmet[met] = False
            for part in np.array_split(active, -(-len(active) // 512)):
                found = (queries[part] @ self.vectors[met].T) * n + (n - 1 - met)
                found[own[part][:, None] == self.ids[met]] = -np.inf
                both = np.concatenate([best[part], found], axis=1)
                best[part] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
            depth = reached
            if depth < n:
                low, high = self.values[depth], self.values[n - 1 - depth]
                bound = np.maximum(queries[active] * low, queries[active] * high).sum(axis=1)
                active = active[best[active].min(axis=1) < (bound + 1) * n]
        query, place = np.nonzero(best != -np.inf)
        coded = best[query, place].astype(np.int64 if best.dtype != object else object)
        return query, self.ids[(n - 1 - coded % n).astype(np.int64)], coded // n


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, the components times ``scale``, rounded down.

    Rows without id, without components or with null or non-finite ones take
    no part. An id that repeats counts once, with its smallest vector.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rounded = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    held = vectors.where("vec_id is not null and size(embedding) > 0").where(sound)
    return held.groupBy("vec_id").agg(F.min(rounded).alias("vector"))


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each of ``queries``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have distinct ``vec_id`` and integer ``vector``. A query never
    matches its own id, ties go to the smaller id, and only vectors of one
    dimension meet. Each block of queries meets each block of vectors in a task
    of its own, and only their best matches leave it.
    """
    parts, asked = (max(1, -(-t.count() // size)) for t, size in ((vectors, CANDIDATES), (queries, QUERIES)))

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int, query: bool) -> DataFrame:
        copies = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return table.select(
            "vec_id", "vector", F.size("vector").alias("width"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own),
            copies.alias(other), F.lit(query).alias("query"),
        )

    def search(group: pa.Table) -> pa.Table:
        ids = group.column("vec_id").to_numpy()
        flat = group.column("vector").combine_chunks().flatten().to_numpy()
        rows, query = flat.reshape(len(ids), -1), group.column("query").to_numpy()
        at, found, scores = np.zeros(0, int), ids[:0], ids[:0]
        if query.any() and not query.all():
            at, found, scores = SortedLists(ids[~query], rows[~query]).top(ids[query], rows[query], k)
        return pa.table({"query_id": pa.array(ids[query][at], pa.int64()), "vec_id": pa.array(found, pa.int64()), "score": pa.array(scores, pa.int64())})

    both = dealt(vectors, "part", parts, "asked", asked, False).unionByName(dealt(queries, "asked", asked, "part", parts, True))
    found = both.groupBy("width", "part", "asked").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches among all embeddings below ``root`` for each whose id is divisible by 20."""
    vectors = whole_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), 64)
    return top_matches(vectors, vectors.where("vec_id % 20 = 0"))
