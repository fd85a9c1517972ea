"""K-means whose assignments are exact, though most vectors are not compared with most centroids.

Every vector keeps an upper bound of the distance to its own centroid and a
lower bound of that to any other. When centroids move, both must loosen. How
much nearer a moved centroid can have come to a cluster's vectors follows from
plane geometry: they lie in a sphere around their old centroid, and seen from
the middle of the other centroid's way, that sphere fills a cone. Only the
part of the way along the cone counts, which is less than the whole drift.
Vectors whose bounds still settle their cluster are left alone; the others are
compared with all centroids in whole numbers.

Vectors lie in blocks, which stay with their tasks; a round only exchanges the
bounds and, for each block, the sums of what joined and left the clusters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm.tables import landed

#: A vector with a larger component is left out, as a long may not hold its squared distances.
LARGEST = 1 << 27
STATE = "block long, cluster binary, upper binary, lower binary, scanned long, moved array<long>"


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """Blocks of vectors of ``size`` whole numbers, floor(``scale`` * x): ``block``, ``ids`` and ``grid``.

    Rows without ``vec_id`` and vectors that are null, of another size, or
    with null, non-finite or too large components are left out.
    """

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.filter(pc.and_(pc.equal(pc.fill_null(pc.list_value_length(batch.column("embedding")), -1), size), batch.column("vec_id").is_valid()))
            x = np.floor(pc.list_flatten(held.column("embedding")).cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size) * scale)
            right = (np.abs(x) < LARGEST).all(axis=1)  # false for null and NaN too
            if right.any():
                ids = held.column("vec_id").to_numpy()[right].astype(np.int64)
                yield pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "grid": [x[right].astype(np.int32).tobytes()]})

    found = vectors.select("vec_id", "embedding").mapInArrow(block, "ids binary, grid binary")
    return landed(found.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How much nearer any other centroid may have come to a vector of each cluster.

    A cluster's vectors lie within ``radius`` of its old centroid. Seen from
    the middle between a centroid's old and new place, a vector at an angle to
    the way gains at most the way times the cosine of the angle, and the
    sphere's vectors are at most its angular radius nearer to the way than its
    centre is.
    """
    way = new - old
    drift = np.sqrt((way**2).sum(axis=1))
    seen = old[:, None] - (old + way / 2)[None]  # from the middle of each way to each sphere
    far = np.sqrt((seen**2).sum(axis=2))
    outside = (far > radius[:, None]) & (drift > 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((seen * way).sum(axis=2) / (far * drift), -1, 1)) - np.arcsin(np.clip(radius[:, None] / far, 0, 1))
    gain = np.where(outside, drift * np.clip(np.cos(np.maximum(angle, 0)), 0, 1), drift)
    np.fill_diagonal(gain, 0)
    return gain.max(axis=1)


def assigned(x: np.ndarray, old: np.ndarray, new: np.ndarray, state: tuple[np.ndarray, np.ndarray, np.ndarray] | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Cluster, upper and lower bound of each vector for the ``new`` centroids, and how many were compared with all.

    ``state`` holds the same for the ``old`` centroids; without it, all are.
    """
    if state is None:
        cluster, upper, lower = np.zeros(len(x), np.uint16), np.full(len(x), np.inf), np.zeros(len(x))
        unclear = np.arange(len(x))
    else:
        cluster, upper, lower = (s.copy() for s in state)
        radius = np.zeros(len(new))
        np.maximum.at(radius, cluster, upper)
        a, b = old.astype(float), new.astype(float)
        slack = 1e-6 * (1 + np.abs(b).max())  # more than rounding can add up to
        upper += np.sqrt(((b - a) ** 2).sum(axis=1))[cluster] + slack
        lower -= loosening(a, b, radius)[cluster] + slack
        unclear = np.flatnonzero(upper >= lower)
        upper[unclear] = np.sqrt(squares(x[unclear], new[cluster[unclear]]))
        unclear = unclear[upper[unclear] + slack >= lower[unclear]]
    distance = np.stack([squares(x[unclear], c) for c in new], axis=1)
    near = distance.argmin(axis=1)  # the first of equals
    cluster[unclear] = near
    upper[unclear] = np.sqrt(distance[np.arange(len(near)), near])
    distance[np.arange(len(near)), near] = np.iinfo(np.int64).max
    lower[unclear] = np.sqrt(distance.min(axis=1))
    return cluster, upper, lower, len(unclear)


def squares(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Squared distances in whole numbers."""
    return ((x.astype(np.int64) - centre) ** 2).sum(axis=1)


def sums(x: np.ndarray, cluster: np.ndarray, many: int) -> np.ndarray:
    """For each cluster, how many vectors it has and their sum."""
    out = np.zeros((many, 1 + x.shape[1]), np.int64)
    for k in np.unique(cluster).tolist():
        own = x[cluster == k]
        out[k] = [len(own), *own.sum(axis=0, dtype=np.int64).tolist()]
    return out


class KMeans:
    """Blocks of vectors, the centroids of all rounds so far and the latest bounds."""

    def __init__(self, blocks: DataFrame, start: np.ndarray):
        self.blocks, self.centroids = blocks, [start]
        self.total = np.zeros((len(start), 1 + start.shape[1]), np.int64)
        self.state: DataFrame | None = None

    def assign(self) -> DataFrame:
        """Assign all vectors to the latest centroids and land the new bounds."""
        old, new = self.centroids[-2:] if self.state else (None, self.centroids[-1])

        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    x = np.frombuffer(row["grid"], np.int32).reshape(-1, new.shape[1])
                    was = None if old is None else tuple(np.frombuffer(row[k], t) for k, t in (("cluster", np.uint16), ("upper", float), ("lower", float)))
                    cluster, upper, lower, scanned = assigned(x, old, new, was)
                    moved = slice(None) if was is None else cluster != was[0]
                    change = sums(x[moved], cluster[moved], len(new)) - (0 if was is None else sums(x[moved], was[0][moved], len(new)))
                    yield pa.RecordBatch.from_pydict(
                        {"block": [row["block"]], "cluster": [cluster.tobytes()], "upper": [upper.tobytes()], "lower": [lower.tobytes()], "scanned": [scanned], "moved": [change.ravel()]}
                    )

        # The blocks are dealt out and kept by number, so only the bounds travel.
        held = self.blocks if old is None else self.blocks.join(self.state.drop("scanned", "moved").hint("shuffle_hash"), "block")
        self.state = landed(held.mapInArrow(step, STATE), "cluster-bounds")
        return self.state

    def move(self) -> None:
        """Put every centroid that has vectors at the floor of their mean."""
        parts = self.state.select(F.posexplode("moved").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n"))
        for at, n in parts.collect():  # one number for each component of each centroid
            self.total.flat[at] += n
        count = self.total[:, :1]
        self.centroids.append(np.where(count > 0, self.total[:, 1:] // np.maximum(count, 1), self.centroids[-1]))


def starting_vectors(vectors: DataFrame, blocks: DataFrame, many: int, size: int, salt: str) -> np.ndarray:
    """The vectors with the smallest SHA-256 of ``salt`` and their id; among rows with one id, the smallest vector."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, x = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["grid"], np.int32).reshape(-1, size)
                keys = np.array([hashlib.sha256(f"{salt}{i}".encode()).hexdigest() for i in ids.tolist()])
                first = np.argsort(keys, kind="stable")
                first = first[keys[first] <= keys[first[min(many, len(first)) - 1]]]  # with all that tie with the last
                yield pa.RecordBatch.from_arrays([pa.array(keys[first].tolist()), pa.array(list(x[first]), pa.list_(pa.int32()))], ["key", "x"])

    rows = blocks.mapInArrow(unpack, "key string, x array<int>").orderBy("key", "x").limit(many).collect()
    return np.array([r["x"] for r in rows], np.int64).reshape(-1, size)


def clustered(vectors: DataFrame, many: int, rounds: int, size: int, scale: int, salt: str = "") -> DataFrame:
    """K-means of ``vec_id``, ``embedding``: ``vec_id``, ``cluster``, squared ``distance``, inertias and ``centroid_sha256``.

    Vectors count as whole numbers, floor(``scale`` * x), and those that
    ``whole_vectors`` leaves out have no row. Equal distances go to the smaller
    cluster number; clusters without vectors keep their centroid. With fewer
    than ``many`` vectors, each starts a cluster. Repeated rows count each.
    """
    blocks = whole_vectors(vectors, size, scale)
    start = starting_vectors(vectors, blocks, many, size, salt)
    schema = "vec_id long, cluster int, distance long"
    if not len(start):
        return vectors.sparkSession.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid_sha256 string")
    parts = max(1, min(blocks.count(), vectors.sparkSession.sparkContext.defaultParallelism * 4))
    work = KMeans(blocks.repartition(parts, "block").persist(), start)
    try:
        work.assign()
        for _ in range(rounds):
            work.move()
            work.assign()
    finally:
        work.blocks.unpersist()
    centres = work.centroids[-1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                cluster = np.frombuffer(row["cluster"], np.uint16)
                x = np.frombuffer(row["grid"], np.int32).reshape(-1, size)
                columns = [np.frombuffer(row["ids"], np.int64), cluster.astype(np.int32), squares(x, centres[cluster])]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["vec_id", "cluster", "distance"])

    found = landed(blocks.join(work.state.select("block", "cluster"), "block").mapInArrow(measure, schema), "clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    own = F.array(*(F.lit(inertia.get(k, 0)).cast("long") for k in range(len(centres))))
    return found.select(
        "*", own[F.col("cluster")].alias("cluster_inertia"), F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        F.array(*map(F.lit, digests))[F.col("cluster")].alias("centroid_sha256"),
    )


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of the embeddings below ``root``, after ten rounds."""
    return clustered(spark.read.parquet(f"{root}/embeddings.parquet"), many=8, rounds=10, size=64, scale=1024, salt="3:")
