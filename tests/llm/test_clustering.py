"""K-means with tightened bounds against comparing every vector with every centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from marketfold.llm.clustering import assigned, clustered, embedding_clusters, loosening, squares


def plain(vectors, many, rounds, scale, salt):
    """Cluster, squared distance, inertias and centroid digest of each vector by the rule."""
    ids = [i for i, _ in vectors]
    x = np.array([[math.floor(scale * float(np.float32(c))) for c in v] for _, v in vectors], np.int64)
    start = sorted(range(len(ids)), key=lambda k: hashlib.sha256(f"{salt}{ids[k]}".encode()).hexdigest())[:many]
    centres = x[start]
    for n in range(rounds + 1):
        distance = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
        near = distance.argmin(axis=1)
        if n < rounds:
            centres = np.array([x[near == k].sum(axis=0) // (near == k).sum() if (near == k).any() else c for k, c in enumerate(centres)])
    own = distance.min(axis=1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    return {i: (int(k), int(d), int(own[near == k].sum()), int(own.sum()), digests[k]) for i, k, d in zip(ids, near, own)}


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(2)
    centres = random.normal(0, 1, (5, 16))
    rows = [(k, (centres[k % 5] + random.normal(0, 0.4, 16)).tolist()) for k in range(700)]
    return rows + [(700 + k, rows[k][1]) for k in range(30)] + [(900, [0.0] * 16), (901, [0.0] * 16)]  # ties


def by_id(df):
    return {r.vec_id: (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid_sha256) for r in df.collect()}


SCHEMA = "vec_id long, embedding array<float>, cluster string, block string"


def test_clusters(spark, vectors):
    odd = [(1000, None), (1001, [1.0]), (1002, [None] * 16), (1003, [float("nan")] * 16), (1004, [float("inf")] * 16), (None, [1.0] * 16), (1005, [])]
    rows = [(i, v, "x", "y") for i, v in vectors + odd]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert by_id(clustered(df, 6, 7, 16, 1024, "a:")) == plain(vectors, 6, 7, 1024, "a:")
    few = spark.createDataFrame(rows[:3], SCHEMA)
    assert by_id(clustered(few, 8, 2, 16, 1024)) == plain(vectors[:3], 8, 2, 1024, "")
    assert clustered(few.limit(0), 8, 2, 16, 1024).count() == 0


def test_bounds_hold_and_loosen_less_than_the_drift():
    random = np.random.default_rng(4)
    old = random.normal(0, 1000, (7, 12))
    new = old + random.normal(0, 40, old.shape)
    radius = random.uniform(50, 4000, 7)
    step = random.normal(0, 1, (7, 4000, 12))
    x = old[:, None] + step / np.linalg.norm(step, axis=2)[..., None] * radius[:, None, None]  # on each sphere
    gain = np.linalg.norm(x[:, :, None] - old, axis=3) - np.linalg.norm(x[:, :, None] - new, axis=3)
    gain[np.arange(7), :, np.arange(7)] = 0
    drift = np.linalg.norm(new - old, axis=1)
    bound = loosening(old, new, radius)
    assert (gain.max(axis=(1, 2)) <= bound + 1e-9).all() and (bound <= drift.max() + 1e-9).all()
    assert loosening(old, new, np.full(7, 50.0)).mean() < 0.8 * drift.max()


def test_few_vectors_are_compared_with_all_centroids():
    random = np.random.default_rng(5)
    old = random.integers(-2000, 2000, (6, 20))
    x = (old[random.integers(0, 6, 3000)] + random.normal(0, 300, (3000, 20))).astype(np.int32)
    cluster, upper, lower, scanned = assigned(x, None, old, None)
    assert scanned == len(x)
    new = old + random.integers(-30, 30, old.shape)
    cluster, *_, scanned = assigned(x, old, new, (cluster, upper, lower))
    assert scanned < len(x) / 10
    assert (cluster == np.stack([squares(x, c) for c in new], axis=1).argmin(axis=1)).all()


def test_report_of_a_folder(spark, scratch):
    random = np.random.default_rng(6)
    rows = [(k, random.normal(0, 0.2, 64).tolist()) for k in range(200)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert by_id(embedding_clusters(spark, scratch)) == plain(rows, 8, 10, 1024, "3:")
