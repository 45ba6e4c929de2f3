"""Clusters against plain k-means over all distances."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from conftest import data_dir

from revgov.llm import queries
from revgov.llm.clustering import LARGEST, Neighbours, cluster_vectors, nearest_centroids, summary, whole_vectors


def plain(ids, vectors, clusters, rounds):
    """Cluster and squared distance of each vector, and the centroids."""
    order = sorted(range(len(ids)), key=lambda k: (ids[k] is None, hashlib.sha256(f"2:{ids[k]}".encode()).hexdigest(), vectors[k].tolist()))
    centres = vectors[order[:clusters]].copy()
    for left in range(rounds, -1, -1):
        distances = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
        cluster = distances.argmin(axis=1)  # the first of equals
        if left:
            for k in set(cluster.tolist()):
                own = vectors[cluster == k]
                centres[k] = own.sum(axis=0) // len(own)
    return cluster, distances.min(axis=1), centres


def test_matches_all_distances(spark):
    rows = spark.read.parquet(data_dir("odd") + "/embeddings.parquet").collect()
    rows = [r for r in rows if r.embedding and len(r.embedding) == 64 and all(x is not None and np.isfinite(x) for x in r.embedding)]
    vectors = np.floor(256 * np.array([r.embedding for r in rows], float)).astype(int)
    cluster, distance, centres = plain([r.vec_id for r in rows], vectors, 40, 5)
    got = {r.vec_id: r for r in queries.embedding_clusters(spark, data_dir("odd")).collect()}
    assert len(got) == len(rows)
    for r, c, d in zip(rows, cluster.tolist(), distance.tolist(), strict=True):
        found = got[r.vec_id]
        assert (found.cluster, found.distance) == (c, d)
        assert (found.cluster_inertia, found.inertia) == (distance[cluster == c].sum(), distance.sum())
        assert found.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[c].tolist())).encode()).hexdigest()


@pytest.mark.parametrize("clusters", [1, 2, 7, 50])
def test_ties_repeated_rows_and_few_vectors(spark, clusters):
    draw = np.random.default_rng(clusters)
    vectors = draw.integers(-2, 3, (40, 3))
    vectors[20:25] = vectors[0]
    ids = [*range(30), *range(9), None]
    table = spark.createDataFrame([(k, v, "clash") for k, v in zip(ids, vectors.tolist(), strict=True)], "vec_id long, vector array<long>, cluster string")
    cluster, distance, centres = plain(ids, vectors, clusters, 5)
    found = cluster_vectors(table, clusters)
    assert found.centroids == centres.tolist()
    key = lambda row: (row[0] is None, row[0] or 0, *row[1:])
    got = sorted((tuple(r) for r in found.members.collect()), key=key)
    assert got == sorted(zip(ids, cluster.tolist(), distance.tolist(), strict=True), key=key)


def test_bounds_save_distances():
    draw = np.random.default_rng(5)
    middles = draw.integers(-5000, 5000, (30, 8))
    points = (middles[:, None] + draw.integers(-50, 50, (30, 100, 8))).reshape(-1, 8)
    *first, searched = nearest_centroids(points, Neighbours(middles), None, None)
    moved = middles + 3
    distance = np.sqrt(((middles - moved) ** 2).sum(axis=1)) * 1.000001
    cluster, *_, computed = nearest_centroids(points, Neighbours(moved), first, distance)
    assert searched <= 31 * len(points) and computed == 0
    assert (cluster == ((points[:, None] - moved[None]) ** 2).sum(axis=2).argmin(axis=1)).all()


def test_unusable_vectors(spark):
    nan = float("nan")
    table = spark.createDataFrame([(1, [1.0, nan]), (2, None), (3, []), (4, [1.0]), (5, [0.5, None]), (6, [-0.001, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.vec_id, r.vector) for r in whole_vectors(table, "embedding", 2).collect()] == [(6, [-1, 256])]
    assert summary(cluster_vectors(whole_vectors(table.where("vec_id < 3"), "embedding", 2))).count() == 0
    with pytest.raises(ValueError):
        cluster_vectors(spark.createDataFrame([(1, [LARGEST + 1])], "vec_id long, vector array<long>"))
