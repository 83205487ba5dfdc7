"""Centroid clustering against a search that compares everything."""

import hashlib

import numpy as np
import pytest

from regweave.llm.centroids import CentroidSearch, cluster_vectors


def plain_clusters(rows, k, rounds, size, scale=64):
    """The same clustering, by all distances, on rows of (id, components)."""
    kept = [(i, [int(np.floor(scale * x)) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    digest = [(hashlib.sha256(f"1:{i}".encode()).hexdigest() if i is not None else "z", v) for i, v in kept]
    centroids = [v for _, v in sorted(digest)[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    return sorted(((i, nearest(v)[1], nearest(v)[0], tuple(centroids[nearest(v)[1]])) for i, v in kept), key=str)


def test_search_finds_the_nearest_centroid_with_the_smallest_number():
    rng = np.random.default_rng(3)
    for k, size, spread in ((1, 5, 9), (40, 3, 2), (200, 16, 30), (7, 1, 1)):
        centroids, points = (rng.integers(-spread, spread + 1, (n, size)) for n in (k, 500))
        chosen, distance = CentroidSearch(centroids).nearest(points)
        every = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert chosen.tolist() == every.argmin(axis=1).tolist() and distance.tolist() == every.min(axis=1).tolist()


def test_far_vectors_are_compared_exactly():
    far = 1 << 27
    points = np.array([[far, -far], [far - 1, -far]])
    chosen, distance = CentroidSearch(np.array([[-far, far], [far, 1 - far], [far, 1 - far]])).nearest(points)
    assert chosen.tolist() == [1, 1] and distance.tolist() == [1, 2]


@pytest.mark.parametrize("partitions", [1, 5])
def test_clusters_equal_those_of_a_plain_search(spark, partitions):
    rng = np.random.default_rng(partitions)
    rows = [(i, (rng.normal(size=4) * 0.3 + i % 3).tolist()) for i in range(300)]
    odd = [(300, None), (301, [0.0] * 3), (302, [0.0, None, 1.0, 2.0]), (303, [float("nan")] + [0.0] * 3), (304, [float("inf")] * 4),
           (5, rows[5][1]), (5, rows[6][1]), (None, [1.0] * 4), (305, []), *[(400 + i, [0.5] * 4) for i in range(150)]]
    rows += odd
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, point string, cluster int")
    found = cluster_vectors(vectors.repartition(partitions), k=9, size=4).collect()
    expected = plain_clusters(rows, 9, 3, 4)
    assert sorted(((r.vec_id, r.cluster, r.distance, tuple(r.centroid)) for r in found), key=str) == expected
    assert {r.inertia for r in found} == {sum(e[2] for e in expected)}
    for r in found:
        assert r.cluster_inertia == sum(e[2] for e in expected if e[1] == r.cluster)


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert cluster_vectors(spark.createDataFrame([], schema), size=2).count() == 0
    few = cluster_vectors(spark.createDataFrame([(1, [0.0, 1.0]), (2, [3.0, 1.0])], schema), size=2).collect()
    assert sorted((r.vec_id, r.distance) for r in few) == [(1, 0), (2, 0)] and len({r.cluster for r in few}) == 2
