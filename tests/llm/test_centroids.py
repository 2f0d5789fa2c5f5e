import hashlib
import math

import numpy as np

from tidemark.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def brute_force(rows, clusters, rounds, dims):
    """K-means over Python integers, one distance at a time."""
    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, vectors in groups.items():
            centroids[k] = [sum(x) // len(vectors) for x in zip(*vectors)]
    placed = [(i, *nearest(v)) for i, v in kept]
    within = {k: sum(d for _, d, c in placed if c == k) for _, _, k in placed}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, k, d, within[k], sum(within.values()), digest[k]) for i, d, k in placed)


def test_equals_distances_taken_one_by_one(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(i % 3, 0.4, 8)], "clashing name") for i in range(300)]
    rows += rows[:40] + [(900 + i, [0.5] * 8, None) for i in range(20)]
    # Made-up faults: null, undefined and infinite components, and wrong lengths.
    rows += [(1000, None, None), (1001, [0.1] * 7, None), (1002, [None] + [0.1] * 7, None), (1003, [], None),
             (1004, [math.nan] + [0.1] * 7, None), (1005, [-math.inf] + [0.1] * 7, None)]
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), clusters=6, dims=8)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, 6, 3, 8)


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = [(1, [0.25, 0.5], None), (2, [3.0, -1.0], None)]
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA), dims=2).collect()
    assert [r.distance for r in got] == [0, 0] and {r.cluster for r in got} == {0, 1}
    assert cluster_vectors(spark.createDataFrame([], SCHEMA), dims=2).count() == 0
