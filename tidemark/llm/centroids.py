"""K-means over small integers, with distances read from tables instead of computed for each vector.

Components are scaled and rounded down to integers, of which a batch holds few different ones. For each dimension
a task tabulates the squared difference between every integer that occurs and every centroid, once, and a vector's
distance is the sum of its entries. All sums are exact, so a result doesn't depend on how the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import stored

#: Integers beyond this would overflow the sums of a distance.
_LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, key: str, dims: int, scale: int) -> DataFrame:
    """``key`` and components as integers floor(scale * x), of vectors with ``dims`` finite components.

    Vectors of another length, or with null, infinite or undefined components, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where((F.size("embedding") == dims) & F.coalesce(finite, F.lit(False)))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * float(scale)).cast("long"))
    small = F.forall("v", lambda x: F.abs(x) <= _LARGEST)
    return (kept.select(F.col(key).alias("vec_id"), scaled.alias("v"))
            .withColumn("v", F.when(small, F.col("v")).otherwise(
                F.raise_error(F.lit(f"a component exceeds {_LARGEST // scale}; use a smaller scale")))))


def _first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; equal ids are ordered by components."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(order, "v").limit(clusters).collect()
    return np.array([r.v for r in rows], np.int64)


def _nearest(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """Each batch with its components, nearest centroids (the first of equal ones) and squared distances."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        distances = np.zeros((batch.num_rows, len(centroids)), np.int64)
        for dim, column in enumerate(values.T):
            occurring, place = np.unique(column, return_inverse=True)
            table = (occurring[:, None] - centroids[None, :, dim]) ** 2
            distances += table[place]
        cluster = distances.argmin(axis=1)
        yield batch, values, cluster, distances[np.arange(batch.num_rows), cluster]


_TOTALS = pa.schema([("cluster", pa.int32()), ("n", pa.int64()), ("inertia", pa.int64()), ("sums", pa.list_(pa.int64()))])


def _totals(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Per centroid with vectors: how many, their summed distance, and the sum of each component.

    Tasks send one row per centroid, so neither a shuffle nor the driver sees more than that.
    """
    def summed(batches):
        n, inertia = np.zeros(len(centroids), np.int64), np.zeros(len(centroids), np.int64)
        sums = np.zeros(centroids.shape, np.int64)
        for _, values, cluster, distance in _nearest(batches, centroids):
            n += np.bincount(cluster, minlength=len(centroids))
            np.add.at(inertia, cluster, distance)
            np.add.at(sums, cluster, values)
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip((range(len(n)), n, inertia, sums.tolist()), _TOTALS)],
                              schema=_TOTALS)

    parts = vectors.select("v").mapInArrow(summed, "cluster int, n long, inertia long, sums array<long>")
    each = [F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(centroids.shape[1])]
    rows = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.sum("inertia").alias("inertia"), *each).where("n > 0")
    return {r.cluster: (r.n, r.inertia, list(r[3:])) for r in rows.collect()}


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64,
                    seed: int = 1, key: str = "vec_id") -> DataFrame:
    """Cluster of every vector after ``rounds`` rounds of k-means over integers.

    A round gives each vector to its nearest centroid, the first of equally near ones, and moves each centroid
    to the mean of its vectors, rounded down; one without vectors stays. Returns vec_id, cluster, distance
    (squared), cluster_inertia and inertia (distances summed over the cluster and over all) and
    centroid_sha256 (of the centroid's components joined by commas).

    Repeated rows count each time. With fewer vectors than ``clusters`` there are fewer clusters, and without any
    the result is empty. Only the centroids and their sums pass through the driver.
    """
    vectors = stored(whole_vectors(vectors, key, dims, scale))
    centroids = _first_centroids(vectors, clusters, seed).reshape(-1, dims)
    for _ in range(rounds if len(centroids) else 0):
        for cluster, (n, _, sums) in _totals(vectors, centroids).items():
            centroids[cluster] = [s // n for s in sums]
    inertia = {c: total for c, (_, total, _) in _totals(vectors, centroids).items()} if len(centroids) else {}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    per_cluster = np.array([inertia.get(c, 0) for c in range(len(centroids))], np.int64)

    def assigned(batches):
        for batch, _, cluster, distance in _nearest(batches, centroids):
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "cluster": pa.array(cluster, pa.int32()), "distance": distance,
                "cluster_inertia": per_cluster[cluster], "inertia": np.full(len(cluster), per_cluster.sum()),
                "centroid_sha256": pa.array([digests[c] for c in cluster], pa.string())})

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(assigned, f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, "
                                        "centroid_sha256 string")
