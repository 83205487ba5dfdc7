"""Centroid clustering in exact integers, by equal-average equal-variance nearest neighbour search.

Vectors are scaled and rounded down to integers once and stored. Each round then finds every vector's
nearest centroid and replaces the centroids by their vectors' means. With S the sum of a vector's k components
and V its deviation from its mean (the root of the summed squares), the squared distance of two vectors is at
least (S - S')^2 / k + (V - V')^2. So centroids are sorted by their sums, and the search starts at the vector's own
sum and goes outward until the first term alone exceeds the best distance. Of the centroids on the way, those that both
terms rule out are skipped; for the others the exact integer distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regweave.session import stored

_SLACK = 1 + 1e-9  # the bounds are worked out in floating point, so they rule out nothing by a hair


def integer_vectors(vectors: DataFrame, size: int, scale: float, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Return ``key`` and ``point``, the integers floor(``scale`` * component), of all usable vectors.

    Usable are those with exactly ``size`` components, none of them null, infinite, not a number, or so large that
    squared distances would exceed 64 bits.
    """
    largest = isqrt((1 << 61) // size)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column(1)), size), False))
            parts = pc.fill_null(pc.cast(rows.column(1).flatten(), pa.float64()), np.nan)
            points = np.floor(parts.to_numpy(zero_copy_only=False).reshape(-1, size) * scale)
            usable = (np.abs(points) <= largest).all(axis=1)  # false for what is not a number, too
            points = points[usable].astype(np.int32)
            bounds = pa.array(np.arange(len(points) + 1, dtype=np.int32) * size)
            yield pa.RecordBatch.from_arrays([rows.column(0).filter(pa.array(usable)),
                                              pa.ListArray.from_arrays(bounds, pa.array(points.reshape(-1)))], [key, "point"])

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, column).mapInArrow(convert, f"`{key}` {kind}, point array<int>")


class CentroidSearch:
    """Finds the nearest of some centroids; among equally near ones, that with the smallest number."""

    def __init__(self, centroids: np.ndarray):
        sums = centroids.sum(axis=1)
        self.order = np.argsort(sums, kind="stable")
        self.points = centroids[self.order]
        self.sums, self.deviations = self._profile(self.points)

    @staticmethod
    def _profile(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = points.sum(axis=1).astype(np.float64)
        return sums, np.sqrt(((points - (sums / points.shape[1])[:, None]) ** 2).sum(axis=1))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's centroid and its squared distance."""
        n, size = points.shape
        sums, deviations = self._profile(points)
        best, chosen = np.full(n, np.iinfo(np.int64).max), np.full(n, len(self.order))
        edges = np.concatenate(([-np.inf], self.sums, [np.inf]))  # centroid i is edge i + 1
        high = np.searchsorted(self.sums, sums) + 1
        low = high - 1
        open_ = np.arange(n)
        while len(open_):
            below, above = sums[open_] - edges[low[open_]], edges[high[open_]] - sums[open_]
            by_mean = np.minimum(below, above) ** 2 / size
            go_on = np.isfinite(by_mean) & (by_mean <= best[open_] * _SLACK)
            open_, by_mean, down = open_[go_on], by_mean[go_on], (below <= above)[go_on]
            at = np.where(down, low[open_], high[open_]) - 1
            low[open_[down]] -= 1
            high[open_[~down]] += 1
            fits = by_mean + (deviations[open_] - self.deviations[at]) ** 2 <= best[open_] * _SLACK + 1e-3
            rows, at = open_[fits], at[fits]
            distance = ((points[rows] - self.points[at]) ** 2).sum(axis=1)
            number = self.order[at]
            better = (distance < best[rows]) | ((distance == best[rows]) & (number < chosen[rows]))
            best[rows[better]], chosen[rows[better]] = distance[better], number[better]
        return chosen, best


def _points(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(batch), size)


def _means(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Assign all vectors and return the new centroids: means rounded down; centroids without vectors stay."""
    shipped = points.sparkSession.sparkContext.broadcast(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, totals = CentroidSearch(shipped.value), np.zeros_like(shipped.value)
        counts = np.zeros(len(totals), np.int64)
        for batch in batches:
            own = _points(batch, totals.shape[1])
            chosen, _ = search.nearest(own)
            order = np.argsort(chosen, kind="stable")
            found, first = np.unique(chosen[order], return_index=True)
            if len(found):
                totals[found] += np.add.reduceat(own[order], first, axis=0)
                counts += np.bincount(chosen, minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals), dtype=np.int32)), pa.array(counts),
                                          pa.array(totals.tolist(), pa.list_(pa.int64()))], ["cluster", "n", "totals"])

    sums = [F.sum(F.col("totals")[i]).alias(f"total_{i}") for i in range(centroids.shape[1])]
    rows = (points.mapInArrow(add, "cluster int, n long, totals array<long>").groupBy("cluster")
            .agg(F.sum("n").alias("n"), *sums).filter("n > 0").collect())  # one row for each centroid
    new = centroids.copy()
    for cluster, n, *totals in rows:
        new[cluster] = [total // n for total in totals]
    return new


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: float = 64.0, seed: int = 1,
                    key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Group vectors around ``k`` centroids after ``rounds`` rounds of assignment and averaging.

    The first centroids are the usable vectors (see ``integer_vectors``) whose ``seed:key`` has the smallest SHA-256
    digests. Returns one row for each usable vector: ``key``, ``cluster`` (from 0), ``distance`` (squared), the summed
    distances of its cluster and of all vectors (``cluster_inertia`` and ``inertia``, null beyond 64 bits), and its
    ``centroid``. Repeated rows count each on their own; rows with a null key start no cluster unless others are too few.
    With fewer than ``k`` usable vectors there are as many clusters as vectors. Other columns are ignored.
    """
    points = stored(integer_vectors(vectors, size, scale, key, column), "points")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    first = points.orderBy(digest.asc_nulls_last(), "point").limit(k).collect()
    centroids = np.array([row["point"] for row in first], np.int64).reshape(-1, size)
    for _ in range(rounds if len(first) else 0):
        centroids = _means(points, centroids)
    shipped = points.sparkSession.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(shipped.value)
        for batch in batches:
            chosen, distance = search.nearest(_points(batch, size))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chosen.astype(np.int32)), pa.array(distance)],
                                             [key, "cluster", "distance"])

    kind = points.schema[key].dataType.simpleString()
    assigned = stored(points.mapInArrow(assign, f"`{key}` {kind}, cluster int, distance long"), "assigned")
    # One row for each centroid, so the window and the broadcast stay small.
    places = points.sparkSession.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<long>")
    clusters = (assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("within"))
                .withColumn("total", F.sum("within").over(Window.partitionBy())).join(places, "cluster"))
    return (assigned.join(F.broadcast(clusters), "cluster")
            .select(key, "cluster", "distance", F.col("within").try_cast("long").alias("cluster_inertia"),
                    F.col("total").try_cast("long").alias("inertia"), "centroid"))


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, with inertias and the digest of its centroid's components."""
    clusters = cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return clusters.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                           F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"))
