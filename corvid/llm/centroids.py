"""Clusters integer vectors around centroids, exactly and repeatably.

Distances to a few pivots place every vector as the apex of a simplex over
them: a handful of coordinates and a height.  Two apexes bound the true
distance of their vectors from below (heights on the same side) and above
(heights on opposite sides).  Each round rules out most centroids by these
bounds and compares integers only for those that remain, so the filter saves
work and never changes a result.

The apexes are computed once and stored.  When the centroids have moved so far
from the pivots that the bounds no longer separate them, the current centroids
become pivots too.  Only sums per cluster reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.tables import read, stored

#: Clusters, rounds, components of a vector, and whole steps per unit.
CLUSTERS, ROUNDS, DIMENSIONS, STEPS = 8, 10, 64, 1024

#: Components of this many steps and more are out of range: squared distances
#: would no longer fit 64 bits.
LARGEST = 1 << 27

#: Centroids per vector, beyond its own, that may pass the bounds before the
#: pivots are extended.
LOOSE = 0.5


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every other point."""
    return np.stack([((points - o) ** 2).sum(axis=1) for o in others], axis=1)


@dataclass
class Simplex:
    """Pivots and their own places: pivot 0 is the origin, and each further one
    adds an axis along its height above those before it."""

    pivots: np.ndarray
    corners: list[np.ndarray] = field(default_factory=list)

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Coordinates of ``points`` on the pivots' axes and, last, their
        height above them, from the distances to the pivots alone."""
        far = squared_distances(points, self.pivots).astype(float)
        out = np.zeros((len(points), len(self.pivots)))
        for j, corner in enumerate(self.corners):
            known = far[:, 0] + corner @ corner - far[:, j + 1] - 2 * out[:, :j] @ corner[:j]
            out[:, j] = known / (2 * corner[j])
        out[:, -1] = np.sqrt(np.maximum(far[:, 0] - (out[:, :-1] ** 2).sum(axis=1), 0))
        return out

    def extended(self, points: np.ndarray) -> Simplex:
        """With those of ``points`` as pivots that rise above the others."""
        grown = self
        for point in points:
            apex = grown.apexes(point[None])[0]
            if apex[-1] > max(1.0, 1e-3 * np.linalg.norm(apex)):
                grown = Simplex(np.vstack([grown.pivots, point]), grown.corners + [apex])
        return grown


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray,
            simplex: Simplex) -> tuple[np.ndarray, int]:
    """The nearest centroid of each point, the smaller number on ties, and how
    many other centroids passed the bounds."""
    places = simplex.apexes(centroids)
    flat = np.stack([((apexes[:, :-1] - p[:-1]) ** 2).sum(axis=1) for p in places], axis=1)
    height = apexes[:, -1:]
    upper = (flat + (height + places[:, -1]) ** 2).min(axis=1)
    # rounding may not rule out a centroid
    open_ = flat + (height - places[:, -1]) ** 2 <= (upper + 1e-6 * (upper + height[:, 0] ** 2) + 1)[:, None]
    cluster = open_.argmax(axis=1)
    unsure = np.flatnonzero(open_.sum(axis=1) > 1)
    exact = np.full((len(unsure), len(centroids)), np.iinfo(np.int64).max)
    row, column = np.nonzero(open_[unsure])
    exact[row, column] = ((points[unsure[row]] - centroids[column]) ** 2).sum(axis=1)
    cluster[unsure] = exact.argmin(axis=1)
    return cluster, int(open_.sum()) - len(points)


def whole_vectors(embeddings: DataFrame, dimensions: int = DIMENSIONS, steps: int = STEPS) -> DataFrame:
    """``vec_id`` and ``point``, the components as whole steps rounded down, of
    the vectors with exactly ``dimensions`` finite components in range."""
    vector = F.col("embedding").cast("array<double>")
    usable = (F.size(vector) == dimensions) & F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x) < LARGEST / steps))
    return embeddings.filter(usable).select(
        F.col("vec_id").cast("long"), F.transform(vector, lambda x: F.floor(x * steps).cast("int")).alias("point"))


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _with_apexes(vectors: DataFrame, simplex: Simplex) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apexes = simplex.apexes(_matrix(batch.column(1), batch.num_rows).astype(np.int64))
                yield pa.record_batch([batch.column(0), batch.column(1), pa.array(
                    list(apexes), pa.list_(pa.float64()))], ["vec_id", "point", "apex"])

    return vectors.select("vec_id", "point").mapInArrow(place, "vec_id long, point array<int>, apex array<double>")


def _sums(placed: DataFrame, centroids: np.ndarray, simplex: Simplex) -> list:
    """Per cluster its vectors, their sums, and the centroids left open."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1]), np.int64)
        number, left = np.zeros(len(centroids), np.int64), 0
        for batch in batches:
            if batch.num_rows:
                points = _matrix(batch.column(1), batch.num_rows).astype(np.int64)
                cluster, open_ = nearest(points, _matrix(batch.column(2), batch.num_rows), centroids, simplex)
                np.add.at(total, cluster, points)
                number += np.bincount(cluster, minlength=len(centroids))
                left += open_
        yield pa.record_batch([pa.array(np.arange(len(centroids))), pa.array(number), pa.array(total.tolist()),
                               pa.array([left] + [0] * (len(centroids) - 1))], ["cluster", "n", "total", "open"])

    parts = placed.mapInArrow(add, "cluster long, n long, total array<long>, open long")
    sums = [F.sum(F.col("total")[i].cast("decimal(20,0)")) for i in range(centroids.shape[1])]
    return parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.sum("open").alias("open"),
                                        F.array(*sums).alias("total")).collect()


def cluster_vectors(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    seed: int = 3) -> DataFrame:
    """Assigns every usable vector to a cluster.

    The first centroids are the vectors whose ids have the smallest hashes with
    ``seed``.  Each round assigns every vector to its nearest centroid and moves
    each centroid to the mean of its vectors, rounded down; a last pass assigns
    them once more.  Vectors of another length, or with null, non-finite or
    out-of-range components, are left out.  Rows with one id or none count each
    on their own; fewer vectors than ``clusters`` make fewer clusters.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256``, a hash of the centroid's components.
    """
    vectors = stored(whole_vectors(embeddings), "whole-vectors")
    first = (vectors.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(),
                             "point").limit(clusters).collect())
    centroids = np.array([r["point"] for r in first], np.int64)
    if not len(first):
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    simplex = Simplex(centroids[:1]).extended(centroids[1:])
    placed = stored(_with_apexes(vectors, simplex), "vector-apexes")
    for _ in range(rounds):
        found = _sums(placed, centroids, simplex)
        for r in found:
            if r["n"]:
                centroids[r["cluster"]] = [int(total) // r["n"] for total in r["total"]]
        if sum(r["open"] for r in found) > LOOSE * sum(r["n"] for r in found):
            simplex = simplex.extended(centroids)
            placed = stored(_with_apexes(vectors, simplex), "vector-apexes")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = _matrix(batch.column(1), batch.num_rows).astype(np.int64)
                cluster, _ = nearest(points, _matrix(batch.column(2), batch.num_rows), centroids, simplex)
                yield pa.record_batch([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(
                    ((points - centroids[cluster]) ** 2).sum(axis=1))], ["vec_id", "cluster", "distance"])

    assigned = stored(placed.mapInArrow(assign, "vec_id long, cluster int, distance long"), "assigned-vectors")
    spread = dict.fromkeys(range(len(centroids)), 0)
    spread.update({r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(20,0)")).alias("total")).collect()})
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    pick = lambda values: F.get(F.array(*map(F.lit, values)), F.col("cluster"))
    return assigned.select("vec_id", "cluster", "distance",
                           pick(list(spread.values())).cast("long").alias("cluster_inertia"),
                           F.lit(sum(spread.values())).cast("long").alias("inertia"),
                           pick(names).alias("centroid_sha256"))


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of all embeddings with their inertia."""
    return cluster_vectors(read(spark, data_dir, "embeddings"))
