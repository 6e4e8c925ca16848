"""Principal components of sparse rows with any number of features.

The covariance matrix, features x features, is never built.  Each pass over the
rows multiplies it with a narrow block of directions, and the passes together
span a small space that holds the leading components ever more exactly (a block
Krylov iteration).  The driver holds a few such blocks, features x k values each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Directions in a block beyond the wanted components, and blocks held at once.
SPARE, BLOCKS = 10, 4


def _products(rows: DataFrame, directions: np.ndarray) -> np.ndarray:
    """``X^T (X directions)`` of the sparse rows ``X``: each task sums its own
    rows, Spark the tasks."""
    size, width = directions.shape
    shared = rows.sparkSession.sparkContext.broadcast(directions)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, total, used = shared.value, np.zeros((width, size)), np.zeros(size, bool)
        for batch in batches:
            feature = batch.column(0).flatten().to_numpy()
            value = batch.column(1).flatten().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), np.diff(batch.column(0).offsets.to_numpy()))
            for j in range(width):
                along = np.bincount(row, value * block[feature, j], batch.num_rows)
                total[j] += np.bincount(feature, value * along[row], size)
            used[feature] = True
        feature = np.flatnonzero(used)
        yield pa.record_batch([pa.array(feature), pa.array(list(total[:, feature].T), pa.list_(pa.float64()))],
                              ["feature", "sums"])

    out = np.zeros((size, width))
    sums = rows.mapInArrow(multiply, "feature long, sums array<double>").groupBy("feature").agg(
        F.array(*[F.sum(F.col("sums")[j]) for j in range(width)]).alias("sums"))
    for r in sums.toLocalIterator():
        out[r["feature"]] = r["sums"]
    shared.unpersist()
    return out


def principal_components(rows: DataFrame, size: int, k: int, tolerance: float = 1e-10, rounds: int = 200,
                         seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The mean and the ``k`` leading principal components of sparse rows.

    ``rows`` has ``indices array<int>`` and ``values array<double>`` over ``size``
    features; it is read once a round, so it should be a stored table.  The
    iteration ends when every component is an eigenvector of the covariance up
    to ``tolerance`` times the largest eigenvalue.  Components have length 1, and
    their entry of largest size is positive.
    """
    n = rows.count()
    mean = np.zeros(size)
    entries = rows.select(F.explode(F.arrays_zip("indices", "values")).alias("e"))
    for r in entries.groupBy("e.indices").agg(F.sum("e.values").alias("total")).toLocalIterator():
        mean[r["indices"]] = r["total"] / n

    def covariance(block: np.ndarray) -> np.ndarray:
        return (_products(rows, block) - n * np.outer(mean, mean @ block)) / max(n - 1, 1)

    k = min(k, size)
    width = min(size, k + SPARE)
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, width)))[0]
    image = covariance(basis)
    for _ in range(rounds):
        small = basis.T @ image
        value, vector = np.linalg.eigh((small + small.T) / 2)
        value, vector = value[::-1], vector[:, ::-1]
        error = np.linalg.norm(image @ vector[:, :k] - (basis @ vector[:, :k]) * value[:k], axis=0).max()
        if basis.shape[1] == size or error <= tolerance * max(value[0], 1e-300):
            break
        newest = image[:, -width:]
        if basis.shape[1] + width > BLOCKS * width:  # keep the best directions so far
            basis, image = basis @ vector[:, :width], image @ vector[:, :width]
            newest = image - basis * value[:width]
        for _ in range(2):
            newest = newest - basis @ (basis.T @ newest)
        left, strength, _ = np.linalg.svd(newest, full_matrices=False)
        fresh = left[:, strength > 1e-13 * max(value[0], 1e-300)][:, :size - basis.shape[1]]
        if not fresh.shape[1]:
            break
        fresh = np.linalg.qr(fresh - basis @ (basis.T @ fresh))[0]
        basis, image = np.hstack([basis, fresh]), np.hstack([image, covariance(fresh)])
    else:
        raise RuntimeError(f"the components did not settle in {rounds} rounds")
    found = basis @ vector[:, :k]
    largest = found[np.abs(found).argmax(axis=0), np.arange(k)]
    return mean, found * np.where(largest < 0, -1.0, 1.0)
