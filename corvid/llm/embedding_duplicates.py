"""Links all pairs of embeddings above a cosine similarity, exactly.

On unit vectors a cosine is a distance, so this is a range join in a metric
space.  Sampled pivots partition the vectors into cells, each vector living
with its nearest pivot, and cells are cut into blocks of bounded size.  Every
block knows how near and how far its vectors are from each pivot.  By the
triangle inequality two blocks can only hold vectors within ``e`` of each other
if these ranges come within ``e`` for every pivot; only such blocks are compared.

A vector is stored in one block and blocks are joined where they are, so disk
grows with the vectors, not with the comparisons.  Neither a dense cell nor a
large group of copies gathers in one task, and what leaves a comparison grows
with its vectors, not its pairs: link counts, and one edge from each vector to
the smallest vector it is connected with there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.tables import read, stored
from corvid.operators.iterative import connected_min_label

#: Least cosine of linked vectors, pivots, and vectors in a block.
SIMILARITY, PIVOTS, BLOCK = 0.95, 32, 2_000


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``unit``, the vector scaled to length 1 in double
    precision; null where a vector is null, zero or not finite throughout."""

    @F.pandas_udf("array<double>")
    def unit(vectors: pd.Series) -> pd.Series:
        def scaled(v: np.ndarray | None) -> np.ndarray | None:
            if v is None or not len(v):
                return None
            v = np.array([np.nan if x is None else x for x in v], float)
            top = np.abs(v).max()
            if not np.isfinite(top) or top == 0:
                return None
            v = v / top  # neither overflows nor vanishes when squared
            return v / math.sqrt(float(v @ v))

        return vectors.map(scaled)

    return (embeddings.filter("vec_id IS NOT NULL").groupBy("vec_id")
            .agg(F.min("embedding").alias("embedding"))
            .select("vec_id", unit(F.col("embedding").cast("array<double>")).alias("unit")))


def assign_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Adds each vector's ``cell``, the number of its nearest pivot."""

    @F.pandas_udf("int")
    def nearest(units: pd.Series) -> pd.Series:
        return pd.Series((np.stack(units) @ pivots.T).argmax(axis=1))

    return vectors.withColumn("cell", nearest("unit"))


def _pack(pivots: np.ndarray):
    def pack(rows: pa.Table) -> pa.Table:
        """One row with the vectors of a block and their range of distances to each pivot."""
        ids = rows.column("vec_id").to_numpy()
        units = rows.column("unit").combine_chunks().flatten().to_numpy()
        far = np.sqrt(np.maximum(2 - 2 * units.reshape(len(ids), -1) @ pivots.T, 0))
        return pa.table({"block": [int(ids.min())], "ids": [ids], "units": [units],
                         "low": [far.min(axis=0)], "high": [far.max(axis=0)]})

    return pack


def _compare(similarity: float):
    def links(ids: np.ndarray, x: np.ndarray, others: np.ndarray, y: np.ndarray) -> pa.RecordBatch:
        """Counts the links between two blocks, or within one, and connects their vectors."""
        within = ids[0] == others[0]
        i, j = np.nonzero(x.reshape(len(ids), -1) @ y.reshape(len(others), -1).T >= similarity)
        if within:
            i, j = i[i != j], j[i != j]
        else:
            j, ids = j + len(ids), np.concatenate([ids, others])
        found = np.bincount(i, minlength=len(ids))
        if not within:
            found += np.bincount(j, minlength=len(ids))
        root = ids.copy()
        while True:
            before = root.copy()
            np.minimum.at(root, j, root[i])
            np.minimum.at(root, i, root[j])
            if (root == before).all():
                break
        seen = found > 0
        return pa.record_batch({"vec_id": ids[seen], "links": found[seen], "root": root[seen]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield links(*(column[row].values.to_numpy() for column in batch.columns))

    return compare


def link_embeddings(embeddings: DataFrame, similarity: float = SIMILARITY,
                    n_pivots: int = PIVOTS, block: int = BLOCK) -> DataFrame:
    """Links all vectors whose cosine is at least ``similarity``.

    Needs ``vec_id`` and ``embedding``, all usable vectors of one length.
    Vectors that are null, zero, or hold a null or non-finite number link with
    nothing.  Rows without an id are left out; of rows with one id, the
    smallest vector counts.  Returns ``vec_id``, ``n_links`` (other vectors
    linked directly) and ``component_id`` (the smallest id reachable).
    """
    vectors = stored(unit_vectors(embeddings), "unit-vectors")
    usable = vectors.filter("unit IS NOT NULL")
    pivots = [r["unit"] for r in usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).collect()]
    alone = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                           F.col("vec_id").alias("component_id"))
    if not pivots:
        return alone
    pivots = np.array(pivots)
    cells = assign_cells(usable, pivots)
    pieces = F.create_map(*[F.lit(x) for r in cells.groupBy("cell").count().collect()
                            for x in (r["cell"], math.ceil(r["count"] / block))])
    blocks = stored(
        cells.withColumn("piece", F.pmod(F.xxhash64("vec_id"), F.element_at(pieces, F.col("cell"))))
        .groupBy("cell", "piece").applyInArrow(
            _pack(pivots), "block long, ids array<long>, units array<double>, low array<double>, high array<double>")
        .repartition(2 * usable.sparkSession.sparkContext.defaultParallelism), "vector-blocks")
    a, b = blocks.alias("a"), blocks.alias("b")
    gap = lambda x, y: F.array_max(F.zip_with(f"{x}.low", f"{y}.high", lambda low, high: low - high))
    reach = math.sqrt(max(0.0, 2 - 2 * similarity)) + 1e-6
    near = (F.col("a.block") <= F.col("b.block")) & (F.greatest(gap("a", "b"), gap("b", "a")) <= reach)
    found = stored(a.join(b, near).select("a.ids", "a.units", "b.ids", "b.units").toDF("ids", "units", "others", "theirs")
                   .mapInArrow(_compare(similarity), "vec_id long, links long, root long"), "vector-links")
    labels = connected_min_label(found.filter("vec_id <> root").select(
        F.col("vec_id").alias("a"), F.col("root").alias("b")))
    return (vectors.select("vec_id")
            .join(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
            .join(labels.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("label", "vec_id").alias("component_id")))


def embedding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; the smallest id of each stays."""
    return (link_embeddings(read(spark, data_dir, "embeddings"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
