"""Iterative graph operators written as DataFrame loops.

Each round is a join of the edge table with the current vertex state and a
grouped sum by destination.  The edge table is hash-partitioned by source and
checkpointed once, so later rounds reuse its layout; the vertex state is
checkpointed after every job of a few rounds, so the plan (and the lineage
that would have to be recomputed after a lost executor) stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.session import checkpoint_partitioned, cut_lineage


def weighted_pagerank(vertices: DataFrame, edges: DataFrame, reset: float = 0.17,
                      tol: float = 0.01, max_iter: int | None = None,
                      rounds_per_job: int = 1) -> DataFrame:
    """Delta PageRank stopped by tolerance, with edge weights.

    ``vertices`` has ``id``; ``edges`` has ``src``, ``dst`` and ``weight``
    (parallel edges already summed).  Every vertex starts with
    ``rank = delta = reset``.  In each round every vertex whose delta was
    updated in the previous round and exceeds ``tol`` sends
    ``delta * weight / out_weight`` along each out-edge; a vertex receiving
    ``m`` sets ``delta = (1 - reset) * m`` and adds it to its rank.  The loop
    stops when no vertex sends (or after ``max_iter`` rounds); the ranks are
    then scaled to sum to the number of vertices.  Edges with an end that is
    not a vertex are ignored.

    Once no vertex sends, further rounds change nothing, so ``rounds_per_job``
    rounds are chained into one Spark job (identical shuffles are reused)
    and the stop test runs once per job; every job ends in a checkpoint.

    Returns ``id``, ``pagerank`` and the number of rounds run as ``rounds``.
    """
    ids = vertices.select("id").distinct()
    n_vertices = ids.count()
    parts = int(vertices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known_src = ids.select(F.col("id").alias("src"))
    known_dst = ids.select(F.col("id").alias("dst"))
    e = (edges.join(known_src, "src", "left_semi").join(known_dst, "dst", "left_semi")
         .groupBy("src", "dst").agg(F.sum("weight").alias("weight")))
    out_w = e.groupBy("src").agg(F.sum("weight").alias("out_w"))
    # edges by source and vertex state by id share one hash partitioning, so
    # the per-round join of senders with their edges needs no shuffle; only
    # the messages move, pre-summed per destination in each task
    links = checkpoint_partitioned(
        e.join(out_w, "src")
        .select("src", "dst", (F.col("weight") / F.col("out_w")).alias("share"))
        .repartition(parts, "src"))
    state = checkpoint_partitioned(ids.repartition(parts, "id").select(
        "id", F.lit(reset).alias("rank"), F.lit(reset).alias("delta"),
        F.lit(reset > tol).alias("sends")))
    rounds = 0
    while max_iter is None or rounds < max_iter:
        nxt = state
        for _ in range(rounds_per_job if max_iter is None
                       else min(rounds_per_job, max_iter - rounds)):
            nxt = pagerank_round(links, nxt, reset, tol)
            rounds += 1
        nxt = checkpoint_partitioned(nxt)
        active = nxt.agg(F.count_if("sends")).first()[0]
        state = nxt
        if active == 0:
            break
    total = state.agg(F.sum("rank")).first()[0]
    scale = float(n_vertices) / total if total else 0.0
    return state.select("id", (F.col("rank") * F.lit(scale)).alias("pagerank"),
                        F.lit(rounds).alias("rounds"))


def pagerank_round(links: DataFrame, state: DataFrame, reset: float, tol: float) -> DataFrame:
    """One delta round: senders spread ``delta * share`` along their edges,
    receivers add ``(1 - reset)`` times the sum to their rank.

    ``links`` (``src, dst, share``) and ``state`` (``id, rank, delta,
    sends``) are expected to share one hash partitioning on the vertex id,
    so only the messages are shuffled.
    """
    keep = 1.0 - reset
    senders = state.filter("sends").select(F.col("id").alias("src"), "delta")
    msgs = (links.join(senders, "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("share") * F.col("delta")).alias("m")))
    got = F.col("m").isNotNull()
    new_delta = F.when(got, keep * F.col("m")).otherwise(F.col("delta"))
    return (state.join(msgs, "id", "left")
            .select("id",
                    (F.col("rank") + F.when(got, keep * F.col("m")).otherwise(0.0)).alias("rank"),
                    new_delta.alias("delta"),
                    (got & (new_delta > tol)).alias("sends")))


def connected_min_label(pairs: DataFrame) -> DataFrame:
    """Labels every node of an undirected graph with the smallest node of its
    connected component.

    ``pairs`` has columns ``a`` and ``b``.  Each round every node takes the
    smallest label among itself and its neighbours; labels then jump along
    the label links (pointer jumping), so long chains need few rounds.  The
    loop ends only when no label changes.  Hubs and large components are hot
    keys of plain joins, which adaptive execution splits.
    Returns ``node`` and ``label``.
    """
    both = pairs.select("a", "b").union(pairs.select("b", "a")).filter("a IS NOT NULL AND b IS NOT NULL")
    edges = cut_lineage(both.distinct())
    labels = cut_lineage(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                         .select("node", F.least("node", "near").alias("label")))
    while True:
        near = (edges.join(labels.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        stepped = (labels.join(near, "node")
                   .select("node", F.col("label").alias("old"), F.least("label", "near").alias("label")))
        hop = stepped.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = cut_lineage(stepped.join(hop, "label")
                             .select("node", "old", F.least("label", "next").alias("label")))
        if labels.filter("label <> old").isEmpty():
            return labels.select("node", "label")
