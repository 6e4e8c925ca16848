"""Checks on physical plans: dimension joins broadcast, scans read only the
columns a report needs, and relational reports run without Python."""

import re
from corvid.plans import trips as T


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_zones_and_prunes_columns(spark, sf01):
    plan = _final_plan(T.run_trips_by_business_month(spark, sf01))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan.split("trips.parquet")[1]).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {
        "business", "pickup_location", "dropoff_location", "date"}


def test_top_k_per_group_limits_before_the_shuffle(spark, sf01):
    plan = _final_plan(T.run_top_pickup_boroughs(spark, sf01))
    assert "WindowGroupLimit" in plan


def test_reports_aggregate_partially_before_shuffling(spark, sf01):
    plan = _plan(T.run_trips_by_business_month(spark, sf01))
    assert re.search(r"HashAggregate\(keys=\[[^\]]*\], functions=\[partial_count", plan)


def test_pagerank_round_shuffles_only_messages(spark):
    from pyspark.sql import functions as F
    from corvid.operators.iterative import pagerank_round
    from corvid.session import checkpoint_partitioned
    edges = spark.createDataFrame([("1", "2", 0.5), ("1", "3", 0.5), ("2", "3", 1.0),
                                   ("3", "1", 1.0)], "src string, dst string, share double")
    links = checkpoint_partitioned(edges.repartition(8, "src"))
    state = checkpoint_partitioned(spark.createDataFrame([("1",), ("2",), ("3",)], "id string")
                        .repartition(8, "id")
                        .select("id", F.lit(0.17).alias("rank"), F.lit(0.17).alias("delta"),
                                F.lit(True).alias("sends")))
    nxt = pagerank_round(links, state, 0.17, 0.01)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(nxt)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) == 1 and "hashpartitioning(dst" in exchanges[0]
    assert nxt.count() == 3


def test_bounded_broadcast_refuses_large_sides(spark):
    from corvid.operators.relational import bounded_broadcast
    df = spark.range(50)
    assert "broadcast" in bounded_broadcast(df, max_rows=100)._jdf.queryExecution() \
        .logical().toString().lower()
    assert "broadcast" not in bounded_broadcast(df, max_rows=10)._jdf.queryExecution() \
        .logical().toString().lower()
    wide = df.selectExpr("id", "repeat('x', 1000) AS text")
    assert "broadcast" not in bounded_broadcast(wide, max_bytes=10_000)._jdf.queryExecution() \
        .logical().toString().lower()
    assert "broadcast" in bounded_broadcast(wide, max_bytes=100_000)._jdf.queryExecution() \
        .logical().toString().lower()
