import os

import pytest

from corvid.operators.iterative import connected_min_label, weighted_pagerank
from corvid.plans import graph as G
from oracle import assert_matches

CASES = [
    (G.run_build_route_graph, G.BUILD_ROUTE_GRAPH_SQL),
    (G.run_route_triplets, G.ROUTE_TRIPLETS_SQL),
    (G.run_same_attribute_edges, G.SAME_ATTRIBUTE_EDGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, which):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_matches(job(spark, data_dir), data_dir, sql)


def _graph(spark, edges, n):
    v = spark.createDataFrame([(str(i),) for i in range(1, n + 1)], "id string")
    e = spark.createDataFrame([(str(a), str(b), 1) for a, b in edges],
                              "src string, dst string, weight long")
    return v, e


def test_pagerank_known_values(spark):
    v, e = _graph(spark, [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 3), (3, 4)], 4)
    got = {r.id: r.pagerank for r in weighted_pagerank(v, e).collect()}
    want = {"1": 0.797143, "2": 0.777286, "3": 1.628427, "4": 0.797143}
    for k, w in want.items():
        assert got[k] == pytest.approx(w, abs=1e-6)


def test_pagerank_cycle_is_uniform(spark):
    v, e = _graph(spark, [(1, 2), (2, 3), (3, 1)], 3)
    for r in weighted_pagerank(v, e).collect():
        assert r.pagerank == pytest.approx(1.0, abs=1e-9)


def test_zone_pagerank_sums_to_vertex_count(spark, sf001):
    ranks = G.run_zone_pagerank(spark, sf001)
    rows = ranks.collect()
    assert len(rows) == 265
    assert sum(r.pagerank for r in rows) == pytest.approx(265.0)
    assert G.top_ranked_zones(ranks).count() == 5


def test_same_attribute_edges_count_repeats(spark):
    from corvid.sources.tables import SCHEMAS
    zones = spark.createDataFrame([(1, "A", "Z", "Core"), (2, "A", "Y", None)],
                                  SCHEMAS["zones"])
    base = {c.name: None for c in SCHEMAS["trips"]}
    trips = spark.createDataFrame(
        [{**base, "business": "Uber", "pickup_location": a, "dropoff_location": b, "date": 0}
         for a, b in [(1, 1), (1, 1), (1, 1), (2, 2), (1, 2)]], SCHEMAS["trips"])
    out = G.same_attribute_edges(G.trip_edges(trips, zones), G.zone_vertices(zones))
    assert [(r.src, r.dst, r.edge_count) for r in out.collect()] == [("1", "1", 3)]
    assert G.same_attribute_total(out).first()[0] == 3


def test_connected_min_label(spark):
    pairs = spark.createDataFrame([("c", "b"), ("b", "a"), ("x", "y"), ("d", "c")],
                                  "a string, b string")
    got = {r.node: r.label for r in connected_min_label(pairs).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x"}


def test_top_ranked_zones(spark, sf001):
    top = G.run_top_ranked_zones(spark, sf001).collect()
    ranks = sorted((r.pagerank for r in G.run_zone_pagerank(spark, sf001).collect()), reverse=True)
    assert [r.pagerank for r in top] == pytest.approx(ranks[:5])
    assert all(r.Borough is not None for r in top)


def test_connected_min_label_long_chain_and_star(spark):
    import random
    rnd = random.Random(11)
    names = [f"n{i:03d}" for i in range(120)]
    order = names[:]
    rnd.shuffle(order)
    chain = list(zip(order[:60], order[1:60]))
    star = [(order[60], x) for x in order[61:]]
    pairs = spark.createDataFrame(chain + star, "a string, b string")
    got = {r.node: r.label for r in connected_min_label(pairs).collect()}
    assert all(got[x] == min(order[:60]) for x in order[:60])
    assert all(got[x] == min(order[60:]) for x in order[60:])


def test_global_positions_match_a_sort(spark):
    import random
    from pyspark.sql import functions as F
    from corvid.operators.ranking import global_positions
    rnd = random.Random(2)
    rows = [(i, rnd.choice([1, 1, 1, 2, 3])) for i in rnd.sample(range(10000), 900)]
    df = spark.createDataFrame(rows, "id long, g int")
    out = global_positions(df, [F.col("g"), F.col("id")], "pos", partitions=7).collect()
    want = {r: i for i, r in enumerate(sorted(rows, key=lambda t: (t[1], t[0])))}
    assert {(r.id, r.g): r.pos for r in out} == want
