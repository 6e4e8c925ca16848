"""Similar sets and dishes without allergens against comparing all pairs."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from corvid.operators import similarity
from corvid.operators.similarity import most_similar_sets
from corvid.plans import alternatives
from corvid.sources.tables import SCHEMAS
from oracle import assert_matches


@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_alternatives_match_sql(spark, which):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert assert_matches(alternatives.run_allergen_free_alternatives(spark, data_dir), data_dir,
                          alternatives.ALLERGEN_FREE_ALTERNATIVES_SQL)


@pytest.mark.parametrize("seed", [1, 2])
def test_similar_sets_match_comparing_all_pairs(spark, seed):
    compare_all_pairs(spark, seed)


def test_similar_sets_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK", 7)
    monkeypatch.setattr(similarity, "BLOCKS_IN_TASK", 5)
    compare_all_pairs(spark, 3)


def test_shared_elements_are_counted_in_parts(monkeypatch):
    sets = [[1, 2, 3], [2, 3], [3, 9], [4]]
    blocks = pa.StructArray.from_arrays([pa.array(range(4)), pa.array(sets)], ["id", "elements"])
    monkeypatch.setattr(similarity, "COUNTED", 2)
    sizes, elements = np.array([3, 1, 2]), pa.array([3, 2, 8, 4, 1, 3])
    assert similarity._Search(blocks, 1).shared(sizes, elements).tolist() == [[2, 0, 2], [2, 0, 1], [1, 0, 1], [0, 1, 0]]


def test_pairs_of_sets_are_not_shuffled(spark):
    # every query shares an element with every candidate
    sets = spark.range(1500).selectExpr("id", "id AS name", "array(-1L, id) AS elements")
    found = most_similar_sets(sets, sets, 2)
    assert found.count() == 3000
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert found.filter("query = candidate AND similarity = 1").count() == 1500


def compare_all_pairs(spark, seed):
    rng = random.Random(seed)
    # a few elements are in most sets, many in hardly any
    weights = [1 / (i + 1) for i in range(60)]

    def sets(prefix, n):
        return {f"{prefix}{i:03}": set(rng.choices(range(60), weights, k=rng.choice([0, 1, 3, 8, 40])))
                for i in range(n)}
    queries, candidates = sets("q", 120), sets("c", 150)
    queries["alone"] = {99}
    want = set()
    for q, a in queries.items():
        scores = sorted((-len(a & b) / len(a | b), c) for c, b in candidates.items() if a & b)
        want |= {(q, c, -s) for s, c in scores[:4]}
    rows = spark.createDataFrame([(i, sorted(s)) for i, s in queries.items()], "id string, elements array<int>")
    others = spark.createDataFrame([(i, i, sorted(s)) for i, s in candidates.items()],
                                   "id string, name string, elements array<int>")
    assert {tuple(r) for r in most_similar_sets(rows, others, 4).collect()} == want


def test_order_case_and_copies_do_not_matter(spark):
    # made-up dishes; boiled_egg and Milk rule a dish out
    dishes = [("a", "milk, rice, salt"), ("b", "Rice,salt"), ("c", "salt , RICE, rice"), ("d", "boiled_egg, rice"),
              ("e", None), ("f", ""), ("g", "Milk"), ("h", "salt, rice, milk, salt")]
    table = spark.createDataFrame([(f, i, None, None, None) for f, i in dishes], SCHEMAS["dishes"])
    got = sorted(tuple(r) for r in alternatives.allergen_free_alternatives(table).collect())
    assert got == [("a", 1, "b", 2 / 3), ("a", 2, "c", 2 / 3), ("d", 1, "b", 1 / 3), ("d", 2, "c", 1 / 3),
                   ("h", 1, "b", 2 / 3), ("h", 2, "c", 2 / 3)]
    assert alternatives.allergen_free_alternatives(table.limit(0)).count() == 0
