"""Principal components against NumPy, and classifiers that are saved, loaded
in another session and given raw dishes."""

import os
import subprocess
import sys
import textwrap

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

import corvid
from corvid.functions.stages import FunctionStage, Projection
from corvid.operators import components
from corvid.plans import allergen as A
from corvid.sources.tables import read_table


def sparse(spark, matrix):
    rows = [(np.flatnonzero(r).tolist(), r[r != 0].astype(float).tolist()) for r in matrix]
    return spark.createDataFrame(rows, "indices array<int>, values array<double>")


@pytest.mark.parametrize("size,rows", [(3, 40), (30, 60), (400, 300)])
def test_components_match_a_full_decomposition(spark, size, rows):
    rng = np.random.default_rng(size)
    x = rng.poisson(0.3, (rows, size)) * np.geomspace(20, 1, size)
    mean, found = components.principal_components(sparse(spark, x), size, 5)
    assert np.allclose(mean, x.mean(axis=0))
    value, vector = np.linalg.eigh(np.cov(x.T))
    want = vector[:, ::-1][:, :5]
    want = want * np.sign(want[np.abs(want).argmax(axis=0), np.arange(want.shape[1])])
    assert np.abs(found - want).max() < 1e-6


def test_components_of_a_large_vocabulary(spark):
    size = 100_000
    rng = np.random.default_rng(1)
    topic = [np.arange(i * 50, i * 50 + 50) for i in range(3)]
    rows = []
    for i in range(600):
        words = {int(w): 1.0 for w in rng.integers(1000, size, 20)}
        words |= {int(w): 6.0 - 2 * (i % 3) for w in topic[i % 3]}
        rows.append((sorted(words), [words[w] for w in sorted(words)]))
    table = spark.createDataFrame(rows, "indices array<int>, values array<double>")
    mean, found = components.principal_components(table, size, 2)
    assert found.shape == (size, 2) and np.allclose(found.T @ found, np.eye(2))
    assert (found[:150] ** 2).sum() > 1.99
    image = (components._products(table, found) - 600 * np.outer(mean, mean @ found)) / 599
    value = (found * image).sum(axis=0)
    assert np.abs(image - found * value).max() < 1e-8 * value[0]


def test_projection_of_dense_and_sparse_vectors(spark, scratch):
    rows = spark.createDataFrame([(Vectors.dense([1, 2, 0]),), (Vectors.sparse(3, {1: 2.0, 0: 1.0}),), (Vectors.sparse(3, {}),)], ["x"])
    stage = Projection("x", "y", np.array([[1.0, 0], [0, 1], [5, 5]]), np.array([0.5, 0]))
    PipelineModel([stage]).write().save(f"{scratch}/projection")
    for model in (stage, PipelineModel.load(f"{scratch}/projection")):
        assert [r.y.toArray().tolist() for r in model.transform(rows).collect()] == [[0.5, 2], [0.5, 2], [-0.5, 0]]


def test_function_stages_are_saved_by_name(spark, scratch):
    dishes = spark.createDataFrame([("Egg rice",)], "note string")
    PipelineModel([FunctionStage(A.tokenize, text="note")]).write().save(f"{scratch}/stage")
    assert PipelineModel.load(f"{scratch}/stage").transform(dishes).first().tokens == ["egg", "rice"]
    with pytest.raises(Exception, match="cannot be saved"):
        FunctionStage(lambda df: df).save(f"{scratch}/none")


def test_saved_classifiers_name_the_class_of_raw_dishes(spark, sf01, scratch):
    dishes = read_table(spark, sf01, "dishes")
    text, table = A.fit_dish_text(dishes), A.model_table(dishes)
    models = A.fit_allergen_models(table, text)
    A.save_classifiers(models, dishes, f"{scratch}/models")
    scored = {(r.model, r.filename): r.predicted for r in A.score_dishes(dishes, f"{scratch}/models").collect()}
    photos = dishes.filter("photo IS NOT NULL").count()
    assert len(scored) == 3 * photos
    names = [A.CONTAINS, A.NONE]
    for r in A.all_predictions(table, models).collect():
        assert scored[r.model, r.filename] == names[r.prediction]

    # another session, other rows around the dish, another order
    code = textwrap.dedent("""
        import sys
        from corvid.plans import allergen
        from corvid.session import local_session
        from corvid.sources.tables import read_table
        spark = local_session(2)
        dishes = read_table(spark, sys.argv[1], "dishes").filter("photo IS NOT NULL").orderBy("dish_name").limit(20)
        for r in allergen.score_dishes(dishes, sys.argv[2]).collect():
            print(r.model, r.filename, r.predicted, sep="|")
    """)
    root = os.path.dirname(os.path.dirname(corvid.__file__))
    out = subprocess.run([sys.executable, "-c", code, sf01, f"{scratch}/models"], capture_output=True, text=True,
                         env=os.environ | {"PYTHONPATH": root}, timeout=300, check=True).stdout
    rows = [line.split("|") for line in out.splitlines() if line.count("|") == 2]
    assert len(rows) == 60 and all(scored[m, f] == p for m, f, p in rows)


def test_dishes_without_text_or_photo(spark, sf01, scratch):
    dishes = read_table(spark, sf01, "dishes")
    A.allergen_classifier(dishes, f"{scratch}/models")
    photo = dishes.filter("photo IS NOT NULL").select("photo").limit(1)
    new = photo.select(F.lit("a").alias("filename"), F.lit(None).cast("string").alias("ingredients"), "photo")
    new = new.unionByName(new.withColumn("filename", F.lit("b")).withColumn("ingredients", F.lit("")))
    new = new.unionByName(new.limit(1).withColumn("photo", F.when(F.lit(False), F.col("photo"))))
    got = {}
    for r in A.score_dishes(new, f"{scratch}/models").collect():
        got.setdefault(r.model, []).append(r.predicted)
    assert all(len(v) == 2 and len(set(v)) == 1 for v in got.values()) and set(got) == set(A.MODELS)
