import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corvid.functions import images as IM
from corvid.plans import allergen as A
from corvid.sources.tables import SCHEMAS, read_table

PYTHON_RE = re.compile(r"\b(?:" + "|".join(A.ALLERGEN_TERMS) + r")(?:\b|[_,])")


def _dishes(spark, texts):
    base = {c.name: None for c in SCHEMAS["dishes"]}
    rows = [{**base, "filename": f"f{i}", "dish_name": "d", "ingredients": t,
             "benchmark_a": "train"} for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMAS["dishes"])


def test_keyword_label_word_rules(spark):
    hits = ["egg,rice", "egg_yolk", "coconut milk", "soy-sauce"]
    misses = ["eggs", "boiled_egg", "Milk", "almond", "chickpeas", "éegg"]
    got = {r.filename: r.allergens for r in A.keyword_label(_dishes(spark, hits + misses + [None])).collect()}
    assert [got[f"f{i}"] for i in range(4)] == [A.CONTAINS] * 4
    assert [got[f"f{i}"] for i in range(4, 10)] == [A.NONE] * 6
    assert got["f10"] is None


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_labels_match_python_regex(spark, which):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    dishes = read_table(spark, data_dir, "dishes")
    rows = {r.filename: r for r in dishes.collect()}
    for r in A.run_keyword_label(spark, data_dir).collect():
        text = rows[r.filename].ingredients
        want = None if text is None else (A.CONTAINS if PYTHON_RE.search(text) else A.NONE)
        assert r.allergens == want
        assert r.split == rows[r.filename].benchmark_a
    bal = A.run_class_balance(spark, data_dir).agg(F.sum("dishes")).first()[0]
    assert bal == len(rows)


def test_encode_labels_alphabetical(spark, sf01):
    out = A.run_encode_labels(spark, sf01).collect()
    codes = {r.allergens: r.label_code for r in out if r.split == "train"}
    assert codes.get(A.CONTAINS, 0) == 0 and codes.get(A.NONE, 1) == 1


def test_token_counts_brute_force(spark, sf01):
    dishes = read_table(spark, sf01, "dishes").collect()
    rows = [d for d in dishes if d.ingredients is not None and d.benchmark_a in ("train", "test")]
    def tok(t):
        return re.findall(r"\w{2,}", t.lower())
    vocab = {w for d in rows if d.benchmark_a == "train" for w in tok(d.ingredients)}
    want = {}
    for d in rows:
        for w in tok(d.ingredients):
            if w in vocab:
                want[(d.filename, w)] = want.get((d.filename, w), 0) + 1
    got = {(r.filename, r.token): r["count"] for r in A.run_token_counts(spark, sf01).collect()}
    assert got == want


def test_pca_matches_numpy(spark, sf01):
    counts = A.run_token_counts(spark, sf01).collect()
    dishes = [d for d in read_table(spark, sf01, "dishes").collect()
              if d.ingredients is not None and d.benchmark_a in ("train", "test")]
    vocab = sorted({r.token for r in counts})
    idx = {w: i for i, w in enumerate(vocab)}
    X = {d.filename: np.zeros(len(vocab)) for d in dishes}
    for r in counts:
        X[r.filename][idx[r.token]] = r["count"]
    train = np.array([X[d.filename] for d in dishes if d.benchmark_a == "train"])
    mu = train.mean(axis=0)
    cov = np.cov(train, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:15]
    comps = vecs[:, order]
    for j in range(comps.shape[1]):
        if comps[np.abs(comps[:, j]).argmax(), j] < 0:
            comps[:, j] *= -1
    got = {(r.filename, r.component): r.value for r in A.run_pca_project(spark, sf01).collect()}
    gaps = np.diff(vals[np.argsort(vals)[::-1]][:16])
    for f, vec in X.items():
        proj = (vec - mu) @ comps
        for j in range(15):
            if j < 14 and abs(gaps[j]) < 1e-6 or (j > 0 and abs(gaps[j - 1]) < 1e-6):
                continue
            assert got[(f, j + 1)] == pytest.approx(proj[j], rel=1e-6, abs=1e-8)


def test_image_kernels_against_numpy(spark, sf01):
    dishes = read_table(spark, sf01, "dishes")
    photos = {r.filename: r.photo for r in dishes.collect() if r.photo is not None}
    for r in A.run_to_grayscale(spark, sf01).collect():
        p = photos[r.filename]
        img = np.frombuffer(p.data, np.uint8).reshape(p.height, p.width, p.nChannels).astype(float)
        want = (0.2125 * img[:, :, 2] + 0.7154 * img[:, :, 1] + 0.0721 * img[:, :, 0]) / 255
        assert np.allclose(np.array(r.gray), want.ravel())
    for r in A.run_pad_to_square(spark, sf01).collect():
        p = photos[r.filename]
        img = np.frombuffer(p.data, np.uint8).reshape(p.height, p.width, p.nChannels)
        out = np.frombuffer(r.data, np.uint8).reshape(r.height, r.width, r.nChannels)
        assert r.height == max(p.height, p.width)
        assert (out[:p.height, :p.width] == img).all() and out.sum() == img.sum()
    glcm = A.run_glcm_features(spark, sf01).collect()
    assert len(glcm) == sum(1 for p in photos.values() if p.width > 5)
    for r in glcm[:5]:
        p = photos[r.filename]
        img = np.frombuffer(p.data, np.uint8).reshape(p.height, p.width, p.nChannels).astype(float)
        g = ((0.2125 * img[:, :, 2] + 0.7154 * img[:, :, 1] + 0.0721 * img[:, :, 0]) / 255 * 255)
        lv = g.astype(np.uint8)
        P = np.zeros((256, 256))
        for a, b in zip(lv[:, :-5].ravel(), lv[:, 5:].ravel()):
            P[a, b] += 1
            P[b, a] += 1
        P /= P.sum()
        i, j = np.indices(P.shape)
        assert r.dissimilarity == pytest.approx((P * np.abs(i - j)).sum())
        mi = (P * i).sum()
        si = np.sqrt((P * (i - mi) ** 2).sum())
        assert r.correlation == pytest.approx((P * (i - mi) * (j - mi)).sum() / si ** 2)


def test_pad_two_by_three(spark):
    img = np.arange(18, dtype=np.uint8).reshape(2, 3, 3)
    out = IM.pad_square(img)
    assert out.shape == (3, 3, 3) and (out[2] == 0).all() and (out[:2] == img).all()


def test_classifiers_on_dishes(spark, sf01, scratch):
    metrics = A.allergen_classifier(read_table(spark, sf01, "dishes"), model_dir=scratch)
    rows = metrics.collect()
    assert {r.model for r in rows} == set(A.MODELS)
    table = A.model_table(read_table(spark, sf01, "dishes"))
    train = table.filter("split = 'train'")
    n_train = train.count()
    major = train.groupBy("label_code").count().agg(F.max("count")).first()[0] / n_train
    for r in rows:
        if r.split == "train":
            assert r.n == n_train
            assert r.accuracy >= major - 0.02
        recalls = [x for x in (r.recall_allergen, r.recall_none) if x is not None]
        assert min(recalls) - 1e-9 <= r.accuracy <= max(recalls) + 1e-9
    from pyspark.ml import PipelineModel
    again = PipelineModel.load(os.path.join(scratch, "logistic"))
    assert again.transform(A._texture_vector(table)).count() == table.count()
    cm = A.run_allergen_confusion_matrix(spark, sf01).collect()
    assert len(cm) == 4 * len({(r.model, r.split) for r in rows})


def test_image_scan_and_stages(spark, scratch):
    from corvid.functions.stages import FunctionStage
    from corvid.sources.images import attach_attributes, read_images
    from pyspark.ml import Pipeline
    # a made-up 3 x 4 picture written as PNG by Spark's own encoder is not
    # available, so write the raw bytes of a tiny BMP by hand
    import struct
    w, h = 4, 3
    row = bytes([10, 20, 30] * w)
    pad = (4 - len(row) % 4) % 4
    pixels = (row + b"\0" * pad) * h
    header = b"BM" + struct.pack("<IHHI", 54 + len(pixels), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, w, h, 1, 24, 0, len(pixels), 2835, 2835, 0, 0)
    path = os.path.join(scratch, "img")
    os.makedirs(path)
    with open(os.path.join(path, "a.bmp"), "wb") as f:
        f.write(header + info + pixels)
    imgs = read_images(spark, path, "*.bmp")
    row0 = imgs.first()
    assert row0.filename == "a.bmp" and (row0.photo.height, row0.photo.width) == (3, 4)
    labels = spark.createDataFrame([("a.bmp", "train")], "filename string, split string")
    joined = attach_attributes(imgs, labels)
    stage = FunctionStage(lambda df: df.withColumn("t", IM.to_tensor_udf("photo")))
    out = Pipeline(stages=[stage]).fit(joined).transform(joined).first()
    assert len(out.t) == 3 * 3 * 4 and out.split == "train"
    assert out.t[0] == pytest.approx(30 / 255)
    resized = joined.select(IM.resize_image_udf((8, 8))("photo").alias("r")).first().r
    assert len(resized) == 8 * 8 * 3


def test_texture_kernels_against_direct_formulas():
    rng = np.random.default_rng(4)
    img = rng.random((9, 9))
    k = rng.random((5, 5))
    padded = np.pad(img, 2, mode="symmetric")
    response = np.array([[(padded[i:i + 5, j:j + 5] * k[::-1, ::-1]).sum() for j in range(9)]
                         for i in range(9)])
    assert (IM.mean_response_weights(k, 9) * img).sum() == pytest.approx(response.mean())
    kern = IM.gabor_filter(1.0, 0.0, 10.0)
    assert kern.shape == (61, 61) and np.allclose(kern, kern[::-1, ::-1])
    # a quarter turn of the wave turns the filter
    assert np.allclose(IM.gabor_filter(0.1, 0.0, 3.0).T, IM.gabor_filter(0.1, np.pi / 2, 3.0))
    photo = (rng.random((20, 14, 3)) * 255).astype(np.uint8)
    feats = IM.texture_vector(photo)
    assert len(feats) == 6
    sq = IM.resize_bilinear(IM.pad_square(IM.to_rgb(photo)), (200, 200))
    g = np.clip(IM.gray(sq), 0, 1)
    assert feats[4:] == pytest.approx(list(IM.glcm_stats((g * 255).astype(np.uint8))))
    # on a constant image every pixel of the response is the kernel sum
    assert IM.mean_response_weights(kern, 30).sum() == pytest.approx(kern.sum())


def test_codes_turn_back_into_labels(spark, sf01):
    labelled = A.keyword_label(read_table(spark, sf01, "dishes"))
    indexer = A.fit_label_codes(labelled.filter("allergens IS NOT NULL AND split = 'train'"))
    out = A.decode_labels(A.encode_labels(labelled, indexer), indexer)
    assert out.count() > 0 and out.filter("NOT label_name <=> allergens").isEmpty()
    odd = A.decode_labels(spark.createDataFrame([(None,), (7,)], "label_code int"), indexer)
    assert [r.label_name for r in odd.collect()] == [None, None]


def test_combining_marks_end_words(spark):
    dishes = _dishes(spark, ["egg\u0301 rice"])
    assert A.keyword_label(dishes).first().allergens == A.CONTAINS
    assert {r.token for r in A.token_counts(dishes).collect()} == {"egg", "rice"}


def test_forest_votes_and_ignores_partitioning(spark, sf01):
    dishes = read_table(spark, sf01, "dishes")
    text, table = A.fit_dish_text(dishes), A.model_table(dishes)
    scored = []
    for rows in (table, table.repartition(5, "dish_name")):
        out = A.fit_allergen_models(rows, text, ["random_forest"])["random_forest"].transform(A._texture_vector(rows))
        scored.append({r.filename: r for r in out.collect()})
    for r in scored[0].values():
        votes = sum(r[f"__tree{i}"] for i in range(25))
        assert r.prediction == float(votes > 12.5)
    assert {k: r.prediction for k, r in scored[0].items()} == {k: r.prediction for k, r in scored[1].items()}
