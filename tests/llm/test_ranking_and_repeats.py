"""Lexical search, centroid clusters and repeated text against brute-force
versions, on small made-up rows that include nulls, ties and repeats."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from corvid.llm import centroids, lexical_search, repeated_text

SCHEMA = "doc_id long, text string, score long, start string"


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def frame(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA)


def ranked(rows, queries, best):
    docs = [(i, Counter(terms(t)), len(terms(t))) for i, t in rows]
    number, total = sum(n > 0 for *_, n in docs), sum(n for *_, n in docs)
    holding = Counter(w for _, c, _ in docs for w in c)
    out = []
    for item, text in queries:
        scores = []
        for i, c, n in docs:
            damping = 25 + 75 * n * number // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[w] + 1)))
                        * (10 ** 9 * c[w] // (1000 * c[w] + 8 * damping)) for w in terms(text) if c[w])
            if score > 0:
                scores.append((-score, math.inf if i is None else i))
        out += [(item, k + 1, None if i == math.inf else i, -s) for k, (s, i) in enumerate(sorted(scores)[:best])]
    return Counter(out)


def test_search_ranks_as_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SLICE", 16)
    rng = random.Random(6)
    word = lambda: f"w{int(rng.paretovariate(0.7)) % 400}"
    rows = [(i, " ".join(word() for _ in range(rng.choice([1, 3, 30, 400])))) for i in range(150)]
    rows += [(i, "Same text, w5 w9") for i in range(150, 190)]  # more ties than a query keeps
    rows += [(None, "same w9"), (7, "w9 w9 É"), (7, "w9 w9 É"), (300, None), (301, ""), (302, "!?")]
    queries = [(1, "w1 w2 w3 w3"), (2, "SAME w9 é É"), (3, None), (4, ""), (5, "nowhere"), (6, " ".join(t for _, t in rows[:9]))]
    found = lexical_search.search(frame(spark, rows).repartition(3), spark.createDataFrame(
        queries + queries[:1], "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == ranked(rows, queries, 10)


def test_search_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_CHARACTERS", 5)
    rows, queries = [(1, "a b"), (2, "b c c"), (3, "c")], [("x", "a c"), ("y", "b b"), ("z", "c d e")]
    found = lexical_search.search(frame(spark, rows), spark.createDataFrame(queries, "item_id string, text string"), 2)
    assert Counter(map(tuple, found.collect())) == ranked(rows, queries, 2)


def test_search_without_rows(spark):
    items = "item_id long, text string"
    assert lexical_search.search(frame(spark, []), spark.createDataFrame([(1, "a")], items)).count() == 0
    assert lexical_search.search(frame(spark, [(1, "a")]), spark.createDataFrame([], items)).count() == 0
    assert lexical_search.search(frame(spark, [(1, None)]), spark.createDataFrame([(1, "a")], items)).count() == 0


def clustered(points, k, rounds, seed):
    order = sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    x = np.array([points[i] for i in order])
    c = x[:k].copy()
    for step in range(rounds + 1):
        far = ((x[:, None] - c) ** 2).sum(axis=2)
        near = far.argmin(axis=1)
        if step < rounds:
            for j in set(near.tolist()):
                c[j] = [int(s) // int((near == j).sum()) for s in x[near == j].sum(axis=0)]
    return {i: (int(a), int(f[a])) for i, a, f in zip(order, near, far)}, c


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_clusters_match_comparing_every_centroid(spark, spread):
    rng = np.random.default_rng(8)
    middle = rng.normal(size=(5, 64))
    x = middle[rng.integers(5, size=120)] + spread * rng.normal(size=(120, 64))
    x[50:60] = x[50]
    odd = [(200, None), (201, [1.0] * 63), (202, [None] + [1.0] * 63), (203, [float("nan")] * 64),
           (204, [float("inf")] + [0.0] * 63), (205, [1e200] + [0.0] * 63)]
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)] + [(*r, "x") for r in odd],
                                 "vec_id long, embedding array<double>, cluster string")
    got = centroids.cluster_vectors(rows, clusters=6, rounds=5).collect()
    want, c = clustered({i: np.floor(1024 * v).astype(np.int64) for i, v in enumerate(x)}, 6, 5, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want and len(got) == 120
    for r in got:
        assert r.cluster_inertia == sum(d for a, d in want.values() if a == r.cluster)
        assert r.inertia == sum(d for _, d in want.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, c[r.cluster])).encode()).hexdigest()


def test_few_vectors_and_none(spark):
    rows = [(1, [0.5] * 64), (1, [0.5] * 64), (None, [2.0] * 64)]
    schema = "vec_id long, embedding array<float>"
    got = centroids.cluster_vectors(spark.createDataFrame(rows, schema)).collect()
    assert Counter((r.vec_id, r.distance) for r in got) == {(1, 0): 2, (None, 0): 1}
    assert centroids.cluster_vectors(spark.createDataFrame(rows, schema).limit(0)).count() == 0


def repeats(rows):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[s:s + 200] for _, t in texts for s in range(len(t) - 199))
    out = Counter()
    for i, t in texts:
        cover = np.zeros(len(t), bool)
        for s in range(len(t) - 199):
            cover[s:s + 200] |= seen[t[s:s + 200]] > 1
        edges = np.flatnonzero(np.diff(np.concatenate([[0], cover, [0]])))
        kept = bytes(b for b, c in zip(t, cover) if not c)
        out[i, len(t), tuple(map(tuple, edges.reshape(-1, 2).tolist())), hashlib.sha256(kept).hexdigest()] += 1
    return out


@pytest.mark.parametrize("crowd", [16, 2])
def test_repeats_match_comparing_all_windows(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    rng = random.Random(9)
    prose = lambda n: " ".join(rng.choice(["là", "on", "der", "stone", "ing", "a"]) for _ in range(n))
    quote, base = prose(80), prose(300)
    rows = [(i, prose(30) + quote + prose(40)) for i in range(12)]
    rows += [(20 + i, base[:100 * i] + "new" + base[100 * i + 1:]) for i in range(5)]
    rows += [(30, base), (30, base), (None, base), (31, None), (32, ""), (33, "short"), (33, "short")]
    rows += [(34, "z" * 500), (35, "ab" * 300), (36, base[:199]), (37, base[:200]), (38, prose(5000)),
             (39, prose(20) + (line := prose(60)) + "\n" + line), (40, quote[5:203]), (41, quote[5:207])]
    found = repeated_text.find_repeats(frame(spark, rows).repartition(3)).collect()
    got = Counter((r.doc_id, r.n_bytes, tuple(map(tuple, r.repeats)), r.kept_sha256) for r in found)
    assert got == repeats(rows)


def test_repeats_without_rows(spark):
    assert repeated_text.find_repeats(frame(spark, [])).count() == 0
    assert [len(r.repeats) for r in repeated_text.find_repeats(frame(spark, [(1, None), (2, "a")])).collect()] == [0, 0]
