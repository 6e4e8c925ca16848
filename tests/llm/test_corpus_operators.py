"""Corpus operators against brute-force versions, on small made-up rows that
include nulls, empty texts, repeats and clashing column names."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corvid.llm import (centroids, decontamination, embedding_duplicates, lexical_search, license_scan,
                        near_duplicates, packing, personal_data, quality, repeated_text, sharding, token_files,
                        url_filter)

SCHEMA = "doc_id long, text string, pos string, n_chars long"
PASSAGE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    base = prose(60)
    rows = [(1, base), (2, base), (3, base + " one more"), (4, None), (5, ""), (6, "!?"),
            (7, f"{prose(20)} {PASSAGE} {prose(5)}"), (8, "Mail me: a.b@example.org, +1 (555) 123-4567. MIT License"),
            (9, prose(3000)), (10, "é À la carte"), (11, prose(40)), (11, prose(40))]
    return spark.createDataFrame([(i, t, "x", len(t or "")) for i, t in rows], SCHEMA)


def test_decontamination_finds_whole_windows_only(spark, docs):
    items = [(1, PASSAGE), (2, "mit license"), (3, None), (4, ""), (5, "alpha beta gamma")]
    found = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert got[7] == (37, 12, [1, 5]) and got[8][1:] == (2, [2])
    assert got[4] == got[5] == got[6] == (0, 0, [])
    assert all(v[1] == 0 for k, v in got.items() if k not in (7, 8))


def test_edited_copies_of_every_item_are_near(spark):
    items = {1: "a b c d e f g h i j", 2: "k l m k n o p q r k s t", 3: "u v w"}
    texts = ["x a b c d e new f g h i j", "a b c d changed f g h i j", "k l m k n o new p q r k s t", "u new v w",
             "k new k l m k n o p q r left k s t k", "j i h g f e d c b a", "a x x x x x x x x x x x b x x x x j", "u x x x x w"]
    found = decontamination.find_contamination(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(list(items.items()), "item_id long, text string"))
    got = {r.doc_id: r.near_items for r in found.collect()}
    assert [got[i] for i in range(8)] == [[1], [1], [2], [3], [2], [], [], []]


def test_only_contaminated_texts_are_dropped(spark):
    rows = [(None, PASSAGE), (None, "clean"), (None, None), (1, PASSAGE), (1, "clean"), (2, "clean"), (2, "clean")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = decontamination.drop_contaminated(documents, spark.createDataFrame([(1, PASSAGE)], "item_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter(r for r in rows if r[1] != PASSAGE)


def test_near_copies_share_a_group(docs):
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    got = {r.doc_id: r.group_id for r in rows}
    assert len(rows) == 12 and len(got) == 11  # two texts have the id 11
    assert got[1] == got[2] == got[3] == 1
    assert all(got[i] == i for i in range(4, 12))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, *range(4, 12), 11]


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(5)
    one, two, three = (" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(80)) for _ in range(3))
    rows = [(None, one), (None, one), (None, one + " more"), (None, None), (None, None), (None, "clean"),
            (7, two), (7, three), (8, two + " more"), (8, two + " more"), (9, None), (9, "")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id int, text string"))
    got = Counter(map(tuple, kept.collect()))
    first = [(None, one), (None, one + " more")]
    assert sum(got.pop(r, 0) for r in first) == 1
    assert got == Counter([(None, None), (None, "clean"), (7, two), (7, three), (9, None), (9, "")])


def test_single_edits_of_a_frequent_text_are_found(spark):
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    frequent = prose(300)
    texts = [frequent] * 1000 + [f"{frequent} {prose(55)}" for _ in range(300)] + [prose(100) for _ in range(1700)]
    rows = near_duplicates.near_duplicate_groups(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    groups = {r.doc_id: r.group_id for r in rows}
    assert sum(groups[i] != 0 for i in range(1300)) <= 3
    assert all(groups[i] == i for i in range(1300, 3000))


def test_license_names_and_places(docs):
    got = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert (got[8].n_base, got[8].labels, got[8].score) == (1, "mit", 1.0)
    assert got[8].first_word == words("Mail me: a.b@example.org, +1 (555) 123-4567. MIT License").index("mit")
    assert got[4].n_base == 0 and got[4].first_word is None


def test_license_names_match_a_plain_search(spark):
    rng = random.Random(7)
    parts = "gnu general public license apache mit cc by x".split()
    texts = [" ".join(rng.choices(parts, k=rng.choice([1, 4, 60]))) for _ in range(200)]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r.doc_id: r for r in found.collect()}
    for i, text in enumerate(texts):
        w = text.split()
        places = [(at, label) for name, label in license_scan.NAMES.items() for at in range(len(w))
                  if w[at:at + len(name.split())] == name.split()]
        starts = [at for at, _ in places]
        assert (got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) == (
            len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({p[1] for p in places})))


def test_license_notices_need_their_own_words_in_place(spark):
    notice = next(t for t, label in license_scan.NOTICES.items() if label == "bsd")
    w = notice.split()
    edited = w[:6] + ["altered"] + w[7:14] + ["and", "so", "on"] + w[14:]
    texts = ["redistribution and " * 15, "free of charge " * 12, "x " * 40 + notice, " ".join(edited),
             " ".join(w[i] + " filler" * 12 for i in range(len(w))), " ".join(reversed(w))]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.labels for r in found.orderBy("doc_id").collect()] == ["", "", "bsd", "bsd", "", ""]


def test_lookup_table_is_even_and_stable(docs):
    table, fewer = sharding.lookup_table(), sharding.lookup_table(sharding.SHARDS[:-1])
    counts = Counter(table)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert sum(a != b for a, b in zip(table, fewer)) / len(table) < 0.03
    assert sharding.assign_shards(docs).count() == docs.count()


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    x = np.repeat(rng.normal(size=(40, 8)), 5, axis=0) + rng.normal(size=(200, 8)) * 0.15
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8)]
    got = {r.vec_id: r for r in embedding_duplicates.link_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), n_pivots=7, block=30).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    label = np.arange(200)
    for _ in range(200):
        label = np.where(linked, label, 200).min(axis=1)
    assert [got[i].n_links for i in range(200)] == (linked.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(200)] == label.tolist()
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in (200, 201, 202))


def test_url_rules(spark):
    urls = ["http://A.ORG", None, "x://b.org/x", "x://EXAMPLE.org/en/1?a", "no scheme", "x://cheap-pills.net/", "x://a.com/de/"]
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert list(map(got.get, range(7))) == [
        (None, "allow"), (None, "allow"), ("org/", "allow"), ("example.org/en/1", "block"), (None, "allow"),
        (None, "block"), ("com/de/", "block")]


def test_packing_places_every_piece_once():
    rng = random.Random(3)
    sizes = Counter(rng.randint(1, 4096) for _ in range(500))
    placed = Counter()
    for pattern, n in packing.pack_sizes(sizes).items():
        assert sum(a * b for a, b in pattern) <= 4096
        for length, each in pattern:
            placed[length] += n * each
    assert placed == sizes
    assert sum(packing.pack_sizes({2048: 4, 1024: 8, 4096: 1}).values()) == 5


def test_packed_and_written_ids_match_the_tokenizer(spark, docs, scratch):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = Counter((r.doc_id, r.text or "") for r in docs.collect())
    path = os.path.join(folder, "word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path).toPandas().sort_values(["sequence_id", "offset"])
    assert (pieces.offset == pieces.groupby("sequence_id").length.cumsum() - pieces.length).all()
    one = Tokenizer.from_file(path)
    assert pieces.length.sum() == sum(len(one.encode(t, add_special_tokens=False).ids) + 1 for _, t in texts.elements())

    path = os.path.join(folder, "byte_bpe_50k.json")
    token_files.write_token_files(docs, f"{scratch}/tokens", path, end_id=2)
    rows = token_files.read_token_files(spark, f"{scratch}/tokens").collect()
    one = Tokenizer.from_file(path)
    want = Counter((i, tuple(one.encode(t, add_special_tokens=False).ids + [2])) for i, t in texts.elements())
    assert Counter((r.doc_id, tuple(r.ids)) for r in rows) == want
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows)


def test_personal_data_spans_and_masks(docs):
    # numbers made up for the test; the card and account pass their check sums
    text = "IBAN GB82 WEST 1234 5698 7654 32, card 4111 1111 1111 1111, ip 10.0.0.1 or 10.0.0.256"
    assert [s[2] for s in personal_data.find_spans(text) if s[2] != "phone"] == ["iban", "card", "ip"]
    got = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert got[8] == "Mail me: <EMAIL>, <PHONE>. MIT License" and got[4] is None and got[5] == ""


def test_classifier_on_held_out_labels(spark, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    held = "pmod(xxhash64(doc_id, 1), 4) = 0"
    models = quality.fit_models(documents, labels.filter(f"NOT {held}"))
    rows = quality.score_documents(documents, models).join(labels.filter(held), "doc_id").collect()
    right = sum(r.rejected == (r.quality == 0 or r.toxic == 1) for r in rows)
    assert right / len(rows) > 0.9


REPORTS = [decontamination.contamination_report, near_duplicates.near_duplicate_report, license_scan.license_report,
           sharding.shard_corpus, embedding_duplicates.embedding_report, url_filter.url_report, packing.pack_corpus,
           personal_data.personal_data_report, token_files.corpus_token_files, quality.quality_report,
           lexical_search.search_report, centroids.cluster_report, repeated_text.repeat_report, corpus_pipeline.run]


def test_reports_on_empty_tables(spark, sf001, scratch):
    for table in ("documents", "labels", "benchmark", "embeddings", "pages"):
        spark.read.parquet(f"{sf001}/{table}.parquet").limit(0).write.parquet(f"{scratch}/{table}.parquet")
    for report in REPORTS:
        found = report(spark, scratch)
        assert found.columns and found.count() == 0, report


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_contamination(none, items).count() == 0
    assert decontamination.find_contamination(docs, items).count() == 12
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert license_scan.scan_licenses(none).count() == 0
    assert packing.pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0


def test_embeddings_are_stored_once_however_many_blocks_meet(spark, monkeypatch):
    tables, store = {}, embedding_duplicates.stored
    monkeypatch.setattr(embedding_duplicates, "stored",
                        lambda df, name: tables.setdefault(name, store(df, name)))
    vectors = np.random.default_rng(5).normal(size=(200, 16))
    embedding_duplicates.link_embeddings(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"), n_pivots=4, block=20)
    kept = tables["vector-blocks"].select(F.explode("ids").alias("vec_id"))
    assert kept.count() == kept.distinct().count() == 200
