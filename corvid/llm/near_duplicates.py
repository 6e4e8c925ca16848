"""Groups near copies of documents by weighted MinHash.

1. A document is the multiset of its five-word shingles, weighted by TF-IDF.
   Document frequencies come from the whole corpus, counted in a table of
   fixed size, so a shingle's weight reflects the share of documents it is in.
2. Improved consistent weighted sampling draws one shingle per sample, such
   that two documents agree on a sample with a probability equal to their
   weighted Jaccard similarity.  Bands of samples that agree make candidates.
3. Candidates are verified by the weighted Jaccard similarity of their whole
   shingle multisets.

A document is known by its id and its text, so rows that share an id, or have
none, are told apart.  Equal texts are set aside first, one of each standing
for all.  In every bucket of a band all members are compared with one hub, and
only members that are still in different groups afterwards are compared with
one another, in blocks of bounded size from which only their connections come out.  A group of near
copies thus costs about as many comparisons as it has members, and no link
between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.tables import read, stored
from corvid.llm.words import mix, shingle_hashes, text_blocks, word_hashes
from corvid.operators.iterative import connected_min_label

#: Words of a shingle and least similarity of near copies.
SHINGLE, SIMILARITY = 5, 0.8

#: Bands, and samples that must agree in a band.  At a similarity of 0.8 two
#: documents share a band with a probability of 99.5 %, at 0.2 of 1.6 %.
BANDS, ROWS = 10, 4

#: Entries of the table that document frequencies are counted in.
FREQUENCY_TABLE = 1 << 18

#: Least weight of a shingle that stands in every document, against 1 for one
#: in a single document.  It is high, lest a few edits outweigh the text that a
#: large group shares.  Samples are drawn with the weights that verification
#: uses, so the bands find frequent texts as surely as rare ones.
LEAST_WEIGHT = 0.8

#: Documents on each side of a block of comparisons.
BLOCK = 512

_DRAWS = 1 << 16


def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables of random numbers: two of Gamma(2, 1), one of them as its
    logarithm, and one uniform."""
    rng = np.random.default_rng(20240229)
    return (rng.gamma(2, 1, _DRAWS).astype(np.float32), np.log(rng.gamma(2, 1, _DRAWS)).astype(np.float32),
            rng.random(_DRAWS, np.float32))


def document_frequency(documents: DataFrame) -> tuple[np.ndarray, int]:
    """Documents per table entry, over all shingles of all documents, and the
    number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, n = np.zeros(FREQUENCY_TABLE, np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for _, data, bounds in text_blocks(batch.column(0)):
                hashes, per_row = shingle_hashes(*word_hashes(data, bounds), SHINGLE)
                entry = (hashes & np.uint64(FREQUENCY_TABLE - 1)).astype(np.int64)
                row = np.repeat(np.arange(len(per_row)), per_row)
                table += np.bincount(np.unique(row * FREQUENCY_TABLE + entry) % FREQUENCY_TABLE,
                                     minlength=FREQUENCY_TABLE)
        used = np.flatnonzero(table)
        yield pa.record_batch([pa.array(np.append(used, -1)), pa.array(np.append(table[used], n))],
                              ["entry", "n"])

    counted = documents.select("text").mapInArrow(count, "entry long, n long").groupBy("entry").agg(
        F.sum("n").alias("n")).toPandas()  # at most one row per table entry
    table = np.zeros(FREQUENCY_TABLE, np.int64)
    real = counted[counted.entry >= 0]
    table[real.entry] = real.n
    return table, int(counted[counted.entry < 0].n.sum())


def inverse_frequency(table: np.ndarray, n: int) -> np.ndarray:
    """Scaled inverse document frequency of every table entry: 1 for a rare
    shingle, 0 for one in every document.  What an entry holds on average is
    chance, not frequency, and is taken off."""
    frequent = np.maximum(table - np.median(table) - 4 * np.sqrt(np.median(table)), 1)
    return np.clip(1 - np.log(frequent) / np.log(max(n, 2)), 0, 1).astype(np.float32)


def _sample(hashes: np.ndarray, weight: np.ndarray, first: np.ndarray, draws: tuple) -> np.ndarray:
    """Consistent weighted samples of every row: ``BANDS * ROWS`` hashes."""
    gamma, log_gamma, uniform = draws
    log_weight = np.log(weight)
    out = np.empty((BANDS * ROWS, len(first)), np.uint64)
    rows = np.diff(np.append(first, len(hashes)))
    for k in range(len(out)):
        h = hashes * np.uint64(2 * k + 0x9E3779B97F4A7C15)
        r = gamma[h >> np.uint64(48)]
        shift = uniform[(h >> np.uint64(32)) & np.uint64(_DRAWS - 1)]
        step = np.floor(log_weight / r + shift)
        value = log_gamma[(h >> np.uint64(16)) & np.uint64(_DRAWS - 1)] - r * (step - shift + 1)
        least = np.minimum.reduceat(value, first)
        hit = np.flatnonzero(value == np.repeat(least, rows))
        hit = hit[np.searchsorted(hit, first)]
        out[k] = mix(hashes[hit] + step[hit].astype(np.int64).view(np.uint64))
    return out


def signatures(documents: DataFrame, idf: np.ndarray) -> DataFrame:
    """Per document row: ``doc_id``, ``version`` (``xxhash64`` of the text),
    ``copy`` (a hash that equal word sequences share), ``bands`` and
    ``shingles`` (their sorted 32-bit hashes).

    A text without words has no bands; it equals the very same text only, and
    a null text equals nothing.
    """
    schema = "doc_id long, version long, copy long, bands array<long>, shingles binary"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draws = _draws()
        salts = mix(np.arange(BANDS * ROWS, dtype=np.uint64) + np.uint64(1))[:, None]
        for batch in batches:
            for row, data, bounds in text_blocks(batch.column(1)):
                words, counts = word_hashes(data, bounds)
                hashes, n = shingle_hashes(words, counts, SHINGLE)
                some = np.flatnonzero(n)
                ends, word_ends = np.cumsum(n), np.cumsum(counts)
                names, versions, texts = (batch.column(i).slice(row, len(n)) for i in (0, 2, 3))
                copy = texts.to_numpy(zero_copy_only=False).copy()
                bands: list = [None] * len(n)
                vectors: list = [None] * len(n)
                if len(some):
                    # distinct shingles of each row with their number
                    owner = np.repeat(np.arange(len(n)), n)
                    order = np.lexsort((hashes, owner))
                    h, o = hashes[order], owner[order]
                    new = np.append(True, (h[1:] != h[:-1]) | (o[1:] != o[:-1]))
                    at = np.flatnonzero(new)
                    times = np.diff(np.append(at, len(h)))
                    entry = (h[at] & np.uint64(FREQUENCY_TABLE - 1)).astype(np.int64)
                    weight = times * (LEAST_WEIGHT + (1 - LEAST_WEIGHT) * idf[entry])
                    first = np.searchsorted(o[at], some)
                    samples = _sample(h[at], weight.astype(np.float32), first, draws)
                    keys = (samples * (salts | np.uint64(1))).reshape(BANDS, ROWS, -1).sum(axis=1, dtype=np.uint64)
                    keys = mix(keys + salts[:BANDS]).view(np.int64).T
                    sequence = np.add.reduceat(
                        mix(words + np.arange(len(words), dtype=np.uint64)
                            - np.repeat(word_ends - counts, counts).astype(np.uint64)),
                        (word_ends - counts)[some])
                    for i, k in enumerate(some):
                        bands[k] = keys[i]
                        vectors[k] = np.sort(hashes[ends[k] - n[k]:ends[k]].astype(np.uint32)).tobytes()
                    copy[some] = sequence.view(np.int64)
                yield pa.record_batch(
                    [names, versions, pa.array(copy, pa.int64()), pa.array(bands, pa.list_(pa.int64())),
                     pa.array(vectors, pa.binary())], ["doc_id", "version", "copy", "bands", "shingles"])

    return documents.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("version"),
        F.when(F.col("text").isNull(), F.xxhash64(F.lit("null"), "doc_id"))
        .otherwise(F.xxhash64("text")).alias("copy")).mapInArrow(sign, schema)


def weighted_jaccard(a: bytes, b: bytes, weight: np.ndarray) -> float:
    """Weighted Jaccard similarity of two shingle multisets."""
    x, n = np.unique(np.frombuffer(a, np.uint32), return_counts=True)
    y, m = np.unique(np.frombuffer(b, np.uint32), return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    w = lambda v: weight[v & np.uint32(FREQUENCY_TABLE - 1)]
    shared = float((np.minimum(n[i], m[j]) * w(x[i])).sum())
    return shared / (float((n * w(x)).sum()) + float((m * w(y)).sum()) - shared)


def _verified(pairs: DataFrame, vectors: DataFrame, idf: np.ndarray, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose documents are similar enough."""
    weight = LEAST_WEIGHT + (1 - LEAST_WEIGHT) * idf

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([weighted_jaccard(x, y, weight) >= similarity for x, y in zip(a, b)])

    one = vectors.select(F.col("copy").alias("a"), F.col("shingles").alias("x"))
    two = vectors.select(F.col("copy").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(one, "a").join(two, "b").filter(similar("x", "y")).select("a", "b")


def _connected(idf: np.ndarray, similarity: float):
    """Compares the two sides of a block and connects what is similar."""
    weight = LEAST_WEIGHT + (1 - LEAST_WEIGHT) * idf

    def elements(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All shingles with their document; the second of two equal shingles
        of a document counts as an element of its own, and so on."""
        flat = [np.frombuffer(v.as_py(), np.uint32) for v in vectors]
        owner = np.repeat(np.arange(len(flat)), list(map(len, flat)))
        h = np.concatenate(flat).astype(np.uint64)
        new = np.append(True, (h[1:] != h[:-1]) | (owner[1:] != owner[:-1]))
        first = np.maximum.accumulate(np.where(new, np.arange(len(h)), 0))
        return h + ((np.arange(len(h)) - first).astype(np.uint64) << np.uint64(32)), owner

    def connect(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        ids, group, side = (block.column(c).to_numpy() for c in ("copy", "group", "side"))
        a, b = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        if not len(a) or not len(b):
            return pa.table({"a": ids[:0], "b": ids[:0]})
        vectors = block.column("shingles").combine_chunks()
        (x, of_x), (y, of_y) = elements(vectors.take(pa.array(a))), elements(vectors.take(pa.array(b)))
        w = lambda v: weight[v & np.uint64(FREQUENCY_TABLE - 1)].astype(np.float64)
        shared = np.intersect1d(x, y)
        left, right = np.zeros((len(a), len(shared))), np.zeros((len(b), len(shared)))
        for side_, v, owner, value in ((left, x, of_x, w(x)), (right, y, of_y, np.ones(len(y)))):
            at = np.minimum(np.searchsorted(shared, v), max(len(shared) - 1, 0))
            hit = shared[at] == v if len(shared) else np.zeros(len(v), bool)
            side_[owner[hit], at[hit]] = value[hit]
        common = left @ right.T
        total = np.bincount(of_x, w(x))[:, None] + np.bincount(of_y, w(y))[None, :]
        i, j = np.nonzero((common >= similarity * (total - common)) & (group[a][:, None] != group[b][None, :]))
        i, j, root = a[i], b[j], ids.copy()
        while True:
            before = root.copy()
            np.minimum.at(root, j, root[i])
            np.minimum.at(root, i, root[j])
            if (root == before).all():
                return pa.table({"a": ids[root != ids], "b": root[root != ids]})

    return connect


def near_duplicate_groups(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document, which is a distinct pair of id and text.

    Returns ``doc_id``, ``version`` (``xxhash64`` of the text), ``group_id``
    (the smallest id of the document's group of near copies), ``copy_of`` (the
    smallest id with equal words) and ``kept``, true for one document of each
    group: the one with the smallest id, then hash.  Missing ids come last.

    Null texts are near copies of nothing, and texts without words only of the
    very same text.
    """
    idf = inverse_frequency(*document_frequency(documents))
    signed = stored(signatures(documents, idf), "signatures")
    banded = signed.select("copy", F.explode("bands").alias("bucket")).distinct()
    hubs = banded.groupBy("bucket").agg(F.min("copy").alias("hub"), F.max("copy").alias("last"))
    members = stored(banded.join(hubs.filter("hub <> last").select("bucket", "hub"), "bucket"), "buckets")
    vectors = stored(signed.filter("shingles IS NOT NULL").select("copy", "shingles").dropDuplicates(["copy"])
                     .join(members.select("copy").distinct().hint("merge"), "copy", "left_semi"), "shingle-vectors")
    spokes = members.filter("copy <> hub").select(F.col("copy").alias("a"), F.col("hub").alias("b")).distinct()
    links = stored(_verified(spokes, vectors, idf, similarity), "hub-links")
    groups = connected_min_label(links)

    # members of one bucket that are still apart: those outside the bucket's
    # largest group are compared with everyone of other groups
    placed = (members.join(groups.withColumnRenamed("node", "copy"), "copy", "left")
              .select("bucket", "copy", F.coalesce("label", "copy").alias("group")))
    sizes = placed.groupBy("bucket", "group").count()
    mixed = (sizes.groupBy("bucket").agg(
        F.max_by("group", F.struct("count", "group")).alias("largest"), F.count("*").alias("groups"),
        F.sum("count").alias("all"), (F.sum("count") - F.max("count")).alias("fewer")).filter("groups > 1"))
    apart = placed.join(mixed, "bucket")
    blocks = lambda n: F.ceil(F.col(n) / BLOCK)
    number = F.xxhash64("copy")
    one = (apart.filter("group <> largest").withColumn("x", F.pmod(number, blocks("fewer")))
           .withColumn("y", F.explode(F.sequence(F.lit(0).cast("long"), blocks("all") - 1))).withColumn("side", F.lit(0)))
    two = (apart.withColumn("x", F.explode(F.sequence(F.lit(0).cast("long"), blocks("fewer") - 1)))
           .withColumn("y", F.pmod(number, blocks("all"))).withColumn("side", F.lit(1)))
    columns = ["bucket", "x", "y", "side", "copy", "group"]
    rest = (one.select(columns).union(two.select(columns)).join(vectors, "copy")
            .groupBy("bucket", "x", "y").applyInArrow(_connected(idf, similarity), "a long, b long"))
    labels = connected_min_label(links.union(rest))

    rows = signed.select("doc_id", "version", "copy").distinct()
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "version")
    firsts = (rows.groupBy("copy").agg(F.min(place).alias("first"))
              .join(labels.withColumnRenamed("node", "copy"), "copy", "left")
              .select("copy", "first", F.coalesce("label", "copy").alias("group")))
    best = firsts.groupBy("group").agg(F.min("first").alias("best"))
    return (rows.join(firsts.join(best, "group"), "copy")
            .select("doc_id", "version", F.col("best.doc_id").alias("group_id"),
                    F.col("first.doc_id").alias("copy_of"), (place == F.col("best")).alias("kept")))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy group of every document; the smallest id of each stays."""
    return near_duplicate_groups(read(spark, data_dir, "documents"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keeps exactly one row of every group of near copies, unchanged.

    Repeated rows are dropped first: each task keeps one of its own before any
    are moved, so a document that fills much of the table burdens no task.
    """
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"))
    kept = near_duplicate_groups(documents).filter("kept").select(F.struct("doc_id", "version").alias("__document"))
    return (documents.withColumn("__document", key).dropDuplicates(["__document"])
            .join(kept, "__document", "left_semi").drop("__document"))
