"""Ranks all documents of a corpus for each of a set of queries, exactly.

A document's term adds to its score by an impact that depends on the term's
count and the document's length only; the query weighs it by how rare the term
is.  The impacts of all terms of a document fold into a short sketch: terms
hash to places, and each place keeps the largest impact there.  One matrix
product of sketches and query weights then bounds the scores of a block of
documents for all queries from above.  Documents are scored exactly in order
of falling bounds until the next bound is below the worst score a query keeps,
so almost none are scored and none is missed.

A task passes on only its best documents of each query, so the shuffle stays
small however large the corpus is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.llm.tables import read
from corvid.llm.words import spans, text_blocks, word_hashes

#: Documents returned per query, places of a sketch (a power of two), and
#: documents whose sketches are held at once.
BEST, PLACES, SLICE = 10, 1024, 1024

#: Most characters of queries that are sent to the tasks in one pass.
QUERY_CHARACTERS = 4_000_000

#: Pairs of a query's term and a document scored at once.
PAIRS = 1_000_000


class Queries:
    """The hashed terms of a block of queries."""

    def __init__(self, texts: list[str]):
        # one more, empty text keeps the arrays' types when there are no queries
        parts = [word_hashes(data, bounds) for _, data, bounds in text_blocks(pa.array([*texts, ""], pa.string()))]
        words, self.length = (np.concatenate(p) for p in zip(*parts))
        self.length = self.length[:-1]
        self.vocabulary, self.term = np.unique(words, return_inverse=True)
        self.first = np.cumsum(self.length) - self.length

    def __len__(self) -> int:
        return len(self.length)

    def occurrences(self, words: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The query terms among ``words``: sorted keys ``row * terms + term``
        and how often each stands there."""
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words
        return np.unique(row[known] * len(self.vocabulary) + at[known], return_counts=True)


def corpus_counts(documents: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and the documents that
    hold each query term."""
    size = len(queries.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            for _, data, bounds in text_blocks(batch.column(0)):
                words, n = word_hashes(data, bounds)
                keys, _ = queries.occurrences(words, np.repeat(np.arange(len(n)), n))
                total[:size] += np.bincount(keys % size, minlength=size)
                total[size:] += (n > 0).sum(), n.sum()
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["term", "n"])

    total = np.zeros(size + 2, np.int64)
    for r in documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(
            F.sum("n").alias("n")).collect():  # one row per query term
        total[r["term"]] = r["n"]
    return int(total[size]), int(total[size + 1]), total[:size]


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how rare a term is, rounded down."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)


def impact(times: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What ``times`` occurrences of a term add before weighting."""
    return 1_000_000_000 * times // (1000 * times + 8 * damping)


def sketches(words: np.ndarray, n: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """The largest impact at each place, one row per document."""
    row = np.repeat(np.arange(len(n), dtype=np.uint64), n)
    bits = np.uint64(max(1, int(len(n)).bit_length()))
    # rows, then the leading bits of the hash, which also give the place; two
    # terms that agree in all kept bits count as one, which only raises a bound
    key = np.sort((row << (np.uint64(64) - bits)) | (words >> bits))
    out = np.zeros((len(n), PLACES), np.float32)
    if not len(key):
        return out
    start = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    owner = (key[start] >> (np.uint64(64) - bits)).astype(np.int64)
    times = np.diff(np.append(start, len(key)))
    place = ((key[start] << bits) >> np.uint64(64 - PLACES.bit_length() + 1)).astype(np.int64)
    cell = owner * PLACES + place
    first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
    out.reshape(-1)[cell[first]] = np.maximum.reduceat(impact(times, damping[owner]), first)
    return out


class Ranking:
    """The best documents of every query seen so far."""

    def __init__(self, queries: Queries, weights: np.ndarray, best: int):
        self.queries, self.weights, self.best = queries, weights[queries.term], best
        place = (queries.vocabulary >> np.uint64(64 - PLACES.bit_length() + 1)).astype(np.int64)[queries.term]
        self.table = np.zeros((PLACES, len(queries)), np.float32)
        np.add.at(self.table, (place, np.repeat(np.arange(len(queries)), queries.length)), self.weights)
        self.kept = np.zeros((3, 0), np.int64)  # query, score, document
        self.worst = np.ones(len(queries), np.int64)  # a score below never enters

    def _score(self, row: np.ndarray, query: np.ndarray, found: tuple[np.ndarray, np.ndarray],
               damping: np.ndarray) -> np.ndarray:
        keys, times = found
        n = self.queries.length[query]
        term = spans(self.queries.first[query], n)
        key = np.repeat(row, n) * len(self.queries.vocabulary) + self.queries.term[term]
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        part = np.where(keys[at] == key, self.weights[term] * impact(times[at], np.repeat(damping[row], n)), 0)
        return np.diff(np.append(0, np.cumsum(part))[np.append(0, np.cumsum(n))])

    def _keep(self, query: np.ndarray, score: np.ndarray, document: np.ndarray) -> None:
        rows = np.concatenate([self.kept, [query, score, document]], axis=1)
        rows = rows[:, rows[1] > 0]
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.kept = rows[:, place < self.best]
        full = place == self.best - 1
        self.worst[rows[0, full]] = rows[1, full]

    def add(self, documents: np.ndarray, words: np.ndarray, n: np.ndarray, damping: np.ndarray) -> None:
        """Ranks a slice of documents, given their hashed words in order."""
        found = self.queries.occurrences(words, np.repeat(np.arange(len(n)), n))
        if not len(found[0]):
            return
        # the margin is far above the rounding of 32-bit sums
        bound = sketches(words, n, damping) @ self.table * np.float32(1.001)
        high = np.argsort(-bound, axis=0, kind="stable")[:self.best]
        done = np.zeros(bound.shape, bool)
        done[high, np.arange(len(self.queries))] = True
        for chosen in (lambda: done & (bound >= self.worst), lambda: ~done & (bound >= self.worst)):
            row, query = np.nonzero(chosen())
            pairs = np.cumsum(self.queries.length[query]) // PAIRS
            for at in np.split(np.arange(len(row)), np.flatnonzero(np.diff(pairs)) + 1):
                if len(at):
                    self._keep(query[at], self._score(row[at], query[at], found, damping), documents[row[at]])


def _search_block(documents: DataFrame, texts: list[str], best: int) -> DataFrame:
    queries = Queries(texts)
    empty = documents.sparkSession.createDataFrame([], "query long, doc_id long, score long")
    if not len(queries.vocabulary):
        return empty
    holders, terms, holding = corpus_counts(documents, queries)
    if not holders:
        return empty
    weights = term_weights(holders, holding)
    missing = np.iinfo(np.int64).max

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(queries, weights, best)
        for batch in batches:
            ids = batch.column(0).fill_null(missing).to_numpy()
            for row, data, bounds in text_blocks(batch.column(1)):
                words, n = word_hashes(data, bounds)
                end = np.append(0, np.cumsum(n))
                damping = 25 + 75 * n * holders // terms
                for at in range(0, len(n), SLICE):
                    part = slice(at, min(at + SLICE, len(n)))
                    ranking.add(ids[row:][part], words[end[at]:end[part.stop]], n[part], damping[part])
        query, score, document = ranking.kept
        yield pa.record_batch([pa.array(query), pa.array(document, mask=document == missing), pa.array(score)],
                              ["query", "doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rank, "query long, doc_id long, score long")


def search(documents: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring documents of each query.

    ``documents`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``; other columns are ignored.  Terms are runs of letters, digits and
    characters beyond ASCII, with A-Z in lower case; a repeated query term counts
    each time.  A null or empty text has no terms, so it finds nothing and is
    never found.  Equal scores rank by ascending ``doc_id``, rows without an id
    last.  Repeated document rows rank each on their own; repeated query rows
    count once, and different texts under one ``item_id`` are ranked apart.

    Queries are taken in blocks of bounded size, one pass over the documents
    each.  Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.
    """
    asked = queries.select("item_id", "text").filter("text IS NOT NULL").distinct()
    characters = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + characters // QUERY_CHARACTERS
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = None
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        names = asked.sparkSession.createDataFrame(
            [(i, r["item_id"]) for i, r in enumerate(rows)],
            f"query long, item_id {asked.schema['item_id'].dataType.simpleString()}")
        ranked = (_search_block(documents, [r["text"] for r in rows], best)
                  .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
                  .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
        found = ranked if found is None else found.unionByName(ranked)
    return found


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents of the corpus for every benchmark item."""
    return search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
