"""Learns to reject junk and abusive documents from weak labels.

Several heuristic labellers vote on each document or abstain: simple measures
of its style, a short list of insults, and the known labels of some documents.
Expectation-maximisation over the vote patterns of the whole corpus estimates
how far each labeller can be trusted, without taking any as the truth.  The
resulting posterior labels of a bounded sample train a linear scorer over
hashed words and word beginnings, which then scores every document, also where
no labeller had anything to say.

Two such models are fitted, for junk and for abuse; a document is rejected if
either scores it at 0.5 or more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.encoding import release_encoder
from corvid.llm.tables import read, stored
from corvid.llm.words import (WORD_BYTES, SliceHasher, mix, shingle_hashes, text_blocks, word_hashes,
                              word_places)

#: Most labelled documents the scorers are fitted on, chosen by a hash of
#: their ids.  Everything else uses the whole corpus.
TRAINING_DOCUMENTS = 20_000

#: Entries of the hashed feature table, most features a scorer keeps, and the
#: fewest standard errors by which a feature's documents must differ from others.
FEATURES, KEPT_FEATURES, TELLING = 1 << 20, 5_000, 4.0

#: Bytes of a word's beginning that are features besides the whole word.
BEGINNINGS = (4, 5, 6)

INSULTS = ("clown", "creep", "disgusting", "dumb", "fool", "idiot", "imbecile", "jerk", "loser", "moron",
           "pathetic", "scum", "stupid", "trash", "ugly", "worthless")

#: Style measures with the values up to which they vote for a clean document
#: and from which they vote for junk; they abstain in between.
STYLE = {
    "signs": (0.25, 0.5),       # signs other than full stops and commas, per word
    "shouting": (0.15, 0.4),    # share of ASCII letters in upper case
    "repeats": (0.2, 0.5),      # share of five-word shingles seen before in the text
    "bars": (0.05, 0.2),        # vertical bars per word
}

_SIGNS = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in ".,'" for b in range(256)])
_UPPER = np.array([chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" for b in range(256)])
_ASCII = np.array([b < 128 and chr(b).isalpha() for b in range(256)])


def _hash_words(words: tuple[str, ...]) -> np.ndarray:
    return np.concatenate([word_hashes(d, b)[0] for _, d, b in text_blocks(pa.array(words))])


def style_votes(data: np.ndarray, words: np.ndarray, bounds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Votes of the style measures and the insult list for a block of texts
    with these word hashes: 1 for junk or abuse, -1 for clean, 0 for none.
    Texts without words get none."""
    total = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask[data])])[bounds])
    some = np.maximum(counts, 1)
    shingles, n = shingle_hashes(words, counts, 5)
    owner = np.repeat(np.arange(len(n)), n)
    own = np.sort((owner.astype(np.uint64) << np.uint64(40)) | shingles >> np.uint64(24))
    distinct = np.bincount((own[np.append(True, own[1:] != own[:-1])[:len(own)]] >> np.uint64(40)).astype(np.int64),
                           minlength=len(n))
    values = (total(_SIGNS) / some, total(_UPPER) / np.maximum(total(_ASCII), 1),
              1 - distinct / np.maximum(n, 1), total(np.arange(256) == ord("|")) / some)
    votes = [np.where(v >= junk, 1, np.where(v <= clean, -1, 0)) for v, (clean, junk) in zip(values, STYLE.values())]
    insulted = np.bincount(np.repeat(np.arange(len(counts)), counts)[np.isin(words, _hash_words(INSULTS))],
                           minlength=len(counts))
    votes.append(np.where(insulted > 0, 1, 0))
    return np.where(counts > 0, np.stack(votes), 0).T


def estimate(patterns: np.ndarray, number: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Posterior probability of the bad class for each pattern of votes.

    ``patterns`` holds a row of votes (1 bad, -1 clean, 0 none) per pattern,
    ``number`` how many documents show it.  Expectation-maximisation with one
    table of vote probabilities per labeller and class.
    """
    posterior = np.clip(0.5 + 0.4 * np.sign(patterns.sum(axis=1) + 0.5 * patterns.max(axis=1)), 0.1, 0.9)
    for _ in range(rounds):
        share = np.stack([1 - posterior, posterior]) * number
        prior = (share.sum(axis=1) + 1) / (share.sum() + 2)
        score = np.repeat(np.log(prior)[:, None], len(patterns), axis=1)
        for votes in patterns.T:
            table = np.stack([(share * (votes == v)).sum(axis=1) + 0.1 for v in (-1, 0, 1)], axis=1)
            table /= table.sum(axis=1, keepdims=True)
            score += np.log(table)[:, votes + 1]
        new = 1 / (1 + np.exp(np.clip(score[0] - score[1], -50, 50)))
        if np.abs(new - posterior).max() < 1e-6:
            return new
        posterior = new
    return posterior


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of a block: every word, its beginnings, and the votes on
    every text.  Returns the features, the row each belongs to, and the votes."""
    low = WORD_BYTES[data]
    start, end, counts = word_places(low, bounds)
    hashes = SliceHasher(low)
    words, row = hashes(start, end), np.repeat(np.arange(len(counts)), counts)
    votes = style_votes(data, words, bounds, counts)
    hashed, rows = [words], [row]
    for n in BEGINNINGS:
        longer = np.flatnonzero(end - start > n)
        hashed.append(hashes(start[longer], start[longer] + n) + np.uint64(n))
        rows.append(row[longer])
    for i, vote in enumerate(votes.T):
        hashed.append(mix((vote + 2 + 4 * i).astype(np.uint64)))
        rows.append(np.arange(len(votes)))
    feature = (np.concatenate(hashed) & np.uint64(FEATURES - 1)).astype(np.int64)
    return feature, np.concatenate(rows), votes


def _unique(feature: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(row * FEATURES + feature)
    return pairs % FEATURES, pairs // FEATURES


@dataclass
class Scorer:
    """A sparse linear model over hashed features."""

    weight: np.ndarray  # one entry per feature, mostly 0
    bias: float

    def score(self, feature: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
        used = self.weight[feature] != 0
        feature, row = _unique(feature[used], row[used])
        total = np.bincount(row, self.weight[feature], minlength=rows) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def fit_scorer(feature: np.ndarray, row: np.ndarray, target: np.ndarray, rounds: int = 300) -> Scorer:
    """Logistic regression with an L2 penalty on soft targets, by gradient
    steps scaled per feature."""
    weight = np.zeros(FEATURES, np.float32)
    if not len(target):
        return Scorer(weight, -1.0)
    names, column = np.unique(feature, return_inverse=True)
    w, bias = np.zeros(len(names)), float(np.log((target.mean() + 1e-3) / (1 - target.mean() + 1e-3)))
    seen, slope = np.zeros(len(names)), 0.0
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[column], minlength=len(target)) + bias, -50, 50)))
        error = p - target
        gradient = np.bincount(column, error[row], minlength=len(names)) + 0.1 * w
        seen, slope = seen + gradient ** 2, slope + error.sum() ** 2
        w -= 0.5 * gradient / np.sqrt(seen + 1e-9)
        bias -= 0.2 * error.sum() / np.sqrt(slope + 1e-9)
    weight[names] = w
    return Scorer(weight, bias)


def vote_table(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of the corpus show each pattern of votes."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoder()
        for batch in batches:
            for row, data, bounds in text_blocks(batch.column(1)):
                words, counts = word_hashes(data, bounds)
                votes = style_votes(data, words, bounds, counts)
                yield pa.record_batch([batch.column(0).slice(row, len(votes)),
                                       pa.array(votes.tolist(), pa.list_(pa.int64()))], ["doc_id", "votes"])

    known = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(vote, "doc_id long, votes array<long>").join(known, "doc_id", "left")
            .groupBy("votes", "quality", "toxic").count())


def fit_models(documents: DataFrame, labels: DataFrame,
               training_documents: int = TRAINING_DOCUMENTS) -> tuple[Scorer, Scorer]:
    """Fits the junk and the abuse scorer.

    ``labels`` has ``doc_id``, ``quality`` (0 for junk) and ``toxic`` (1 for
    abuse); nulls count as unknown.
    """
    counted = vote_table(documents, labels).collect()  # at most 3^7 patterns
    heads = []
    # a known label votes twice, which ties the two classes to its meaning
    for name, own, bad in (("quality", slice(0, 4), 0), ("toxic", slice(4, 5), 1)):
        known = lambda r: 0 if r[name] is None else 1 if r[name] == bad else -1
        rows = [tuple(r["votes"][own]) + (known(r),) * 2 for r in counted]
        if not rows:
            heads.append({})
            continue
        patterns, which = np.unique(np.array(rows, np.int64), axis=0, return_inverse=True)
        number = np.bincount(which.reshape(-1), [r["count"] for r in counted], minlength=len(patterns))
        heads.append(dict(zip(map(tuple, patterns.tolist()), estimate(patterns, number).tolist())))

    chosen = (labels.filter("doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_documents))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoder()
        for batch in batches:
            quality, toxic = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            for row, data, bounds in text_blocks(batch.column(0)):
                n = len(bounds) - 1
                feature, owner, votes = features(data, bounds)
                votes = votes.tolist()
                junk = [heads[0].get((*v[:4], *(0 if q is None else 1 if q == 0 else -1,) * 2), 0.0)
                        for v, q in zip(votes, quality[row:row + n])]
                abuse = [heads[1].get((*v[4:], *(0 if t is None else 1 if t == 1 else -1,) * 2), 0.0)
                         for v, t in zip(votes, toxic[row:row + n])]
                feature, owner = _unique(feature, owner)
                ends = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
                yield pa.record_batch([pa.array(junk), pa.array(abuse), pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(feature.astype(np.int32)))], ["junk", "abuse", "features"])

    sample = stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                    .select("text", "quality", "toxic")
                    .mapInArrow(extract, "junk double, abuse double, features array<int>"), "training-documents")
    n, junk, abuse = sample.agg(F.count("*"), F.sum("junk"), F.sum("abuse")).first()

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoder()
        sums = np.zeros((3, FEATURES))
        for batch in batches:
            feature = batch.column(2).flatten().to_numpy()
            lengths = np.diff(batch.column(2).offsets.to_numpy())
            for total, each in zip(sums, (np.ones(len(lengths)), *(batch.column(i).to_numpy() for i in (0, 1)))):
                total += np.bincount(feature, np.repeat(each, lengths), FEATURES)
        used = np.flatnonzero(sums[0])
        yield pa.record_batch([pa.array(used), *map(pa.array, sums[:, used])], ["feature", "n", "junk", "abuse"])

    tallies = stored(sample.coalesce(4).mapInArrow(tally, "feature long, n double, junk double, abuse double")
                     .groupBy("feature").agg(*[F.sum(c).alias(c) for c in ("n", "junk", "abuse")]), "feature-tallies")
    kept = []
    for target, total in (("junk", junk), ("abuse", abuse)):
        # how far the target's sum over a feature's documents is from what
        # their number alone would give, in standard errors
        share = min(max((total or 0.0) / max(n, 1), 1e-6), 1 - 1e-6)
        errors = (F.abs(F.col(target) - share * F.col("n"))
                  / F.sqrt(F.col("n") * (share * (1 - share)) + F.lit(0.5)))
        telling = (tallies.select("feature", errors.alias("errors")).filter(F.col("errors") >= TELLING)
                   .orderBy(F.desc("errors"), "feature").limit(KEPT_FEATURES))
        kept.append(np.array(sorted(r["feature"] for r in telling.collect()), np.int64))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoder()
        targets, found, rows = [np.zeros((2, 0))], [[np.zeros((2, 0), np.int32)] for _ in kept], 0
        wanted = np.zeros((len(kept), FEATURES), bool)
        for mask, names in zip(wanted, kept):
            mask[names] = True
        for batch in batches:
            feature = batch.column(2).flatten().to_numpy()
            row = rows + np.repeat(np.arange(len(batch)), np.diff(batch.column(2).offsets.to_numpy()))
            for mask, parts in zip(wanted, found):
                used = mask[feature]
                parts.append(np.stack([feature[used], row[used]]).astype(np.int32))
            targets.append(np.stack([batch.column(i).to_numpy() for i in (0, 1)]))
            rows += len(batch)
        for model, (target, parts, names) in enumerate(zip(np.concatenate(targets, axis=1), found, kept)):
            feature, row = np.concatenate(parts, axis=1)
            parts.clear()
            scorer = fit_scorer(feature, row, target)
            yield pa.record_batch([pa.array([model]), pa.array([scorer.bias]),
                                   pa.array([names.tolist()], pa.list_(pa.int64())),
                                   pa.array([scorer.weight[names].tolist()], pa.list_(pa.float64()))],
                                  ["model", "bias", "feature", "weight"])

    # one task reads the sample, which is bounded, and hands back the few weights
    fitted = sample.coalesce(1).mapInArrow(
        fit, "model long, bias double, feature array<long>, weight array<double>").collect()
    models = [Scorer(np.zeros(FEATURES, np.float32), -1.0) for _ in kept]
    for r in fitted:
        models[r["model"]].bias = r["bias"]
        models[r["model"]].weight[r["feature"]] = r["weight"]
    return models[0], models[1]


def score_documents(documents: DataFrame, models: tuple[Scorer, Scorer]) -> DataFrame:
    """``doc_id``, ``junk``, ``abuse`` (scores from 0 to 1) and ``rejected``
    for every document row.  Texts without words have no features and are
    never rejected."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoder()
        for batch in batches:
            for row, data, bounds in text_blocks(batch.column(1)):
                n = len(bounds) - 1
                worded = word_hashes(data, bounds)[1] > 0
                feature, owner, _ = features(data, bounds)
                junk, abuse = (np.where(worded, m.score(feature, owner, n), 0.0) for m in models)
                yield pa.record_batch([batch.column(0).slice(row, n), pa.array(junk), pa.array(abuse),
                                       pa.array((junk >= 0.5) | (abuse >= 0.5))],
                                      ["doc_id", "junk", "abuse", "rejected"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, junk double, abuse double, rejected boolean")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document and whether the classifier rejects it."""
    documents = read(spark, data_dir, "documents")
    return score_documents(documents, fit_models(documents, read(spark, data_dir, "labels")))


def drop_rejected(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, unchanged.  The decision is
    made row by row, so rows with null or repeated ids are judged alone."""
    models = fit_models(documents, labels)

    @F.pandas_udf("boolean")
    def accepted(texts: pd.Series) -> pd.Series:
        release_encoder()
        out = []
        for _, data, bounds in text_blocks(pa.array(texts, pa.string(), from_pandas=True)):
            feature, owner, _ = features(data, bounds)
            n = len(bounds) - 1
            worded = word_hashes(data, bounds)[1] > 0
            out.append(~worded | np.logical_and(*(m.score(feature, owner, n) < 0.5 for m in models)))
        return pd.Series(np.concatenate(out) if out else [], dtype=bool)

    return documents.filter(accepted("text"))
