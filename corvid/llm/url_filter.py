"""Judges URLs by rules and blocked words held in Bloom filter cascades.

A plain Bloom filter sometimes claims a key that was never listed.  A cascade
removes every such error for a known set of keys: its first filter encodes the
listed keys, the second encodes the first one's false positives among all keys
of the corpus, the third the listed keys that the second claims, and so on
until no error is left.  For any key of the corpus the answer is exact, and a
URL is judged without a join.

The first filter's size follows from the number of keys of the corpus, so that
about as many false positives remain as there are listed keys; every later
filter, and with it the broadcast, is then as small as the list.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.tables import read, stored
from corvid.llm.words import mix

#: Verdict by rule: host and the start of the path, as one string.  A rule
#: holds for its host and all subdomains; the longest rule that fits wins.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
         "com/fr/": "allow", "com/de/": "block"}

#: Words in a host that block a URL no rule fits.
BLOCKED_WORDS = ("ads", "adult", "bet", "bets", "casino", "escort", "pills", "poker", "porn", "spam",
                 "viagra", "warez", "xxx")


@dataclass
class Cascade:
    """Alternating Bloom filters over 64-bit hashes of keys."""

    levels: list[np.ndarray] = field(default_factory=list)  # one byte a bit

    def add(self, hashes: np.ndarray, bits: int) -> None:
        level = np.zeros(bits, bool)
        level[self._places(hashes, len(self.levels), bits)] = True
        self.levels.append(level)

    @staticmethod
    def _places(hashes: np.ndarray, level: int, bits: int) -> np.ndarray:
        h = mix(hashes.view(np.uint64) ^ np.uint64(level << 56))
        step = mix(h) | np.uint64(1)
        return np.stack([(h + np.uint64(i) * step) % np.uint64(bits) for i in range(7)])

    def listed(self, hashes: np.ndarray) -> np.ndarray:
        """Which keys are listed: those whose first missing level is odd, or
        that pass all of an odd number of levels."""
        answer = np.zeros(len(hashes), bool)
        still = np.arange(len(hashes))
        for i, level in enumerate(self.levels):
            passed = level[self._places(hashes[still], i, len(level))].all(axis=0)
            answer[still[~passed]] = i % 2 == 1
            still = still[passed]
        answer[still] = len(self.levels) % 2 == 1
        return answer


def _listed(cascade: Cascade) -> object:
    @F.pandas_udf("array<boolean>")
    def listed(keys: pd.Series) -> pd.Series:
        sizes = keys.map(len).to_numpy()
        if not sizes.sum():
            return pd.Series([[] for _ in sizes])
        answer = cascade.listed(np.concatenate(keys.to_list()).astype(np.int64))
        return pd.Series(np.split(answer, np.cumsum(sizes)[:-1]))

    return listed


def build_cascade(universe: DataFrame, keys: list[str]) -> Cascade:
    """A cascade that tells exactly which ``key`` of ``universe`` is among
    ``keys``.  ``universe`` may hold repeated keys and nulls."""
    cascade = Cascade()
    spark = universe.sparkSession
    listed = sorted(set(keys))
    if not listed:
        return cascade
    hashes = np.array([r[0] for r in spark.createDataFrame([(k,) for k in listed], "key string")
                      .select(F.xxhash64("key")).collect()], np.int64)
    others = stored(universe.filter(F.col("key").isNotNull() & ~F.col("key").isin(listed))
                    .select(F.xxhash64("key").alias("hash")).distinct(), "url-keys")
    rate = min(0.5, len(listed) / max(1, others.count()))
    bits = lambda n, p: max(64, math.ceil(n * -math.log(p) / math.log(2) ** 2 * 1.2))
    cascade.add(hashes, bits(len(listed), rate))
    while True:
        wrong = others.filter(_listed(cascade)(F.array("hash"))[0]).select("hash")
        # about as many as listed keys, by the size of the first filter
        false = np.array([r[0] for r in wrong.collect()], np.int64)
        if np.isin(false, hashes).any():
            raise ValueError("a key of the corpus shares its hash with a listed key")
        if not len(false):
            return cascade
        cascade.add(false, bits(len(false), 0.01))
        claimed = hashes[~cascade.listed(hashes)]
        if len(claimed):
            cascade.add(claimed, bits(len(claimed), 0.01))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    parts = r"://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, parts, 1), F.lit(""))
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.coalesce(F.regexp_extract(url, parts, 2), F.lit("")))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES,
               blocked_words: tuple[str, ...] = BLOCKED_WORDS) -> DataFrame:
    """Adds a verdict to every page's URL.

    Needs ``page_id`` and ``url``; a null URL, or one without ``://``, has an
    empty host and path, fits no rule and is allowed.  Returns ``page_id``,
    ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``: the
    rule's, else ``block`` for a host with a blocked word and ``allow`` for all
    others.  Repeated rows are judged like any other.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    # a URL can only fit rules of a known number of host labels and path length
    shapes = sorted({(r.split("/", 1)[0].count(".") + 1, len(r) - r.index("/")) for r in rules},
                    key=lambda s: (-s[1], -s[0]))
    starts = [F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length))
              for labels, length in shapes]
    words = F.transform(F.split("host", "[^a-z0-9]+"), lambda w: F.concat(F.lit("word "), w))
    keys = urls.withColumn("keys", F.concat(F.array(*starts), words) if starts else words)
    universe = keys.select(F.explode("keys").alias("key"))
    allow = _listed(build_cascade(universe, [r for r, v in rules.items() if v == "allow"]))
    block = _listed(build_cascade(universe, [r for r, v in rules.items() if v != "allow"]
                                  + [f"word {w}" for w in blocked_words]))
    hashed = F.transform("keys", lambda k: F.xxhash64(k))
    judged = (keys.withColumn("hashes", hashed)
              .withColumn("allowed", allow("hashes")).withColumn("blocked", block("hashes"))
              .withColumn("hits", F.filter(
                  F.arrays_zip("keys", "allowed", "blocked"), lambda k: k["allowed"] | k["blocked"])))
    fits = F.filter("hits", lambda k: ~k["keys"].startswith("word "))
    best = F.array_max(F.transform(fits, lambda k: F.struct(
        F.length(k["keys"]).alias("size"), k["keys"].alias("rule"), k["allowed"].alias("allowed"))))
    return (judged.withColumn("best", best)
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.when(F.coalesce("best.allowed", F.size("hits") == 0), "allow")
                    .otherwise("block").alias("verdict")))


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return judge_urls(read(spark, data_dir, "pages"))
