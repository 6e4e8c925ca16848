"""Finds licence names and notices by diagonal voting.

Every two consecutive words of a document are looked up among the word pairs
of the templates.  A pair at place ``p`` of a document and ``q`` of a template
votes for the diagonal ``p - q``, the place where the template would start.

* A short name counts where all of its pairs vote for one diagonal, that is,
  where its words stand one after another.
* A notice may have words put in or left out: diagonals close to each other are
  merged, and it counts where enough of its pairs are found.  Each of its places
  counts once, however often its words are repeated, and only near the place
  where it belongs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.tables import read
from corvid.llm.words import shingle_hashes, text_blocks, word_hashes

#: Licence names that count wherever they stand.
NAMES = {
    "gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by",
    "mit license": "mit",
}

#: More names, reported beside those above.
MORE_NAMES = {
    "cc by nc": "cc-by-nc", "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd", "bsd license": "bsd",
    "mozilla public license": "mpl", "gnu lesser general public license": "lgpl",
    "creative commons attribution": "cc-by",
}

#: Opening words of licence notices.
NOTICES = {
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
    "except in compliance with the License. You may obtain a copy of the License at": "apache",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files, to deal in the Software without restriction": "mit",
    "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU General Public License as published by the Free Software Foundation": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met": "bsd",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
}

#: Share of a notice's pairs that must be found, and how many words more or fewer
#: than in the template may stand between them.
COVERAGE, DRIFT = 0.6, 8

_MARK = 0  # looked up once for every document, so that all are in the result


def _pairs(texts: list[str]) -> list[list[int]]:
    out = []
    for _, data, bounds in text_blocks(pa.array(texts, pa.string())):
        hashes, n = shingle_hashes(*word_hashes(data, bounds), 2)
        out += [h.view(np.int64).tolist() for h in np.split(hashes, np.cumsum(n)[:-1])]
    return out


def template_pairs(spark: SparkSession) -> DataFrame:
    """Every word pair of every template with its place.  Pairs of short words
    alone say nothing about a licence and are left out of the notices."""
    rows = [(_MARK, -1, 0, "", "mark", 1)]
    kinds = [("base", NAMES), ("name", MORE_NAMES), ("notice", NOTICES)]
    template = 0
    for kind, texts in kinds:
        for (text, label), pairs in zip(texts.items(), _pairs(list(texts))):
            words = text.split()
            used = [i for i in range(len(pairs))
                    if kind != "notice" or i + 1 < len(words) and max(map(len, words[i:i + 2])) > 6]
            rows += [(pairs[i], template, i, label, kind, len(used)) for i in used]
            template += 1
    return spark.createDataFrame(rows, "pair long, template int, place int, label string, "
                                       "kind string, n_pairs int")


def word_pairs(documents: DataFrame) -> DataFrame:
    """The hashes of every two consecutive words of each document, in order,
    after a mark."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_blocks(batch.column(2)):
                words, counts = word_hashes(data, bounds)
                hashes, n = shingle_hashes(words, counts, 2)
                ends = np.cumsum(n)
                values = np.insert(hashes.view(np.int64), ends - n, _MARK)
                offsets = np.concatenate([[0], ends + np.arange(1, len(n) + 1)]).astype(np.int32)
                yield pa.record_batch(
                    [batch.column(0).slice(row, len(n)), batch.column(1).slice(row, len(n)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                    ["doc_id", "version", "pairs"])

    return (documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
            .mapInArrow(pairs, "doc_id long, version long, pairs array<long>"))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licence names and notices of every document.

    A null text is an empty one; rows repeated exactly are reported once.
    Returns ``doc_id``, ``n_base`` (places of the main names), ``first_word``
    and ``last_word`` (their smallest and largest start), ``base_labels``,
    ``labels`` (with those of the other names and notices) and ``score``, the
    largest share of a template's pairs that was found.
    """
    templates = F.broadcast(template_pairs(documents.sparkSession))  # a constant of the module
    diagonal = (F.col("at") - 1 - F.col("place")).cast("long")
    # bands of twice the drift, each half over the next: diagonals no further
    # apart than the drift share one
    band = F.floor(diagonal / DRIFT)
    spans = (word_pairs(documents)
             .select("doc_id", "version", F.posexplode_outer("pairs").alias("at", "pair"))
             .join(templates, "pair")
             .withColumn("start", F.explode(F.when(F.col("kind") == "notice", F.array(band - 1, band))
                                            .otherwise(F.array(diagonal))))
             .groupBy("doc_id", "version", "template", "label", "kind", "n_pairs", "start")
             .agg(F.size(F.collect_set("place")).alias("votes")))
    found = (spans.withColumn("share", F.col("votes") / F.col("n_pairs"))
             .withColumn("found", (F.col("kind") != "mark") & (F.col("share") >= F.when(
                 F.col("kind") == "notice", F.lit(COVERAGE)).otherwise(F.lit(1.0)))))
    base = F.col("found") & (F.col("kind") == "base")
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return found.groupBy("doc_id", "version").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.max(F.when(F.col("found"), F.col("share"))), F.lit(0.0)).alias("score")).drop("version")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document of the corpus."""
    return scan_licenses(read(spark, data_dir, "documents"))
