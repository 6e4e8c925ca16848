"""The most similar sets for every set of a table, exactly.

Similarity is the number of elements two sets share divided by the number found
in either.  Both tables are cut into blocks of sets.  A task takes some blocks of
queries, looks up their elements in one block of candidates after the other, and
keeps only the best candidates of each query so far.  So what is shuffled and
stored grows with the sets, not with the pairs of sets that share an element.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.operators.relational import top_k_per_group
from corvid.session import cut_lineage

#: Sets in a block, candidate blocks that one task goes through, and shared
#: elements counted at once.
BLOCK, BLOCKS_IN_TASK, COUNTED = 1_000, 256, 2_000_000


def _blocks(sets: DataFrame, columns: list[str], name: str) -> tuple[DataFrame, int]:
    """One row per block with its sets, sorted by the first of ``columns``, and
    the number of blocks."""
    sets = sets.filter(F.size("elements") > 0)
    pieces = max(1, math.ceil(sets.count() / BLOCK))
    return (sets.groupBy(F.pmod(F.xxhash64("id"), F.lit(pieces)).alias(f"{name}_block"))
            .agg(F.array_sort(F.collect_list(F.struct(*columns))).alias(name))), pieces


def _elements(sets: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The size of every set, and all their elements one after the other."""
    return pc.list_value_length(sets).to_numpy(zero_copy_only=False).astype(np.int64), sets.flatten()


class _Search:
    """The best candidates so far for each query of a block."""

    def __init__(self, queries: pa.Array, k: int) -> None:
        self.ids, elements = queries.flatten()
        self.k, (self.sizes, elements) = k, _elements(elements)
        coded = elements.dictionary_encode()
        self.elements, codes = coded.dictionary, coded.indices.to_numpy()
        # the queries that hold an element stand together
        self.holders = np.repeat(np.arange(len(self.sizes)), self.sizes)[np.argsort(codes, kind="stable")]
        self.uses = np.bincount(codes, minlength=len(self.elements))
        self.start = np.cumsum(self.uses) - self.uses
        self.least = np.zeros(len(self.sizes))
        self.best = pd.DataFrame({"query": [], "similarity": [], "name": [], "candidate": []})

    def shared(self, sizes: np.ndarray, elements: pa.Array) -> np.ndarray:
        """How many elements each query shares with each candidate."""
        code = pc.fill_null(pc.index_in(elements, value_set=self.elements), -1).to_numpy()
        candidate = np.repeat(np.arange(len(sizes)), sizes)[code >= 0]
        code = code[code >= 0]
        ends = np.cumsum(self.uses[code])
        counts = np.zeros(len(self.sizes) * len(sizes), np.int64)
        cuts = np.searchsorted(ends, np.arange(COUNTED, ends[-1] if len(ends) else 0, COUNTED))
        for part, owner in zip(np.split(code, cuts), np.split(candidate, cuts), strict=True):
            uses = self.uses[part]
            at = np.repeat(self.start[part] - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())
            counts += np.bincount(self.holders[at] * len(sizes) + np.repeat(owner, uses), minlength=len(counts))
        return counts.reshape(len(self.sizes), len(sizes))

    def add(self, candidates: pa.Array) -> None:
        """Compares all queries with a block of candidates sorted by name."""
        names, ids, elements = candidates.flatten()
        sizes, elements = _elements(elements)
        shared = self.shared(sizes, elements)
        similarity = shared / (self.sizes[:, None] + sizes - shared)
        rows, found = np.arange(len(self.sizes)), [self.best]
        for _ in range(min(self.k, len(sizes))):
            place = similarity.argmax(axis=1)  # the first, so the smallest name
            top = similarity[np.arange(len(rows)), place]
            good = (top > 0) & (top >= self.least[rows])
            if not good.any():
                break
            rows, place, similarity = rows[good], place[good], similarity[good]
            found.append(pd.DataFrame({"query": rows, "similarity": top[good], "name": names.take(pa.array(place)).to_pylist(),
                                       "candidate": ids.take(pa.array(place)).to_pylist()}))
            similarity[np.arange(len(rows)), place] = 0
        if len(found) > 1:
            best = pd.concat(found[not len(self.best):], ignore_index=True)
            best = best.sort_values(["query", "similarity", "name"], ascending=[True, False, True])
            place = best.groupby("query").cumcount()
            self.best, last = best[place < self.k], best[place == self.k - 1]
            self.least[last["query"].to_numpy()] = last["similarity"]

    def result(self, schema: pa.Schema) -> pa.RecordBatch:
        query = self.ids.take(pa.array(self.best["query"].to_numpy(np.int64)))
        return pa.record_batch([query, *(pa.array(self.best[c].tolist(), schema.field(c).type)
                                         for c in ("candidate", "name", "similarity"))], schema)


def most_similar_sets(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``query``, ``candidate`` and ``similarity`` of the ``k`` candidates most
    similar to each query, or of all that share an element, if fewer.

    Both tables hold an ``id`` of their own, unique and not null, and ``elements``,
    an array without repeats or nulls.  Of equally similar candidates those with a
    smaller ``name``, which must differ between candidates, come first.
    """
    asked, _ = _blocks(queries, ["id", "elements"], "queries")
    offered, pieces = _blocks(candidates, ["name", "id", "elements"], "candidates")
    asked = cut_lineage(asked.repartition(4 * queries.sparkSession.sparkContext.defaultParallelism, "queries_block"))
    offered = cut_lineage(offered.repartition(math.ceil(pieces / BLOCKS_IN_TASK), "candidates_block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = best = None
        for batch in batches:
            schema = pa.schema([("query", batch.schema.field("queries").type.value_type.field("id").type),
                                *((c, batch.schema.field("candidates").type.value_type.field(f).type)
                                  for c, f in (("candidate", "id"), ("name", "name"))), ("similarity", pa.float64())])
            for row, number in enumerate(batch.column("queries_block").to_pylist()):
                if number != block:
                    if best is not None:
                        yield best.result(schema)
                    block, best = number, _Search(batch.column("queries")[row].values, k)
                best.add(batch.column("candidates")[row].values)
        if best is not None:
            yield best.result(schema)

    types = {"query": queries.schema["id"], "candidate": candidates.schema["id"], "name": candidates.schema["name"]}
    # each task pairs a part of the queries with a part of the candidates, block by block
    found = (asked.join(offered.hint("shuffle_replicate_nl")).select("queries_block", "queries", "candidates")
             .mapInArrow(search, ", ".join(f"{c} {f.dataType.simpleString()}" for c, f in types.items()) + ", similarity double"))
    return (top_k_per_group(found, ["query"], [F.desc("similarity"), F.asc("name")], k)
            .select("query", "candidate", "similarity"))
