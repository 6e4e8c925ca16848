"""Packs tokenized documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for the choice of fillings,
so the search works on that histogram (at most one entry per token of a
sequence, whatever the corpus) and its result is a short list of patterns,
each used many times.  Every piece then finds its place from its rank among
the pieces of its length, in parallel.

The search is bin completion: take the largest piece left, list the
undominated fillings of the room beside it, try the one with the least waste
first, and give a branch up as soon as its waste could not beat the best
solution known, which starts as best-fit decreasing.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.llm.encoding import word_encoder
from corvid.llm.tables import read, stored

#: Tokens of a sequence.
CAPACITY = 4096

#: Fillings that the search may list before it settles for the best solution.
SEARCH_STEPS = 20_000

Pattern = tuple[tuple[int, int], ...]  # (length, pieces of it), largest first


def best_fit(sizes: dict[int, int], capacity: int) -> Counter[Pattern]:
    """Best-fit decreasing: every piece, largest first, goes where it leaves
    the least room.  Equal pieces move together."""
    room: dict[int, Counter[Pattern]] = {}
    for length in sorted(sizes, reverse=True):
        left = sizes[length]
        while left:
            fits = [r for r in room if r >= length]
            if not fits:
                each = min(left, capacity // length)
                new = left // each
                room.setdefault(capacity - each * length, Counter())[((length, each),)] += new
                left -= new * each
                continue
            r = min(fits)
            pattern, n = next(iter(room[r].items()))
            each = min(r // length, left)
            n = min(n, left // each)
            room[r][pattern] -= n
            if not room[r][pattern]:
                del room[r][pattern]
            if not room[r]:
                del room[r]
            room.setdefault(r - each * length, Counter())[pattern + ((length, each),)] += n
            left -= n * each
    return sum(room.values(), Counter())


def fillings(sizes: list[int], count: np.ndarray, room: int, steps: int) -> list[Pattern]:
    """Undominated fillings of ``room``, least waste first.

    A filling is dominated if a piece that is left still fits, or if one of its
    pieces could be swapped for a larger one that is left; trying the largest
    fitting piece first at every step lists the others only.  Ends at the
    first filling without waste.
    """
    found: list[tuple[int, Pattern]] = []
    fits = np.array(sizes)

    def fill(room: int, below: int, chosen: Pattern) -> bool:
        nonlocal steps
        steps -= 1
        if room <= below and count[room] - (chosen[-1][1] if chosen and chosen[-1][0] == room else 0) > 0:
            found.append((0, chosen + ((room, 1),)))
            return True
        options = fits[(fits <= min(room, below))]
        if not len(options):
            found.append((room, chosen))
            return room == 0
        for length in options[::-1][:8].tolist():
            most = min(room // length, int(count[length]))
            if most and fill(room - most * length, length - 1, chosen + ((length, most),)):
                return True
            if steps <= 0:
                break
        return False

    fill(room, room, ())
    best = {p: w for w, p in found}
    return sorted(best, key=lambda p: (best[p], [-x for pair in p for x in pair]))[:3]


def pack_sizes(sizes: dict[int, int], capacity: int = CAPACITY,
               steps: int = SEARCH_STEPS) -> Counter[Pattern]:
    """How often to use each filling so that all pieces are placed.

    ``sizes`` gives the number of pieces of each length.  The result has the
    fewest sequences found; the search ends early once no packing can have
    fewer.
    """
    sizes = {k: v for k, v in sizes.items() if v}
    total = sum(k * v for k, v in sizes.items())
    best = best_fit(sizes, capacity)
    least = max(-(-total // capacity), sum(v for k, v in sizes.items() if 2 * k > capacity))
    count = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.items():
        count[length] = n
    stack: list[tuple[Pattern, int, list[Pattern]]] = []  # in use, how often, still to try
    waste, used = 0, 0
    while sum(best.values()) > least and steps > 0:
        left = np.flatnonzero(count)
        allowed = (sum(best.values()) - 1) * capacity - total
        options: list[Pattern] = []
        if len(left) and waste <= allowed:
            largest = int(left[-1])
            count[largest] -= 1
            options = [((largest, 1),) + p for p in
                       fillings(np.flatnonzero(count).tolist(), count, capacity - largest, 200)]
            count[largest] += 1
            steps -= 1 + len(options)
        elif not len(left) and used < sum(best.values()):
            best = Counter()
            for pattern, n, _ in stack:
                best[pattern] += n
            continue
        while not options and stack:  # step back to the last choice
            pattern, n, options = stack.pop()
            for length, each in pattern:
                count[length] += n * each
            waste -= n * (capacity - sum(a * b for a, b in pattern))
            used -= n
        if not options:
            break
        merged: Counter[int] = Counter()
        for length, each in options[0]:
            merged[length] += each
        pattern = tuple(sorted(merged.items(), reverse=True))
        n = int(min(count[length] // each for length, each in pattern))
        for length, each in pattern:
            count[length] -= n * each
        waste += n * (capacity - sum(a * b for a, b in pattern))
        used += n
        stack.append((pattern, n, options[1:]))
    return best


def _places(patterns: Counter[Pattern]) -> tuple[np.ndarray, ...]:
    """Where the pieces of each length go, by rank: for every run of ranks its
    key (length and first rank), first sequence, pieces a sequence and offset."""
    rows, seen, sequence = [], Counter(), 0
    for pattern, n in patterns.items():
        offset = 0
        for length, each in pattern:
            rows.append(((length << 44) + seen[length], sequence, each, offset))
            seen[length] += n * each
            offset += length * each
        sequence += n
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return tuple(table.T)


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encodes every whole text and cuts those above ``capacity`` tokens.

    ``rank`` counts the pieces of equal length within one task (``part``).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        for batch in batches:
            names = batch.column(0).to_pylist()
            for row, ids, counts in encoder.blocks(batch.column(1)):
                rows, at = [], 0
                for i, n in enumerate(counts.tolist()):
                    own = np.append(ids[at:at + n], np.uint32(end_id)).astype("<u4")
                    at += n
                    for k, start in enumerate(range(0, n + 1, capacity)):
                        piece = own[start:start + capacity]
                        rows.append((names[row + i], k, start, len(piece), zlib.crc32(piece.tobytes()),
                                     part, seen[len(piece)]))
                        seen[len(piece)] += 1
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int32()] + [pa.int64()] * 5)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"])

    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part long, rank long")


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 1,
                   capacity: int = CAPACITY) -> DataFrame:
    """Places every document in a sequence of at most ``capacity`` tokens.

    A document is its text's ids and ``end_id``; a null text is an empty one.
    Only documents above ``capacity`` are cut.  Repeated rows and null ids are
    packed like any other document.  Returns one row per piece: ``doc_id``,
    ``piece``, ``start`` (the document's ids before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` (its place there).
    """
    pieces = stored(token_pieces(documents, tokenizer, end_id, capacity), "token-pieces")
    sizes = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    key, sequence, each, offset = _places(pack_sizes(sizes, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        wanted = (length.to_numpy() << 44) + rank.to_numpy()
        run = np.searchsorted(key, wanted, "right") - 1
        nth = wanted - key[run]
        return pd.DataFrame({"sequence_id": sequence[run] + nth // each[run],
                             "offset": offset[run] + nth % each[run] * length.to_numpy()})

    earlier = (pieces.groupBy("part", "length").count()
               .withColumn("earlier", F.sum("count").over(Window.partitionBy("length").orderBy("part"))
                           - F.col("count")).drop("count"))
    return (pieces.join(earlier, ["part", "length"])
            .withColumn("place", place("length", F.col("rank") + F.col("earlier")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs the whole corpus into sequences of 4,096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read(spark, data_dir, "documents"), tokenizer)
