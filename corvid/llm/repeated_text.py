"""Finds every stretch of text that stands anywhere else in the corpus too.

A window of 200 bytes that starts at two places is repeated, and all bytes it
covers are.  To bring equal windows together without sorting every suffix of
the corpus, each window is filed under its anchor: the 32-byte slice within it
that has the smallest hash.  Equal windows have equal anchors, and neighbouring
windows mostly share one, so a text falls into pieces of some 70 windows.  Only
pieces whose anchor occurs again are looked at, and equal pieces count as one.

Pieces are gathered into blocks of about half a megabyte.  Each block gets a
Burrows-Wheeler transform.  The common prefix of two neighbouring suffixes, put
behind one more letter, is one byte longer, so walking backwards through the
transform finds the places with common prefixes of 16, 17, 18 ... bytes in turn.
At 200 the walk stops: what it has not reached by then is repeated.

An anchor with many different pieces, such as the edge of a passage that many
documents quote, would fill a block of its own and more as the corpus grows.  It
is compared by the hashes of its single windows instead, which spreads over all
tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.tables import read, stored
from corvid.llm.words import SliceHasher, spans, text_blocks

#: Bytes of a window and of an anchor.
WINDOW, ANCHOR = 200, 32

#: Bytes of pieces in a block, and different pieces of one anchor that may go
#: into a block together.
BLOCK, CROWD = 1 << 19, 16

#: Common prefixes shorter than this are read off the suffixes directly.
READ_OFF = 16

#: Rows stepped through one by one before an extension is looked up instead.
STEPS = 24

_TEXT = ["text_hash", "n_bytes"]
_PIECE = ["anchor", "piece"]


# --------------------------------------------------------------------------
# Pieces
# --------------------------------------------------------------------------

def anchored_pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cuts a block of texts into runs of windows with one anchor: row, first
    byte, number of windows, hash of the anchor and hash of the whole piece."""
    n = np.maximum(np.diff(bounds) - WINDOW + 1, 0)
    if not n.sum():
        return (np.zeros(0, np.int64),) * 5
    hashes = SliceHasher(data)
    at = np.arange(len(data) - ANCHOR + 1)
    slices = hashes(at, at + ANCHOR)
    # the place in the lower half breaks ties towards the left
    least, width = (slices & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64), 1
    slots = WINDOW - ANCHOR + 1
    while width < slots:
        step = min(width, slots - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    window = spans(bounds[:-1], n)
    anchor = (least[window] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    start, end = window[first], window[np.append(first[1:], len(window)) - 1]
    row = np.searchsorted(bounds, start, "right") - 1
    return (row, start - bounds[row], end - start + 1, slices[anchor[first]].view(np.int64),
            hashes(start, end + WINDOW).view(np.int64))


def _texts(documents: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return documents.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"),
                            F.octet_length(text).alias("n_bytes"), text.alias("text"))


def _distinct_texts(texts: DataFrame) -> DataFrame:
    """Each text once, with the number of its copies."""
    return texts.groupBy(*_TEXT).agg(F.any_value("text").alias("text"), F.count("*").alias("copies"))


def _pieces(texts: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, bounds in text_blocks(batch.column(2)):
                row, start, windows, anchor, piece = anchored_pieces(data, bounds)
                rows = pa.array(at + row)
                yield pa.record_batch(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(start.astype(np.int32)),
                     pa.array(windows.astype(np.int32)), pa.array(anchor), pa.array(piece)],
                    [*_TEXT, "start", "windows", *_PIECE])

    return texts.select(*_TEXT, "text").mapInArrow(
        cut, "text_hash long, n_bytes int, start int, windows int, anchor long, piece long")


def _joined(rows: DataFrame, side: DataFrame, keys: list[str], weight: str) -> DataFrame:
    """Inner join with a ``side`` of one row per key; ``weight`` says how many
    ``rows`` have that key.  Keys of more than a thousandth of all rows are
    fewer than a thousand and are broadcast, so none gathers in one task."""
    many = (side.agg(F.sum(weight)).first()[0] or 0) // 1000
    heavy = side.filter(F.col(weight) > many)
    return (rows.join(F.broadcast(heavy), keys)
            .unionByName(rows.join(F.broadcast(heavy.select(*keys)), keys, "left_anti")
                         .join(side.filter(F.col(weight) <= many), keys)))


# --------------------------------------------------------------------------
# Blocks
# --------------------------------------------------------------------------

def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number."""
    padded, out = np.append(text, np.zeros(16, np.uint8)), np.zeros(len(text) + 8, np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | padded[i:i + len(out)]
    return out


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``text`` sorted by the bytes that follow, at least ``depth`` of
    them, by doubling the compared length."""
    n, key = len(text), _words(text)[:len(text)]
    order = np.argsort(key, kind="stable")
    new = np.append(True, key[order[1:]] != key[order[:-1]])
    rank, length = np.empty(n, np.int64), 8
    while True:
        first = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        rank[order] = first[group]
        tied = np.flatnonzero((np.diff(np.append(first, n)) > 1)[group])
        if length >= depth or not len(tied):
            return order
        at = order[tied]
        after = np.where(at + length < n, rank[np.minimum(at + length, n - 1)] + 1, 0)
        both = (rank[at] << 32) | after
        sorted_ = np.argsort(both, kind="stable")
        order[tied], both = at[sorted_], both[sorted_]
        new[tied] |= np.append(True, both[1:] != both[:-1])
        length *= 2


def long_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Whether each suffix of the sorted ``order`` shares at least ``depth``
    bytes with the one before it.  ``text`` ends in a byte found nowhere else."""
    n, before = len(text), text[order - 1].astype(np.int64)  # the transform
    source = np.argsort(before, kind="stable")  # where the j-th suffix, less its first byte, stands
    target = np.empty(n, np.int64)
    target[source] = np.arange(n)
    last_same = np.full(n, -1, np.int64)  # the row above with the same byte before it
    same = before[source[1:]] == before[source[:-1]]
    last_same[source[1:][same]] = source[:-1][same]

    words = _words(text)
    head, tail = words[order], words[np.minimum(order + 8, n)]
    equal = head[1:] == head[:-1]
    differ = np.where(equal, tail[1:] ^ tail[:-1], head[1:] ^ head[:-1])
    common = np.zeros(n, np.int64)
    common[1:] = 8 * equal + (differ == 0)
    for i in range(1, 8):
        common[1:] += differ < np.uint64(1 << (64 - 8 * i))
    open_ = np.append(common >= READ_OFF, False)
    letters, places = np.unique(before), before[source] * (n + 1) + source
    edge = np.flatnonzero(common == READ_OFF - 1)
    for _ in range(READ_OFF, depth):
        if not len(edge):
            break
        # an edge between two suffixes is also one, a byte further in, between
        # the nearest suffixes on both sides that the same letter precedes
        found, start, row = [], edge, edge
        for _ in range(STEPS):
            reached = target[row]
            found.append(reached[open_[reached] & (last_same[row] < start)])
            on = open_[row + 1]
            start, row = start[on], row[on] + 1
            if not len(row):
                break
        if len(row):
            reached = np.searchsorted(places, (letters[:, None] * (n + 1) + start).ravel())
            found.append(reached[open_[reached]])
        edge = np.unique(np.concatenate(found))
        open_[edge] = False
    return open_[:n]


def repeated_windows(contents: list[bytes] | pa.Array, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of windows in each piece that stand in the block again, or in a
    copy of their piece: piece, first window, and the one after the last."""
    contents = pa.array(contents, pa.large_binary()) if isinstance(contents, list) else contents
    length = np.array([len(c) for c in contents.to_pylist()], np.int64)
    end = np.cumsum(length + 1)
    first = end - length - 1
    text = np.ones(int(end[-1]) + 1, np.uint8)
    text[spans(first, length)] = np.frombuffer(b"".join(contents.to_pylist()), np.uint8) + 2
    text[-1] = 0
    windows = np.maximum(length - WINDOW + 1, 0)
    weight = np.zeros(len(text), np.int64)
    weight[spans(first, windows)] = np.repeat(copies, windows)
    order = suffix_order(text, WINDOW)
    group = np.cumsum(~long_prefixes(text, order, WINDOW))
    again = np.zeros(len(text) + 1, bool)
    again[order] = (np.bincount(group, weight[order])[group] > 1) & (weight[order] > 0)
    from_ = np.flatnonzero(again[:-1] & ~np.append(False, again[:-2]))
    to = np.flatnonzero(again[:-1] & ~again[1:]) + 1
    piece = np.searchsorted(first, from_, "right") - 1
    return piece, from_ - first[piece], to - first[piece]


def _search_block(block: pa.Table) -> pa.Table:
    block = block.combine_chunks()
    piece, start, end = repeated_windows(block.column("content").combine_chunks(), block.column("copies").to_numpy())
    n = np.bincount(piece, minlength=len(block))
    runs = pa.ListArray.from_arrays(pa.array(np.append(0, 2 * np.cumsum(n)).astype(np.int32)),
                                    pa.array(np.stack([start, end], axis=1).ravel().astype(np.int32)))
    found = pa.table({"anchor": block.column("anchor"), "piece": block.column("piece"), "runs": runs})
    return found.filter(pa.array(n > 0))


def _search_windows(crowded: DataFrame) -> DataFrame:
    """The same for anchors with too many pieces for a block."""

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, content in enumerate(batch.column(3).to_pylist()):
                start = np.arange(len(content) - WINDOW + 1)
                hashes = SliceHasher(np.frombuffer(content, np.uint8))(start, start + WINDOW)
                rows = pa.array(np.full(len(start), i))
                yield pa.record_batch([*(batch.column(c).take(rows) for c in range(3)),
                                       pa.array(start.astype(np.int32)), pa.array(hashes.view(np.int64))],
                                      [*_PIECE, "copies", "start", "window"])

    windows = crowded.select(*_PIECE, "copies", "content").mapInArrow(
        single, "anchor long, piece long, copies long, start int, window long")
    again = stored(windows.groupBy("anchor", "window").agg(F.sum("copies").alias("n"), F.count("*").alias("pieces"))
                   .filter("n > 1").drop("n"), "repeated-windows")
    return (_joined(windows.drop("copies"), again, ["anchor", "window"], "pieces").groupBy(*_PIECE)
            .agg(F.flatten(F.collect_list(F.array(F.col("start"), F.col("start") + 1))).alias("runs")))


# --------------------------------------------------------------------------
# The corpus
# --------------------------------------------------------------------------

def _repeated_runs(texts: DataFrame) -> DataFrame:
    """``runs`` of repeated windows for each distinct text that has any, as a
    flat list of first window and the one after the last."""
    found = stored(_pieces(texts), "all-pieces")
    again = stored(found.groupBy("anchor").count().filter("count > 1"), "repeated-anchors")
    members = stored(_joined(found, again, ["anchor"], "count")
                     .groupBy(*_TEXT, "start", "windows", *_PIECE).agg(F.count("*").alias("copies")), "text-pieces")
    distinct = members.groupBy(*_PIECE).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("texts"),
        F.min(F.struct(*_TEXT, "start", "windows")).alias("home"))
    pieces = stored(distinct.select(*_PIECE, "copies", "texts", "home.*"), "distinct-pieces")
    kinds = stored(pieces.groupBy("anchor").agg(F.count("*").alias("kinds")), "anchor-kinds")
    pieces = stored(_joined(pieces, kinds, ["anchor"], "kinds"), "counted-pieces")

    # a piece that differs from all others of its anchor needs its bytes
    wanted = (pieces.filter("kinds > 1").groupBy(*_TEXT)
              .agg(F.collect_list(F.struct(*_PIECE, "copies", "kinds", "start", "windows")).alias("pieces")))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, cuts in zip(batch.column(0), batch.column(1)):
                data, cuts = text.as_buffer().to_pybytes(), pa.array(cuts.values)
                start, windows = (cuts.field(i).to_numpy() for i in (4, 5))
                content = [data[s:s + n + WINDOW - 1] for s, n in zip(start.tolist(), windows.tolist())]
                yield pa.record_batch([*(cuts.field(i) for i in range(4)), pa.array(content, pa.binary())],
                                      [*_PIECE, "copies", "kinds", "content"])

    cut = stored(_distinct_texts(texts).join(wanted, _TEXT).select("text", "pieces").mapInArrow(
        fetch, "anchor long, piece long, copies long, kinds long, content binary"), "piece-bytes")
    together = cut.filter(F.col("kinds") <= CROWD)
    blocks = 1 + (together.agg(F.sum(F.length("content"))).first()[0] or 0) // BLOCK
    searched = (together.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(blocks)).alias("block"))
                .applyInArrow(_search_block, "anchor long, piece long, runs array<int>"))
    copied = pieces.filter("kinds = 1").select(*_PIECE, F.array(F.lit(0), "windows").alias("runs"))
    runs = searched.unionByName(copied).unionByName(_search_windows(cut.filter(F.col("kinds") > CROWD)))
    side = stored(runs.join(pieces.select(*_PIECE, "texts"), _PIECE), "repeated-pieces")
    return (_joined(members.select(*_TEXT, "start", *_PIECE), side, _PIECE, "texts")
            .groupBy(*_TEXT).agg(F.flatten(F.collect_list(
                F.transform("runs", lambda x: x + F.col("start")))).alias("runs")))


def find_repeats(documents: DataFrame) -> DataFrame:
    """The repeated bytes of every document.

    Needs ``doc_id`` and ``text``.  Texts count as UTF-8 bytes, a null as an
    empty text.  A byte is repeated if a window of 200 bytes covers it that
    starts anywhere else too, in this document or another; no window crosses
    documents, and windows may overlap.  So a text of 200 bytes or more that
    has an exact copy is repeated throughout, and a shorter text never is.  Rows
    with equal or null ids count each on their own.

    Returns a row per document: ``doc_id``, ``n_bytes``, ``repeats`` (the runs
    of repeated bytes as start and end) and ``kept_sha256``, a hash of the
    remaining bytes joined together.
    """
    texts = _texts(documents)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeats, kept = [], []
            for text, runs in zip(batch.column(3), batch.column(4)):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                if not runs.is_valid:
                    repeats.append([])
                    kept.append(hashlib.sha256(data).hexdigest())
                    continue
                start, end = runs.values.to_numpy().reshape(-1, 2).T
                change = np.bincount(start, minlength=len(data) + 1) - np.bincount(
                    end + WINDOW - 1, minlength=len(data) + 1)
                covered = np.append(False, np.cumsum(change) > 0)
                edges = np.flatnonzero(covered[1:] != covered[:-1])
                repeats.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
                kept.append(hashlib.sha256(data[~covered[1:-1]]).hexdigest())
            yield pa.record_batch([*(batch.column(i) for i in range(3)), pa.array(
                repeats, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                pa.array(kept, pa.string())], [*_TEXT, "copies", "repeats", "kept_sha256"])

    measured = stored(_distinct_texts(texts).join(_repeated_runs(texts), _TEXT, "left")
                      .select(*_TEXT, "copies", "text", "runs").mapInArrow(
        measure, "text_hash long, n_bytes int, copies long, repeats array<struct<start int, end int>>, "
                 "kept_sha256 string"), "measured-texts")
    return _joined(texts.select("doc_id", *_TEXT), measured, _TEXT, "copies").select(
        "doc_id", F.col("n_bytes").cast("long").alias("n_bytes"), "repeats", "kept_sha256")


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document of the corpus is repeated text."""
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return find_repeats(read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("repeats").cast("long").alias("n_spans"), "kept_sha256")
