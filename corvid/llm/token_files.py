"""Writes a corpus as token ids in length-delimited binary files.

Each document is one record, framed so that a reader can skip along a file and
notice damage::

    length of the payload        unsigned 64-bit
    masked CRC-32 of the length  unsigned 32-bit
    payload                      width of an id in bytes (1 byte), whether the
                                 document has an id (1 byte), the id (64-bit),
                                 then the token ids, all little-endian
    masked CRC-32 of the payload unsigned 32-bit
    line feed

Spark's own writer stores the frames (the closing line feed is its record
separator), so files commit as a whole, reach any storage Spark writes to, and
survive lost executors.  Files follow the order of ``doc_id``.  A separate
offset index lists where each record starts, for reads in shuffled order.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.llm.encoding import word_encoder
from corvid.llm.tables import read, stored
from corvid.operators.relational import bounded_broadcast
from corvid.session import scratch_path

#: Records per file; bounds the memory that reading one file takes.
RECORDS_PER_FILE = 10_000

_LENGTH, _CRC, _HEAD = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<BBq")


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted by a constant, so that the checksum of data
    that itself holds checksums stays meaningful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One record without its closing line feed."""
    width = 2 if not len(ids) or int(ids.max()) < 1 << 16 else 4
    payload = _HEAD.pack(width, doc_id is not None, doc_id or 0) + ids.astype(f"<u{width}").tobytes()
    length = _LENGTH.pack(len(payload))
    return length + _CRC.pack(masked_crc(length)) + payload + _CRC.pack(masked_crc(payload))


def records(content: bytes) -> Iterator[tuple[int, int | None, np.ndarray]]:
    """The offset, document id and token ids of every record of a file."""
    at = 0
    while at < len(content):
        length = content[at:at + 8]
        n = _LENGTH.unpack(length)[0]
        payload = content[at + 12:at + 12 + n]
        if (len(payload) < n or _CRC.unpack_from(content, at + 8)[0] != masked_crc(length)
                or _CRC.unpack_from(content, at + 12 + n)[0] != masked_crc(payload)):
            raise ValueError(f"damaged record at byte {at}")
        width, known, doc_id = _HEAD.unpack_from(payload)
        yield at, doc_id if known else None, np.frombuffer(payload, f"<u{width}", offset=_HEAD.size)
        at += n + 17


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int,
                      records_per_file: int = RECORDS_PER_FILE) -> None:
    """Encodes every whole text and writes the ids, ``end_id`` last, below
    ``path`` in ascending ``doc_id`` order (null ids first, equal ids by a
    hash of their texts).  A null text is an empty one."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            names = batch.column(0).to_pylist()
            for row, ids, counts in encoder.blocks(batch.column(1)):
                parts = np.split(ids, np.cumsum(counts)[:-1])
                frames = [frame(names[row + i], np.append(p, np.uint32(end_id)))
                          for i, p in enumerate(parts)]
                yield pa.record_batch([pa.array(frames, pa.binary())], ["record"])

    (documents.select("doc_id", "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(encode, "record binary").select(F.col("record").cast("string"))
     .write.option("maxRecordsPerFile", records_per_file).text(path))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per record: ``file``, ``record`` (place in the file), ``offset``
    (its first byte), ``doc_id``, ``before`` (ids earlier in the file),
    ``n_tokens``, ``ids_crc32`` (of the ids as unsigned 32-bit integers) and,
    if asked for, the ``ids``.  A failed checksum stops the read."""
    schema = ("file string, record long, offset long, doc_id long, before long, n_tokens long, "
              "ids_crc32 long" + ", ids array<long>" * with_ids)
    names = [c.split()[0] for c in schema.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows, before = [], 0
                for k, (offset, doc_id, ids) in enumerate(records(content.as_py())):
                    crc = zlib.crc32(ids.astype("<u4").tobytes())
                    rows.append((name.as_py(), k, offset, doc_id, before, len(ids), crc)
                                + ((ids.astype(np.int64),) if with_ids else ()))
                    before += len(ids)
                types = [pa.string()] + [pa.int64()] * 6 + [pa.list_(pa.int64())] * with_ids
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(parse, schema)


def offset_index(spark: SparkSession, path: str) -> DataFrame:
    """The stored offset index of token files: one row per record with its
    file, first byte and ``start``, the ids of all records before it."""
    index = stored(read_token_files(spark, path, with_ids=False), "offset-index")
    part = lambda i: F.regexp_extract("file", r"part-(\d+)-.*-c(\d+)", i).cast("long")
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n")).withColumn(
        "earlier", F.coalesce(F.sum("n").over(
            Window.orderBy(part(1), part(2)).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (index.join(bounded_broadcast(files.select("file", "earlier")), "file")
            .select("file", "record", "offset", "doc_id", (F.col("earlier") + F.col("before")).alias("start"),
                    "n_tokens", "ids_crc32"))


def corpus_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the whole corpus as token files, reads them back and lists each
    document's place, length and checksum."""
    path = scratch_path(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read(spark, data_dir, "documents"), path, tokenizer, end_id=2)
    return offset_index(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32",
                                            F.element_at(F.split("file", "/"), -1).alias("file"), "offset")
