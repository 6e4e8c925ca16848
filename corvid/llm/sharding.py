"""Assigns documents to shards through a permutation-filled lookup table.

Each shard prefers the table's slots in an order of its own: from a start
given by its name, in steps of a size given by its name, which reaches every
slot of a prime-sized table.  The shards take turns, each claiming the first
free slot it prefers, until the table is full.  Shards get equal numbers of
slots, and adding or removing one moves few documents besides its own.

The table depends on the shard names alone.  It is broadcast, so a document is
placed by one hash and one lookup, without a shuffle.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.tables import read
from corvid.session import scratch_path

#: Slots of the lookup table: a prime, over a hundred times the shards.
SLOTS = 65_537

#: Shards of the corpus.
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def lookup_table(shards: tuple[str, ...] = SHARDS, slots: int = SLOTS) -> list[str]:
    """The shard of every slot.  The order of ``shards`` makes no difference."""
    if not 0 < len(set(shards)) <= slots:
        raise ValueError("there must be at least one shard and no more than slots")
    turns = []
    for name in sorted(set(shards)):
        digest = blake2b(name.encode(), digest_size=16).digest()
        start, step = int.from_bytes(digest[:8]) % slots, int.from_bytes(digest[8:]) % (slots - 1) + 1
        turns.append([name, start, step])
    table: list[str | None] = [None] * slots
    free = slots
    while free:
        for turn in turns[:free]:
            name, at, step = turn
            while table[at] is not None:
                at = (at + step) % slots
            table[at], turn[1] = name, at
        free -= min(free, len(turns))
    return table


def assign_shards(documents: DataFrame, shards: tuple[str, ...] = SHARDS,
                  slots: int = SLOTS) -> DataFrame:
    """Adds ``slot`` and ``shard`` to every document (replacing columns of
    these names).

    The slot comes from a hash of ``doc_id``, so a document keeps its shard
    when its text changes; a document without an id is placed by its text.
    """
    table = documents.sparkSession.createDataFrame(
        list(enumerate(lookup_table(shards, slots))), "slot int, shard string")
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    placed = documents.drop("slot", "shard").withColumn("slot", F.pmod(key, F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot")  # one row per slot, whatever the corpus


def write_shards(documents: DataFrame, path: str, shards: tuple[str, ...] = SHARDS) -> None:
    """Writes each shard's documents to a folder of its own below ``path``.
    Spark splits shards too large for one task over several files."""
    (assign_shards(documents, shards).hint("rebalance", "shard")
     .write.partitionBy("shard").parquet(path))


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the whole corpus as shards and lists every document's place."""
    path, documents = scratch_path(spark, "shards"), read(spark, data_dir, "documents")
    write_shards(documents, path)
    return spark.read.schema(assign_shards(documents).schema).parquet(path).select("doc_id", "slot", "shard")
