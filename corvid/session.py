"""Session helpers: a local session for development and a shared
checkpoint folder for iterative jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "corvid") -> SparkSession:
    """Builds a local session configured the way the jobs expect.

    Adaptive execution stays on so that shuffle partitions are coalesced
    and skewed joins are split at run time; the session time zone is UTC
    so that date conversions do not depend on the machine.
    """
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """Returns the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be shared storage that every executor can
    reach, so it is read from the session.  Only a local session without the
    setting gets a fresh private folder, since there all tasks share one disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared "
            "checkpoint folder on a cluster")
    folder = tempfile.mkdtemp(prefix="corvid-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the shared checkpoint folder.

    Reliable checkpoints survive the loss of an executor, unlike cached or
    locally checkpointed blocks, and keep the plans of loops from growing.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the checkpoint folder for intermediate tables."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def checkpoint_partitioned(df: DataFrame) -> DataFrame:
    """Like :func:`cut_lineage`, and keeps the hash partitioning of ``df`` on
    record, so later joins and aggregations on the same key reuse it instead
    of shuffling again.

    Adaptive execution leaves a plan's final partitioning open until it has
    run, so it is switched off for this one checkpoint and restored after.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    key = "spark.sql.adaptive.enabled"
    previous = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        return df.checkpoint(eager=True)
    finally:
        spark.conf.set(key, previous)
