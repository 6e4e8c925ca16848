"""Small helpers shared by the corpus operators: scans of the landed tables
and intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.session import scratch_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scans ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once as Parquet in the shared checkpoint folder and
    returns a scan of it.

    Every later use reads the table instead of repeating the work, survives
    the loss of executors and reads only the columns it needs.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
