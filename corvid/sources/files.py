"""File scans and sinks: headed CSV, Parquet snapshots, run-stamped folders
and object-store settings."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             sep: str = ",") -> DataFrame:
    """Scans a headed CSV file or folder.

    Without a schema every column is a string, named from the header; with one
    the columns are typed by position, which is how landed exports are read.
    """
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", True)
    return reader.csv(path)


def run_stamp(run_ts: _dt.datetime | None = None) -> str:
    """A folder-safe stamp such as ``20240105_101500`` (no ``:`` characters,
    which some file systems reject in paths)."""
    ts = run_ts or _dt.datetime.now(_dt.timezone.utc)
    return ts.strftime("%Y%m%d_%H%M%S")


def stamped_path(root: str, name: str, run_ts: _dt.datetime | None = None) -> str:
    return os.path.join(root, f"{name}_{run_stamp(run_ts)}")


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Overwrites ``path`` with a headed CSV.

    ``single_file`` merges the output into one part file; it runs the write in
    one task, so it is meant for small reports (one row per group), never for
    fact tables.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)
    return path


def write_report(df: DataFrame, root: str, name: str,
                 run_ts: _dt.datetime | None = None) -> str:
    """Writes a grouped report as one headed CSV file in a run-stamped folder."""
    return write_csv(df, stamped_path(root, name, run_ts), single_file=True)


def write_snapshot(df: DataFrame, path: str,
                   partition_by: list[str] | None = None) -> str:
    """Overwrites ``path`` with a Parquet snapshot that keeps its types."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def object_store_options(endpoint: str, path_style: bool = True) -> dict[str, str]:
    """Session settings that point scans and sinks at an S3-compatible store.

    Credentials are not passed here; the S3A connector takes them from the
    environment or the instance profile.  Apply the result with
    ``SparkSession.builder.config(map=...)``.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled":
            str(endpoint.startswith("https")).lower(),
        "spark.hadoop.fs.s3a.aws.credentials.provider":
            "com.amazonaws.auth.EnvironmentVariableCredentialsProvider",
    }


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows, for a look at a table's shape and content."""
    return df.limit(n)
