"""Streaming versions of the trip jobs.

Trips land as Parquet files in a folder; Structured Streaming reads them in
arrival order and the zone table is a static, size-checked broadcast side.

* :func:`start_enrich_stream` appends each increment's enriched trips to the
  enriched table.  Every micro-batch is written to its own ``batch=<id>``
  folder with overwrite, so a batch replayed after a restart (same id, same
  files) replaces its own output instead of duplicating it: each trip is
  written exactly once.  The trips dropped for unknown zones are counted per
  batch in a small report table.
* :func:`start_monthly_counts_stream` keeps per-operator monthly counts in
  the streaming state store (one row per group, so state stays small) and
  republishes the whole counts table after every increment.  No watermark
  is set, so late trips still count in their own month.

Both keep their progress in a checkpoint folder and resume from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corvid.functions.columns import label
from corvid.operators.relational import bounded_broadcast
from corvid.plans.trips import ENRICHED_TRIPS_SQL, ZONE_ATTRS, enrich_trips
from corvid.session import scratch_path
from corvid.sources.tables import SCHEMAS, landing_path, read_table

STREAM_COLUMNS = [
    "business", "pickup_location", "dropoff_location", "date", "time_of_day",
    "trip_length", "request_to_pickup", "driver_total_pay", "rideshare_profit",
    *[f"Pickup_{a}" for a in ZONE_ATTRS], *[f"Dropoff_{a}" for a in ZONE_ATTRS],
]


def trip_stream(spark: SparkSession, source: str, max_files: int | None = None,
                file_glob: str | None = None) -> DataFrame:
    """Trips landing in the folder ``source``; ``file_glob`` keeps only the
    matching file names, for a landing folder shared with other feeds."""
    reader = spark.readStream.schema(SCHEMAS["trips"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def start_enrich_stream(spark: SparkSession, source: str, zones: DataFrame, out_dir: str,
                        checkpoint: str, available_now: bool = True,
                        max_files: int | None = None,
                        file_glob: str | None = None) -> StreamingQuery:
    """Starts the enrichment stream; see the module notes."""
    dim = bounded_broadcast(zones.select("LocationID", *ZONE_ATTRS))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            target = os.path.join(out_dir, "enriched", f"batch={batch_id}")
            enrich_trips(batch, dim).select(*STREAM_COLUMNS).write.mode("overwrite").parquet(target)
            # the kept count comes from the written files' footers
            arrived, kept = batch.count(), spark.read.parquet(target).count()
            spark.createDataFrame([(arrived, arrived - kept)], "arrived long, dropped long") \
                .write.mode("overwrite").parquet(
                    os.path.join(out_dir, "dropped", f"batch={batch_id}"))
        finally:
            batch.unpersist()

    writer = (trip_stream(spark, source, max_files, file_glob).writeStream
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_enriched(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "enriched")).select(*STREAM_COLUMNS)


def read_dropped(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per micro-batch: trips that arrived and trips dropped for unknown zones."""
    return spark.read.parquet(os.path.join(out_dir, "dropped"))


def run_stream_enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the enrichment stream over the landed trips until every file is
    processed and returns the enriched table."""
    root = scratch_path(spark, "stream-enrich")
    query = start_enrich_stream(spark, landing_path(data_dir, "trips"), read_table(spark, data_dir, "zones"),
                                os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    query.awaitTermination()
    return read_enriched(spark, os.path.join(root, "out"))


def monthly_counts(stream: DataFrame, zones: DataFrame) -> DataFrame:
    """Running counts per operator and month of year of enriched trips."""
    enriched = enrich_trips(stream.select("business", "pickup_location", "dropoff_location",
                                          "date"), zones)
    return (enriched.groupBy("business", F.month("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("counts")))


def start_monthly_counts_stream(spark: SparkSession, source: str, zones: DataFrame,
                                out_dir: str, checkpoint: str, available_now: bool = True,
                                max_files: int | None = None,
                                file_glob: str | None = None) -> StreamingQuery:
    """Starts the monthly count stream; after every increment the complete
    counts table is rewritten under ``out_dir/counts/batch=<id>`` and the
    newest batch folder is the current table."""
    counts = monthly_counts(trip_stream(spark, source, max_files, file_glob), zones)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table = batch.select(label(F.col("business"), "-", F.col("month")).alias("business_month"),
                             "counts")
        table.coalesce(1).write.mode("overwrite").parquet(
            os.path.join(out_dir, "counts", f"batch={batch_id}"))

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts table published by the newest increment."""
    folder = os.path.join(out_dir, "counts")
    batches = spark.read.parquet(folder).select(F.max("batch")).first()[0]
    return spark.read.parquet(os.path.join(folder, f"batch={batches}"))


def run_stream_monthly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the monthly count stream over the landed trips and returns the current counts."""
    root = scratch_path(spark, "stream-counts")
    query = start_monthly_counts_stream(spark, landing_path(data_dir, "trips"),
                                        read_table(spark, data_dir, "zones"),
                                        os.path.join(root, "out"),
                                        os.path.join(root, "checkpoint"))
    query.awaitTermination()
    return read_current_counts(spark, os.path.join(root, "out"))


# SQL statement of the final enriched table, over tables named trips and zones.

STREAM_ENRICHED_TRIPS_SQL = f"SELECT {', '.join(STREAM_COLUMNS)} FROM ({ENRICHED_TRIPS_SQL})"
