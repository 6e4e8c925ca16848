"""Continuous watch over the estimate service.

Requests and responses are two streams.  Every response counts in the hour it
was received, as soon as it lands; its waiting time follows once its request is
there too, whichever comes first, through a stream-stream join that keeps both
sides in Spark's state store.

Every increment adds its own counts to the table published before it and
publishes the sum as ``health/batch=<id>``.  Waits are added up in whole
microseconds, so neither restarts nor the way the streams are cut into
increments can change a digit, and an increment that is replayed after a stop
rewrites its own folder from the same predecessor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corvid.session import scratch_path
from corvid.sources.tables import SCHEMAS, landing_path
from corvid.streaming.records import complete_versions

_COUNTS = ["n_responses", "n_failed", "n_retries", "n_waits", "wait_us"]
HEALTH_SCHEMA = "hour timestamp, " + ", ".join(f"{c} bigint" for c in _COUNTS) + ", max_wait_us bigint"


def _landed(spark: SparkSession, table: str, source: str, max_files: int | None, file_glob: str | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    reader = reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    return (reader.option("pathGlobFilter", file_glob) if file_glob else reader).parquet(source)


def service_events(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per response with what it counts for, and one per response that
    met its request with the time it took."""
    responses = responses.filter("received_at IS NOT NULL")
    # whole hours since 1970, whatever the time zone of the session
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600).alias("hour")
    zero = F.lit(0).cast("bigint")

    def flag(condition):
        return F.coalesce(condition, F.lit(False)).cast("bigint")

    counted = responses.select(
        hour, F.lit(1).cast("bigint").alias("n_responses"), flag(~F.col("status").eqNullSafe(201)).alias("n_failed"),
        flag(F.col("attempt") > 1).alias("n_retries"), zero.alias("n_waits"), zero.alias("wait_us"),
        F.lit(None).cast("bigint").alias("max_wait_us"))
    asked = (requests.filter("request_id IS NOT NULL AND submitted_at IS NOT NULL")
             .select(F.col("request_id").alias("asked_id"), "submitted_at").dropDuplicates(["asked_id"]))
    wait = F.unix_micros("received_at") - F.unix_micros("submitted_at")
    waited = responses.join(asked, F.col("request_id") == F.col("asked_id")).select(
        hour, zero.alias("n_responses"), zero.alias("n_failed"), zero.alias("n_retries"),
        F.lit(1).cast("bigint").alias("n_waits"), wait.alias("wait_us"), wait.alias("max_wait_us"))
    return counted.unionByName(waited)


def _add_up(events: DataFrame) -> DataFrame:
    return events.groupBy("hour").agg(*[F.sum(c).alias(c) for c in _COUNTS], F.max("max_wait_us").alias("max_wait_us"))


def start_health_stream(spark: SparkSession, requests_source: str, responses_source: str, out_dir: str,
                        checkpoint: str, available_now: bool = True, max_files: int | None = None,
                        file_globs: tuple[str | None, str | None] = (None, None)) -> StreamingQuery:
    """Starts the watch over the files landing in both folders; see the module
    notes.  ``file_globs`` pick the files where a folder holds other feeds too."""
    events = service_events(
        _landed(spark, "emission_requests", requests_source, max_files, file_globs[0]),
        _landed(spark, "estimate_responses", responses_source, max_files, file_globs[1]))

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch_id:
            before = session.read.schema(HEALTH_SCHEMA).parquet(_table(out_dir, batch_id - 1))
            batch = before.unionByName(_add_up(batch))
        # one row per hour of service: a small table, whatever the traffic
        _add_up(batch).coalesce(1).write.mode("overwrite").parquet(_table(out_dir, batch_id))

    writer = events.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _table(out_dir: str, batch_id: int) -> str:
    return os.path.join(out_dir, "health", f"batch={batch_id}")


def read_service_health(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table published by the latest increment: per UTC hour, responses,
    failures, retries and waiting times in seconds."""
    done = complete_versions(spark, os.path.join(out_dir, "health"), "batch=")
    table = (spark.read.schema(HEALTH_SCHEMA).parquet(_table(out_dir, done[-1])) if done
             else spark.createDataFrame([], HEALTH_SCHEMA))
    mean = F.try_divide(F.col("wait_us"), F.col("n_waits")) / 1e6
    return table.select("hour", "n_responses", "n_failed", "n_retries", mean.alias("mean_wait_s"),
                        (F.col("max_wait_us") / 1e6).alias("max_wait_s"))


def run_stream_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers, failures, retries and waiting times of the estimate service per hour, watched as streams."""
    root = scratch_path(spark, "stream-health")
    start_health_stream(spark, landing_path(data_dir, "emission_requests"), landing_path(data_dir, "estimate_responses"),
                        os.path.join(root, "out"), os.path.join(root, "checkpoint")).awaitTermination()
    return read_service_health(spark, os.path.join(root, "out"))


SERVICE_HEALTH_SQL = """
WITH asked AS (SELECT request_id, any_value(submitted_at) AS submitted_at FROM emission_requests
               WHERE submitted_at IS NOT NULL GROUP BY request_id),
w AS (SELECT r.*, epoch_us(r.received_at) - epoch_us(a.submitted_at) AS wait_us
      FROM estimate_responses r LEFT JOIN asked a USING (request_id) WHERE r.received_at IS NOT NULL)
SELECT date_trunc('hour', received_at) AS hour, count(*) AS n_responses,
       count(*) FILTER (WHERE status IS DISTINCT FROM 201) AS n_failed,
       count(*) FILTER (WHERE attempt > 1) AS n_retries,
       avg(wait_us) / 1e6 AS mean_wait_s, max(wait_us) / 1e6 AS max_wait_s
FROM w GROUP BY 1
"""
