"""Streaming maintenance of the emission record table.

Requests and responses land as Parquet files in two folders and are read as
two streams:

* successful responses (status 201 with a JSON body) are joined to their
  estimate request by ``request_id`` with a stream-stream join, so a
  response that lands after later requests, or before its own request, still
  meets it: the join keeps both sides in Spark's state store, partitioned by
  ``request_id``.  With ``max_delay`` the join is bounded by event time
  (watermarks on both sides) and old state is dropped;
* delete requests become tombstone events;
* responses whose body is not valid JSON are routed to a quarantine table.

Each micro-batch writes one small change file set: the latest event (a record or
a tombstone) of every customer it touches, ordered by ``(request_id, attempt)``.
Readers merge the changes since the last snapshot with that snapshot and keep
each customer's latest event.  Every so many batches the changes are folded into
a new snapshot, so the bytes written follow the batches, not the table, and a
reader never merges more than that many change sets.  Applying an event twice
never changes the result, repeated request rows included, and a batch replayed
after a restart rewrites its own files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corvid.plans.records import RECORD_FIELDS, parse_responses
from corvid.session import scratch_path
from corvid.sources.tables import SCHEMAS, landing_path

RECORD_COLUMNS = ["customer_name", "request_id", *RECORD_FIELDS]

_EVENT_FIELDS = ["request_id", "attempt", "is_write", *RECORD_FIELDS]

STATE_SCHEMA = (
    "customer_name string, request_id bigint, attempt int, is_write boolean, "
    "carbon_g bigint, carbon_kg double, carbon_lb double, carbon_mt double, "
    "distance_unit string, distance_value double, estimated_at timestamp, "
    "vehicle_make string, vehicle_model string, vehicle_model_id string, vehicle_year int")


def _paths(root: str) -> dict[str, str]:
    return {k: os.path.join(root, k) for k in ("quarantine", "state", "checkpoint")}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


#: Batches whose changes are folded into a new snapshot together.
COMPACT_EVERY = 50


def complete_versions(spark: SparkSession, state_dir: str, prefix: str) -> list[int]:
    """Complete folders named ``<prefix><batch>``, oldest first."""
    jvm, hpath, fs = _fs(spark, state_dir)
    if not fs.exists(hpath):
        return []
    done = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(
                st.getPath(), "_SUCCESS")):
            done.append(int(name[len(prefix):]))
    return sorted(done)


def _read_state(spark: SparkSession, root: str) -> DataFrame:
    """The latest event of every customer: the newest snapshot ``full=<batch>``
    merged with the changes ``v=<batch>`` of later batches."""
    state_dir = _paths(root)["state"]
    full = complete_versions(spark, state_dir, "full=")[-1:]
    changes = [v for v in complete_versions(spark, state_dir, "v=") if not full or v > full[0]]
    paths = [f"{state_dir}/full={v}" for v in full] + [f"{state_dir}/v={v}" for v in changes]
    if not paths:
        return spark.createDataFrame([], STATE_SCHEMA)
    return _latest_per_customer(spark.read.schema(STATE_SCHEMA).parquet(*paths))


def read_records(spark: SparkSession, root: str) -> DataFrame:
    """The current record table: customers whose latest event is a write."""
    return _read_state(spark, root).filter(F.col("is_write")).select(*RECORD_COLUMNS)


def compact_record_state(spark: SparkSession, root: str) -> str | None:
    """Folds all changes into one snapshot ``full=<batch>``, named after the
    newest batch it covers, and returns its path.  The stream does this by
    itself; folders that a snapshot covers are left in place."""
    state_dir = _paths(root)["state"]
    versions = complete_versions(spark, state_dir, "v=")
    if not versions:
        return None
    target = f"{state_dir}/full={versions[-1]}"
    if versions[-1] not in complete_versions(spark, state_dir, "full="):
        _read_state(spark, root).write.mode("overwrite").parquet(target)
    return target


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_paths(root)["quarantine"])


def _reader(spark: SparkSession, schema, max_files: int | None, glob: str | None):
    r = spark.readStream.schema(schema)
    r = r.option("maxFilesPerTrigger", max_files) if max_files else r
    return r.option("pathGlobFilter", glob) if glob else r


def record_event_stream(spark: SparkSession, requests_src: str, responses_src: str,
                        max_files: int | None = None,
                        globs: tuple[str | None, str | None] = (None, None),
                        max_delay: str | None = None) -> DataFrame:
    """One stream of record events (writes and deletes) and quarantined
    responses, tagged by ``kind``."""
    requests = _reader(spark, SCHEMAS["emission_requests"], max_files, globs[0]) \
        .parquet(requests_src)
    responses = parse_responses(
        _reader(spark, SCHEMAS["estimate_responses"], max_files, globs[1]).parquet(responses_src))
    estimates = (requests.filter(F.col("action") == "estimate")
                 .select("request_id", "customer_name", "submitted_at"))
    ok = (responses.filter((F.col("status") == 201) & F.col("valid"))
          .select(F.col("request_id").alias("answered_id"), "attempt", "received_at", "attrs"))
    cond = F.col("request_id") == F.col("answered_id")
    if max_delay:
        estimates = estimates.withWatermark("submitted_at", max_delay)
        ok = ok.withWatermark("received_at", max_delay)
        cond = cond & F.col("received_at").between(
            F.col("submitted_at"), F.col("submitted_at") + F.expr(f"INTERVAL {max_delay}"))
    a = F.col("attrs")
    record = F.struct(
        a["carbon_g"].alias("carbon_g"), a["carbon_kg"].alias("carbon_kg"),
        a["carbon_lb"].alias("carbon_lb"), a["carbon_mt"].alias("carbon_mt"),
        a["distance_unit"].alias("distance_unit"),
        a["distance_value"].alias("distance_value"),
        F.try_to_timestamp(a["estimated_at"]).alias("estimated_at"),
        a["vehicle_make"].alias("vehicle_make"), a["vehicle_model"].alias("vehicle_model"),
        a["vehicle_model_id"].alias("vehicle_model_id"),
        a["vehicle_year"].alias("vehicle_year"))
    writes = (estimates.join(ok, cond)
              .select(F.lit("event").alias("kind"), "customer_name", "request_id",
                      F.col("attempt").cast("int").alias("attempt"),
                      F.lit(True).alias("is_write"), record.alias("record")))
    record_type = writes.schema["record"].dataType
    deletes = (requests.filter(F.col("action") == "delete")
               .select(F.lit("event").alias("kind"), "customer_name", "request_id",
                       F.lit(0).alias("attempt"), F.lit(False).alias("is_write"),
                       F.lit(None).cast(record_type).alias("record")))
    bad = (responses.filter(~F.col("valid"))
           .select(F.lit("quarantine").alias("kind"),
                   F.lit(None).cast("string").alias("customer_name"), "request_id",
                   F.col("attempt").cast("int").alias("attempt"),
                   F.lit(None).cast("boolean").alias("is_write"),
                   F.lit(None).cast(record_type).alias("record"),
                   "status", "received_at", "body"))
    return (writes.unionByName(deletes, allowMissingColumns=True)
            .unionByName(bad, allowMissingColumns=True))


def _latest_per_customer(events: DataFrame) -> DataFrame:
    order = F.struct("request_id", "attempt")
    latest = (events.groupBy("customer_name")
              .agg(F.max_by(F.struct(*_EVENT_FIELDS), order).alias("e")))
    return latest.select("customer_name", *[F.col(f"e.{c}").alias(c) for c in _EVENT_FIELDS])


def start_record_stream(spark: SparkSession, requests_src: str, responses_src: str,
                        root: str, available_now: bool = True,
                        max_files: int | None = None,
                        globs: tuple[str | None, str | None] = (None, None),
                        max_delay: str | None = None,
                        compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Starts the record maintenance stream; see the module notes.
    ``globs`` optionally filters the file names of the two landing folders;
    ``compact_every`` is the number of batches between two snapshots."""
    p = _paths(root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            (batch.filter(F.col("kind") == "quarantine")
             .select("request_id", "attempt", "status", "received_at", "body")
             .write.mode("overwrite").parquet(os.path.join(p["quarantine"], f"batch={batch_id}")))
            events = (batch.filter(F.col("kind") == "event")
                      .select("customer_name", "request_id", "attempt", "is_write", "record.*"))
            (_latest_per_customer(events).write.mode("overwrite")
             .parquet(os.path.join(p["state"], f"v={batch_id}")))
            if (batch_id + 1) % compact_every == 0:
                compact_record_state(spark, root)
        finally:
            batch.unpersist()

    stream = record_event_stream(spark, requests_src, responses_src, max_files, globs, max_delay)
    writer = (stream.writeStream.foreachBatch(merge)
              .option("checkpointLocation", p["checkpoint"]))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_stream_emission_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the record stream over the landed requests and responses until
    both are consumed and returns the record table."""
    root = scratch_path(spark, "stream-records")
    query = start_record_stream(spark, landing_path(data_dir, "emission_requests"),
                                landing_path(data_dir, "estimate_responses"), root)
    query.awaitTermination()
    return read_records(spark, root)
