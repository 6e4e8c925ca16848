"""Keyed emission records, maintained from the request and response logs of
the emission estimate service.

A customer's record is replaced whole by their latest successful estimate
and removed by a delete; fetches read it.  Instead of replaying requests one
by one, the jobs express the replay as set operations ordered by
``request_id``:

* the current table is one ``max_by`` per customer over write and delete
  events (a grouped aggregation with map-side partial aggregation, so a very
  busy customer costs no more than a quiet one);
* the state seen by a fetch or delete is an as-of lookup of the customer's
  last event with a smaller ``request_id`` (``corvid.operators.asof``).

The vehicle catalogue arrives as landed JSON responses; it is flattened with
``from_json`` and ``posexplode``, and requests are resolved against it with
first-match lookups.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvid.functions.columns import default, epoch_to_date, safe_ratio
from corvid.operators.asof import last_event_before
from corvid.operators.relational import bounded_broadcast, lookup_first
from corvid.session import cut_lineage
from corvid.sources.files import stamped_path, write_snapshot
from corvid.sources.tables import read_table

# --------------------------------------------------------------------------
# JSON shapes of the landed responses
# --------------------------------------------------------------------------

MAKE_LIST = T.ArrayType(T.StructType([T.StructField("data", T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("attributes", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("number_of_models", T.IntegerType())]))]))]))

MODEL_LIST = T.ArrayType(T.StructType([T.StructField("data", T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("attributes", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("vehicle_make", T.StringType())]))]))]))

ESTIMATE_ATTRIBUTES = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("distance_value", T.DoubleType()),
    T.StructField("distance_unit", T.StringType()),
    T.StructField("vehicle_make", T.StringType()),
    T.StructField("vehicle_model", T.StringType()),
    T.StructField("vehicle_year", T.IntegerType()),
    T.StructField("vehicle_model_id", T.StringType()),
    T.StructField("carbon_g", T.LongType()),
    T.StructField("carbon_lb", T.DoubleType()),
    T.StructField("carbon_kg", T.DoubleType()),
    T.StructField("carbon_mt", T.DoubleType()),
    T.StructField("estimated_at", T.StringType()),
])

RESPONSE_BODY = T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("attributes", ESTIMATE_ATTRIBUTES)])),
    T.StructField("message", T.StringType()),
])

#: The eleven stored fields of an emission record, in stored order.
RECORD_FIELDS = [
    "carbon_g", "carbon_kg", "carbon_lb", "carbon_mt", "distance_unit",
    "distance_value", "estimated_at", "vehicle_make", "vehicle_model",
    "vehicle_model_id", "vehicle_year",
]

MODELS_ENDPOINT = r"^/vehicle_makes/[^/]+/vehicle_models$"
MAKES_ENDPOINT = "/vehicle_makes"


# --------------------------------------------------------------------------
# Vehicle catalogue
# --------------------------------------------------------------------------

def flatten_payload(df: DataFrame, col: str, schema: T.DataType) -> DataFrame:
    """Parses a JSON text column and explodes its array, keeping the element
    position as ``position``; returns ``df``'s other columns plus
    ``position`` and ``element``."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, F.posexplode(F.from_json(F.col(col), schema))
                     .alias("position", "element"))


def vehicle_makes(api: DataFrame) -> DataFrame:
    """The make list: ``id``, ``name``, ``number_of_models``, ``position``."""
    rows = api.filter((F.col("status") == 200) & (F.col("endpoint") == MAKES_ENDPOINT))
    flat = flatten_payload(rows.select("body"), "body", MAKE_LIST)
    return flat.select(F.col("element.data.id").alias("id"),
                       F.col("element.data.attributes.name").alias("name"),
                       F.col("element.data.attributes.number_of_models").alias("number_of_models"),
                       F.col("position").cast("int").alias("position"))


def vehicle_models(api: DataFrame) -> DataFrame:
    """One row per model element of every make's model list."""
    rows = api.filter((F.col("status") == 200) & F.col("endpoint").rlike(MODELS_ENDPOINT))
    flat = flatten_payload(rows.select("make_id", "body"), "body", MODEL_LIST)
    return flat.select("make_id",
                       F.col("element.data.attributes.vehicle_make").alias("make_name"),
                       F.col("element.data.id").alias("model_id"),
                       F.col("element.data.attributes.name").alias("model_name"),
                       F.col("element.data.attributes.year").alias("year"),
                       F.col("position").cast("int").alias("position"))


def run_flatten_vehicle_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vehicle model of the landed catalogue responses, with its make."""
    return vehicle_models(read_table(spark, data_dir, "vehicle_api"))


def write_vehicle_catalog(spark: SparkSession, data_dir: str, out_root: str,
                          run_ts: _dt.datetime | None = None) -> dict[str, str]:
    api = read_table(spark, data_dir, "vehicle_api")
    paths = {"makes": stamped_path(out_root, "vehicle_makes", run_ts),
             "models": stamped_path(out_root, "vehicle_models", run_ts)}
    write_snapshot(vehicle_makes(api), paths["makes"])
    write_snapshot(vehicle_models(api), paths["models"])
    return paths


# --------------------------------------------------------------------------
# Requests and responses
# --------------------------------------------------------------------------

def distinct_requests(requests: DataFrame, action: str | None = None) -> DataFrame:
    """One row per ``request_id`` (repeated rows are double submits)."""
    out = requests if action is None else requests.filter(F.col("action") == action)
    return out.dropDuplicates(["request_id"])


def parse_distance(text: Column) -> Column:
    """Distance text to a number: spaces trimmed, a decimal comma accepted,
    blank or unreadable text null."""
    cleaned = F.regexp_replace(F.trim(text), ",", ".")
    return F.when(cleaned != "", cleaned).try_cast("double")


def resolve_vehicles(estimates: DataFrame, makes: DataFrame, models: DataFrame) -> DataFrame:
    """Adds ``make_id``, ``model_id`` and ``status`` to estimate requests.

    The make is the first make-list element whose name equals the request's
    make exactly; the model is the first element of that make's model list
    with the same name and year (the request's year text, trimmed, as an
    integer).
    """
    req = estimates.withColumn("__year", F.trim("year").try_cast("int"))
    req = lookup_first(req, makes, [("vehicle_make", "name")], "position", {"id": "make_id"})
    req = lookup_first(req, models,
                       [("make_id", "make_id"), ("vehicle_model", "model_name"),
                        ("__year", "year")],
                       "position", {"model_id": "model_id"})
    status = (F.when(F.col("make_id").isNull(), "unknown_make")
              .when(F.col("model_id").isNull(), "unknown_model")
              .otherwise("ok"))
    return req.drop("__year").withColumn("status", status)


def _catalog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    api = read_table(spark, data_dir, "vehicle_api")
    return vehicle_makes(api), vehicle_models(api)


def run_resolve_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    makes, models = _catalog(spark, data_dir)
    est = distinct_requests(read_table(spark, data_dir, "emission_requests"), "estimate")
    return resolve_vehicles(est, makes, models).select(
        "request_id", "customer_name", "make_id", "model_id", "status")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parses response bodies: ``valid`` tells whether the body is JSON,
    ``message`` and ``attrs`` (the estimate attributes) are extracted."""
    body = F.from_json(F.col("body"), RESPONSE_BODY, {"mode": "PERMISSIVE"})
    return (responses
            .withColumn("valid", F.col("body").isNotNull() & F.get_json_object("body", "$").isNotNull())
            .withColumn("__b", body)
            .withColumn("message", F.col("__b.message"))
            .withColumn("attrs", F.col("__b.data.attributes"))
            .drop("__b"))


def successful_estimates(responses: DataFrame) -> DataFrame:
    """Per request, the attributes of its highest successful attempt."""
    ok = parse_responses(responses).filter((F.col("status") == 201) & F.col("valid"))
    return ok.groupBy("request_id").agg(F.max_by("attrs", "attempt").alias("attrs"))


def _record_columns(attrs: str = "attrs") -> list[Column]:
    a = F.col(attrs)
    return [a["carbon_g"].alias("carbon_g"), a["carbon_kg"].alias("carbon_kg"),
            a["carbon_lb"].alias("carbon_lb"), a["carbon_mt"].alias("carbon_mt"),
            a["distance_unit"].alias("distance_unit"),
            a["distance_value"].alias("distance_value"),
            F.try_to_timestamp(a["estimated_at"]).alias("estimated_at"),
            a["vehicle_make"].alias("vehicle_make"),
            a["vehicle_model"].alias("vehicle_model"),
            a["vehicle_model_id"].alias("vehicle_model_id"),
            a["vehicle_year"].alias("vehicle_year")]


def split_failures(estimates: DataFrame, responses: DataFrame) -> DataFrame:
    """Estimate requests without any successful response, with the status
    and message of their highest attempt (null when never answered)."""
    parsed = parse_responses(responses)
    succeeded = parsed.filter(F.col("status") == 201).select("request_id")
    last = (parsed.groupBy("request_id")
            .agg(F.max_by(F.struct("status", "message"), "attempt").alias("last")))
    failed = estimates.join(succeeded, "request_id", "left_anti")
    return (failed.join(last, "request_id", "left")
            .select("request_id", "customer_name",
                    F.col("last.status").alias("last_status"),
                    F.col("last.message").alias("message")))


def run_split_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    est = distinct_requests(read_table(spark, data_dir, "emission_requests"), "estimate")
    return split_failures(est, read_table(spark, data_dir, "estimate_responses"))


# --------------------------------------------------------------------------
# Record writes, deletes and the current table
# --------------------------------------------------------------------------

def record_writes(estimates: DataFrame, responses: DataFrame) -> DataFrame:
    """Successful estimates as record writes: ``customer_name``,
    ``request_id`` and the eleven stored fields."""
    ok = successful_estimates(responses)
    return (estimates.select("request_id", "customer_name").join(ok, "request_id")
            .select("customer_name", "request_id", *_record_columns()))


def upsert_records(writes: DataFrame) -> DataFrame:
    """One record per customer: the write with the largest ``request_id``."""
    fields = ["request_id", *RECORD_FIELDS]
    latest = (writes.groupBy("customer_name")
              .agg(F.max_by(F.struct(*fields), "request_id").alias("r")))
    return latest.select("customer_name", *[F.col(f"r.{c}").alias(c) for c in fields])


def _requests(spark, data_dir):
    return distinct_requests(read_table(spark, data_dir, "emission_requests"))


def run_upsert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    req = _requests(spark, data_dir)
    writes = record_writes(req.filter(F.col("action") == "estimate"),
                           read_table(spark, data_dir, "estimate_responses"))
    return upsert_records(writes)


def record_events(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Writes and deletes in one table: ``customer_name``, ``request_id``,
    ``is_write`` and the stored fields (null for deletes)."""
    writes = record_writes(requests.filter(F.col("action") == "estimate"), responses)
    deletes = (requests.filter(F.col("action") == "delete")
               .select("customer_name", "request_id"))
    return (writes.withColumn("is_write", F.lit(True))
            .unionByName(deletes.withColumn("is_write", F.lit(False)),
                         allowMissingColumns=True))


def current_records(events: DataFrame) -> DataFrame:
    """The record table after applying every event in ``request_id`` order:
    the customer's last event, kept when it is a write."""
    fields = ["request_id", "is_write", *RECORD_FIELDS]
    last = (events.groupBy("customer_name")
            .agg(F.max_by(F.struct(*fields), "request_id").alias("r")))
    return (last.filter(F.col("r.is_write"))
            .select("customer_name", *[F.col(f"r.{c}").alias(c)
                                       for c in ["request_id", *RECORD_FIELDS]]))


def _events(spark, data_dir):
    return record_events(_requests(spark, data_dir),
                         read_table(spark, data_dir, "estimate_responses"))


def run_record_emission_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current emission record of every customer after all writes and deletes."""
    return current_records(_events(spark, data_dir))


def publish_records(spark: SparkSession, data_dir: str, out_root: str,
                    run_ts: _dt.datetime | None = None) -> dict[str, object]:
    """The whole record job: resolves the vehicles of estimate requests,
    reports failed estimates (never stored), and writes the new record
    snapshot in place of the previous one.

    Returns the paths written and the number of records.
    """
    requests = _requests(spark, data_dir)
    responses = read_table(spark, data_dir, "estimate_responses")
    makes, models = _catalog(spark, data_dir)
    resolved = resolve_vehicles(requests.filter(F.col("action") == "estimate"), makes, models)
    failures = split_failures(requests.filter(F.col("action") == "estimate"), responses)
    records = current_records(record_events(requests, responses))
    paths = {
        "resolved": stamped_path(out_root, "resolved_requests", run_ts),
        "failures": stamped_path(out_root, "failed_estimates", run_ts),
        "records": f"{out_root.rstrip('/')}/emission_records",
    }
    write_snapshot(resolved.select("request_id", "customer_name", "make_id",
                                   "model_id", "status"), paths["resolved"])
    write_snapshot(failures, paths["failures"])
    write_snapshot(records, paths["records"])
    return {**paths, "count": spark.read.parquet(paths["records"]).count()}


# --------------------------------------------------------------------------
# Fetches and deletes against the state of their moment
# --------------------------------------------------------------------------

def lookup_records(fetches: DataFrame, events: DataFrame, ranges: int | None = None) -> DataFrame:
    """Answers each fetch with the customer's record as it stood just before
    it: ``found`` and a few record fields."""
    seen = last_event_before(
        fetches.select("request_id", "customer_name"), events, "customer_name",
        "request_id", ["is_write", "request_id", "carbon_kg", "vehicle_model_id"],
        ranges=ranges)
    found = F.coalesce(F.col("prior.is_write"), F.lit(False))
    return seen.select("request_id", "customer_name", found.alias("found"),
                       F.when(found, F.col("prior.carbon_kg")).alias("carbon_kg"),
                       F.when(found, F.col("prior.vehicle_model_id")).alias("vehicle_model_id"),
                       F.when(found, F.col("prior.request_id")).alias("record_request_id"))


def delete_records(deletes: DataFrame, events: DataFrame, ranges: int | None = None) -> DataFrame:
    """For each delete, whether the customer had a record just before it."""
    seen = last_event_before(deletes.select("request_id", "customer_name"), events,
                             "customer_name", "request_id", ["is_write"], ranges=ranges)
    return seen.select("request_id", "customer_name",
                       F.coalesce(F.col("prior.is_write"), F.lit(False)).alias("removed"))


def run_lookup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    req = _requests(spark, data_dir)
    events = record_events(req, read_table(spark, data_dir, "estimate_responses"))
    return lookup_records(req.filter(F.col("action") == "fetch"), events)


def run_delete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    req = _requests(spark, data_dir)
    events = record_events(req, read_table(spark, data_dir, "estimate_responses"))
    return delete_records(req.filter(F.col("action") == "delete"), events)


def record_history(events: DataFrame, ranges: int | None = None) -> DataFrame:
    """Every version of every customer's record and the event that ended it.

    One row per write: ``ended_by`` is the customer's next write or delete, and
    ``state`` tells whether the version was ``replaced`` or ``deleted`` or is
    ``current``.  The next event is the last one before in descending order, so
    busy customers are split as in the lookups.
    """
    events = cut_lineage(events.select("request_id", "customer_name", "carbon_g", "vehicle_model_id", "is_write")
                         .withColumn("__back", -F.col("request_id")))
    seen = last_event_before(events.filter("is_write"), events, "customer_name", "__back",
                             ["request_id", "is_write"], ranges=ranges, result="next")
    state = (F.when(F.col("next").isNull(), "current").when(F.col("next.is_write"), "replaced")
             .otherwise("deleted"))
    return seen.select("request_id", "customer_name", "carbon_g", "vehicle_model_id",
                       F.col("next.request_id").alias("ended_by"), state.alias("state"))


def run_emission_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every customer's emission record, and what ended it."""
    return record_history(_events(spark, data_dir))


# --------------------------------------------------------------------------
# Listing and totals
# --------------------------------------------------------------------------

def emission_rows(records: DataFrame) -> DataFrame:
    """Current records with 0 for missing measures and ``Unknown`` names."""
    return records.select(
        "customer_name",
        default("carbon_g", 0).cast("bigint").alias("carbon_g"),
        default("carbon_kg", 0.0).alias("carbon_kg"),
        default("carbon_mt", 0.0).alias("carbon_mt"),
        default("vehicle_make", "Unknown").alias("vehicle_make"),
        default("vehicle_model", "Unknown").alias("vehicle_model"))


def _emissions_by(rows: DataFrame, key: str) -> DataFrame:
    grouped = (rows.groupBy(key)
               .agg(F.sum("carbon_g").cast("bigint").alias("carbon_g"),
                    F.sum("carbon_kg").alias("carbon_kg"),
                    F.sum("carbon_mt").alias("carbon_mt")))
    # the grand total is a global aggregate, so exactly one row: it is
    # broadcast and joined on a constant key
    total = rows.agg(F.sum("carbon_kg").alias("__total")).withColumn("__one", F.lit(1))
    return (grouped.withColumn("__one", F.lit(1))
            .join(F.broadcast(total), "__one")
            .select(key, "carbon_g", "carbon_kg", "carbon_mt",
                    safe_ratio(F.col("carbon_kg"), F.col("__total")).alias("share")))


def emissions_by_model(rows: DataFrame) -> DataFrame:
    """Stored carbon per model name (different makes merge), with shares."""
    return _emissions_by(rows, "vehicle_model")


def emissions_by_make(rows: DataFrame) -> DataFrame:
    """Stored carbon per make, with shares."""
    return _emissions_by(rows, "vehicle_make")


def run_emission_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return emission_rows(current_records(_events(spark, data_dir)))


def run_emissions_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return emissions_by_model(run_emission_rows(spark, data_dir))


def run_emissions_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    return emissions_by_make(run_emission_rows(spark, data_dir))


# --------------------------------------------------------------------------
# Estimating emissions for new requests
# --------------------------------------------------------------------------

KM_PER_MILE = 1.609344
LB_PER_KG = 2.20462


def emission_factors(responses: DataFrame) -> DataFrame:
    """Grams of carbon per kilometre for each vehicle model, learned from the
    successful estimates the service returned (mean of carbon_g / km)."""
    ok = successful_estimates(responses).select("attrs.*")
    km = F.when(F.col("distance_unit") == "mi", F.col("distance_value") * KM_PER_MILE) \
        .otherwise(F.col("distance_value"))
    return (ok.filter(km > 0)
            .groupBy("vehicle_model_id")
            .agg(F.avg(F.col("carbon_g") / km).alias("grams_per_km"),
                 F.count(F.lit(1)).alias("observations")))


def emission_factor_drift(responses: DataFrame) -> DataFrame:
    """Grams per kilometre of each vehicle model and month, against the latest
    earlier month that has answers.

    Every successful attempt counts whose body names a model, its carbon and a
    positive distance in km or mi.  Months are UTC months of ``received_at``.
    ``change_ratio`` is 1 without drift, and null in a model's first month or
    after a month whose factor is 0.
    """
    km = (F.when(F.col("attrs.distance_unit") == "km", F.col("attrs.distance_value"))
          .when(F.col("attrs.distance_unit") == "mi", F.col("attrs.distance_value") * KM_PER_MILE))
    answers = (parse_responses(responses.filter("status = 201")).filter("valid")
               .select("attrs.vehicle_model_id", "attrs.carbon_g", km.alias("km"),
                       F.trunc(epoch_to_date(F.unix_seconds("received_at")), "month").alias("month"))
               .filter("vehicle_model_id IS NOT NULL AND carbon_g IS NOT NULL AND km > 0"))
    monthly = (answers.groupBy("vehicle_model_id", "month")
               .agg(F.count("*").alias("n"), (F.sum("carbon_g") / F.sum("km")).alias("g_per_km")))
    months = Window.partitionBy("vehicle_model_id").orderBy("month")
    return monthly.select("*", F.lag("month").over(months).alias("previous_month"),
                          safe_ratio(F.col("g_per_km"), F.lag("g_per_km").over(months)).alias("change_ratio"))


def run_emission_factor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each vehicle model's grams per kilometre change from month to month."""
    return emission_factor_drift(read_table(spark, data_dir, "estimate_responses"))


def estimate_emissions(resolved: DataFrame, factors: DataFrame) -> DataFrame:
    """Carbon mass of each resolved request from its distance and its
    model's factor: grams (whole), kilograms and tonnes (2 decimals), and
    pounds derived from the rounded kilograms."""
    km = (F.when(F.col("distance_unit") == "mi", F.col("distance") * KM_PER_MILE)
          .when(F.col("distance_unit") == "km", F.col("distance")))
    f = bounded_broadcast(factors.select(F.col("vehicle_model_id").alias("model_id"),
                                         "grams_per_km"))
    base = (resolved.withColumn("distance", parse_distance(F.col("distance_value")))
            .join(f, "model_id", "left")
            .withColumn("carbon_g", F.round(km * F.col("grams_per_km")).cast("bigint")))
    kg = F.round(F.col("carbon_g") / 1000.0, 2)
    return base.select(
        "request_id", "customer_name", "model_id", "status", "distance",
        "distance_unit", "carbon_g", kg.alias("carbon_kg"),
        F.round(kg * LB_PER_KG, 2).alias("carbon_lb"),
        F.round(kg / 1000.0, 2).alias("carbon_mt"))


def run_estimate_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    makes, models = _catalog(spark, data_dir)
    responses = read_table(spark, data_dir, "estimate_responses")
    est = distinct_requests(read_table(spark, data_dir, "emission_requests"), "estimate")
    return estimate_emissions(resolve_vehicles(est, makes, models), emission_factors(responses))


# --------------------------------------------------------------------------
# SQL statements of the same results, over tables named vehicle_api,
# emission_requests and estimate_responses
# --------------------------------------------------------------------------

_MODELS_CTE = """
model_api AS (SELECT make_id, body,
                     unnest(range(CAST(json_array_length(body) AS BIGINT))) AS position
              FROM vehicle_api WHERE status = 200
                AND regexp_matches(endpoint, '^/vehicle_makes/[^/]+/vehicle_models$')),
models AS (SELECT make_id,
       json_extract_string(body, '$[' || position || '].data.attributes.vehicle_make') AS make_name,
       json_extract_string(body, '$[' || position || '].data.id') AS model_id,
       json_extract_string(body, '$[' || position || '].data.attributes.name') AS model_name,
       CAST(json_extract_string(body, '$[' || position || '].data.attributes.year') AS INTEGER) AS year,
       CAST(position AS INTEGER) AS position
  FROM model_api)"""

_MAKES_CTE = """
make_api AS (SELECT body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS position
             FROM vehicle_api WHERE status = 200 AND endpoint = '/vehicle_makes'),
makes AS (SELECT json_extract_string(body, '$[' || position || '].data.id') AS id,
                 json_extract_string(body, '$[' || position || '].data.attributes.name') AS name,
                 position
          FROM make_api)"""

_EVENTS_CTE = """
req AS (SELECT DISTINCT ON (request_id) * FROM emission_requests),
ok AS (SELECT request_id, arg_max(body, attempt) AS body
       FROM estimate_responses WHERE status = 201 GROUP BY request_id),
ev AS (SELECT r.customer_name, r.request_id, true AS is_write,
              json_extract(o.body, '$.data.attributes') AS a
       FROM req r JOIN ok o USING (request_id) WHERE r.action = 'estimate'
       UNION ALL
       SELECT customer_name, request_id, false, NULL FROM req WHERE action = 'delete')"""

_RECORD_SELECT = """customer_name, request_id,
       CAST(json_extract_string(a, '$.carbon_g') AS BIGINT) AS carbon_g,
       CAST(json_extract_string(a, '$.carbon_kg') AS DOUBLE) AS carbon_kg,
       CAST(json_extract_string(a, '$.carbon_lb') AS DOUBLE) AS carbon_lb,
       CAST(json_extract_string(a, '$.carbon_mt') AS DOUBLE) AS carbon_mt,
       json_extract_string(a, '$.distance_unit') AS distance_unit,
       CAST(json_extract_string(a, '$.distance_value') AS DOUBLE) AS distance_value,
       CAST(CAST(json_extract_string(a, '$.estimated_at') AS TIMESTAMPTZ) AS TIMESTAMP) AS estimated_at,
       json_extract_string(a, '$.vehicle_make') AS vehicle_make,
       json_extract_string(a, '$.vehicle_model') AS vehicle_model,
       json_extract_string(a, '$.vehicle_model_id') AS vehicle_model_id,
       CAST(json_extract_string(a, '$.vehicle_year') AS INTEGER) AS vehicle_year"""

_CURRENT_CTE = _EVENTS_CTE + """,
current AS (SELECT """ + _RECORD_SELECT + """
  FROM (SELECT * FROM ev QUALIFY row_number() OVER (
          PARTITION BY customer_name ORDER BY request_id DESC) = 1)
  WHERE is_write)"""

FLATTEN_VEHICLE_CATALOG_SQL = f"WITH {_MODELS_CTE}\nSELECT * FROM models"

RESOLVE_VEHICLES_SQL = f"""
WITH {_MODELS_CTE}, {_MAKES_CTE},
est AS (SELECT DISTINCT ON (request_id) * FROM emission_requests WHERE action = 'estimate'),
first_make AS (SELECT name, arg_min(id, position) AS id FROM makes GROUP BY name),
first_model AS (SELECT make_id, model_name, year, arg_min(model_id, position) AS model_id
                FROM models GROUP BY make_id, model_name, year)
SELECT r.request_id, r.customer_name, m.id AS make_id, d.model_id,
       CASE WHEN m.id IS NULL THEN 'unknown_make'
            WHEN d.model_id IS NULL THEN 'unknown_model' ELSE 'ok' END AS status
FROM est r
LEFT JOIN first_make m ON r.vehicle_make = m.name
LEFT JOIN first_model d ON d.make_id = m.id AND d.model_name = r.vehicle_model
                       AND d.year = TRY_CAST(trim(r.year) AS INTEGER)
"""

SPLIT_FAILURES_SQL = """
WITH est AS (SELECT DISTINCT ON (request_id) * FROM emission_requests WHERE action = 'estimate'),
last AS (SELECT request_id,
                arg_max({'s': status, 'm': json_extract_string(body, '$.message')}, attempt) AS l
         FROM estimate_responses GROUP BY request_id)
SELECT r.request_id, r.customer_name, l.l.s AS last_status, l.l.m AS message
FROM est r LEFT JOIN last l USING (request_id)
WHERE r.request_id NOT IN (SELECT request_id FROM estimate_responses WHERE status = 201)
"""

UPSERT_RECORDS_SQL = f"""
WITH {_EVENTS_CTE}
SELECT {_RECORD_SELECT}
FROM (SELECT * FROM ev WHERE is_write QUALIFY row_number() OVER (
        PARTITION BY customer_name ORDER BY request_id DESC) = 1)
"""

RECORD_EMISSION_ESTIMATES_SQL = f"WITH {_CURRENT_CTE}\nSELECT * FROM current"

LOOKUP_RECORDS_SQL = f"""
WITH {_EVENTS_CTE},
fetches AS (SELECT request_id, customer_name FROM req WHERE action = 'fetch')
SELECT f.request_id, f.customer_name, coalesce(e.is_write, false) AS found,
       CASE WHEN e.is_write THEN CAST(json_extract_string(e.a, '$.carbon_kg') AS DOUBLE) END AS carbon_kg,
       CASE WHEN e.is_write THEN json_extract_string(e.a, '$.vehicle_model_id') END AS vehicle_model_id,
       CASE WHEN e.is_write THEN e.request_id END AS record_request_id
FROM fetches f ASOF LEFT JOIN ev e
  ON f.customer_name = e.customer_name AND f.request_id > e.request_id
"""

DELETE_RECORDS_SQL = f"""
WITH {_EVENTS_CTE},
dels AS (SELECT request_id, customer_name FROM req WHERE action = 'delete')
SELECT d.request_id, d.customer_name, coalesce(e.is_write, false) AS removed
FROM dels d ASOF LEFT JOIN ev e
  ON d.customer_name = e.customer_name AND d.request_id > e.request_id
"""

_ROWS_CTE = _CURRENT_CTE + """,
rows AS (SELECT customer_name, coalesce(carbon_g, 0) AS carbon_g,
                coalesce(carbon_kg, 0) AS carbon_kg, coalesce(carbon_mt, 0) AS carbon_mt,
                coalesce(vehicle_make, 'Unknown') AS vehicle_make,
                coalesce(vehicle_model, 'Unknown') AS vehicle_model
         FROM current)"""

EMISSION_ROWS_SQL = f"WITH {_ROWS_CTE}\nSELECT * FROM rows"


def _emissions_by_sql(key: str) -> str:
    return f"""
WITH {_ROWS_CTE}
SELECT {key}, CAST(sum(carbon_g) AS BIGINT) AS carbon_g, sum(carbon_kg) AS carbon_kg,
       sum(carbon_mt) AS carbon_mt,
       CASE WHEN (SELECT sum(carbon_kg) FROM rows) <> 0
            THEN sum(carbon_kg) / (SELECT sum(carbon_kg) FROM rows) END AS share
FROM rows GROUP BY {key}
"""


EMISSIONS_BY_MODEL_SQL = _emissions_by_sql("vehicle_model")
EMISSIONS_BY_MAKE_SQL = _emissions_by_sql("vehicle_make")

EMISSION_RECORD_HISTORY_SQL = f"""
WITH {_EVENTS_CTE},
n AS (SELECT *, lead(request_id) OVER w AS ended_by, lead(is_write) OVER w AS next_write
      FROM ev WINDOW w AS (PARTITION BY customer_name ORDER BY request_id))
SELECT request_id, customer_name, CAST(json_extract_string(a, '$.carbon_g') AS BIGINT) AS carbon_g,
       json_extract_string(a, '$.vehicle_model_id') AS vehicle_model_id, ended_by,
       CASE WHEN ended_by IS NULL THEN 'current' WHEN next_write THEN 'replaced' ELSE 'deleted' END AS state
FROM n WHERE is_write
"""

EMISSION_FACTOR_DRIFT_SQL = f"""
WITH a AS (SELECT json_extract(body, '$.data.attributes') AS a,
                  CAST(date_trunc('month', received_at) AS DATE) AS month
           FROM estimate_responses WHERE status = 201 AND json_valid(body)),
v AS (SELECT json_extract_string(a, '$.vehicle_model_id') AS vehicle_model_id, month,
             CAST(json_extract_string(a, '$.carbon_g') AS DOUBLE) AS g,
             CAST(json_extract_string(a, '$.distance_value') AS DOUBLE)
             * CASE json_extract_string(a, '$.distance_unit') WHEN 'km' THEN 1 WHEN 'mi' THEN {KM_PER_MILE} END AS km
      FROM a),
m AS (SELECT vehicle_model_id, month, count(*) AS n, sum(g) / sum(km) AS g_per_km
      FROM v WHERE vehicle_model_id IS NOT NULL AND g IS NOT NULL AND km > 0 GROUP BY ALL)
SELECT *, lag(month) OVER w AS previous_month,
       CASE WHEN lag(g_per_km) OVER w <> 0 THEN g_per_km / lag(g_per_km) OVER w END AS change_ratio
FROM m WINDOW w AS (PARTITION BY vehicle_model_id ORDER BY month)
"""
