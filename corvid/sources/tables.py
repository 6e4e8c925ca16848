"""Declared schemas of the landed tables and a typed scan for each.

Every job reads its inputs through :func:`read_table`, so column types are
fixed once at ingest instead of being inferred, and Catalyst can prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TERM = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("lex", T.StringType()),
    T.StructField("datatype", T.StringType()),
    T.StructField("lang", T.StringType()),
])

PHOTO = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("nChannels", T.IntegerType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "trips": _schema(
        ("business", S), ("pickup_location", I), ("dropoff_location", I),
        ("trip_length", D), ("request_to_pickup", D), ("total_ride_time", D),
        ("on_scene_to_pickup", D), ("on_scene_to_dropoff", D),
        ("time_of_day", S), ("date", L), ("hour_of_day", I),
        ("week_of_year", I), ("month_of_year", I), ("passenger_fare", D),
        ("driver_total_pay", D), ("rideshare_profit", D), ("hourly_rate", D),
        ("dollars_per_mile", D)),
    "zones": _schema(
        ("LocationID", I), ("Borough", S), ("Zone", S), ("service_zone", S)),
    "kg_triples": _schema(("s", S), ("p", S), ("o", TERM)),
    "kg_sources": _schema(("graph", S), ("s", S), ("p", S), ("o", TERM)),
    "prices": _schema(
        ("symbol", S), ("trade_date", T.DateType()), ("open", D), ("high", D),
        ("low", D), ("close", D), ("adj_close", D), ("volume", L)),
    "indicators": _schema(
        ("country_code", S), ("country", S), ("indicator", S), ("year", I),
        ("value", D)),
    "dishes": _schema(
        ("filename", S), ("ingredients", S), ("dish_name", S),
        ("benchmark_a", S), ("photo", PHOTO)),
    "images": _schema(
        ("image_id", L), ("label", I), ("split", S), ("img", PHOTO)),
    "emission_requests": _schema(
        ("request_id", L), ("customer_name", S), ("action", S),
        ("vehicle_make", S), ("vehicle_model", S), ("year", S),
        ("distance_value", S), ("distance_unit", S), ("submitted_at", TS)),
    "estimate_responses": _schema(
        ("request_id", L), ("attempt", I), ("status", I),
        ("received_at", TS), ("body", S)),
    "vehicle_api": _schema(
        ("endpoint", S), ("make_id", S), ("fetched_at", TS), ("status", I),
        ("body", S)),
    "network_weights": _schema(("tensor", S), ("unit", L), ("values", T.ArrayType(D))),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scans ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def landing_path(data_dir: str, name: str) -> str:
    """The files of one table as the source of a stream.

    A table is one file or a folder of files.  A stream takes a plain path for a
    folder only, so the name is given as a pattern that matches just itself.
    """
    return os.path.join(data_dir, f"{{{name}.parquet}}")
