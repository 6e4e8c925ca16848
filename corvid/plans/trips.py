"""Rideshare trip enrichment and the trip reports built on it.

``enrich_trips`` attaches the pickup and dropoff zone attributes to every
trip and turns the epoch date into a calendar date.  Every report takes the
enriched table, so a deployment can either compute it on the fly (Catalyst
prunes the columns a report does not use) or read the Parquet snapshot that
``write_enriched_snapshot`` leaves behind, partitioned by month.

Scale notes: the zone table is a small dimension; it is broadcast after a row
count check, so the 10%-of-all-trips airport zone never meets a skewed shuffle.
Every report is a grouped aggregation with map-side partial aggregation, so
only one row per group and task crosses the network.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.columns import epoch_to_date, label, safe_ratio, truncate_toward_zero
from corvid.operators.relational import bounded_broadcast, join_dimension, top_k, top_k_per_group
from corvid.sources.files import stamped_path, write_report, write_snapshot
from corvid.sources.tables import read_table

ZONE_ATTRS = ["Borough", "Zone", "service_zone"]

TRIP_COLUMNS = [
    "business", "pickup_location", "dropoff_location", "trip_length",
    "request_to_pickup", "total_ride_time", "on_scene_to_pickup",
    "on_scene_to_dropoff", "time_of_day", "date", "hour_of_day",
    "week_of_year", "month_of_year", "passenger_fare", "driver_total_pay",
    "rideshare_profit", "hourly_rate", "dollars_per_mile",
]


# --------------------------------------------------------------------------
# Enrichment
# --------------------------------------------------------------------------

def enrich_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips whose pickup and dropoff ids both exist in ``zones``, with the
    ``Pickup_*`` and ``Dropoff_*`` zone attributes and a calendar ``date``.

    Repeated trips stay repeated; unmatched trips are dropped (inner joins).
    """
    dim = bounded_broadcast(zones.select("LocationID", *ZONE_ATTRS))
    out = join_dimension(trips, zones, "pickup_location", "LocationID",
                         ZONE_ATTRS, "Pickup_", dim_side=dim)
    out = join_dimension(out, zones, "dropoff_location", "LocationID",
                         ZONE_ATTRS, "Dropoff_", dim_side=dim)
    cols = [epoch_to_date("date").alias("date") if c == "date" else F.col(c)
            for c in trips.columns]
    return out.select(*cols, *[f"Pickup_{a}" for a in ZONE_ATTRS],
                      *[f"Dropoff_{a}" for a in ZONE_ATTRS])


def load_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_trips(read_table(spark, data_dir, "trips"),
                        read_table(spark, data_dir, "zones"))


def write_enriched_snapshot(spark: SparkSession, data_dir: str, out_root: str,
                            run_ts: _dt.datetime | None = None) -> tuple[str, int]:
    """Enriches the landed trips, writes them as a run-stamped Parquet
    snapshot partitioned by month, and returns the path and the row count.

    The count is read back from the written files, so the enrichment runs
    once.
    """
    path = stamped_path(out_root, "enriched_trips", run_ts)
    enriched = load_enriched(spark, data_dir).withColumn("month", F.month("date"))
    write_snapshot(enriched, path, partition_by=["month"])
    count = spark.read.parquet(path).count()
    return path, count


def run_enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_enriched(spark, data_dir)


def read_enriched_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Reads a snapshot written by :func:`write_enriched_snapshot`.  Its
    ``month`` partition column lets reports that filter on one month read
    only that month's folder."""
    return spark.read.parquet(path)


def _month(enriched: DataFrame):
    """Month of year of the trip date; the stored partition column when the
    input is a snapshot, so filters on it prune folders."""
    return F.col("month") if "month" in enriched.columns else F.month("date")


# --------------------------------------------------------------------------
# Monthly totals per operator
# --------------------------------------------------------------------------

def _business_month(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy("business", _month(enriched).alias("month"))
            .agg(F.count(F.lit(1)).alias("counts"),
                 F.sum("rideshare_profit").alias("platform_profits"),
                 F.sum("driver_total_pay").alias("driver_earnings"))
            .withColumn("business_month", label(F.col("business"), "-", F.col("month"))))


def trips_by_business_month(enriched: DataFrame) -> DataFrame:
    """Trips per operator (as stored) and month of year, as ``Uber-1``."""
    return (_business_month(enriched).orderBy("month", "business")
            .select("business_month", "counts"))


def profit_by_business_month(enriched: DataFrame) -> DataFrame:
    """Sum of ``rideshare_profit`` per operator and month of year."""
    return (_business_month(enriched).orderBy("month", "business")
            .select("business_month", "platform_profits"))


def driver_pay_by_business_month(enriched: DataFrame) -> DataFrame:
    """Sum of ``driver_total_pay`` per operator and month of year."""
    return (_business_month(enriched).orderBy("month", "business")
            .select("business_month", "driver_earnings"))


def run_trips_by_business_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_by_business_month(load_enriched(spark, data_dir))


def run_profit_by_business_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit_by_business_month(load_enriched(spark, data_dir))


def run_driver_pay_by_business_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return driver_pay_by_business_month(load_enriched(spark, data_dir))


def write_monthly_reports(spark: SparkSession, data_dir: str, out_root: str,
                          run_ts: _dt.datetime | None = None) -> dict[str, str]:
    """Writes the three monthly reports, each as one headed CSV file.

    The three share one aggregation, which is cached so the enriched trips
    are scanned once.
    """
    totals = _business_month(load_enriched(spark, data_dir)).cache()
    try:
        ordered = totals.orderBy("month", "business")
        return {
            name: write_report(ordered.select("business_month", col), out_root, name, run_ts)
            for name, col in [("trips_by_business_month", "counts"),
                              ("profit_by_business_month", "platform_profits"),
                              ("driver_pay_by_business_month", "driver_earnings")]
        }
    finally:
        totals.unpersist()


# --------------------------------------------------------------------------
# Busiest boroughs and routes
# --------------------------------------------------------------------------

def _top_boroughs(enriched: DataFrame, borough: str, k: int) -> DataFrame:
    counts = (enriched.groupBy(F.col(borough), _month(enriched).alias("month"))
              .agg(F.count(F.lit(1)).alias("trip_count")))
    kept = top_k_per_group(counts, ["month"],
                           [F.col("trip_count").desc(), F.col(borough).asc()], k)
    return (kept.orderBy(F.col("month"), F.col("trip_count").desc(), F.col(borough))
            .select(borough, "month", "trip_count"))


def top_pickup_boroughs(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest pickup boroughs in each month of year."""
    return _top_boroughs(enriched, "Pickup_Borough", k)


def top_dropoff_boroughs(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest dropoff boroughs in each month of year."""
    return _top_boroughs(enriched, "Dropoff_Borough", k)


def run_top_pickup_boroughs(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return top_pickup_boroughs(load_enriched(spark, data_dir), k)


def run_top_dropoff_boroughs(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return top_dropoff_boroughs(load_enriched(spark, data_dir), k)


def top_earning_routes(enriched: DataFrame, k: int = 30) -> DataFrame:
    """Borough-to-borough routes by total driver pay (named ``total_profit``),
    rounded half up to 3 decimals."""
    route = label(F.col("Pickup_Borough"), " to ", F.col("Dropoff_Borough"))
    totals = (enriched.groupBy(route.alias("Route"))
              .agg(F.round(F.sum("driver_total_pay"), 3)
                   .cast("decimal(18,3)").alias("total_profit")))
    return top_k(totals, [F.col("total_profit").desc_nulls_last(),
                          F.col("Route").asc_nulls_last()], k)


def run_top_earning_routes(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    return top_earning_routes(load_enriched(spark, data_dir), k)


# --------------------------------------------------------------------------
# Time of day
# --------------------------------------------------------------------------

def avg_pay_by_time_of_day(enriched: DataFrame) -> DataFrame:
    """Mean driver pay per time of day (a null slot is its own group)."""
    return (enriched.groupBy("time_of_day")
            .agg(F.avg("driver_total_pay").alias("average_drive_total_pay"))
            .orderBy(F.col("average_drive_total_pay").desc(), F.col("time_of_day")))


def avg_length_by_time_of_day(enriched: DataFrame) -> DataFrame:
    """Mean trip length per time of day (a null slot is its own group)."""
    return (enriched.groupBy("time_of_day")
            .agg(F.avg("trip_length").alias("average_trip_length"))
            .orderBy(F.col("average_trip_length").desc(), F.col("time_of_day")))


def earning_per_mile(enriched: DataFrame) -> DataFrame:
    """Mean pay over mean length per known time of day: a ratio of means,
    computed in one aggregation instead of joining two."""
    return (enriched.filter(F.col("time_of_day").isNotNull())
            .groupBy("time_of_day")
            .agg(safe_ratio(F.avg("driver_total_pay"), F.avg("trip_length"))
                 .alias("average_earning_per_mile"))
            .orderBy(F.col("average_earning_per_mile").desc(), F.col("time_of_day")))


def run_avg_pay_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_pay_by_time_of_day(load_enriched(spark, data_dir))


def run_avg_length_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_length_by_time_of_day(load_enriched(spark, data_dir))


def run_earning_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    return earning_per_mile(load_enriched(spark, data_dir))


def daily_wait_time(enriched: DataFrame, month: int = 1) -> DataFrame:
    """Mean wait per day of month in one month of year, each wait truncated
    to whole seconds first."""
    return (enriched.filter(_month(enriched) == month)
            .groupBy(F.dayofmonth("date").alias("day"))
            .agg(F.avg(truncate_toward_zero("request_to_pickup"))
                 .cast("double").alias("average_waiting_time"))
            .orderBy("day"))


def run_daily_wait_time(spark: SparkSession, data_dir: str, month: int = 1) -> DataFrame:
    return daily_wait_time(load_enriched(spark, data_dir), month)


def low_volume_slots(enriched: DataFrame, lo: int = 0, hi: int = 1000) -> DataFrame:
    """Pickup borough and time-of-day groups with ``lo < trips < hi``."""
    return (enriched.groupBy("Pickup_Borough", "time_of_day")
            .agg(F.count(F.lit(1)).alias("trip_count"))
            .filter((F.col("trip_count") > lo) & (F.col("trip_count") < hi))
            .orderBy(F.col("trip_count").desc(), "Pickup_Borough", "time_of_day"))


def run_low_volume_slots(spark: SparkSession, data_dir: str, lo: int = 0,
                         hi: int = 1000) -> DataFrame:
    return low_volume_slots(load_enriched(spark, data_dir), lo, hi)


def trips_in_time_slot(enriched: DataFrame, slot: str = "evening") -> DataFrame:
    """Trips per pickup borough within one time-of-day slot."""
    return (enriched.filter(F.col("time_of_day") == slot)
            .groupBy("Pickup_Borough")
            .agg(F.count(F.lit(1)).alias("trip_count"))
            .select("Pickup_Borough", F.lit(slot).alias("time_of_day"), "trip_count")
            .orderBy(F.col("trip_count").desc(), "Pickup_Borough"))


def run_trips_in_time_slot(spark: SparkSession, data_dir: str,
                           slot: str = "evening") -> DataFrame:
    return trips_in_time_slot(load_enriched(spark, data_dir), slot)


# --------------------------------------------------------------------------
# Corridors and shared routes
# --------------------------------------------------------------------------

def _corridor(enriched: DataFrame, origin: str, dest: str) -> DataFrame:
    return enriched.filter((F.col("Pickup_Borough") == origin)
                           & (F.col("Dropoff_Borough") == dest))


def corridor_pickup_zones(enriched: DataFrame, origin: str, dest: str,
                          k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones of one borough-to-borough corridor."""
    counts = (_corridor(enriched, origin, dest).groupBy("Pickup_Zone")
              .agg(F.count(F.lit(1)).alias("n")))
    kept = top_k(counts, [F.col("n").desc(), F.col("Pickup_Zone").asc_nulls_last()], k)
    return kept.select(F.lit(origin).alias("Pickup_Borough"),
                       F.lit(dest).alias("Dropoff_Borough"), "Pickup_Zone")


def corridor_trip_total(enriched: DataFrame, origin: str, dest: str) -> DataFrame:
    """All trips of one corridor in one row; null when there are none."""
    return _corridor(enriched, origin, dest).agg(
        F.sum(F.lit(1)).cast("bigint").alias("total_trips"))


CORRIDOR_ORIGIN = "Eastmere"
CORRIDOR_DEST = "Isleport"


def run_corridor_pickup_zones(spark: SparkSession, data_dir: str,
                              origin: str = CORRIDOR_ORIGIN, dest: str = CORRIDOR_DEST,
                              k: int = 10) -> DataFrame:
    return corridor_pickup_zones(load_enriched(spark, data_dir), origin, dest, k)


def run_corridor_trip_total(spark: SparkSession, data_dir: str,
                            origin: str = CORRIDOR_ORIGIN,
                            dest: str = CORRIDOR_DEST) -> DataFrame:
    return corridor_trip_total(load_enriched(spark, data_dir), origin, dest)


def route_share_by_business(enriched: DataFrame, a: str = "Uber", b: str = "Lyft",
                            k: int = 10) -> DataFrame:
    """Zone-to-zone routes served by both operators, with both counts and
    their total; the two counts come from one aggregation."""
    route = label(F.col("Pickup_Zone"), " to ", F.col("Dropoff_Zone"))
    counts = (enriched.select(route.alias("Route"), "business")
              .filter(F.col("Route").isNotNull())
              .groupBy("Route")
              .agg(F.count_if(F.col("business") == a).alias("uber_count"),
                   F.count_if(F.col("business") == b).alias("lyft_count"))
              .filter((F.col("uber_count") > 0) & (F.col("lyft_count") > 0))
              .withColumn("total_count", F.col("uber_count") + F.col("lyft_count")))
    return top_k(counts, [F.col("total_count").desc(), F.col("Route").asc()], k)


def run_route_share_by_business(spark: SparkSession, data_dir: str, a: str = "Uber",
                                b: str = "Lyft", k: int = 10) -> DataFrame:
    return route_share_by_business(load_enriched(spark, data_dir), a, b, k)


# --------------------------------------------------------------------------
# SQL statements of the same results, over tables named trips and zones
# --------------------------------------------------------------------------

ENRICHED_TRIPS_SQL = """
SELECT t.business, t.pickup_location, t.dropoff_location, t.trip_length,
       t.request_to_pickup, t.total_ride_time, t.on_scene_to_pickup,
       t.on_scene_to_dropoff, t.time_of_day,
       DATE '1970-01-01' + CAST(floor(t.date / 86400) AS INTEGER) AS date,
       t.hour_of_day, t.week_of_year, t.month_of_year, t.passenger_fare,
       t.driver_total_pay, t.rideshare_profit, t.hourly_rate, t.dollars_per_mile,
       p.Borough AS Pickup_Borough, p.Zone AS Pickup_Zone,
       p.service_zone AS Pickup_service_zone,
       d.Borough AS Dropoff_Borough, d.Zone AS Dropoff_Zone,
       d.service_zone AS Dropoff_service_zone
FROM trips t
JOIN zones p ON t.pickup_location = p.LocationID
JOIN zones d ON t.dropoff_location = d.LocationID
"""


def _with_enriched(body: str) -> str:
    return f"WITH enriched AS ({ENRICHED_TRIPS_SQL})\n{body}"


TRIPS_BY_BUSINESS_MONTH_SQL = _with_enriched("""
SELECT business || '-' || CAST(month(date) AS VARCHAR) AS business_month,
       count(*) AS counts
FROM enriched GROUP BY business, month(date)
""")

PROFIT_BY_BUSINESS_MONTH_SQL = _with_enriched("""
SELECT business || '-' || CAST(month(date) AS VARCHAR) AS business_month,
       sum(rideshare_profit) AS platform_profits
FROM enriched GROUP BY business, month(date)
""")

DRIVER_PAY_BY_BUSINESS_MONTH_SQL = _with_enriched("""
SELECT business || '-' || CAST(month(date) AS VARCHAR) AS business_month,
       sum(driver_total_pay) AS driver_earnings
FROM enriched GROUP BY business, month(date)
""")


def _top_boroughs_sql(borough: str, k: int = 5) -> str:
    return _with_enriched(f"""
SELECT {borough}, month, trip_count FROM (
  SELECT {borough}, month(date) AS month, count(*) AS trip_count,
         row_number() OVER (PARTITION BY month(date)
                            ORDER BY count(*) DESC, {borough} ASC) AS rk
  FROM enriched GROUP BY {borough}, month(date))
WHERE rk <= {k}
""")


TOP_PICKUP_BOROUGHS_SQL = _top_boroughs_sql("Pickup_Borough")
TOP_DROPOFF_BOROUGHS_SQL = _top_boroughs_sql("Dropoff_Borough")

TOP_EARNING_ROUTES_SQL = _with_enriched("""
SELECT Route, total_profit FROM (
  SELECT Pickup_Borough || ' to ' || Dropoff_Borough AS Route,
         CAST(round(sum(driver_total_pay), 3) AS DECIMAL(18,3)) AS total_profit
  FROM enriched GROUP BY 1)
ORDER BY total_profit DESC NULLS LAST, Route ASC NULLS LAST LIMIT 30
""")

AVG_PAY_BY_TIME_OF_DAY_SQL = _with_enriched("""
SELECT time_of_day, avg(driver_total_pay) AS average_drive_total_pay
FROM enriched GROUP BY time_of_day
""")

AVG_LENGTH_BY_TIME_OF_DAY_SQL = _with_enriched("""
SELECT time_of_day, avg(trip_length) AS average_trip_length
FROM enriched GROUP BY time_of_day
""")

EARNING_PER_MILE_SQL = _with_enriched("""
SELECT time_of_day,
       CASE WHEN avg(trip_length) <> 0
            THEN avg(driver_total_pay) / avg(trip_length) END AS average_earning_per_mile
FROM enriched WHERE time_of_day IS NOT NULL GROUP BY time_of_day
""")

DAILY_WAIT_TIME_SQL = _with_enriched("""
SELECT CAST(dayofmonth(date) AS INTEGER) AS day,
       avg(trunc(request_to_pickup)) AS average_waiting_time
FROM enriched WHERE month(date) = 1 GROUP BY 1
""")

LOW_VOLUME_SLOTS_SQL = _with_enriched("""
SELECT Pickup_Borough, time_of_day, count(*) AS trip_count
FROM enriched GROUP BY Pickup_Borough, time_of_day
HAVING count(*) > 0 AND count(*) < 1000
""")

TRIPS_IN_TIME_SLOT_SQL = _with_enriched("""
SELECT Pickup_Borough, 'evening' AS time_of_day, count(*) AS trip_count
FROM enriched WHERE time_of_day = 'evening' GROUP BY Pickup_Borough
""")

CORRIDOR_PICKUP_ZONES_SQL = _with_enriched(f"""
SELECT '{CORRIDOR_ORIGIN}' AS Pickup_Borough, '{CORRIDOR_DEST}' AS Dropoff_Borough,
       Pickup_Zone FROM (
  SELECT Pickup_Zone, count(*) AS n FROM enriched
  WHERE Pickup_Borough = '{CORRIDOR_ORIGIN}' AND Dropoff_Borough = '{CORRIDOR_DEST}'
  GROUP BY Pickup_Zone
  ORDER BY n DESC, Pickup_Zone ASC NULLS LAST LIMIT 10)
""")

CORRIDOR_TRIP_TOTAL_SQL = _with_enriched(f"""
SELECT CAST(sum(1) AS BIGINT) AS total_trips FROM enriched
WHERE Pickup_Borough = '{CORRIDOR_ORIGIN}' AND Dropoff_Borough = '{CORRIDOR_DEST}'
""")

ROUTE_SHARE_BY_BUSINESS_SQL = _with_enriched("""
SELECT Route, uber_count, lyft_count, uber_count + lyft_count AS total_count FROM (
  SELECT Pickup_Zone || ' to ' || Dropoff_Zone AS Route,
         count(*) FILTER (WHERE business = 'Uber') AS uber_count,
         count(*) FILTER (WHERE business = 'Lyft') AS lyft_count
  FROM enriched WHERE Pickup_Zone IS NOT NULL AND Dropoff_Zone IS NOT NULL
  GROUP BY 1)
WHERE uber_count > 0 AND lyft_count > 0
ORDER BY total_count DESC, Route ASC LIMIT 10
""")
