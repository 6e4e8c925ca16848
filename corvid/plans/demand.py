"""Hourly pickups expected in every zone over the coming week.

The forecast of a zone and hour is its mean per day, days without pickups
included, times the effect of the day of the week on that hour over all zones.
Weekday effects are shrunk by how clearly they stand out from the differences
between days of the same weekday, so where the week has no pattern the mean
stays as it is.

Scale notes: trips are counted once per zone, hour and day and stored; all later
steps read these counts, which grow with zones and days but not with trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.functions.columns import epoch_to_date
from corvid.operators.relational import bounded_broadcast
from corvid.session import cut_lineage
from corvid.sources.tables import read_table

#: Days measured before the latest day, itself included, and days after it.
WEEK = 7

FORECAST_SCHEMA = "LocationID int, day date, hour int, trips bigint, forecast double"


def hourly_pickups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per ``LocationID``, ``hour`` and UTC ``day``, where there were any.
    Trips of unknown zones, hours outside 0 to 23 or without a date are left out."""
    known = bounded_broadcast(zones.select(F.col("LocationID").alias("pickup_location")).distinct())
    return (trips.filter(F.col("hour_of_day").between(0, 23) & F.col("date").isNotNull())
            .join(known, "pickup_location", "left_semi")
            .groupBy(F.col("pickup_location").alias("LocationID"), F.col("hour_of_day").alias("hour"),
                     epoch_to_date("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("trips")))


def weekday_effects(counts: DataFrame, first: Column, last: Column) -> DataFrame:
    """Factor of each ``hour`` and ``weekday`` over the days ``first`` to ``last``.

    With F the ratio of the variance between weekdays to that within them, a
    weekday's deviation from the mean is kept at 1 - 1/F, and not at all where F
    is below 1 or there are too few days to tell.
    """
    grid = (counts.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"),
                                                 F.explode(F.sequence(first, last)).alias("day")))
    totals = (grid.join(counts.groupBy("hour", "day").agg(F.sum("trips").alias("trips")), ["hour", "day"], "left")
              .select("hour", F.weekday("day").alias("weekday"), F.coalesce("trips", F.lit(0)).alias("trips")))
    groups = totals.groupBy("hour", "weekday").agg(
        F.count(F.lit(1)).alias("n"), F.avg("trips").alias("mean"), F.var_pop("trips").alias("spread"))
    hour = Window.partitionBy("hour")
    days, weekdays = F.sum("n").over(hour), F.count(F.lit(1)).over(hour)
    overall = F.sum(F.col("n") * F.col("mean")).over(hour) / days
    rated = groups.withColumns({"overall": overall, "free": days - weekdays, "weekdays": weekdays})
    between = F.sum(F.col("n") * (F.col("mean") - F.col("overall")) ** 2).over(hour)
    within = F.sum(F.col("n") * F.col("spread")).over(hour)
    # 1/F; null, so no effect, without repeated weekdays or any difference between them
    noise = F.try_divide(within * (F.col("weekdays") - 1), between * F.col("free"))
    kept = F.greatest(F.lit(0.0), F.coalesce(1 - noise, F.lit(0.0)))
    kept = F.when(F.col("free") > 0, kept).otherwise(0.0)
    deviation = F.coalesce(F.try_divide(F.col("mean"), F.col("overall")) - 1, F.lit(0.0))
    return rated.select("hour", "weekday", (1 + kept * deviation).alias("effect"))


def expected_pickups(counts: DataFrame, zones: DataFrame, first: dt.date, last: dt.date,
                     start: dt.date, end: dt.date) -> DataFrame:
    """Forecast for every zone, hour and day from ``start`` to ``end``, learned
    from the ``counts`` of the days ``first`` to ``last`` only."""
    first_day, last_day = F.lit(first), F.lit(last)
    places = zones.filter("LocationID IS NOT NULL").select("LocationID").distinct()
    slots = (places.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
             .withColumn("day", F.explode(F.sequence(F.lit(start), F.lit(end)))))
    if last < first:  # no earlier trips to learn from
        return slots.withColumn("forecast", F.lit(0.0))
    known = counts.filter(F.col("day") <= last_day)
    means = known.groupBy("LocationID", "hour").agg(
        (F.sum("trips") / F.lit((last - first).days + 1)).alias("mean"))
    effects = F.broadcast(weekday_effects(known, first_day, last_day))  # 24 x 7 rows
    return (slots.join(means, ["LocationID", "hour"], "left").withColumn("weekday", F.weekday("day"))
            .join(effects, ["hour", "weekday"], "left")
            .select("LocationID", "hour", "day",
                    (F.coalesce("mean", F.lit(0.0)) * F.coalesce("effect", F.lit(1.0))).alias("forecast")))


def forecast_zone_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Expected pickups per zone, hour and day of the past and the coming week.

    The last seven days up to the latest trip are forecast from the trips before
    them, so their ``trips`` show how good the forecasts are
    (:func:`forecast_errors`); the seven days after are forecast from all trips
    and have null ``trips``.  No trips give no rows.
    """
    counts = cut_lineage(hourly_pickups(trips, zones))
    first, latest = counts.agg(F.min("day"), F.max("day")).first()
    if latest is None:
        return trips.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    day = dt.timedelta(days=1)
    past = expected_pickups(counts, zones, first, latest - WEEK * day, latest - (WEEK - 1) * day, latest)
    coming = expected_pickups(counts, zones, first, latest, latest + day, latest + WEEK * day)
    return (past.unionByName(coming).join(counts, ["LocationID", "hour", "day"], "left")
            .select("LocationID", "day", "hour",
                    F.when(F.col("day") <= F.lit(latest), F.coalesce("trips", F.lit(0))).alias("trips"), "forecast"))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Per past day, pickups forecast and made and the mean squared and absolute
    error of a zone's hourly forecast."""
    miss = F.col("trips") - F.col("forecast")
    return (forecast.filter("trips IS NOT NULL").groupBy("day")
            .agg(F.sum("forecast").alias("forecast"), F.sum("trips").alias("trips"),
                 F.avg(miss * miss).alias("mean_squared_error"), F.avg(F.abs(miss)).alias("mean_absolute_error")))


def run_forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickups expected per zone for the coming week, beside the past week's forecasts and pickups."""
    return forecast_zone_demand(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones"))


def run_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the past week's hourly pickup forecasts, per day."""
    return forecast_errors(run_forecast_zone_demand(spark, data_dir))
