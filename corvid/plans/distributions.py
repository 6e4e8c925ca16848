"""How measures are distributed: moments, quartiles and the distance from a
normal distribution, for groups of any size.

Measures repeat a lot (cents, seconds, tenths of a mile), so equal values are
counted first.  A running total of the counts then gives each value's place in
its group, from which the quartiles and the distribution function follow.  No
group is ever sorted or held in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.special import normal_cdf
from corvid.operators.ranking import running_totals
from corvid.operators.relational import bounded_broadcast
from corvid.session import cut_lineage
from corvid.sources.tables import read_table

TRIP_MEASURES = ["trip_length", "request_to_pickup", "passenger_fare", "driver_total_pay"]

_GROUP = ["measure", "scope"]


def _quantile(prob: float) -> list[Column]:
    """The values on both sides of the place of ``prob``, of which one is null
    unless the row holds it."""
    place = (F.col("n") - 1) * F.lit(prob)

    def at(position: Column) -> Column:
        return F.max(F.when((F.col("before") <= position) & (position < F.col("before") + F.col("times")),
                            F.col("value")))
    return [at(F.floor(place)).alias(f"lo{prob:.0%}"), at(F.ceil(place)).alias(f"hi{prob:.0%}")]


def _between(prob: float) -> Column:
    place = (F.col("n") - 1) * F.lit(prob)
    share = place - F.floor(place)
    return (1 - share) * F.col(f"lo{prob:.0%}") + share * F.col(f"hi{prob:.0%}")


def measure_distribution(df: DataFrame, measures: Sequence[str], by: str) -> DataFrame:
    """One row per measure and value of ``by``, and one per measure with ``by``
    null over all rows.

    Every row counts, repeated ones each time; null and NaN measures are left
    out, and rows without ``by`` count in the overall row only.  ``std`` divides
    by n; ``skewness`` and ``kurtosis`` are bias-corrected; quartiles
    interpolate.  ``ks_statistic`` is the largest gap between the distribution
    function of the values, on either side of each step, and that of a normal
    with their mean and deviation; it is null if all values are equal.  A group
    without values has n 0 and nulls.
    """
    # the group of all rows is the empty scope, that of one operator [operator]
    whole = F.array().cast("array<string>")
    scopes = F.when(F.col(by).isNull(), F.array(whole)).otherwise(F.array(whole, F.array(F.col(by))))
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    counts = cut_lineage(
        df.select(scopes.alias("scopes"), F.explode(pairs).alias("m"))
        .select("m.measure", F.explode("scopes").alias("scope"), "m.value")
        .groupBy(*_GROUP, "value").agg(F.count("*").alias("times")))
    known = counts.filter(F.col("value").isNotNull() & ~F.isnan("value"))

    times, value = F.col("times"), F.col("value")
    size = known.groupBy(*_GROUP).agg(F.sum("times").alias("n"), (F.sum(times * value) / F.sum("times")).alias("mean"))
    away = value - F.col("mean")
    spread = (known.join(bounded_broadcast(size), _GROUP).groupBy(*_GROUP, "n", "mean")
              .agg(*[F.sum(times * F.pow(away, k)).alias(f"m{k}") for k in (2, 3, 4)],
                   (F.min("value") < F.max("value")).alias("varied")))
    n = F.col("n").cast("double")
    g1 = F.sqrt(n) * F.col("m3") / F.pow("m2", 1.5)
    g2 = n * F.col("m4") / F.pow("m2", 2) - 3
    stats = cut_lineage(spread.select(
        *_GROUP, "n", "mean", F.sqrt(F.col("m2") / n).alias("std"), "varied",
        F.when(F.col("varied") & (n >= 3), g1 * F.sqrt(n * (n - 1)) / (n - 2)).alias("skewness"),
        F.when(F.col("varied") & (n >= 4), ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))).alias("kurtosis")))

    placed = running_totals(known, _GROUP, "value", "times").join(bounded_broadcast(stats), _GROUP)
    expected = normal_cdf(F.try_divide(value - F.col("mean"), F.col("std")))
    gap = F.greatest((F.col("before") + times) / F.col("n") - F.col("cdf"), F.col("cdf") - F.col("before") / F.col("n"))
    probs = {"q25": 0.25, "median": 0.5, "q75": 0.75}
    shape = (placed.withColumn("cdf", expected).groupBy(*_GROUP)
             .agg(F.max(F.when(F.col("varied"), gap)).alias("ks_statistic"), *[c for p in probs.values() for c in _quantile(p)]))
    return (counts.select(*_GROUP).distinct().join(stats, _GROUP, "left").join(shape, _GROUP, "left")
            .select("measure", F.get("scope", F.lit(0)).alias(by), F.coalesce("n", F.lit(0)).alias("n"), "mean", "std",
                    "skewness", "kurtosis", *[_between(p).alias(name) for name, p in probs.items()], "ks_statistic"))


def run_trip_measure_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of trip lengths, waits, fares and driver pay per operator and overall."""
    return measure_distribution(read_table(spark, data_dir, "trips"), TRIP_MEASURES, "business")


#: All columns but ks_statistic, which needs a normal distribution function.
TRIP_MEASURE_MOMENTS_SQL = """
WITH v AS (UNPIVOT (SELECT business, trip_length, request_to_pickup, passenger_fare, driver_total_pay FROM trips)
           ON trip_length, request_to_pickup, passenger_fare, driver_total_pay INTO NAME measure VALUE value),
k AS (SELECT * FROM v WHERE NOT isnan(value)),
g AS (SELECT measure, business, value FROM k UNION ALL SELECT measure, NULL, value FROM k)
SELECT measure, business, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS std,
       CASE WHEN count(*) >= 3 AND min(value) < max(value) THEN skewness(value) END AS skewness,
       CASE WHEN count(*) >= 4 AND min(value) < max(value) THEN kurtosis(value) END AS kurtosis,
       quantile_cont(value, 0.25) AS q25, median(value) AS median, quantile_cont(value, 0.75) AS q75
FROM g GROUP BY measure, business
"""
