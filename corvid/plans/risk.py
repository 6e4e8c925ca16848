"""Loss limits of market indices, set each year from the years before and then
held against what happened.

A symbol's history is one value per trading day, so it stays small however many
rows the feed delivers.  Each year carries the history before it in one array,
and the fits, which cost far more than moving these arrays, are spread over all
tasks by symbol and year.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.functions.special import fit_student_t_values, t_quantile_values
from corvid.plans.returns import PCT_RETURNS_SQL, pct_returns
from corvid.sources.tables import read_table

#: Chance of a loss beyond the limit, and returns needed to set one.
LOSS_PROBABILITY, MIN_HISTORY = 0.01, 100


def loss_limits(history: pd.Series, probability: float) -> pd.DataFrame:
    """The returns below which a day falls with ``probability``, under the normal
    and under the Student-t distribution fitted to each history."""
    samples = [np.asarray(h, float) for h in history]
    z = NormalDist().inv_cdf(probability)
    # limits are stated to a thousandth or better, so the search may stop early
    fits = np.array([fit_student_t_values(x, tol=1e-4, step_tol=1e-9)[:3] for x in samples]).reshape(-1, 3)
    df, loc, scale = fits.T
    return pd.DataFrame({"normal_limit": [x.mean() + z * x.std(ddof=1) for x in samples],
                         "t_limit": loc + scale * t_quantile_values(probability, df)})


def yearly_loss_limits(returns: DataFrame, probability: float = LOSS_PROBABILITY,
                       min_history: int = MIN_HISTORY) -> DataFrame:
    """Per symbol and calendar year, the loss limits set from all earlier years
    and the days of the year that fell below them.

    Years with fewer than ``min_history`` earlier returns are left out.  The
    Student-t limit and its count are null where the earlier returns have fewer
    than three different values, since nothing can be fitted to them.
    """
    years = (returns.filter("symbol IS NOT NULL AND pct_return IS NOT NULL")
             .groupBy("symbol", F.year("trade_date").alias("year"))
             .agg(F.collect_list("pct_return").alias("days")))
    before = Window.partitionBy("symbol").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    # sorted, so that the order in which rows arrive cannot change a sum
    history = years.withColumn("history", F.sort_array(F.flatten(F.collect_list("days").over(before))))

    @F.pandas_udf("normal_limit double, t_limit double")
    def limits(history: pd.Series) -> pd.DataFrame:
        return loss_limits(history, probability)

    tasks = returns.sparkSession.sparkContext.defaultParallelism
    rated = (history.filter(F.size("history") >= min_history).repartition(tasks, "symbol", "year")
             .withColumn("limit", limits("history")))

    def breaches(name: str):
        # a limit that could not be fitted arrives as null or NaN
        limit = F.nanvl(F.col(f"limit.{name}"), F.lit(None))
        below = F.size(F.filter("days", lambda d: d < limit)).cast("bigint")
        return limit, F.when(limit.isNotNull(), below)

    normal, normal_breaches = breaches("normal_limit")
    t, t_breaches = breaches("t_limit")
    return rated.select("symbol", "year", F.size("days").cast("bigint").alias("n_days"),
                        normal.alias("normal_limit"), t.alias("t_limit"),
                        normal_breaches.alias("normal_breaches"), t_breaches.alias("t_breaches"))


def run_yearly_loss_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each index fell below the one-in-a-hundred limit set from earlier years."""
    return yearly_loss_limits(pct_returns(read_table(spark, data_dir, "prices")))


#: Normal limits and their breaches; SQL has no Student-t fit.
NORMAL_LOSS_LIMITS_SQL = f"""
WITH r AS (SELECT symbol, year(trade_date) AS year, pct_return FROM ({PCT_RETURNS_SQL}) WHERE pct_return IS NOT NULL),
years AS (SELECT DISTINCT symbol, year FROM r),
limits AS (SELECT y.symbol, y.year, avg(r.pct_return) + {NormalDist().inv_cdf(LOSS_PROBABILITY)!r} * stddev_samp(r.pct_return) AS normal_limit
           FROM years y JOIN r ON r.symbol = y.symbol AND r.year < y.year
           GROUP BY y.symbol, y.year HAVING count(*) >= {MIN_HISTORY})
SELECT symbol, CAST(year AS INTEGER) AS year, count(*) AS n_days, normal_limit,
       count(*) FILTER (WHERE pct_return < normal_limit) AS normal_breaches
FROM limits JOIN r USING (symbol, year) GROUP BY symbol, year, normal_limit
"""
