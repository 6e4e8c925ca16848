"""Return statistics of daily market index closes.

Every statistic starts from :func:`pct_returns`: the feed's rows are
deduplicated per (symbol, trade_date), ordered by date and turned into
percentage returns with a ``lag`` window.

Scale notes: windows and exact percentiles are partitioned by ``symbol``.
Copies of a (symbol, trade_date) row are removed first, with a partially
aggregated shuffle, so a symbol's series holds at most one row per trading
day: however many rows the feed delivers, one series stays a bounded group
(about 250 rows per year).  Work grows with the number of symbols, which is
spread over tasks by the shuffle.  Only the maximum-likelihood fit runs
Python, once per symbol through ``applyInPandas``; everything else is
built-in SQL.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.functions.columns import linspace
from corvid.operators.relational import bounded_broadcast
from corvid.functions.special import fit_student_t_values, log_gamma, normal_ppf
from corvid.sources.tables import read_table

# --------------------------------------------------------------------------
# Returns
# --------------------------------------------------------------------------


def pct_returns(prices: DataFrame) -> DataFrame:
    """``100 * (close / previous close - 1)`` per symbol in date order; the
    first row of a symbol is 0 and a previous close of 0 gives null."""
    series = (prices.filter(F.col("close").isNotNull())
              .select("symbol", "trade_date", "close")
              .dropDuplicates(["symbol", "trade_date"]))
    w = Window.partitionBy("symbol").orderBy("trade_date")
    prev = F.lag("close").over(w)
    ret = (F.when(prev.isNull(), F.lit(0.0))
           .when(prev != 0, F.lit(100.0) * (F.col("close") / prev - 1)))
    return series.select("symbol", "trade_date", "close", ret.alias("pct_return"))


def _returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return pct_returns(read_table(spark, data_dir, "prices"))


def run_pct_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _returns(spark, data_dir).orderBy("symbol", "trade_date")


def _numbered(returns: DataFrame) -> DataFrame:
    w = Window.partitionBy("symbol").orderBy("trade_date")
    return returns.withColumn("row", F.row_number().over(w))


# --------------------------------------------------------------------------
# Running and rolling means
# --------------------------------------------------------------------------

def running_mean_band(returns: DataFrame, min_rows: int = 100) -> DataFrame:
    """Expanding means of the first n returns for n = min_rows .. N-1, their
    25th and 75th percentiles and the overall mean, per symbol."""
    w = (Window.partitionBy("symbol").orderBy("trade_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    n_all = Window.partitionBy("symbol")
    running = (returns
               .withColumn("n", F.row_number().over(Window.partitionBy("symbol")
                                                    .orderBy("trade_date")))
               .withColumn("sample_mean", F.avg("pct_return").over(w))
               .withColumn("__total", F.count(F.lit(1)).over(n_all))
               .withColumn("overall_mean", F.avg("pct_return").over(n_all))
               .filter((F.col("n") >= min_rows) & (F.col("n") < F.col("__total"))))
    band = (running.groupBy("symbol")
            .agg(F.percentile("sample_mean", F.lit(0.25)).alias("q25"),
                 F.percentile("sample_mean", F.lit(0.75)).alias("q75")))
    return (running.join(band, "symbol")
            .select("symbol", F.col("n").cast("int").alias("n"), "sample_mean",
                    "q25", "q75", "overall_mean"))


def run_running_mean_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_mean_band(_returns(spark, data_dir))


def rolling_mean(returns: DataFrame, sizes: Sequence[int] = (100, 400)) -> DataFrame:
    """Trailing means over ``size`` rows, null until the frame is full."""
    base = Window.partitionBy("symbol").orderBy("trade_date")
    out = returns
    for size in sizes:
        w = base.rowsBetween(1 - size, Window.currentRow)
        full = F.count("pct_return").over(w) == size
        out = out.withColumn(f"__m{size}", F.when(full, F.avg("pct_return").over(w)))
    cols = [F.struct(F.lit(size).alias("size"), F.col(f"__m{size}").alias("rolling_mean"))
            for size in sizes]
    return (out.select("symbol", "trade_date", F.explode(F.array(*cols)).alias("r"))
            .select("symbol", "trade_date", "r.size", "r.rolling_mean"))


def run_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_mean(_returns(spark, data_dir))


# --------------------------------------------------------------------------
# Moments and percentiles
# --------------------------------------------------------------------------

def moments(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """n, mean, sample variance and deviation, bias-corrected skewness and
    excess kurtosis per group (the estimators pandas reports)."""
    n = F.count(value)
    g1, g2 = F.skewness(value), F.kurtosis(value)
    agg = df.groupBy(*keys).agg(n.alias("n"), F.avg(value).alias("mean"),
                                F.var_samp(value).alias("variance"),
                                F.stddev_samp(value).alias("std"),
                                g1.alias("g1"), g2.alias("g2"))
    nn = F.col("n").cast("double")
    has_spread = F.col("variance") > 0
    skew = F.when((F.col("n") >= 3) & has_spread,
                  F.col("g1") * F.sqrt(nn * (nn - 1)) / (nn - 2))
    kurt = F.when((F.col("n") >= 4) & has_spread,
                  ((nn + 1) * F.col("g2") + 6) * (nn - 1) / ((nn - 2) * (nn - 3)))
    return agg.select(*keys, "n", "mean",
                      F.when(F.col("n") >= 2, F.col("variance")).alias("variance"),
                      F.when(F.col("n") >= 2, F.col("std")).alias("std"),
                      skew.alias("skewness"), kurt.alias("kurtosis"))


def return_moments(returns: DataFrame) -> DataFrame:
    return moments(returns, "pct_return", ["symbol"])


def run_return_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample moments of daily returns per index."""
    return return_moments(_returns(spark, data_dir))


def quantiles(df: DataFrame, value: str, keys: Sequence[str],
              probs: Sequence[float] = (0.25, 0.75)) -> DataFrame:
    """Exact, linearly interpolated percentiles per group (one row per prob)."""
    arr = F.array(*[F.lit(float(p)) for p in probs])
    agg = df.groupBy(*keys).agg(F.percentile(value, arr).alias("__v"))
    return (agg.select(*keys, F.posexplode("__v").alias("__i", "value"))
            .select(*keys, F.element_at(arr, F.col("__i") + 1).alias("prob"), "value"))


def return_quantiles(returns: DataFrame, probs: Sequence[float] = (0.25, 0.75)) -> DataFrame:
    return quantiles(returns, "pct_return", ["symbol"], probs)


def run_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of daily returns per index."""
    return return_quantiles(_returns(spark, data_dir))


def approx_quantiles(df: DataFrame, value: str, keys: Sequence[str],
                     probs: Sequence[float] = (0.25, 0.5, 0.75),
                     eps: float = 0.01) -> DataFrame:
    """Percentiles within a rank error of ``eps * n`` from a mergeable sketch:
    partial sketches are built per task and merged, so no group is ever
    sorted or held whole."""
    accuracy = int(math.ceil(2.0 / eps))
    arr = F.array(*[F.lit(float(p)) for p in probs])
    agg = df.groupBy(*keys).agg(F.percentile_approx(value, arr, accuracy).alias("__v"))
    return (agg.select(*keys, F.posexplode("__v").alias("__i", "value"))
            .select(*keys, F.element_at(arr, F.col("__i") + 1).alias("prob"), "value"))


def run_approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of daily returns per index within a rank error of 1%."""
    return approx_quantiles(_returns(spark, data_dir), "pct_return", ["symbol"])


# --------------------------------------------------------------------------
# Histograms and densities
# --------------------------------------------------------------------------

def histogram(df: DataFrame, value: str, keys: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width density histogram per group over [min, max] (the last bin
    closed; a constant group spans [v - 0.5, v + 0.5]); empty bins are
    kept with count 0."""
    vals = df.filter(F.col(value).isNotNull())
    stats = (vals.groupBy(*keys)
             .agg(F.min(value).alias("__mn"), F.max(value).alias("__mx"),
                  F.count(F.lit(1)).alias("__n"))
             .withColumn("__lo", F.when(F.col("__mn") == F.col("__mx"), F.col("__mn") - 0.5)
                         .otherwise(F.col("__mn")))
             .withColumn("__hi", F.when(F.col("__mn") == F.col("__mx"), F.col("__mx") + 0.5)
                         .otherwise(F.col("__mx")))
             .withColumn("__w", (F.col("__hi") - F.col("__lo")) / bins))

    def edge(i):
        return F.col("__lo") + i * F.col("__w")

    raw = F.floor((F.col(value) - F.col("__lo")) / F.col("__w")).cast("int")
    idx = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    # one stats row per group: broadcast after a bounded count, else a
    # shuffle join on the group keys
    # without keys both sides get a constant one, as stats is a single row
    keys, given = list(keys) or ["__all"], keys
    if not given:
        vals, stats = vals.withColumn("__all", F.lit(0)), stats.withColumn("__all", F.lit(0))
    binned = (vals.join(bounded_broadcast(stats), keys).withColumn("__b", idx)
              .withColumn("__b", F.when(F.col(value) < edge(F.col("__b")), F.col("__b") - 1)
                          .otherwise(F.col("__b")))
              .withColumn("__b", F.when((F.col(value) >= edge(F.col("__b") + 1))
                                        & (F.col("__b") < bins - 1), F.col("__b") + 1)
                          .otherwise(F.col("__b")))
              .groupBy(*keys, "__b").agg(F.count(F.lit(1)).alias("count")))
    grid = stats.select(*keys, "__lo", "__w", "__n",
                        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("__b"))
    out = grid.join(binned, [*keys, "__b"], "left")
    return out.select(
        *given, F.col("__b").alias("bin"), edge(F.col("__b")).alias("lo"),
        edge(F.col("__b") + 1).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        (F.coalesce("count", F.lit(0)) / (F.col("__n") * F.col("__w"))).alias("density"))


def return_histogram(returns: DataFrame, bins: int = 30) -> DataFrame:
    return histogram(returns, "pct_return", ["symbol"], bins)


def run_return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width density histogram of daily returns per index."""
    return return_histogram(_returns(spark, data_dir))


# --------------------------------------------------------------------------
# Student-t fits
# --------------------------------------------------------------------------

FIT_SCHEMA = "symbol string, df double, loc double, scale double, log_likelihood double"


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    df, loc, scale, ll = fit_student_t_values(pdf["pct_return"].to_numpy(dtype=float))
    clean = [None if (v is None or np.isnan(v)) else v for v in (df, loc, scale, ll)]
    return pd.DataFrame([[pdf["symbol"].iloc[0], *clean]],
                        columns=["symbol", "df", "loc", "scale", "log_likelihood"])


def fit_student_t(returns: DataFrame) -> DataFrame:
    """Maximum-likelihood Student-t (df, loc, scale) per symbol.

    One bounded series per symbol is fitted in a Python worker; symbols are
    spread over tasks by the grouping shuffle.
    """
    return (returns.filter(F.col("pct_return").isNotNull())
            .select("symbol", "pct_return")
            .groupBy("symbol").applyInPandas(_fit_group, FIT_SCHEMA))


def run_fit_student_t(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_student_t(_returns(spark, data_dir))


#: ln Gamma(3/2) - ln Gamma(1) - 0.5 ln(2 pi): the constant of a t with df = 2.
_T2_CONST = math.lgamma(1.5) - math.lgamma(1.0) - 0.5 * math.log(2.0 * math.pi)


def t_log_likelihood(returns: DataFrame) -> DataFrame:
    """Student-t log-likelihood at df 2, the sample mean and the sample
    standard deviation; one aggregation for the parameters, one for the sum."""
    params = (returns.groupBy("symbol")
              .agg(F.avg("pct_return").alias("loc"),
                   F.stddev_samp("pct_return").alias("scale")))
    z = (F.col("pct_return") - F.col("loc")) / F.col("scale")
    term = F.lit(_T2_CONST) - F.log(F.col("scale")) - 1.5 * F.log1p(z * z / 2.0)
    ok = F.col("scale").isNotNull() & (F.col("scale") != 0)
    summed = (returns.filter(F.col("pct_return").isNotNull())
              .join(params, "symbol")
              .groupBy("symbol", "loc", "scale")
              .agg(F.sum(F.when(ok, term)).alias("ll")))
    return summed.select("symbol", F.lit(2.0).alias("df"), "loc", "scale",
                         F.when(ok, F.col("ll")).alias("log_likelihood"))


def run_t_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    return t_log_likelihood(_returns(spark, data_dir))


def density_comparison(returns: DataFrame, bins: int = 50) -> DataFrame:
    """Observed histogram density per bin beside the normal density (sample
    mean and deviation) and the fitted Student-t density at the bin centre."""
    hist = return_histogram(returns, bins)
    normal = (returns.groupBy("symbol")
              .agg(F.avg("pct_return").alias("mu"), F.stddev_samp("pct_return").alias("sd")))
    fit = fit_student_t(returns).withColumn(
        "t_const", log_gamma((F.col("df") + 1) / 2) - log_gamma(F.col("df") / 2)
        - 0.5 * F.log(F.col("df") * F.lit(math.pi)) - F.log("scale"))
    mid = (F.col("lo") + F.col("hi")) / 2
    zn = F.try_divide(mid - F.col("mu"), F.col("sd"))
    zt = (mid - F.col("loc")) / F.col("scale")
    return (hist.join(normal, "symbol").join(fit, "symbol", "left")
            .select("symbol", "bin", mid.alias("mid"),
                    F.col("density").alias("observed_density"),
                    F.try_divide(F.exp(-0.5 * zn * zn), F.col("sd") * math.sqrt(2 * math.pi))
                    .alias("normal_density"),
                    F.exp(F.col("t_const") - (F.col("df") + 1) / 2
                          * F.log1p(zt * zt / F.col("df"))).alias("t_density")))


def run_density_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return density_comparison(_returns(spark, data_dir))


def density_curve(returns: DataFrame, points: int = 200) -> DataFrame:
    """Normal and fitted Student-t densities on ``points`` evenly spaced
    returns from each symbol's minimum to its maximum, both ends included:
    the curves drawn over a return histogram."""
    stats = (returns.filter(F.col("pct_return").isNotNull()).groupBy("symbol")
             .agg(F.min("pct_return").alias("lo"), F.max("pct_return").alias("hi"),
                  F.avg("pct_return").alias("mu"), F.stddev_samp("pct_return").alias("sd")))
    fit = fit_student_t(returns).withColumn(
        "t_const", log_gamma((F.col("df") + 1) / 2) - log_gamma(F.col("df") / 2)
        - 0.5 * F.log(F.col("df") * F.lit(math.pi)) - F.log("scale"))
    grid = stats.select("symbol", "mu", "sd",
                        F.posexplode(linspace(F.col("lo"), F.col("hi"), points))
                        .alias("point", "x"))
    zn = F.try_divide(F.col("x") - F.col("mu"), F.col("sd"))
    zt = (F.col("x") - F.col("loc")) / F.col("scale")
    return (grid.join(fit, "symbol", "left")
            .select("symbol", F.col("point").cast("int").alias("point"), "x",
                    F.try_divide(F.exp(-0.5 * zn * zn), F.col("sd") * math.sqrt(2 * math.pi))
                    .alias("normal_density"),
                    F.exp(F.col("t_const") - (F.col("df") + 1) / 2
                          * F.log1p(zt * zt / F.col("df"))).alias("t_density")))


def run_return_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal and fitted Student-t density curves over each index's return range."""
    return density_curve(_returns(spark, data_dir))


# --------------------------------------------------------------------------
# Normal QQ points and block means
# --------------------------------------------------------------------------

def qq_normal(returns: DataFrame) -> DataFrame:
    """Sorted returns against standard normal quantiles at Filliben's plotting
    positions, with the least-squares line of the points."""
    vals = returns.filter(F.col("pct_return").isNotNull())
    w = Window.partitionBy("symbol").orderBy("pct_return", "trade_date")
    ranked = (vals.withColumn("i", F.row_number().over(w))
              .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("symbol"))))
    n, i = F.col("n").cast("double"), F.col("i").cast("double")
    last = F.pow(F.lit(0.5), 1.0 / n)
    m = (F.when(F.col("i") == F.col("n"), last)
         .when(F.col("i") == 1, 1 - last)
         .otherwise((i - 0.3175) / (n + 0.365)))
    pts = ranked.select("symbol", F.col("i").cast("int").alias("i"),
                        normal_ppf(m).alias("theoretical"),
                        F.col("pct_return").alias("ordered"))
    line = (pts.groupBy("symbol")
            .agg(F.regr_slope("ordered", "theoretical").alias("slope"),
                 F.regr_intercept("ordered", "theoretical").alias("intercept")))
    return pts.join(line, "symbol")


def run_qq_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    return qq_normal(_returns(spark, data_dir))


def block_means(returns: DataFrame, sizes: Sequence[int] = (5, 10, 30)) -> DataFrame:
    """Means of consecutive full blocks of n returns, their mean and sample
    deviation, and the deviation expected from sigma / sqrt(n).  A series
    shorter than a block keeps its row, with ``n_blocks`` 0."""
    numbered = _numbered(returns)
    sized = numbered.select("symbol", "row", "pct_return",
                            F.explode(F.array(*[F.lit(s) for s in sizes])).alias("block_size"))
    blocks = (sized.groupBy("symbol", "block_size",
                            F.floor((F.col("row") - 1) / F.col("block_size")).alias("block"))
              .agg((F.count(F.lit(1)) == F.col("block_size")).alias("full"),
                   F.avg("pct_return").alias("m"))
              .withColumn("m", F.when(F.col("full"), F.col("m"))))
    spread = (blocks.groupBy("symbol", "block_size")
              .agg(F.count_if("full").alias("n_blocks"), F.avg("m").alias("mean_of_means"),
                   F.stddev_samp("m").alias("sd_of_means")))
    sigma = returns.groupBy("symbol").agg(F.stddev_samp("pct_return").alias("sigma"))
    return (spread.join(sigma, "symbol")
            .select("symbol", F.col("block_size").cast("int").alias("block_size"),
                    "n_blocks", "mean_of_means",
                    F.when(F.col("n_blocks") >= 2, F.col("sd_of_means")).alias("sd_of_means"),
                    (F.col("sigma") / F.sqrt(F.col("block_size"))).alias("expected_sd")))


def run_block_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return block_means(_returns(spark, data_dir))


# --------------------------------------------------------------------------
# Drawdowns
# --------------------------------------------------------------------------

def index_drawdowns(returns: DataFrame) -> DataFrame:
    """Every fall of an index below its highest close so far.

    A drawdown begins with a close below the peak and ends with the first later
    close at or above it.  ``peak_date`` is the last date at the peak,
    ``trough_date`` the first date of the lowest close, ``recovery_date`` the
    date of the close that ends it (null if the series stops first), and
    ``depth_pct`` the lowest close against the peak (null for a peak of 0).
    """
    days = Window.partitionBy("symbol").orderBy("trade_date")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peaks = returns.select("symbol", "trade_date", "close", F.max("close").over(so_far).alias("peak"),
                           F.lead("trade_date").over(days).alias("next_date"))
    at_peak = F.when(F.col("close") == F.col("peak"), F.col("trade_date"))
    # between two dates at a peak lies one unbroken fall, if any
    falls = (peaks.withColumn("peak_date", F.last(at_peak, ignorenulls=True).over(so_far))
             .filter(F.col("close") < F.col("peak")).groupBy("symbol", "peak_date", "peak")
             .agg(F.min("close").alias("low"), F.min(F.struct("close", "trade_date")).alias("trough"),
                  F.max(F.struct("trade_date", "next_date")).alias("end")))
    return falls.select("symbol", "peak_date", F.col("trough.trade_date").alias("trough_date"),
                        F.col("end.next_date").alias("recovery_date"),
                        F.when(F.col("peak") != 0, 100 * (F.col("low") / F.col("peak") - 1)).alias("depth_pct"))


def run_index_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Falls of each index below its previous high, with their depth and recovery."""
    return index_drawdowns(_returns(spark, data_dir))


# --------------------------------------------------------------------------
# SQL statements of the same results, over a table named prices
# --------------------------------------------------------------------------

RETURNS_SQL = """
WITH s AS (SELECT DISTINCT ON (symbol, trade_date) symbol, trade_date, close
           FROM prices WHERE close IS NOT NULL)
SELECT symbol, trade_date, close,
       CASE WHEN lag(close) OVER w IS NULL THEN 0.0
            WHEN lag(close) OVER w <> 0 THEN 100.0 * (close / lag(close) OVER w - 1) END
         AS pct_return
FROM s WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
"""


def _with_returns(body: str) -> str:
    return f"WITH r AS ({RETURNS_SQL})\n{body}"


PCT_RETURNS_SQL = RETURNS_SQL

RUNNING_MEAN_BAND_SQL = _with_returns("""
, run AS (SELECT symbol,
          row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS n,
          avg(pct_return) OVER (PARTITION BY symbol ORDER BY trade_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sample_mean,
          count(*) OVER (PARTITION BY symbol) AS big_n,
          avg(pct_return) OVER (PARTITION BY symbol) AS overall_mean
   FROM r),
kept AS (SELECT * FROM run WHERE n >= 100 AND n < big_n),
band AS (SELECT symbol, quantile_cont(sample_mean, 0.25) AS q25,
                quantile_cont(sample_mean, 0.75) AS q75 FROM kept GROUP BY symbol)
SELECT k.symbol, CAST(k.n AS INTEGER) AS n, k.sample_mean, b.q25, b.q75, k.overall_mean
FROM kept k JOIN band b USING (symbol)
""")

ROLLING_MEAN_SQL = _with_returns("""
SELECT symbol, trade_date, 100 AS size,
       CASE WHEN count(pct_return) OVER w1 = 100 THEN avg(pct_return) OVER w1 END AS rolling_mean
FROM r WINDOW w1 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)
UNION ALL
SELECT symbol, trade_date, 400 AS size,
       CASE WHEN count(pct_return) OVER w4 = 400 THEN avg(pct_return) OVER w4 END
FROM r WINDOW w4 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 399 PRECEDING AND CURRENT ROW)
""")

RETURN_MOMENTS_SQL = _with_returns("""
SELECT symbol, count(pct_return) AS n, avg(pct_return) AS mean,
       var_samp(pct_return) AS variance, stddev_samp(pct_return) AS std,
       CASE WHEN count(pct_return) >= 3 AND var_samp(pct_return) > 0
            THEN skewness(pct_return) END AS skewness,
       CASE WHEN count(pct_return) >= 4 AND var_samp(pct_return) > 0
            THEN kurtosis(pct_return) END AS kurtosis
FROM r GROUP BY symbol
""")

RETURN_QUANTILES_SQL = _with_returns("""
SELECT symbol, 0.25 AS prob, quantile_cont(pct_return, 0.25) AS value FROM r GROUP BY symbol
UNION ALL
SELECT symbol, 0.75, quantile_cont(pct_return, 0.75) FROM r GROUP BY symbol
""")


def _histogram_sql(bins: int) -> str:
    return _with_returns(f"""
, v AS (SELECT * FROM r WHERE pct_return IS NOT NULL),
st AS (SELECT symbol, count(*) AS n,
              CASE WHEN min(pct_return) = max(pct_return) THEN min(pct_return) - 0.5
                   ELSE min(pct_return) END AS lo,
              CASE WHEN min(pct_return) = max(pct_return) THEN max(pct_return) + 0.5
                   ELSE max(pct_return) END AS hi
       FROM v GROUP BY symbol),
st2 AS (SELECT *, (hi - lo) / {bins} AS w FROM st),
b0 AS (SELECT v.symbol, v.pct_return AS x, st2.lo, st2.w,
              least(greatest(CAST(floor((v.pct_return - st2.lo) / st2.w) AS INTEGER), 0), {bins - 1}) AS b
       FROM v JOIN st2 USING (symbol)),
b1 AS (SELECT symbol, x, lo, w, CASE WHEN x < lo + b * w THEN b - 1 ELSE b END AS b FROM b0),
b2 AS (SELECT symbol, CASE WHEN x >= lo + (b + 1) * w AND b < {bins - 1} THEN b + 1 ELSE b END AS b
       FROM b1),
c AS (SELECT symbol, b, count(*) AS cnt FROM b2 GROUP BY symbol, b),
grid AS (SELECT symbol, lo, w, n, CAST(unnest(range({bins})) AS INTEGER) AS b FROM st2)
SELECT g.symbol, g.b AS bin, g.lo + g.b * g.w AS lo, g.lo + (g.b + 1) * g.w AS hi,
       CAST(coalesce(c.cnt, 0) AS BIGINT) AS count,
       coalesce(c.cnt, 0) / (g.n * g.w) AS density
FROM grid g LEFT JOIN c ON g.symbol = c.symbol AND g.b = c.b
""")


RETURN_HISTOGRAM_SQL = _histogram_sql(30)

T_LOG_LIKELIHOOD_SQL = _with_returns(f"""
, p AS (SELECT symbol, avg(pct_return) AS loc, stddev_samp(pct_return) AS scale
        FROM r GROUP BY symbol)
SELECT p.symbol, 2.0 AS df, p.loc, p.scale,
       CASE WHEN p.scale IS NOT NULL AND p.scale <> 0 THEN
         sum({_T2_CONST!r} - ln(p.scale)
             - 1.5 * ln(1 + ((r.pct_return - p.loc) / p.scale) ^ 2 / 2.0)) END AS log_likelihood
FROM r JOIN p USING (symbol) WHERE r.pct_return IS NOT NULL
GROUP BY p.symbol, p.loc, p.scale
""")

BLOCK_MEANS_SQL = _with_returns("""
, num AS (SELECT symbol, pct_return,
                 row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn FROM r),
sizes AS (SELECT unnest([5, 10, 30]) AS block_size),
blk AS (SELECT symbol, block_size, (rn - 1) // block_size AS blk,
               CAST(count(*) = block_size AS INTEGER) AS whole,
               CASE WHEN count(*) = block_size THEN avg(pct_return) END AS m
        FROM num, sizes GROUP BY symbol, block_size, (rn - 1) // block_size),
sp AS (SELECT symbol, block_size, CAST(sum(whole) AS BIGINT) AS n_blocks, avg(m) AS mean_of_means,
              CASE WHEN sum(whole) >= 2 THEN stddev_samp(m) END AS sd_of_means
       FROM blk GROUP BY symbol, block_size),
sg AS (SELECT symbol, stddev_samp(pct_return) AS sigma FROM r GROUP BY symbol)
SELECT sp.symbol, CAST(sp.block_size AS INTEGER) AS block_size, sp.n_blocks, sp.mean_of_means,
       sp.sd_of_means, sg.sigma / sqrt(sp.block_size) AS expected_sd
FROM sp JOIN sg USING (symbol)
""")

INDEX_DRAWDOWNS_SQL = _with_returns("""
, p AS (SELECT symbol, trade_date, close, max(close) OVER w AS peak,
               count(*) OVER w AS i FROM r WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
tops AS (SELECT symbol, trade_date AS peak_date, peak, i,
                lead(i) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_i,
                lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS recovery_date
         FROM p WHERE close = peak)
SELECT t.symbol, t.peak_date, arg_min(p.trade_date, (p.close, p.trade_date)) AS trough_date, t.recovery_date,
       CASE WHEN t.peak <> 0 THEN 100 * (min(p.close) / t.peak - 1) END AS depth_pct
FROM tops t JOIN p ON p.symbol = t.symbol AND p.i > t.i AND (t.next_i IS NULL OR p.i < t.next_i)
GROUP BY t.symbol, t.peak_date, t.recovery_date, t.peak
""")
