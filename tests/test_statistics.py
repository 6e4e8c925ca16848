import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from corvid.functions import special
from corvid.plans import returns as R


def _series(spark, values, symbol="S"):
    import datetime as dt
    rows = [(symbol, dt.date(2020, 1, 1) + dt.timedelta(days=i), float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, pct_return double")


def test_known_returns_and_windows(spark):
    import datetime as dt
    prices = spark.createDataFrame(
        [("S", dt.date(2020, 1, 3), 99.0), ("S", dt.date(2020, 1, 1), 100.0),
         ("S", dt.date(2020, 1, 2), 110.0), ("S", dt.date(2020, 1, 2), 110.0)],
        "symbol string, trade_date date, close double")
    got = [r.pct_return for r in R.pct_returns(prices).orderBy("trade_date").collect()]
    assert got == pytest.approx([0.0, 10.0, -10.0])
    roll = R.rolling_mean(_series(spark, [1, 2, 3, 4]), sizes=(3,)).orderBy("trade_date")
    assert [r.rolling_mean for r in roll.collect()] == [None, None, 2.0, 3.0]
    band = R.running_mean_band(_series(spark, range(102)), min_rows=100)
    assert sorted(r.n for r in band.collect()) == [100, 101]


def test_known_moments_and_quantiles(spark):
    s = _series(spark, [1, 2, 4, 8, 30, -3])
    m = R.return_moments(s).first()
    assert (m.mean, m.variance) == pytest.approx((7.0, 140.0))
    assert m.skewness == pytest.approx(1.955928, abs=1e-6)
    assert m.kurtosis == pytest.approx(4.173, abs=1e-3)
    q = {r.prob: r.value for r in R.return_quantiles(s).collect()}
    assert q[0.25] == pytest.approx(1.25)


def test_histogram_densities_integrate_to_one(spark):
    s = _series(spark, [1, 2, 2, 3, 9, -4, 0.5])
    h = R.return_histogram(s, bins=7).collect()
    assert len(h) == 7
    assert sum(r.density * (r.hi - r.lo) for r in h) == pytest.approx(1.0)
    assert sum(r["count"] for r in h) == 7
    const = R.return_histogram(_series(spark, [2, 2]), bins=4).collect()
    assert min(r.lo for r in const) == 1.5 and max(r.hi for r in const) == 2.5


def test_student_t_fit_is_a_maximum(spark):
    rng = np.random.default_rng(7)
    x = rng.standard_t(3, 3000) * 1.5 + 0.2
    fit = R.fit_student_t(_series(spark, x)).first()
    ll = special.t_log_likelihood_value(x, fit.df, fit.loc, fit.scale)
    assert ll == pytest.approx(fit.log_likelihood, rel=1e-9)
    for ddf, dloc, dscale in [(1.001, 1, 1), (0.999, 1, 1), (1, 1.001, 1), (1, 1, 0.999)]:
        assert special.t_log_likelihood_value(
            x, fit.df * ddf, fit.loc * dloc, fit.scale * dscale) <= ll
    assert fit.df == pytest.approx(3.0, rel=0.3)
    assert R.fit_student_t(_series(spark, [1, 1, 2])).first().df is None


def test_fit_and_density_on_prices(spark, sf001):
    fits = R.run_fit_student_t(spark, sf001).collect()
    assert fits and all(f.df > 0 and f.scale > 0 for f in fits)
    dens = R.run_density_comparison(spark, sf001)
    assert dens.count() == 50 * len(fits)
    assert dens.filter("t_density IS NULL OR normal_density IS NULL").count() == 0


def test_qq_points(spark):
    vals = [3.0, -1.0, 2.0, 0.5, 7.0]
    rows = R.qq_normal(_series(spark, vals)).orderBy("i").collect()
    assert [r.ordered for r in rows] == sorted(vals)
    n = len(vals)
    mn = 0.5 ** (1 / n)
    assert rows[-1].theoretical == pytest.approx(special.normal_ppf_value(mn))
    assert rows[0].theoretical == pytest.approx(special.normal_ppf_value(1 - mn))
    assert rows[1].theoretical == pytest.approx(special.normal_ppf_value((2 - 0.3175) / (n + 0.365)))
    th = np.array([r.theoretical for r in rows])
    slope, intercept = np.polyfit(th, np.array(sorted(vals)), 1)
    assert rows[0].slope == pytest.approx(slope) and rows[0].intercept == pytest.approx(intercept)


def test_approx_quantiles_within_rank_error(spark, sf01):
    ret = R.pct_returns(__import__("corvid.sources.tables", fromlist=["x"]).read_table(
        spark, sf01, "prices"))
    vals = {}
    for r in ret.filter("pct_return IS NOT NULL").collect():
        vals.setdefault(r.symbol, []).append(r.pct_return)
    for r in R.approx_quantiles(ret, "pct_return", ["symbol"]).collect():
        xs = np.sort(np.array(vals[r.symbol]))
        n = len(xs)
        lo = np.searchsorted(xs, r.value, "left")
        hi = np.searchsorted(xs, r.value, "right")
        assert hi > lo
        target = r.prob * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_special_functions():
    assert special.t_two_sided_p_value(2.228, 10) == pytest.approx(0.05, abs=2e-4)
    assert special.ks_p_value(1000, 1.358 / math.sqrt(1000)) == pytest.approx(0.05, abs=5e-3)
    assert special.ks_cdf_value(10, 0.05) == 0.0
    assert special.normal_ppf_value(0.975) == pytest.approx(1.959963984540054)


def test_density_curve_grid_and_mass(spark, sf01):
    from corvid.sources.tables import read_table
    ret = R.pct_returns(read_table(spark, sf01, "prices"))
    rows = R.density_curve(ret, points=400).orderBy("symbol", "point").collect()
    by = {}
    for r in rows:
        by.setdefault(r.symbol, []).append(r)
    vals = ret.filter("pct_return IS NOT NULL").groupBy("symbol").agg(
        F.min("pct_return").alias("lo"), F.max("pct_return").alias("hi")).collect()
    for v in vals:
        pts = by[v.symbol]
        assert len(pts) == 400
        assert pts[0].x == pytest.approx(v.lo) and pts[-1].x == pytest.approx(v.hi)
        xs = np.array([p.x for p in pts])
        assert np.allclose(np.diff(xs), (v.hi - v.lo) / 399)
        # the t density integrates to about 1 over the observed range
        t = np.array([p.t_density for p in pts])
        assert 0.9 < np.trapezoid(t, xs) <= 1.0 + 1e-6


def test_blocks_longer_than_the_series(spark):
    returns = _series(spark, [0, 1, 3, -2, 5, 4, -1])
    got = {r.block_size: (r.n_blocks, r.mean_of_means is None, r.sd_of_means) for r in R.block_means(returns).collect()}
    assert got == {5: (1, False, None), 10: (0, True, None), 30: (0, True, None)}


def test_histogram_without_groups(spark):
    rows = R.histogram(_series(spark, [0, 1, 1, 4, 10]), "pct_return", [], bins=5).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [3, 0, 1, 0, 1]
    assert sum(r.density * (r.hi - r.lo) for r in rows) == pytest.approx(1)
    assert R.histogram(_series(spark, [1]).limit(0), "pct_return", []).filter("count > 0").count() == 0
