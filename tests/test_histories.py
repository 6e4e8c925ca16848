"""Distributions, drawdowns, record versions and factor drift against SQL,
brute force and small made-up tables."""

import datetime as dt
import math
import os
import random
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from corvid.functions.special import normal_cdf_values
from corvid.operators.ranking import running_totals
from corvid.plans import distributions as D
from corvid.plans import records as R
from corvid.plans import returns
from oracle import assert_matches


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (returns.run_index_drawdowns, returns.INDEX_DRAWDOWNS_SQL),
    (R.run_emission_record_history, R.EMISSION_RECORD_HISTORY_SQL),
    (R.run_emission_factor_drift, R.EMISSION_FACTOR_DRIFT_SQL),
    (lambda s, d: D.run_trip_measure_distribution(s, d).drop("ks_statistic"), D.TRIP_MEASURE_MOMENTS_SQL),
], ids=["index_drawdowns", "emission_record_history", "emission_factor_drift", "trip_measure_distribution"])
def test_matches_sql(spark, job, sql, which):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_matches(job(spark, data_dir), data_dir, sql, digits=8)


def test_normal_distribution_function():
    x = np.concatenate([np.linspace(-45, 45, 2001), [-5.0, 5.0, 0.0, np.inf, -np.inf]])
    want = [0.5 * math.erfc(-v / math.sqrt(2)) for v in x]
    assert np.abs(normal_cdf_values(x) - want).max() < 1e-14
    assert np.isnan(normal_cdf_values(np.array([np.nan]))[0])


def test_distance_from_normal_with_ties(spark):
    rng = random.Random(4)
    groups = {"a": [round(rng.gauss(3, 2), 1) for _ in range(400)], "b": [5.0, 5.0], "c": [1.0, 2.0, 2.0],
              "none": [], None: [7.0]}
    rows = [(k, v) for k, vs in groups.items() for v in vs] + [("a", None), ("a", float("nan")), ("none", None)]
    got = {r.k: r for r in D.measure_distribution(
        spark.createDataFrame(rows, "k string, x double").repartition(5), ["x"], "k").collect()}
    groups[None] = [v for vs in groups.values() for v in vs]
    assert set(got) == set(groups)
    for k, values in groups.items():
        assert got[k].n == len(values)
        if len(set(values)) < 2:
            assert got[k].ks_statistic is None and got[k].skewness is None
            continue
        x = np.sort(values)
        normal = NormalDist(x.mean(), x.std())
        gaps = [abs(normal.cdf(v) - (x < v).mean()) for v in x] + [abs(normal.cdf(v) - (x <= v).mean()) for v in x]
        assert got[k].ks_statistic == pytest.approx(max(gaps), abs=1e-12)
        assert [got[k].q25, got[k].median, got[k].q75] == pytest.approx(np.percentile(x, [25, 50, 75]))
    assert got["none"].mean is None


def test_running_totals_over_many_ranges(spark):
    rows = [(k, i, i % 7) for k in "ab" for i in range(500 if k == "a" else 3)]
    got = running_totals(spark.createDataFrame(rows, "k string, i long, x long"), ["k"], "i", "x", partitions=9)
    assert all(r.before == sum(j % 7 for j in range(r.i)) for r in got.collect()) and got.count() == 503


def _closes(spark, symbol, closes):
    day = dt.date(2020, 1, 1)
    return spark.createDataFrame([(symbol, day + dt.timedelta(i), float(c)) for i, c in enumerate(closes)],
                                 "symbol string, trade_date date, close double")


def test_drawdowns_of_known_series(spark):
    got = returns.index_drawdowns(_closes(spark, "S", [100, 90, 95, 100, 120, 60])).orderBy("peak_date").collect()
    assert [(r.peak_date.day, r.trough_date.day, r.recovery_date and r.recovery_date.day) for r in got] == [
        (1, 2, 4), (5, 6, None)]
    assert [r.depth_pct for r in got] == pytest.approx([-10, -50])
    assert returns.index_drawdowns(_closes(spark, "S", [1, 1, 2, 3])).count() == 0
    assert returns.index_drawdowns(_closes(spark, "S", [0, -1])).first().depth_pct is None


@pytest.mark.parametrize("ranges", [None, 5])
def test_history_agrees_with_current_records_and_lookups(spark, sf01, ranges):
    requests, events = R._requests(spark, sf01), R._events(spark, sf01)
    versions = R.record_history(events, ranges).cache()
    current = {(r.customer_name, r.request_id) for r in R.current_records(events).collect()}
    assert {(r.customer_name, r.request_id) for r in versions.filter("state = 'current'").collect()} == current
    fetches = R.lookup_records(requests.filter("action = 'fetch'"), events)
    v = versions.select("customer_name", F.col("request_id").alias("version"), "ended_by")
    held = fetches.join(v, (fetches.customer_name == v.customer_name) & (v.version < fetches.request_id)
                        & (F.col("ended_by").isNull() | (F.col("ended_by") > fetches.request_id)), "left")
    assert held.filter(~F.col("version").eqNullSafe(F.col("record_request_id"))).count() == 0
    assert held.count() == fetches.count()


def test_drift_over_gaps_and_zero_factors(spark):
    # answers made up for the test
    def answer(day, grams, distance=10, unit="km", model="m", status=201):
        body = f'''{{"data": {{"attributes": {{"vehicle_model_id": "{model}", "carbon_g": {grams},
                   "distance_value": {distance}, "distance_unit": "{unit}"}}}}}}'''
        return day, dt.datetime.fromisoformat(day + "T23:30:00+00:00"), status, body
    rows = [answer("2023-11-30", 0), answer("2024-01-05", 100), answer("2024-01-06", 300),
            answer("2024-05-01", 100, unit="mi"), answer("2024-05-02", 5, distance=0), answer("2024-05-02", 5, unit="m"),
            answer("2024-06-01", 9, status=500), ("x", dt.datetime(2024, 6, 1), 201, "not json")]
    got = R.emission_factor_drift(spark.createDataFrame(
        rows, "note string, received_at timestamp, status int, body string")).orderBy("month").collect()
    assert [(r.month.isoformat(), r.n, r.previous_month and r.previous_month.month) for r in got] == [
        ("2023-11-01", 1, None), ("2024-01-01", 2, 11), ("2024-05-01", 1, 1)]
    assert got[1].change_ratio is None and got[2].change_ratio == pytest.approx(10 / 1.609344 / 20)
