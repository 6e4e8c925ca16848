"""Loss limits and demand forecasts against SQL, plain Python and the laws
their results must satisfy."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from corvid.functions.special import t_quantile_values, t_two_sided_p_value
from corvid.plans import demand, risk
from corvid.sources.tables import SCHEMAS, read_table
from oracle import assert_matches


def test_t_quantiles_invert_the_distribution():
    df = np.array([0.3, 1, 2.5, 7, 49.9, 50, 400, 1e6])
    low = t_quantile_values(0.01, df)
    assert t_two_sided_p_value(low, df) == pytest.approx(np.full(len(df), 0.02), rel=1e-5)
    assert t_quantile_values(0.99, df) == pytest.approx(-low)
    assert low[1] == pytest.approx(-31.8205159537739)
    assert np.isnan(t_quantile_values(0.01, np.array([np.nan, -1.0]))).all()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_normal_loss_limits_match_sql(spark, which):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = risk.run_yearly_loss_limits(spark, data_dir)
    assert got.filter("t_limit IS NULL OR t_breaches IS NULL").count() == 0
    assert assert_matches(got.drop("t_limit", "t_breaches"), data_dir, risk.NORMAL_LOSS_LIMITS_SQL) > 20


def test_loss_limits_of_made_up_returns(spark):
    day, rng = dt.date(2001, 1, 1), np.random.default_rng(5)
    heavy = rng.standard_t(3, 4000).tolist()
    series = {"heavy": heavy, "flat": [0.0] * 500, "short": [1.0, 2.0] * 49,
              "two": [0.0, 1.0] * 200, "gaps": [None] * 400 + [1.0]}
    rows = [(s, day + dt.timedelta(days=i), v) for s, vs in series.items() for i, v in enumerate(vs)]
    schema = "symbol string, trade_date date, pct_return double"
    got = {(r.symbol, r.year): r for r in risk.yearly_loss_limits(spark.createDataFrame(rows, schema)).collect()}
    assert {s for s, _ in got} == {"heavy", "flat", "two"}
    last = got["heavy", 2011]
    # the hundredth of a Student t with 3 degrees lies at -4.5407
    assert last.t_limit == pytest.approx(-4.5407, rel=0.1) and last.t_limit < last.normal_limit
    year = [v for s, d, v in rows if s == "heavy" and d.year == 2011]
    assert (last.n_days, last.t_breaches) == (len(year), sum(v < last.t_limit for v in year))
    flat = got["flat", 2002]
    assert (flat.normal_limit, flat.normal_breaches, flat.t_limit, flat.t_breaches) == (0, 0, None, None)
    # later prices never change a limit
    early = risk.yearly_loss_limits(spark.createDataFrame([r for r in rows if r[1].year < 2006], schema)).collect()
    assert {(r.symbol, r.year): r for r in early} == {k: r for k, r in got.items() if k[1] < 2006}


def pickups(spark, rows):
    """Made-up trips (zone, day, hour) with every other column null."""
    at = {n: i for i, n in enumerate(SCHEMAS["trips"].names)}
    table = []
    for zone, day, hour in rows:
        row = [None] * len(at)
        row[at["pickup_location"]], row[at["hour_of_day"]] = zone, hour
        row[at["date"]] = None if day is None else (day - dt.date(1970, 1, 1)).days * 86400 + 86399
        table.append(tuple(row))
    return spark.createDataFrame(table, SCHEMAS["trips"])


def zone_table(spark, ids):
    return spark.createDataFrame([(i, "b", "z", "s") for i in ids], SCHEMAS["zones"])


def test_forecast_of_a_weekly_pattern(spark):
    rng, first = random.Random(2), dt.date(2023, 3, 1)
    days = [first + dt.timedelta(days=i) for i in range(70)]
    rows = [(1, d, 8) for d in days for _ in range(rng.randint(38, 42) if d.weekday() < 5 else rng.randint(8, 12))]
    rows += [(9, days[-1], 8), (1, days[-1], 24), (1, None, 8), (None, days[-1], 8)]
    got = demand.forecast_zone_demand(pickups(spark, rows), zone_table(spark, [1, 2, 2, None])).collect()
    assert len(got) == len({(r.LocationID, r.day, r.hour) for r in got}) == 2 * 24 * 14
    made = Counter((z, d, h) for z, d, h in rows)
    for r in got:
        assert r.trips == (made[r.LocationID, r.day, r.hour] if r.day <= days[-1] else None)
        expected = (40 if r.day.weekday() < 5 else 10) if (r.LocationID, r.hour) == (1, 8) else 0
        assert r.forecast == pytest.approx(expected, abs=2)


def test_forecast_without_earlier_trips(spark):
    zones = zone_table(spark, [1])
    assert demand.forecast_zone_demand(pickups(spark, []), zones).count() == 0
    day = dt.date(2023, 1, 5)
    got = demand.forecast_zone_demand(pickups(spark, [(1, day, 3)] * 7), zones).collect()
    assert {r.forecast for r in got if r.day <= day} == {0}
    assert {r.forecast for r in got if r.day > day and r.hour == 3} == {7}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_forecast_is_no_worse_than_the_mean(spark, which):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = demand.run_forecast_zone_demand(spark, data_dir)
    past = got.filter("trips IS NOT NULL").collect()
    counts = demand.hourly_pickups(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones")).collect()
    first, start = min(r.day for r in counts), min(r.day for r in past)
    before = defaultdict(int)
    for r in counts:
        if r.day < start:
            before[r.LocationID, r.hour] += r.trips
    days = (start - first).days
    plain = np.mean([(r.trips - before[r.LocationID, r.hour] / days) ** 2 for r in past])
    ours = np.mean([(r.trips - r.forecast) ** 2 for r in past])
    assert ours <= 1.01 * plain
    errors = demand.forecast_errors(got).collect()
    assert np.mean([r.mean_squared_error for r in errors]) == pytest.approx(ours)
