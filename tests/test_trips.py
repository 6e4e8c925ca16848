import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from corvid.plans import trips as T
from corvid.sources.tables import SCHEMAS
from oracle import assert_matches

CASES = [
    (T.run_enrich_trips, T.ENRICHED_TRIPS_SQL),
    (T.run_trips_by_business_month, T.TRIPS_BY_BUSINESS_MONTH_SQL),
    (T.run_profit_by_business_month, T.PROFIT_BY_BUSINESS_MONTH_SQL),
    (T.run_driver_pay_by_business_month, T.DRIVER_PAY_BY_BUSINESS_MONTH_SQL),
    (T.run_top_pickup_boroughs, T.TOP_PICKUP_BOROUGHS_SQL),
    (T.run_top_dropoff_boroughs, T.TOP_DROPOFF_BOROUGHS_SQL),
    (T.run_top_earning_routes, T.TOP_EARNING_ROUTES_SQL),
    (T.run_avg_pay_by_time_of_day, T.AVG_PAY_BY_TIME_OF_DAY_SQL),
    (T.run_avg_length_by_time_of_day, T.AVG_LENGTH_BY_TIME_OF_DAY_SQL),
    (T.run_earning_per_mile, T.EARNING_PER_MILE_SQL),
    (T.run_daily_wait_time, T.DAILY_WAIT_TIME_SQL),
    (T.run_low_volume_slots, T.LOW_VOLUME_SLOTS_SQL),
    (T.run_trips_in_time_slot, T.TRIPS_IN_TIME_SLOT_SQL),
    (T.run_corridor_pickup_zones, T.CORRIDOR_PICKUP_ZONES_SQL),
    (T.run_corridor_trip_total, T.CORRIDOR_TRIP_TOTAL_SQL),
    (T.run_route_share_by_business, T.ROUTE_SHARE_BY_BUSINESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, which):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_matches(job(spark, data_dir), data_dir, sql)


def _trips(spark, rows):
    base = {c.name: None for c in SCHEMAS["trips"]}
    data = [{**base, **r} for r in rows]
    return spark.createDataFrame(data, SCHEMAS["trips"])


def _zones(spark):
    return spark.createDataFrame(
        [(1, "A", "Z1", "Core Zone"), (2, "A", "Z2", None), (3, "B", "Z1", "Core Zone")],
        SCHEMAS["zones"])


def test_enrich_drops_unknown_zones_and_converts_date(spark):
    trips = _trips(spark, [
        dict(business="Uber", pickup_location=1, dropoff_location=2, date=1684713600),
        dict(business="Uber", pickup_location=1, dropoff_location=2, date=1684713600),
        dict(business="Lyft", pickup_location=9, dropoff_location=2, date=1684713600),
    ])
    out = T.enrich_trips(trips, _zones(spark)).collect()
    assert len(out) == 2
    assert out[0]["date"] == dt.date(2023, 5, 22)
    assert out[0]["Dropoff_service_zone"] is None


def test_ratio_of_means_and_truncated_wait(spark):
    trips = _trips(spark, [
        dict(business="Uber", pickup_location=1, dropoff_location=1, date=0,
             time_of_day="night", driver_total_pay=10.0, trip_length=1.0,
             request_to_pickup=1.9),
        dict(business="Uber", pickup_location=1, dropoff_location=1, date=0,
             time_of_day="night", driver_total_pay=10.0, trip_length=4.0,
             request_to_pickup=2.9),
    ])
    enriched = T.enrich_trips(trips, _zones(spark))
    assert T.earning_per_mile(enriched).first()["average_earning_per_mile"] == 4.0
    assert T.daily_wait_time(enriched, 1).first()["average_waiting_time"] == 1.5


def test_corridor_total_is_null_without_trips(spark):
    trips = _trips(spark, [dict(business="Uber", pickup_location=1,
                                dropoff_location=1, date=0)])
    enriched = T.enrich_trips(trips, _zones(spark))
    assert T.corridor_trip_total(enriched, "A", "B").first()["total_trips"] is None
    assert T.corridor_trip_total(enriched, "A", "A").first()["total_trips"] == 1


def test_route_share_needs_both_operators(spark):
    trips = _trips(spark, [
        dict(business="Uber", pickup_location=1, dropoff_location=2, date=0),
        dict(business="Lyft", pickup_location=1, dropoff_location=2, date=0),
        dict(business="Uber", pickup_location=2, dropoff_location=1, date=0),
        dict(business="UBER", pickup_location=2, dropoff_location=1, date=0),
    ])
    out = T.route_share_by_business(T.enrich_trips(trips, _zones(spark))).collect()
    assert [(r.Route, r.uber_count, r.lyft_count, r.total_count) for r in out] == [
        ("Z1 to Z2", 1, 1, 2)]


def test_snapshot_and_reports_round_trip(spark, sf001, scratch):
    path, count = T.write_enriched_snapshot(spark, sf001, scratch,
                                            dt.datetime(2024, 1, 5, 10, 15))
    assert path.endswith("enriched_trips_20240105_101500")
    back = spark.read.parquet(path)
    assert back.count() == count == T.run_enrich_trips(spark, sf001).count()
    assert dict(back.dtypes)["date"] == "date"
    written = T.write_monthly_reports(spark, sf001, scratch)
    report = spark.read.option("header", True).csv(written["trips_by_business_month"])
    assert report.agg(F.sum(F.col("counts").cast("long"))).first()[0] == count


def test_reports_read_the_month_partitioned_snapshot(spark, sf001, scratch):
    path, _ = T.write_enriched_snapshot(spark, sf001, scratch)
    snap = T.read_enriched_snapshot(spark, path)
    from oracle import rows_of_spark
    assert rows_of_spark(T.daily_wait_time(snap, 3), 9) == \
        rows_of_spark(T.run_daily_wait_time(spark, sf001, 3), 9)
    assert rows_of_spark(T.top_pickup_boroughs(snap), 9) == \
        rows_of_spark(T.run_top_pickup_boroughs(spark, sf001), 9)
    plan = T.daily_wait_time(snap, 3)._jdf.queryExecution().executedPlan().toString()
    import re
    assert re.search(r"PartitionFilters: \[[^\]]*month", plan)
