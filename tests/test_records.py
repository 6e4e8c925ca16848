import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from corvid.plans import records as R
from corvid.sources.tables import SCHEMAS
from oracle import assert_matches

CASES = [
    (R.run_flatten_vehicle_catalog, R.FLATTEN_VEHICLE_CATALOG_SQL),
    (R.run_resolve_vehicles, R.RESOLVE_VEHICLES_SQL),
    (R.run_split_failures, R.SPLIT_FAILURES_SQL),
    (R.run_upsert_records, R.UPSERT_RECORDS_SQL),
    (R.run_record_emission_estimates, R.RECORD_EMISSION_ESTIMATES_SQL),
    (R.run_lookup_records, R.LOOKUP_RECORDS_SQL),
    (R.run_delete_records, R.DELETE_RECORDS_SQL),
    (R.run_emission_rows, R.EMISSION_ROWS_SQL),
    (R.run_emissions_by_model, R.EMISSIONS_BY_MODEL_SQL),
    (R.run_emissions_by_make, R.EMISSIONS_BY_MAKE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, which):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_matches(job(spark, data_dir), data_dir, sql)


def _requests(spark, rows):
    base = {c.name: None for c in SCHEMAS["emission_requests"]}
    t0 = dt.datetime(2023, 11, 1)
    return spark.createDataFrame(
        [{**base, "submitted_at": t0, **r} for r in rows], SCHEMAS["emission_requests"])


def _responses(spark, rows):
    t0 = dt.datetime(2023, 11, 1)
    return spark.createDataFrame(
        [{"received_at": t0, "attempt": 1, **r} for r in rows], SCHEMAS["estimate_responses"])


def _body(kg):
    # a made-up estimate response body for these tests
    return ('{"data": {"id": "x", "type": "estimate", "attributes": {"carbon_g": %d, '
            '"carbon_kg": %s, "vehicle_model_id": "m1", "estimated_at": "2023-11-01T03:52:29.093Z"}}}'
            % (int(kg * 1000), kg))


def test_two_writes_then_two_deletes(spark):
    # made-up customers, requests and responses
    req = _requests(spark, [
        dict(request_id=1, customer_name="ann", action="estimate"),
        dict(request_id=2, customer_name="ann", action="estimate"),
        dict(request_id=3, customer_name="ann", action="fetch"),
        dict(request_id=4, customer_name="ann", action="delete"),
        dict(request_id=5, customer_name="ann", action="delete"),
        dict(request_id=6, customer_name=" ann", action="fetch"),
        dict(request_id=7, customer_name="ann", action="fetch"),
    ])
    resp = _responses(spark, [
        dict(request_id=1, status=201, body=_body(1.5)),
        dict(request_id=2, status=500, body='{"message": "oops"}'),
        dict(request_id=2, attempt=2, status=201, body=_body(2.5)),
    ])
    events = R.record_events(req, resp)
    assert R.current_records(events).count() == 0
    assert R.upsert_records(R.record_writes(req.filter("action = 'estimate'"), resp)) \
        .first()["carbon_kg"] == 2.5
    removed = {r.request_id: r.removed for r in
               R.delete_records(req.filter("action = 'delete'"), events, ranges=3).collect()}
    assert removed == {4: True, 5: False}
    found = {r.request_id: (r.found, r.record_request_id) for r in
             R.lookup_records(req.filter("action = 'fetch'"), events, ranges=3).collect()}
    assert found == {3: (True, 2), 6: (False, None), 7: (False, None)}
    est = R.upsert_records(R.record_writes(req, resp)).first()
    assert est["estimated_at"] == dt.datetime(2023, 11, 1, 3, 52, 29, 93000)


def test_failures_report_last_attempt(spark):
    # made-up requests and failure responses
    req = _requests(spark, [dict(request_id=1, customer_name="a", action="estimate"),
                            dict(request_id=2, customer_name="b", action="estimate")])
    resp = _responses(spark, [dict(request_id=1, status=429, body='{"message": "slow"}'),
                              dict(request_id=1, attempt=2, status=503,
                                   body='{"message": "down"}')])
    got = {r.request_id: (r.last_status, r.message) for r in R.split_failures(req, resp).collect()}
    assert got == {1: (503, "down"), 2: (None, None)}


def test_distance_parsing(spark):
    df = spark.createDataFrame([("20,0",), (" 17.4",), ("",), (None,), ("x",)], "t string")
    got = [r[0] for r in df.select(R.parse_distance(F.col("t"))).collect()]
    assert got == [20.0, 17.4, None, None, None]


def test_estimates_follow_the_rounding_of_the_service(spark):
    resolved = spark.createDataFrame(
        [(1, "c", "m1", "ok", "100", "mi")],
        "request_id long, customer_name string, model_id string, status string, "
        "distance_value string, distance_unit string")
    factors = spark.createDataFrame([("m1", 370.29 / R.KM_PER_MILE)],
                                    "vehicle_model_id string, grams_per_km double")
    r = R.estimate_emissions(resolved, factors).first()
    assert (r.carbon_g, r.carbon_kg, r.carbon_lb, r.carbon_mt) == (37029, 37.03, 81.64, 0.04)


def test_estimates_from_learned_factors(spark, sf01):
    out = R.run_estimate_emissions(spark, sf01)
    ok = out.filter("status = 'ok' AND distance IS NOT NULL AND carbon_g IS NOT NULL")
    assert ok.count() > 0
    assert ok.filter("carbon_g < 0").count() == 0


def test_publish_records(spark, sf001, scratch):
    out = R.publish_records(spark, sf001, scratch)
    assert out["count"] == R.run_record_emission_estimates(spark, sf001).count()
    again = R.publish_records(spark, sf001, scratch)
    assert again["count"] == out["count"]


def test_asof_with_a_hot_key_matches_brute_force(spark):
    import random
    from corvid.operators.asof import last_event_before
    rnd = random.Random(5)
    # one key holds a third of all rows; ids are shuffled arrival numbers
    ids = rnd.sample(range(1, 100000), 3000)
    rows = [(i, "hot" if k % 3 == 0 else f"k{k % 97}", rnd.random() < 0.6, rnd.random())
            for k, i in enumerate(ids)]
    events = [(i, key, v) for i, key, is_event, v in rows if is_event]
    probes = [(i, key) for i, key, is_event, _ in rows if not is_event]
    ev = spark.createDataFrame(events, "request_id long, customer_name string, value double")
    pr = spark.createDataFrame(probes, "request_id long, customer_name string")
    got = {r.request_id: (r.prior.value if r.prior else None)
           for r in last_event_before(pr, ev, "customer_name", "request_id", ["value"],
                                      ranges=16).collect()}
    for i, key in probes:
        prior = [(j, v) for j, k2, v in events if k2 == key and j < i]
        assert got[i] == (max(prior)[1] if prior else None)


def test_lookup_first_takes_the_earliest_exact_match(spark):
    from corvid.operators.relational import lookup_first
    # a made-up catalogue where one name appears twice and one key is null
    catalog = spark.createDataFrame(
        [("A", "id-a2", 2), ("A", "id-a1", 1), ("B", "id-b", 0), (None, "id-n", 3)],
        "name string, id string, position int")
    rows = spark.createDataFrame([(1, "A"), (2, "a"), (3, None), (4, "B"), (5, "A")],
                                 "request_id long, make string")
    got = {r.request_id: r.make_id for r in
           lookup_first(rows, catalog, [("make", "name")], "position", {"id": "make_id"}).collect()}
    assert got == {1: "id-a1", 2: None, 3: None, 4: "id-b", 5: "id-a1"}
