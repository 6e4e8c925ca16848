import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from corvid.plans import records as R
from corvid.plans import trips as T
from corvid.sources.tables import read_table
from corvid.streaming import records as SR
from corvid.streaming import service as SV
from corvid.streaming import trips as ST
from oracle import rows_of_spark


def _land(df, folder, parts, order_col):
    """Writes ``df`` as ``parts`` files in arrival order, one folder each
    landing, and returns the file paths in order."""
    paths = []
    n = df.count()
    ranked = df.withColumn("__r", F.row_number().over(Window.orderBy(order_col)))
    step = max(1, -(-n // parts))
    for i in range(parts):
        chunk = ranked.filter((F.col("__r") > i * step) & (F.col("__r") <= (i + 1) * step)).drop("__r")
        path = os.path.join(folder, f"part-{i:03d}")
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(src_paths, landing):
    import shutil
    os.makedirs(landing, exist_ok=True)
    for p in src_paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(p, f), os.path.join(landing, os.path.basename(p) + ".parquet"))


def test_enrich_stream_resumes_without_loss_or_duplicates(spark, sf001, scratch):
    trips = read_table(spark, sf001, "trips").withColumn("__id", F.monotonically_increasing_id())
    staged = _land(trips.drop("__id"), os.path.join(scratch, "staged"), 4, "date")
    landing = os.path.join(scratch, "landing")
    zones = read_table(spark, sf001, "zones")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _move_in(staged[:2], landing)
    ST.start_enrich_stream(spark, landing, zones, out, ckpt).awaitTermination()
    _move_in(staged[2:], landing)
    ST.start_enrich_stream(spark, landing, zones, out, ckpt).awaitTermination()
    got = rows_of_spark(ST.read_enriched(spark, out), 9)
    want = rows_of_spark(T.run_enrich_trips(spark, sf001).select(*ST.STREAM_COLUMNS), 9)
    assert got == want
    dropped = ST.read_dropped(spark, out).agg(F.sum("arrived"), F.sum("dropped")).first()
    assert dropped[0] == trips.count()
    assert dropped[0] - dropped[1] == sum(want.values())


def test_monthly_counts_stream_matches_batch(spark, sf001, scratch):
    trips = read_table(spark, sf001, "trips")
    staged = _land(trips, os.path.join(scratch, "staged"), 3, "date")
    landing = os.path.join(scratch, "landing")
    zones = read_table(spark, sf001, "zones")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i in range(3):
        _move_in(staged[i:i + 1], landing)
        ST.start_monthly_counts_stream(spark, landing, zones, out, ckpt).awaitTermination()
    got = rows_of_spark(ST.read_current_counts(spark, out), 9)
    want = rows_of_spark(T.run_trips_by_business_month(spark, sf001), 9)
    assert got == want


def test_record_stream_matches_batch_job(spark, sf01, scratch):
    req = read_table(spark, sf01, "emission_requests")
    resp = read_table(spark, sf01, "estimate_responses")
    req_staged = _land(req, os.path.join(scratch, "rq"), 3, "request_id")
    resp_staged = _land(resp, os.path.join(scratch, "rs"), 3, "received_at")
    root = os.path.join(scratch, "state")
    lr, ls = os.path.join(scratch, "lr"), os.path.join(scratch, "ls")
    os.makedirs(lr)
    os.makedirs(ls)
    for i in range(3):
        _move_in(req_staged[i:i + 1], lr)
        if i > 0:
            _move_in(resp_staged[i - 1:i], ls)
        SR.start_record_stream(spark, lr, ls, root).awaitTermination()
    before = rows_of_spark(SR.read_records(spark, root), 9)
    assert SR.compact_record_state(spark, root)
    assert SR.compact_record_state(spark, root)
    assert rows_of_spark(SR.read_records(spark, root), 9) == before
    _move_in(resp_staged[2:], ls)
    SR.start_record_stream(spark, lr, ls, root).awaitTermination()
    got = rows_of_spark(SR.read_records(spark, root), 9)
    want = rows_of_spark(R.run_record_emission_estimates(spark, sf01), 9)
    assert got == want


def test_record_stream_quarantines_bad_bodies_and_replays_harmlessly(spark, scratch):
    import datetime as dt
    from corvid.sources.tables import SCHEMAS
    t0 = dt.datetime(2023, 11, 1)
    base = {c.name: None for c in SCHEMAS["emission_requests"]}
    # made-up requests and responses for this test; one body is broken JSON
    reqs = spark.createDataFrame([
        {**base, "request_id": 1, "customer_name": "c", "action": "estimate", "submitted_at": t0},
        {**base, "request_id": 2, "customer_name": "c", "action": "estimate", "submitted_at": t0},
        {**base, "request_id": 3, "customer_name": "d", "action": "delete", "submitted_at": t0},
    ], SCHEMAS["emission_requests"])
    body = '{"data": {"attributes": {"carbon_kg": 1.5, "carbon_g": 1500}}}'
    resp = spark.createDataFrame([
        (1, 1, 201, t0, body), (2, 1, 201, t0, "{not json"),
    ], SCHEMAS["estimate_responses"])
    lr, ls = os.path.join(scratch, "lr"), os.path.join(scratch, "ls")
    reqs.coalesce(1).write.parquet(lr)
    resp.coalesce(1).write.parquet(ls)
    root = os.path.join(scratch, "state")
    SR.start_record_stream(spark, lr, ls, root).awaitTermination()
    recs = SR.read_records(spark, root).collect()
    assert [(r.customer_name, r.request_id, r.carbon_kg) for r in recs] == [("c", 1, 1.5)]
    assert SR.read_quarantine(spark, root).count() == 1
    # the same request file landing again under a new name changes nothing
    import shutil
    part = [f for f in os.listdir(lr) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(lr, part), os.path.join(lr, "again-" + part))
    SR.start_record_stream(spark, lr, ls, root).awaitTermination()
    batches = os.listdir(os.path.join(root, "state"))
    assert len([b for b in batches if b.startswith("v=")]) == 2
    assert [(r.customer_name, r.request_id) for r in SR.read_records(spark, root).collect()] == \
        [("c", 1)]


def test_batches_write_their_own_changes_and_fold_them_regularly(spark, sf001, scratch):
    req = read_table(spark, sf001, "emission_requests")
    staged = _land(req, os.path.join(scratch, "rq"), 5, "request_id")
    resp = os.path.join(scratch, "ls")
    read_table(spark, sf001, "estimate_responses").coalesce(1).write.parquet(resp)
    landing, root = os.path.join(scratch, "lr"), os.path.join(scratch, "state")
    os.makedirs(landing)
    for i in range(5):
        _move_in(staged[i:i + 1], landing)
        SR.start_record_stream(spark, landing, resp, root, compact_every=2).awaitTermination()
    state = os.path.join(root, "state")
    assert {"full=1", "full=3"} <= set(os.listdir(state))
    for name in os.listdir(state):
        changed = spark.read.parquet(f"{state}/{name}")
        assert changed.count() == changed.select("customer_name").distinct().count()
        if name.startswith("v="):  # no more than the batch brought
            assert changed.count() <= req.count() / 5 * 1.5
    got = rows_of_spark(SR.read_records(spark, root), 9)
    assert got == rows_of_spark(R.run_record_emission_estimates(spark, sf001), 9)


@pytest.mark.parametrize("run, tables", [
    (ST.run_stream_enrich_trips, ["trips", "zones"]),
    (ST.run_stream_monthly_trip_counts, ["trips", "zones"]),
    (SR.run_stream_emission_records, ["emission_requests", "estimate_responses"]),
    (SV.run_stream_service_health, ["emission_requests", "estimate_responses"]),
])
def test_streams_read_tables_of_several_files(spark, sf001, scratch, run, tables):
    for name in tables:
        read_table(spark, sf001, name).repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    want = rows_of_spark(run(spark, sf001), 9)
    assert want and rows_of_spark(run(spark, scratch), 9) == want
