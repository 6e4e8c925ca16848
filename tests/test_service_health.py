"""The watch over the estimate service, landed at once and in pieces."""

import os

import pytest
from pyspark.sql import functions as F

from corvid.sources.tables import read_table
from corvid.streaming import service
from oracle import assert_matches


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_hours_match_sql(spark, which):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_matches(service.run_stream_service_health(spark, data_dir), data_dir, service.SERVICE_HEALTH_SQL)


def test_cuts_and_restarts_change_nothing(spark, sf001, scratch):
    requests, responses = (read_table(spark, sf001, t) for t in ("emission_requests", "estimate_responses"))
    landing = {name: os.path.join(scratch, name) for name in ("requests", "responses")}
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    # most responses land before their requests, in no order of time
    for part in range(3):
        for name, rows, shift in (("requests", requests, 1), ("responses", responses, 0)):
            rows.filter(F.pmod(F.hash("request_id") + shift, F.lit(3)) == part).repartition(2) \
                .write.mode("append").parquet(landing[name])
        service.start_health_stream(spark, landing["requests"], landing["responses"], out, checkpoint,
                                    max_files=1).awaitTermination()
    assert_matches(service.read_service_health(spark, out), sf001, service.SERVICE_HEALTH_SQL)
