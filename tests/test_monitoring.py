"""Monitoring reports against their reference SQL."""

import pytest

from logtide.operators import monitoring
from logtide.plans import batch
from tests.conftest import assert_frames_match


@pytest.mark.parametrize("job, sql", [
    (batch.latency_histogram, monitoring.LATENCY_HISTOGRAM_SQL),
    (batch.observation_gaps, monitoring.OBSERVATION_GAPS_SQL),
    (batch.delivery_retries, monitoring.DELIVERY_RETRIES_SQL),
])
def test_matches_sql(spark, duck, sf001, job, sql):
    assert_frames_match(job(spark, sf001).toPandas(), duck.execute(sql).df())
