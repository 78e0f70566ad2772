"""Approximate jobs stay within their stated error bounds of the exact answer."""

import pytest
from pyspark.sql import functions as F

from playtrace.plans import log_jobs
from playtrace.sources import tables
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_session_estimates(spark, folder):
    root = data_dir(folder)
    exact = {
        r["event_name"]: (r["events"], r["sessions"])
        for r in tables.events(spark, root).groupBy("event_name").agg(
            F.count(F.lit(1)).alias("events"), F.count_distinct("session_id").alias("sessions")
        ).collect()
    }
    got = {r["event_name"]: (r["events"], r["sessions_approx"])
           for r in log_jobs.approx_session_count(spark, root).collect()}
    assert got.keys() == exact.keys()
    for k, (events, sessions) in exact.items():
        assert got[k][0] == events
        if sessions < 100:
            assert got[k][1] == sessions
        else:
            assert abs(got[k][1] - sessions) <= 0.05 * sessions


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_duration_deciles_are_within_one_percent_in_rank(spark, folder):
    root = data_dir(folder)
    values = sorted(
        r[0] for r in tables.events(spark, root).groupBy("session_id")
        .agg((F.max("elapsed_time") / 3.6e6).alias("h")).select("h").collect()
    )
    n = len(values)
    for r in log_jobs.approx_duration_quantiles(spark, root).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks, "the estimate must be a stored value"
        # Half a rank is the best any stored value can do when p * n falls halfway between two.
        assert any(abs(k - r["p"] * n) <= max(0.01 * n, 0.5) + 1e-9 for k in ranks)
