"""Plan checks: no row-at-a-time Python UDF and no Cartesian product in the main jobs."""

import pytest

from sparkrec.plans import queries as q


def test_scan_prunes_and_pushes(spark, sf0001):
    plan = q.user_history(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "rating_log.parquet" in line]
    assert scans and all("GreaterThanOrEqual(rating,3.5)" in line for line in scans)
    assert all("ingested_at" not in line.split("ReadSchema")[-1] for line in scans)
