"""Reports by hour and day don't depend on the session's time zone."""

import pytest

from invoicelake import jobs


@pytest.mark.parametrize("name", ["late_arrivals", "daily_revenue"])
def test_same_rows_in_any_zone(spark, small_dir, name):
    key, results = "spark.sql.session.timeZone", []
    previous = spark.conf.get(key)
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set(key, zone)
            results.append(sorted(tuple(r) for r in getattr(jobs, name)(spark, small_dir).drop("received_at").collect()))
    finally:
        spark.conf.set(key, previous)
    assert results[0] and results[0] == results[1]


def test_daily_revenue_needs_no_join(spark, small_dir):
    plan = jobs.daily_revenue(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
