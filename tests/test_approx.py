"""The approximate distinct visitors stay within 10% of the exact count (within 2 below 40)."""

from __future__ import annotations

import pytest

from conftest import duck, tables
from tidemark.operators import metrics
from tidemark.plans import hosts


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_estimates_within_tolerance(spark, scale):
    approx = hosts.host_daily_unique_visitors_approx(spark, tables(scale))
    exact = hosts.host_daily_metrics(spark, tables(scale))
    rows = approx.join(exact, ["host_name", "date"], "full").collect()
    assert rows
    for r in rows:
        assert r.site_hits is not None and r.unique_visitors_approx is not None
        n, est = r.unique_visitors, r.unique_visitors_approx
        bound = 2 if n < 40 else 0.1 * n
        assert abs(est - n) <= bound, (r.host_name, r.date, n, est)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_period_visitors_come_from_stored_days(spark, scratch, scale):
    """Estimates are close to exact counts, and a day that is stored again changes nothing."""
    con = duck(scale)
    exact = {(h, p, s): (hits, users) for h, p, s, hits, users in con.execute("""
        SELECT host, p, CAST(date_trunc(p, event_time) AS DATE), COUNT(*), COUNT(DISTINCT user_id)
        FROM web_events CROSS JOIN (VALUES ('week'), ('month')) AS periods(p)
        WHERE host IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL""").fetchall()}
    first = {tuple(r)[:3]: tuple(r)[3:] for r in hosts.host_period_visitors(spark, tables(scale), scratch).collect()}
    assert first.keys() == exact.keys()
    for key, (hits, users) in exact.items():
        assert first[key][0] == hits and abs(first[key][1] - users) <= (2 if users < 40 else 0.1 * users), key
    hosts.store_host_visitors(spark, tables(scale), scratch, "2023-01-05", "2023-01-06")
    again = {tuple(r)[:3]: tuple(r)[3:] for r in hosts.host_period_visitors(spark, "nowhere", scratch).collect()}
    assert again == first


def test_arrays_beyond_the_last_slot_are_an_error(spark):
    rows = spark.createDataFrame([("a", [1.0] * 32)], "name string, metric_array array<double>")
    assert len(metrics.sum_metric_arrays(rows, "name", max_slots=40).first()["summed_array"]) == 32
    with pytest.raises(Exception, match="one has 32"):
        metrics.sum_metric_arrays(rows, "name").collect()
