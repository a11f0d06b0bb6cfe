"""Dashboard measures on a few hand-made visits."""

import datetime as dt

import pytest

from regdesk.plans import dashboard, desk_queue


def test_visitors_in_the_queue_at_one_moment(spark):
    day = dt.datetime(2025, 3, 1)
    visits = spark.createDataFrame([
        (day, "09:00:00", "09:10:00", "09:31:00"),
        (day, "09:10:00", "09:14:59", "09:15:00"),  # enters in the second the first is called out
        (day, "09:05:00", "09:20:00", None),
        (day, "09:12:00", "09:12:00", "09:11:00"), (day, "24:00:00", "9:00:00", ""), (day, None, None, None),
        (day, "23:50:00", "23:59:59", "23:59:59"),
    ], "daily_date timestamp_ntz, enter_time string, callout_time string, resolved_time string")
    got = [(r[0].strftime("%H:%M"), *r[1:]) for r in desk_queue.desk_queue_history(visits).orderBy("slot_start").collect()]
    assert got == [("09:00", 2, pytest.approx((600 + 299 + 600) / 900), 2), ("09:15", 1, pytest.approx(300 / 900), 1),
                   ("09:30", 0, 0.0, 1), ("23:45", 1, pytest.approx(599 / 900), 0)]


def test_overall_mean_without_usable_visits(spark):
    visits = spark.createDataFrame([("AGENT.ALPHA", None, -1.0)], "username string, wait_min double, serve_min double")
    for measure in (dashboard.avg_wait, dashboard.avg_service):
        assert [tuple(r) for r in measure(visits).collect()] == [(None, None, 0)]
