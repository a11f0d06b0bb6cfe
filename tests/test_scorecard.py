"""Scorecards and dashboard measures on small hand-made visit tables."""

import datetime as dt

import pytest

from regdesk.plans import dashboard, scorecard
from regdesk.plans.scorecard import AGENT_ALLOWLIST

VISIT_SCHEMA = ("visit_id bigint, visit_ts string, wait_min double, serve_min double, "
                "username string, agent_id bigint")
A, B, C = AGENT_ALLOWLIST[1], AGENT_ALLOWLIST[2], AGENT_ALLOWLIST[3]


def visits(spark, rows):
    return spark.createDataFrame(rows, VISIT_SCHEMA)


def golden(spark):
    nan = float("nan")
    return visits(spark, [
        (1, "2025-06-26 09:00:00", 2.0, 10.0, A, 1),
        (2, "2025-06-26 10:00:00", 4.0, 10.0, A, None),
        (3, "2025-06-20 13:00:00", 9.0, 20.0, C, 3),
        (4, "2025-06-01 10:00:00", 9.0, 20.0, C, 3),
        (5, "junk", 9.0, 20.0, C, None),
        (6, "2024-12-31 23:59:59", 6.0, 5.0, B, None),
        # rows that must change nothing: bad durations, an unlisted agent
        (7, "2025-06-26 10:00:00", None, 1.0, A, 1),
        (8, "2025-06-26 10:00:00", nan, 1.0, A, 1),
        (9, "2025-06-26 10:00:00", -1.0, 1.0, A, 1),
        (10, "2025-06-26 10:00:00", 1.0, 1.0, "A", 1),
        (11, "2025-06-26 10:00:00", 1.0, 1.0, A.upper(), 1),
    ])


def test_all_time_golden_scores(spark):
    rows = {r["username"]: r for r in scorecard.agent_scorecard(golden(spark)).collect()}
    assert set(rows) == {A, B, C}
    assert (rows[A]["score"], rows[C]["score"], rows[B]["score"]) == (65.0, 50.0, 40.0)
    assert (rows[A]["rank"], rows[C]["rank"], rows[B]["rank"]) == (1, 2, 3)
    assert rows[A]["avg_waiting_time"] == 3.0 and rows[A]["resolved_cases"] == 1
    assert rows[C]["resolved_cases"] == 2


def test_lone_agent_scores_100_and_empty_gives_nothing(spark):
    one = visits(spark, [(1, None, 5.0, 5.0, A, 1), (2, None, 7.0, 9.0, A, None)])
    assert [(r["username"], r["score"]) for r in scorecard.agent_scorecard(one).collect()] == [(A, 100.0)]
    assert scorecard.agent_scorecard(visits(spark, [(1, None, -1.0, 5.0, A, 1)])).count() == 0


def test_periods(spark):
    cards = scorecard.agent_scorecards(golden(spark), dt.datetime(2025, 6, 27, 12))
    got = {(r["period"], r["username"]): r["resolved_cases"] for r in cards.collect()}
    assert got == {
        ("all", A): 1, ("all", B): 0, ("all", C): 2,
        ("ytd", A): 1, ("ytd", C): 2,
        ("w4", A): 1, ("w4", C): 2,
        ("w1", A): 1, ("w1", C): 1,
        ("yesterday", A): 1,
    }
    assert {r["score"] for r in cards.where("period = 'yesterday'").collect()} == {100.0}


def test_weekly_history_weeks_start_on_monday(spark):
    weeks = {r["week_start"] for r in scorecard.weekly_scorecard_history(golden(spark)).collect()}
    assert weeks == {dt.date(2025, 6, 23), dt.date(2025, 6, 16), dt.date(2025, 5, 26), dt.date(2024, 12, 30)}


def test_mean_of_means_and_pooled(spark):
    rows = visits(spark, [(1, None, 0.0, 10.0, A, 1), (2, None, 0.0, 10.0, A, 1),
                          (3, None, 0.0, 20.0, C, 1), (4, None, 0.0, 20.0, C, 1), (5, None, 0.0, 20.0, C, 1),
                          (6, None, 0.0, 5.0, B, 1), (7, None, -3.0, 50.0, "x", 1)])
    r = dashboard.avg_service_per_agent(rows).first()
    assert r["mean_of_agent_means"] == pytest.approx(35 / 3)
    assert r["pooled_mean"] == pytest.approx(85 / 6)
    empty = dashboard.avg_service_per_agent(visits(spark, [(1, None, 0.0, -1.0, A, 1)])).first()
    assert (empty[0], empty[1]) == (None, None)


def test_wait_quantiles_are_data_values_near_the_rank(spark):
    rows = [(i, None, float(i % 37), 1.0, A, 1) for i in range(1, 2001)]
    got = scorecard.wait_time_quantiles(visits(spark, rows)).first()
    values = sorted(float(i % 37) for i in range(1, 2001))
    n = len(values)
    for p, v in ((0.5, got["p50"]), (0.9, got["p90"])):
        target = -(-int(p * n * 1000) // 1000)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert min(abs(k - target) for k in ranks) <= 0.01 * n
