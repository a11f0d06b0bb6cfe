"""Each job compared with the DuckDB SQL that states its result, over the sample tables."""

import os

import pytest

from regdesk.plans import calls, dashboard, desk_queue, mail, reconcile, registers, scorecard, staging
from tests.compare import same_rows

CASES = {
    "agent_scorecard": (scorecard.agent_scorecard_from, scorecard.AGENT_SCORECARD_SQL),
    "agent_scorecards": (scorecard.agent_scorecards_from, scorecard.AGENT_SCORECARDS_SQL),
    "weekly_scorecard_history": (scorecard.weekly_scorecard_history_from, scorecard.WEEKLY_SCORECARD_HISTORY_SQL),
    "agent_daily_activity": (scorecard.agent_daily_activity_from, scorecard.AGENT_DAILY_ACTIVITY_SQL),
    "weekly_score_trend": (scorecard.weekly_score_trend_from, scorecard.WEEKLY_SCORE_TREND_SQL),
    "busiest_counters": (dashboard.busiest_counters_from, dashboard.BUSIEST_COUNTERS_SQL),
    "frequent_visitors": (dashboard.frequent_visitors_from, dashboard.FREQUENT_VISITORS_SQL),
    "common_issues": (dashboard.common_issues_from, dashboard.COMMON_ISSUES_SQL),
    "busiest_hours": (dashboard.busiest_hours_from, dashboard.BUSIEST_HOURS_SQL),
    "avg_wait": (dashboard.avg_wait_from, dashboard.AVG_WAIT_SQL),
    "avg_service": (dashboard.avg_service_from, dashboard.AVG_SERVICE_SQL),
    "avg_service_per_agent": (dashboard.avg_service_per_agent_from, dashboard.AVG_SERVICE_PER_AGENT_SQL),
    "issuer_visit_counts": (dashboard.issuer_visit_counts_from, dashboard.ISSUER_VISIT_COUNTS_SQL),
    "wait_by_weekday_hour": (dashboard.wait_by_weekday_hour_from, dashboard.WAIT_BY_WEEKDAY_HOUR_SQL),
    "counter_daily_load": (dashboard.counter_daily_load_from, dashboard.COUNTER_DAILY_LOAD_SQL),
    "repeat_visitors": (dashboard.repeat_visitors_from, dashboard.REPEAT_VISITORS_SQL),
    "monthly_visit_summary": (dashboard.monthly_visit_summary_from, dashboard.MONTHLY_VISIT_SUMMARY_SQL),
    "parse_visit_times": (dashboard.parse_visit_times_from, dashboard.PARSE_VISIT_TIMES_SQL),
    "valid_visit_durations": (dashboard.valid_visit_durations_from, dashboard.VALID_VISIT_DURATIONS_SQL),
    "desk_queue_history": (desk_queue.desk_queue_history_from, desk_queue.DESK_QUEUE_HISTORY_SQL),
    "visit_data_quality": (dashboard.visit_data_quality_from, dashboard.VISIT_DATA_QUALITY_SQL),
}
for _name in ("CLEAN_CALLS", "CALL_DURATIONS", "INTERNAL_CALL_FLAGS", "DAILY_CALL_VOLUME",
              "UNANSWERED_RATE_BY_DAY", "TOP_CALLERS", "CALL_LOAD_BY_WEEKDAY_HOUR", "EXTENSION_CALL_HANDLING",
              "MISSED_CALLS_BY_EXTENSION", "MISSED_CALL_RETURNS", "CALL_REPORT_AUDIT", "LOAD_DAILY_CALL_REPORT"):
    if hasattr(calls, _name + "_SQL"):
        CASES[_name.lower()] = (getattr(calls, _name.lower() + "_from"), getattr(calls, _name + "_SQL"))
for _module in (reconcile, registers, mail, staging):
    for _attr in dir(_module):
        if _attr.endswith("_SQL") and hasattr(_module, _attr[:-4].lower() + "_from"):
            CASES[_attr[:-4].lower()] = (getattr(_module, _attr[:-4].lower() + "_from"), getattr(_module, _attr))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_result_sql(spark, name, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    job, sql = CASES[name]
    ok, why = same_rows(job(spark, folder), folder, sql)
    assert ok, f"{name} at {scale}: {why}"
