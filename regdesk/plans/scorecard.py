"""Walk-in desk agent scorecards.

An agent's score combines mean waiting time, mean serving time (both lower is
better) and resolved cases, each min-max normalised over the agents scored in
the same period. All five reporting periods come out of one scan of the visit
table: rows are aggregated once per agent with one conditional aggregate per
period, so the shuffle carries at most one partial row per agent and period
from each task, however skewed the agents are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regdesk.functions.times import parse_visit_time, usable_minutes
from regdesk.operators.scoring import SCORE_COLUMNS, SCORE_SCHEMA, score_agents
from regdesk.sinks.tables import replace_table
from regdesk.sources.tables import WALKIN_VISITS, read_table

# Desk agents whose performance is scored; logins compare case-sensitively.
AGENT_ALLOWLIST = (
    "AGENT.ALPHA", "agent.bravo", "agent.charlie", "AGENT.DELTA",
    "agent.echo", "agent.foxtrot", "AGENT.GOLF", "agent.hotel",
)
# Reporting periods, in the order the scorecards are published.
PERIODS = ("yesterday", "ytd", "w1", "w4", "all")
# As-of time the registered scorecard jobs report at.
DEFAULT_AS_OF = dt.datetime(2025, 6, 27, 12, 0, 0)


def kept_visits(visits: DataFrame, allowlist: Sequence[str] = AGENT_ALLOWLIST) -> DataFrame:
    """Visits of allowlisted agents whose waiting and serving times are usable."""
    return visits.where(
        F.col("username").isin(list(allowlist))
        & usable_minutes("wait_min") & usable_minutes("serve_min")
    )


def ntz_literal(t: dt.datetime) -> Column:
    """A naive datetime as a ``timestamp_ntz`` literal, independent of time zones."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def period_conditions(time: Column, as_of: dt.datetime) -> dict[str, Column]:
    """Membership test of each reporting period; none has an upper bound except
    ``yesterday``, which is the calendar day before ``as_of``."""
    today = dt.datetime.combine(as_of.date(), dt.time())
    yesterday = today - dt.timedelta(days=1)
    year_start = dt.datetime(as_of.year, 1, 1)
    return {
        "yesterday": (time >= ntz_literal(yesterday)) & (time < ntz_literal(today)),
        "ytd": time >= ntz_literal(year_start),
        "w1": time >= ntz_literal(as_of - dt.timedelta(weeks=1)),
        "w4": time >= ntz_literal(as_of - dt.timedelta(weeks=4)),
        "all": F.lit(True),
    }


def timed_kept_visits(visits: DataFrame, allowlist: Sequence[str] = AGENT_ALLOWLIST) -> DataFrame:
    """Kept visits with their parsed time (NULL when unreadable), in the columns that ``period_totals`` adds up."""
    return kept_visits(visits, allowlist).select(
        "username", parse_visit_time("visit_ts").alias("visit_time"), F.lit(1).cast("bigint").alias("rows"),
        F.col("wait_min").alias("wait"), F.col("serve_min").alias("serve"),
        F.col("agent_id").isNotNull().cast("bigint").alias("cases"))


def hourly_totals(kept: DataFrame) -> DataFrame:
    """``timed_kept_visits`` added up by agent, day and hour of the visit."""
    return (kept.groupBy("username", F.to_date("visit_time").alias("day"), F.hour("visit_time").alias("hour"))
            .agg(*(F.sum(c).alias(c) for c in ("rows", "wait", "serve", "cases"))))


def period_totals(kept: DataFrame, as_of: dt.datetime, periods: Sequence[str] = PERIODS) -> DataFrame:
    """One row per agent with, for each period, its kept rows, summed minutes
    and resolved cases."""
    conditions = period_conditions(F.col("visit_time"), as_of)
    aggs = []
    for p in periods:
        cond = F.coalesce(conditions[p], F.lit(False))
        aggs += [F.sum(F.when(cond, F.col(c))).alias(f"{p}__{c}") for c in ("rows", "wait", "serve", "cases")]
    return kept.groupBy("username").agg(*aggs)


def stats_from_totals(totals: DataFrame, periods: Sequence[str] = PERIODS) -> DataFrame:
    """Per (period, agent with rows in it): mean minutes and resolved cases."""
    per_period = F.array(*[
        F.struct(F.lit(p).alias("period"), F.col(f"{p}__rows").alias("rows"),
                 (F.col(f"{p}__wait") / F.col(f"{p}__rows")).alias("avg_wait"),
                 (F.col(f"{p}__serve") / F.col(f"{p}__rows")).alias("avg_serve"),
                 F.col(f"{p}__cases").alias("resolved_cases"))
        for p in periods
    ])
    return (totals.select("username", F.inline(per_period))
            .where(F.col("rows") > 0)
            .select("period", "username", "avg_wait", "avg_serve", "resolved_cases"))


def period_stats(visits: DataFrame, as_of: dt.datetime,
                 allowlist: Sequence[str] = AGENT_ALLOWLIST,
                 periods: Sequence[str] = PERIODS) -> DataFrame:
    """One row per (period, agent with kept rows in it): means and resolved cases."""
    return stats_from_totals(period_totals(timed_kept_visits(visits, allowlist), as_of, periods), periods)


def agent_scorecards(visits: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                     allowlist: Sequence[str] = AGENT_ALLOWLIST,
                     periods: Sequence[str] = PERIODS) -> DataFrame:
    """Scorecards for every period at ``as_of``: one row per (period, agent)."""
    return score_agents(period_stats(visits, as_of, allowlist, periods), by=["period"])


def publish_scorecards(scorecards: DataFrame, target: str) -> None:
    """Replace the scorecard tables under ``target`` in full: one per period (``period=<name>``)."""
    replace_table(scorecards, target, ["period"])


def read_scorecards(spark: SparkSession, target: str) -> DataFrame:
    """The published scorecards of every period."""
    return spark.read.schema(f"period string, {SCORE_SCHEMA}").parquet(target).select("period", *SCORE_COLUMNS)


def agent_stats(kept: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per agent (and ``by`` group): mean wait, mean service over every kept row,
    and resolved cases, the kept rows with an agent id."""
    return (kept.groupBy(*by, "username")
            .agg(F.avg("wait_min").alias("avg_wait"), F.avg("serve_min").alias("avg_serve"),
                 F.count("agent_id").alias("resolved_cases")))


def agent_scorecard(visits: DataFrame, allowlist: Sequence[str] = AGENT_ALLOWLIST) -> DataFrame:
    """All-time scorecard; visit times are not read."""
    return score_agents(agent_stats(kept_visits(visits, allowlist)))


def weekly_scorecard_history(visits: DataFrame,
                             allowlist: Sequence[str] = AGENT_ALLOWLIST) -> DataFrame:
    """A scorecard for every Monday-to-Sunday week holding timed kept visits."""
    timed = (kept_visits(visits, allowlist)
             .withColumn("visit_time", parse_visit_time("visit_ts"))
             .where(F.col("visit_time").isNotNull())
             .withColumn("week_start", F.to_date(F.date_trunc("week", "visit_time"))))
    return score_agents(agent_stats(timed, by=["week_start"]), by=["week_start"])


def weekly_score_trend(visits: DataFrame, allowlist: Sequence[str] = AGENT_ALLOWLIST) -> DataFrame:
    """Each agent's weekly score and rank next to the agent's previous scored
    week, to show who is improving. The window runs per agent over that agent's
    weekly rows only (one row per scored week)."""
    from pyspark.sql import Window

    weekly = weekly_scorecard_history(visits, allowlist)
    previous = Window.partitionBy("username").orderBy("week_start")
    return weekly.select(
        "week_start", "username", "score", "rank",
        F.lag("week_start").over(previous).alias("previous_week"),
        F.lag("score").over(previous).alias("previous_score"),
    ).withColumn("change", F.round(F.col("score") - F.col("previous_score"), 2))


def agent_daily_activity(visits: DataFrame) -> DataFrame:
    """Per agent login and visit day: visits, usable visits, summed minutes and
    resolved cases. Rows without a login or a readable time are left out."""
    valid = usable_minutes("wait_min") & usable_minutes("serve_min")
    timed = (visits.select("username", "wait_min", "serve_min", "agent_id",
                           parse_visit_time("visit_ts").alias("visit_time"))
             .where(F.col("username").isNotNull() & F.col("visit_time").isNotNull()))
    return (timed.groupBy("username", F.to_date("visit_time").alias("visit_date"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count(F.when(valid, 1)).alias("valid_visits"),
                 F.coalesce(F.sum(F.when(valid, F.col("wait_min"))), F.lit(0.0)).alias("wait_total"),
                 F.coalesce(F.sum(F.when(valid, F.col("serve_min"))), F.lit(0.0)).alias("serve_total"),
                 F.count(F.when(valid & F.col("agent_id").isNotNull(), 1)).alias("resolved_cases")))


def wait_time_quantiles(visits: DataFrame, allowlist: Sequence[str] = AGENT_ALLOWLIST,
                        accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of waiting minutes per agent.

    ``percentile_approx`` keeps a mergeable quantile summary per agent and task,
    so a heavy agent costs no more than a light one; the rank error is at most
    ``n / accuracy`` and every returned value occurs in the data.
    """
    q = F.percentile_approx("wait_min", [0.5, 0.9], accuracy)
    return (kept_visits(visits, allowlist)
            .groupBy("username")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("username", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def agent_scorecard_from(spark: SparkSession, folder: str) -> DataFrame:
    return agent_scorecard(read_table(spark, folder, WALKIN_VISITS))


def agent_scorecards_from(spark: SparkSession, folder: str) -> DataFrame:
    return agent_scorecards(read_table(spark, folder, WALKIN_VISITS), DEFAULT_AS_OF)


def weekly_scorecard_history_from(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_scorecard_history(read_table(spark, folder, WALKIN_VISITS))


def weekly_score_trend_from(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_score_trend(read_table(spark, folder, WALKIN_VISITS))


def agent_daily_activity_from(spark: SparkSession, folder: str) -> DataFrame:
    return agent_daily_activity(read_table(spark, folder, WALKIN_VISITS))


def wait_time_quantiles_from(spark: SparkSession, folder: str) -> DataFrame:
    return wait_time_quantiles(read_table(spark, folder, WALKIN_VISITS))


# DuckDB SQL stating the results of the scorecard jobs, over the visit table.
def _scored_sql(stats: str, by: str | None) -> str:
    """Score a ``stats`` CTE (``[by,] username, w, s, c``) as ``score_agents`` does."""
    from regdesk.functions.sql import round_half_even_sql

    part = f"PARTITION BY {by}" if by else ""
    lead = f"{by}, " if by else ""

    def norm(x: str, invert: bool) -> str:
        lo, hi = f"min({x}) OVER ({part})", f"max({x}) OVER ({part})"
        n = f"({x} - {lo}) / ({hi} - {lo})"
        return f"CASE WHEN {hi} = {lo} THEN 1.0 ELSE {'1.0 - ' + n if invert else n} END"

    return f"""
WITH stats AS ({stats}),
normed AS (
  SELECT {lead}username, w, s, c,
         {round_half_even_sql(f"(0.2 * ({norm('w', True)}) + 0.3 * ({norm('s', True)}) + 0.5 * ({norm('CAST(c AS DOUBLE)', False)})) * 100")} AS score
  FROM stats)
SELECT {lead}username, {round_half_even_sql('w')} AS avg_waiting_time, {round_half_even_sql('s')} AS avg_serving_time,
       CAST(c AS BIGINT) AS resolved_cases, score,
       CAST(row_number() OVER ({part} ORDER BY score DESC, username) AS INTEGER) AS rank
FROM normed"""


def _kept_sql() -> str:
    from regdesk.functions.sql import quoted_list, usable_sql

    return (f"SELECT * FROM walkin_visits WHERE username IN ({quoted_list(AGENT_ALLOWLIST)}) "
            f"AND {usable_sql('wait_min')} AND {usable_sql('serve_min')}")


def _agent_scorecards_sql() -> str:
    from regdesk.functions.sql import visit_time_sql

    kept = f"SELECT *, {visit_time_sql()} AS t FROM ({_kept_sql()})"
    periods = {
        "yesterday": "t >= TIMESTAMP '2025-06-26 00:00:00' AND t < TIMESTAMP '2025-06-27 00:00:00'",
        "ytd": "t >= TIMESTAMP '2025-01-01 00:00:00'",
        "w1": "t >= TIMESTAMP '2025-06-20 12:00:00'",
        "w4": "t >= TIMESTAMP '2025-05-30 12:00:00'",
        "all": "TRUE",
    }
    per = " UNION ALL ".join(
        f"SELECT '{p}' AS period, username, wait_min, serve_min, agent_id FROM ({kept}) WHERE {cond}"
        for p, cond in periods.items())
    stats = (f"SELECT period, username, avg(wait_min) AS w, avg(serve_min) AS s, count(agent_id) AS c "
             f"FROM ({per}) GROUP BY period, username")
    return _scored_sql(stats, "period")


def _weekly_sql() -> str:
    from regdesk.functions.sql import visit_time_sql

    timed = f"SELECT *, {visit_time_sql()} AS t FROM ({_kept_sql()})"
    stats = (f"SELECT CAST(date_trunc('week', t) AS DATE) AS week_start, username, avg(wait_min) AS w, "
             f"avg(serve_min) AS s, count(agent_id) AS c FROM ({timed}) WHERE t IS NOT NULL "
             f"GROUP BY week_start, username")
    return _scored_sql(stats, "week_start")


def _daily_activity_sql() -> str:
    from regdesk.functions.sql import usable_sql, visit_time_sql

    valid = f"({usable_sql('wait_min')} AND {usable_sql('serve_min')})"
    return f"""
SELECT username, CAST(t AS DATE) AS visit_date, count(*) AS visits,
       count(*) FILTER (WHERE {valid}) AS valid_visits,
       coalesce(sum(wait_min) FILTER (WHERE {valid}), 0) AS wait_total,
       coalesce(sum(serve_min) FILTER (WHERE {valid}), 0) AS serve_total,
       count(*) FILTER (WHERE {valid} AND agent_id IS NOT NULL) AS resolved_cases
FROM (SELECT *, {visit_time_sql()} AS t FROM walkin_visits)
WHERE username IS NOT NULL AND t IS NOT NULL
GROUP BY username, visit_date"""


AGENT_SCORECARD_SQL = _scored_sql(
    f"SELECT username, avg(wait_min) AS w, avg(serve_min) AS s, count(agent_id) AS c "
    f"FROM ({_kept_sql()}) GROUP BY username", None)
AGENT_SCORECARDS_SQL = _agent_scorecards_sql()
WEEKLY_SCORECARD_HISTORY_SQL = _weekly_sql()
WEEKLY_SCORE_TREND_SQL = f"""
SELECT week_start, username, score, rank,
       lag(week_start) OVER (PARTITION BY username ORDER BY week_start) AS previous_week,
       lag(score) OVER (PARTITION BY username ORDER BY week_start) AS previous_score,
       round(score - lag(score) OVER (PARTITION BY username ORDER BY week_start), 2) AS change
FROM ({WEEKLY_SCORECARD_HISTORY_SQL})"""
AGENT_DAILY_ACTIVITY_SQL = _daily_activity_sql()
