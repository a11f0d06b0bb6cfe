"""Walk-in desk dashboard: the typed feed and the measures drawn from it.

The feed keeps the allowlisted agents' visits with times and durations cast to
their types. Measures are plain aggregations; every one runs a partial
aggregation in each task before its shuffle, so a counter, visitor or agent that
holds a large share of the rows adds no skew to the reduce side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regdesk.functions.text import fold_text, strip_space
from regdesk.functions.times import parse_visit_time, time_of_day_text, usable_minutes
from regdesk.operators.topk import top_k_counts
from regdesk.plans.scorecard import AGENT_ALLOWLIST
from regdesk.sources.tables import WALKIN_VISITS, read_table

# Issuer columns of the visit table, in table order; ``others`` holds free text.
ISSUER_COLUMNS = (
    "kilima_bank", "ziwa_power", "mto_brewers", "pwani_insure",
    "savana_tea", "nyota_telecom", "baraka_sugar", "simba_cement",
)
OTHER_ISSUER = "others"

FEED_COLUMNS = (
    "visit_id", "daily_queue_no", "daily_date", "visit_time", "enter_time", "callout_time",
    "resolved_time", "wait_min", "serve_min", "week_date", "month_date", "username",
    "agent_id", "details", "counter_no", "visitor_name", *ISSUER_COLUMNS, OTHER_ISSUER,
)


def feed_rows(visits: DataFrame, allowlist: Sequence[str] = AGENT_ALLOWLIST) -> DataFrame:
    """Visits of allowlisted agents; durations are not checked."""
    return visits.where(F.col("username").isin(list(allowlist)))


def whole_minutes(c: str):
    """Minutes rounded half-even to whole minutes as ``bigint``; NULL and NaN give NULL."""
    x = F.col(c)
    return F.when(~F.isnan(x), F.bround(x, 0)).try_cast("bigint")


def dashboard_feed(visits: DataFrame, allowlist: Sequence[str] = AGENT_ALLOWLIST) -> DataFrame:
    """The typed dashboard table: one row per feed row, nothing dropped."""
    return feed_rows(visits, allowlist).select(
        "visit_id", "daily_queue_no",
        F.col("daily_date").cast("timestamp_ntz").alias("daily_date"),
        parse_visit_time("visit_ts").alias("visit_time"),
        *[time_of_day_text(c).alias(c) for c in ("enter_time", "callout_time", "resolved_time")],
        whole_minutes("wait_min").alias("wait_min"),
        whole_minutes("serve_min").alias("serve_min"),
        "week_date", "month_date", "username", "agent_id", "details", "counter_no",
        "visitor_name", *ISSUER_COLUMNS, OTHER_ISSUER,
    )


def busiest_counters(visits: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` service counters with the most feed visits, ranked (ties by counter number)."""
    return top_k_counts(feed_rows(visits).select("counter_no"), "counter_no", k)


def frequent_visitors(visits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` visitors, by compared name, with the most feed visits, ranked."""
    return top_k_counts(feed_rows(visits).select(fold_text("visitor_name").alias("visitor")), "visitor", k)


def common_issues(visits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common issues, by compared details text, ranked."""
    return top_k_counts(feed_rows(visits).select(fold_text("details").alias("issue")), "issue", k)


def busiest_hours(visits: DataFrame) -> DataFrame:
    """Feed visits per hour of the day of their readable visit time."""
    timed = feed_rows(visits).select(F.hour(parse_visit_time("visit_ts")).alias("hour"))
    return (timed.where(F.col("hour").isNotNull())
            .groupBy("hour").agg(F.count(F.lit(1)).alias("visits"))
            .select(F.col("hour").cast("int").alias("hour"), "visits"))


def _mean_per_agent_and_overall(visits: DataFrame, column: str, name: str) -> DataFrame:
    """Mean of ``column`` per agent plus one overall row (``username`` NULL),
    pooled over rows; ``rollup`` computes both from the same partial aggregates.
    Without any usable row the overall row has no mean and 0 visits."""
    used = feed_rows(visits).where(usable_minutes(column))
    means = (used.rollup("username")
             .agg(F.avg(column).alias(name), F.count(F.lit(1)).alias("visits")))
    nothing = visits.sparkSession.createDataFrame([(None, None, 0)], means.schema)
    return means.unionByName(nothing).groupBy("username").agg(F.max(name).alias(name), F.sum("visits").alias("visits"))


def avg_wait(visits: DataFrame) -> DataFrame:
    """Mean usable waiting time per agent and overall, with the visits behind each mean."""
    return _mean_per_agent_and_overall(visits, "wait_min", "avg_wait")


def avg_service(visits: DataFrame) -> DataFrame:
    """Mean usable serving time per agent and overall, with the visits behind each mean."""
    return _mean_per_agent_and_overall(visits, "serve_min", "avg_serve")


def avg_service_per_agent(visits: DataFrame) -> DataFrame:
    """Average serving time two ways: the mean of the agents' means, and the
    mean pooled over all visits. One output row."""
    per_agent = (feed_rows(visits).where(usable_minutes("serve_min"))
                 .groupBy("username")
                 .agg(F.sum("serve_min").alias("total"), F.count(F.lit(1)).alias("n")))
    return per_agent.agg(
        F.avg(F.col("total") / F.col("n")).alias("mean_of_agent_means"),
        (F.sum("total") / F.sum("n")).alias("pooled_mean"),
    )


def issuer_visit_counts(visits: DataFrame) -> DataFrame:
    """Visits per issuer the visitor came about; one visit can count for several."""
    counts = [F.count(F.when(F.col(c) == 1, 1)).alias(c) for c in ISSUER_COLUMNS]
    counts.append(F.count(F.when(strip_space(OTHER_ISSUER) != "", 1)).alias(OTHER_ISSUER))
    names = [*ISSUER_COLUMNS, OTHER_ISSUER]
    pairs = F.array(*[F.struct(F.lit(c).alias("issuer"), F.col(c).alias("visits")) for c in names])
    return visits.agg(*counts).select(F.inline(pairs))


def wait_by_weekday_hour(visits: DataFrame) -> DataFrame:
    """Visits and mean wait by weekday (1 = Monday) and hour of the visit time."""
    timed = (visits.where(usable_minutes("wait_min"))
             .select("wait_min", parse_visit_time("visit_ts").alias("t"))
             .where(F.col("t").isNotNull()))
    return (timed.groupBy((F.weekday("t") + 1).cast("int").alias("weekday"),
                          F.hour("t").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("visits"), F.avg("wait_min").alias("avg_wait")))


def counter_daily_load(visits: DataFrame) -> DataFrame:
    """Visits and usable minutes served per counter and day."""
    served = F.when(usable_minutes("serve_min"), F.col("serve_min"))
    return (visits.where(F.col("counter_no").isNotNull())
            .groupBy(F.to_date("daily_date").alias("visit_date"), "counter_no")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.coalesce(F.sum(served), F.lit(0.0)).alias("serve_total")))


def repeat_visitors(visits: DataFrame) -> DataFrame:
    """Visitors, by compared name, seen on two or more distinct days."""
    named = (visits.select(fold_text("visitor_name").alias("visitor"),
                           F.to_date("daily_date").alias("day"))
             .where(F.col("visitor").isNotNull()))
    return (named.groupBy("visitor")
            .agg(F.count(F.lit(1)).alias("visits"), F.countDistinct("day").alias("days"),
                 F.min("day").alias("first_day"), F.max("day").alias("last_day"))
            .where(F.col("days") >= 2))


def _month(c: str):
    return F.trunc(F.to_date(c), "month")


def monthly_visit_summary(visits: DataFrame) -> DataFrame:
    """Per month: visits, usable visits, mean waiting and serving minutes and distinct visitors."""
    valid = usable_minutes("wait_min") & usable_minutes("serve_min")
    return (visits.groupBy(_month("daily_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count(F.when(valid, 1)).alias("valid_visits"),
                 F.avg(F.when(valid, F.col("wait_min"))).alias("avg_wait"),
                 F.avg(F.when(valid, F.col("serve_min"))).alias("avg_serve"),
                 F.countDistinct(fold_text("visitor_name")).alias("visitors")))


def distinct_visitors_approx(visits: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct visitors per month from mergeable HyperLogLog
    sketches (relative error about 0.8% at ``lg_config_k = 14``; small counts
    are kept exactly by the sketch's list and set modes)."""
    named = (visits.select(_month("daily_date").alias("month"),
                           fold_text("visitor_name").alias("visitor"))
             .where(F.col("visitor").isNotNull()))
    return (named.groupBy("month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("visitor", lg_config_k)).alias("visitors_approx")))


def parse_visit_times(visits: DataFrame) -> DataFrame:
    """Every visit with its parsed visit time and date (NULL when the text is unreadable)."""
    t = parse_visit_time("visit_ts")
    return visits.select("visit_id", "visit_ts", t.alias("visit_time"), F.to_date(t).alias("visit_date"))


def valid_visit_durations(visits: DataFrame) -> DataFrame:
    """Visits whose waiting and serving minutes are both usable."""
    return (visits.where(usable_minutes("wait_min") & usable_minutes("serve_min"))
            .select("visit_id", "username", "wait_min", "serve_min"))


def visit_data_quality(visits: DataFrame) -> DataFrame:
    """Monthly validation counts of the visit table."""
    t = F.col("visit_time")
    wait, serve = F.col("wait_min"), F.col("serve_min")
    missing = wait.isNull() | F.isnan(wait) | serve.isNull() | F.isnan(serve)
    negative = F.coalesce(wait < 0, F.lit(False)) | F.coalesce(serve < 0, F.lit(False))
    return (visits.withColumn("visit_time", parse_visit_time("visit_ts"))
            .groupBy(_month("daily_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count(F.when(t.isNull(), 1)).alias("bad_time"),
                 F.count(F.when(missing, 1)).alias("missing_duration"),
                 F.count(F.when(negative, 1)).alias("negative_duration"),
                 F.count(F.when(F.col("username").isNull() | F.col("agent_id").isNull(), 1)).alias("no_agent"),
                 F.count(F.when(t.isNotNull() & (F.to_date(t) != F.to_date("daily_date")), 1)).alias("time_off_day")))


def _from(job):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return job(read_table(spark, folder, WALKIN_VISITS))
    run.__name__ = f"{job.__name__}_from"
    run.__doc__ = f"``{job.__name__}`` over the visit table in ``folder``."
    return run


dashboard_feed_from = _from(dashboard_feed)
busiest_counters_from = _from(busiest_counters)
frequent_visitors_from = _from(frequent_visitors)
common_issues_from = _from(common_issues)
busiest_hours_from = _from(busiest_hours)
avg_wait_from = _from(avg_wait)
avg_service_from = _from(avg_service)
avg_service_per_agent_from = _from(avg_service_per_agent)
issuer_visit_counts_from = _from(issuer_visit_counts)
wait_by_weekday_hour_from = _from(wait_by_weekday_hour)
counter_daily_load_from = _from(counter_daily_load)
repeat_visitors_from = _from(repeat_visitors)
monthly_visit_summary_from = _from(monthly_visit_summary)
distinct_visitors_approx_from = _from(distinct_visitors_approx)
parse_visit_times_from = _from(parse_visit_times)
valid_visit_durations_from = _from(valid_visit_durations)
visit_data_quality_from = _from(visit_data_quality)


# DuckDB SQL stating the results of the dashboard measures, over the visit table.
def _dashboard_sql() -> dict[str, str]:
    from regdesk.functions.sql import fold_text_sql, quoted_list, strip_space_sql, usable_sql, visit_time_sql

    feed = f"(SELECT * FROM walkin_visits WHERE username IN ({quoted_list(AGENT_ALLOWLIST)}))"
    t = visit_time_sql()
    valid = f"({usable_sql('wait_min')} AND {usable_sql('serve_min')})"

    def top(key_sql: str, name: str, k: int) -> str:
        return f"""
SELECT CAST(row_number() OVER (ORDER BY visits DESC, {name}) AS INTEGER) AS rank, {name}, visits
FROM (SELECT {key_sql} AS {name}, count(*) AS visits FROM {feed} WHERE {key_sql} IS NOT NULL
      GROUP BY 1 ORDER BY visits DESC, {name} LIMIT {k})"""

    def mean(col: str, name: str) -> str:
        return f"""
SELECT username, avg({col}) AS {name}, count(*) AS visits FROM {feed} WHERE {usable_sql(col)}
GROUP BY ROLLUP (username)"""

    issuers = " UNION ALL ".join(
        [f"SELECT '{c}' AS issuer, count(*) FILTER (WHERE {c} = 1) AS visits FROM walkin_visits"
         for c in ISSUER_COLUMNS]
        + [f"SELECT 'others', count(*) FILTER (WHERE {strip_space_sql('others')} <> '') FROM walkin_visits"])
    month = "CAST(date_trunc('month', daily_date) AS DATE)"
    return {
        "busiest_counters": top("counter_no", "counter_no", 5),
        "frequent_visitors": top(fold_text_sql("visitor_name"), "visitor", 10),
        "common_issues": top(fold_text_sql("details"), "issue", 10),
        "busiest_hours": f"""
SELECT CAST(hour(t) AS INTEGER) AS hour, count(*) AS visits
FROM (SELECT {t} AS t FROM {feed}) WHERE t IS NOT NULL GROUP BY 1""",
        "avg_wait": mean("wait_min", "avg_wait"),
        "avg_service": mean("serve_min", "avg_serve"),
        "avg_service_per_agent": f"""
SELECT avg(m) AS mean_of_agent_means, sum(total) / sum(n) AS pooled_mean
FROM (SELECT username, avg(serve_min) AS m, sum(serve_min) AS total, count(*) AS n
      FROM {feed} WHERE {usable_sql('serve_min')} GROUP BY username)""",
        "issuer_visit_counts": issuers,
        "wait_by_weekday_hour": f"""
SELECT CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour, count(*) AS visits,
       avg(wait_min) AS avg_wait
FROM (SELECT {t} AS t, wait_min FROM walkin_visits WHERE {usable_sql('wait_min')})
WHERE t IS NOT NULL GROUP BY 1, 2""",
        "counter_daily_load": f"""
SELECT CAST(daily_date AS DATE) AS visit_date, counter_no, count(*) AS visits,
       coalesce(sum(serve_min) FILTER (WHERE {usable_sql('serve_min')}), 0) AS serve_total
FROM walkin_visits WHERE counter_no IS NOT NULL GROUP BY 1, 2""",
        "repeat_visitors": f"""
SELECT visitor, count(*) AS visits, count(DISTINCT d) AS days, min(d) AS first_day, max(d) AS last_day
FROM (SELECT {fold_text_sql('visitor_name')} AS visitor, CAST(daily_date AS DATE) AS d FROM walkin_visits)
WHERE visitor IS NOT NULL GROUP BY visitor HAVING count(DISTINCT d) >= 2""",
        "monthly_visit_summary": f"""
SELECT {month} AS month, count(*) AS visits, count(*) FILTER (WHERE {valid}) AS valid_visits,
       avg(wait_min) FILTER (WHERE {valid}) AS avg_wait, avg(serve_min) FILTER (WHERE {valid}) AS avg_serve,
       count(DISTINCT {fold_text_sql('visitor_name')}) AS visitors
FROM walkin_visits GROUP BY 1""",
        "parse_visit_times": f"""
SELECT visit_id, visit_ts, {t} AS visit_time, CAST({t} AS DATE) AS visit_date FROM walkin_visits""",
        "valid_visit_durations": f"""
SELECT visit_id, username, wait_min, serve_min FROM walkin_visits WHERE {valid}""",
        "visit_data_quality": f"""
SELECT {month} AS month, count(*) AS visits, count(*) FILTER (WHERE t IS NULL) AS bad_time,
       count(*) FILTER (WHERE wait_min IS NULL OR isnan(wait_min) OR serve_min IS NULL OR isnan(serve_min)) AS missing_duration,
       count(*) FILTER (WHERE coalesce(wait_min < 0 AND NOT isnan(wait_min), FALSE)
                           OR coalesce(serve_min < 0 AND NOT isnan(serve_min), FALSE)) AS negative_duration,
       count(*) FILTER (WHERE username IS NULL OR agent_id IS NULL) AS no_agent,
       count(*) FILTER (WHERE t IS NOT NULL AND CAST(t AS DATE) <> CAST(daily_date AS DATE)) AS time_off_day
FROM (SELECT *, {t} AS t FROM walkin_visits) GROUP BY 1""",
    }


DASHBOARD_SQL = _dashboard_sql()
BUSIEST_COUNTERS_SQL = DASHBOARD_SQL["busiest_counters"]
FREQUENT_VISITORS_SQL = DASHBOARD_SQL["frequent_visitors"]
COMMON_ISSUES_SQL = DASHBOARD_SQL["common_issues"]
BUSIEST_HOURS_SQL = DASHBOARD_SQL["busiest_hours"]
AVG_WAIT_SQL = DASHBOARD_SQL["avg_wait"]
AVG_SERVICE_SQL = DASHBOARD_SQL["avg_service"]
AVG_SERVICE_PER_AGENT_SQL = DASHBOARD_SQL["avg_service_per_agent"]
ISSUER_VISIT_COUNTS_SQL = DASHBOARD_SQL["issuer_visit_counts"]
WAIT_BY_WEEKDAY_HOUR_SQL = DASHBOARD_SQL["wait_by_weekday_hour"]
COUNTER_DAILY_LOAD_SQL = DASHBOARD_SQL["counter_daily_load"]
REPEAT_VISITORS_SQL = DASHBOARD_SQL["repeat_visitors"]
MONTHLY_VISIT_SUMMARY_SQL = DASHBOARD_SQL["monthly_visit_summary"]
PARSE_VISIT_TIMES_SQL = DASHBOARD_SQL["parse_visit_times"]
VALID_VISIT_DURATIONS_SQL = DASHBOARD_SQL["valid_visit_durations"]
VISIT_DATA_QUALITY_SQL = DASHBOARD_SQL["visit_data_quality"]
