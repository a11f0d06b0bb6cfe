"""How many visitors wait and are served at the same time, by quarter-hour.

A span that crosses quarter-hours counts in each with its part, so every slot can be
worked out alone. Within a slot only changes matter: they are added up per second before
any row is shuffled, which leaves at most 901 rows a slot however busy the desk is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regdesk.sources.tables import WALKIN_VISITS, read_table

SLOT = 900
CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def clock_seconds(c: str) -> Column:
    """Seconds since midnight of an ``HH:mm:ss`` text; NULL for any other."""
    part = lambda at: F.substring(c, at, 2).try_cast("int")
    return F.when(F.col(c).rlike(CLOCK), part(1) * 3600 + part(4) * 60 + part(7))


def desk_queue_history(visits: DataFrame) -> DataFrame:
    """One row per quarter-hour in which anybody waits or is served: the most waiting and being
    served at one moment, and the mean number waiting. A visitor waits from entering until called
    out and is served from then until resolved, the end itself excluded; a span without both times,
    or that ends no later than it starts, is left out."""
    enter, callout, resolved = (clock_seconds(c) for c in ("enter_time", "callout_time", "resolved_time"))
    span = lambda start, end, waiting, served: F.struct(
        start.alias("start"), end.alias("end"), F.lit(waiting).alias("waiting"), F.lit(served).alias("served"))
    spans = visits.select(F.to_date("daily_date").alias("day"), F.explode(F.array(
        span(enter, callout, 1, 0), span(callout, resolved, 0, 1))).alias("span")).select("day", "span.*").where("start < end")
    parts = spans.withColumn("slot", F.explode(F.sequence(F.floor(F.col("start") / SLOT), F.floor((F.col("end") - 1) / SLOT))))
    begin = F.greatest("start", F.col("slot") * SLOT)
    finish = F.least("end", (F.col("slot") + 1) * SLOT)
    changes = parts.select("day", "slot", "waiting", "served", F.explode(F.array(
        F.struct(begin.alias("second"), F.lit(1).alias("change")), F.struct(finish.alias("second"), F.lit(-1).alias("change")))
    ).alias("at")).groupBy("day", "slot", "at.second").agg(
        F.sum(F.col("waiting") * F.col("at.change")).alias("waiting"), F.sum(F.col("served") * F.col("at.change")).alias("served"))
    so_far = Window.partitionBy("day", "slot").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    levels = changes.select("day", "slot", (-F.col("waiting") * F.col("second")).alias("seconds"),
                            F.sum("waiting").over(so_far).alias("waiting"), F.sum("served").over(so_far).alias("served"))
    start = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(mins=(F.col("slot") * (SLOT // 60)).cast("int"))
    return levels.groupBy("day", "slot").agg(
        F.max("waiting").alias("max_waiting"), (F.sum("seconds") / SLOT).alias("mean_waiting"), F.max("served").alias("max_served")
    ).select(start.alias("slot_start"), "max_waiting", "mean_waiting", "max_served")


def desk_queue_history_from(spark: SparkSession, folder: str) -> DataFrame:
    return desk_queue_history(read_table(spark, folder, WALKIN_VISITS))


def _seconds_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
            f"THEN epoch(CAST({c} AS TIME))::INT END")


# DuckDB SQL stating the result: counts at every moment when somebody starts to wait or be served, or a slot begins.
DESK_QUEUE_HISTORY_SQL = f"""
WITH visits AS (SELECT daily_date::DATE AS day, {_seconds_sql('enter_time')} AS a, {_seconds_sql('callout_time')} AS b,
    {_seconds_sql('resolved_time')} AS c FROM walkin_visits),
spans AS (SELECT day, a AS s, b AS e, 'w' AS kind FROM visits WHERE a < b UNION ALL SELECT day, b, c, 's' FROM visits WHERE b < c),
parts AS (SELECT day, kind, slot, greatest(s, slot * 900) AS s, least(e, slot * 900 + 900) AS e
  FROM (SELECT *, unnest(range(s // 900, (e - 1) // 900 + 1)) AS slot FROM spans)),
moments AS (SELECT DISTINCT day, slot, s AS t FROM parts),
counts AS (SELECT m.day, m.slot, m.t, count(*) FILTER (p.kind = 'w') AS waiting, count(*) FILTER (p.kind = 's') AS served
  FROM moments m JOIN parts p ON p.day = m.day AND p.slot = m.slot AND p.s <= m.t AND m.t < p.e GROUP BY ALL),
waited AS (SELECT day, slot, coalesce(sum(e - s) FILTER (kind = 'w'), 0) / 900 AS mean_waiting FROM parts GROUP BY ALL)
SELECT c.day::TIMESTAMP + to_minutes(15 * c.slot::INT) AS slot_start, max(waiting) AS max_waiting, any_value(mean_waiting) AS mean_waiting,
  max(served) AS max_served
FROM counts c JOIN waited w ON w.day = c.day AND w.slot = c.slot GROUP BY c.day, c.slot"""
