"""Phone-system call log cleaning and the call measures built on it.

Cleaning is row-wise: filters and projections only, all inside one
code-generated stage. A report loaded twice repeats its rows exactly (rows with
the same ``row_id`` are identical), so cleaning a copy gives the same row, and
copies are removed *after* cleaning with a hash-based ``distinct`` over the
narrow cleaned rows: the filters run before the shuffle, long text columns that
the output drops are never shuffled, and copies collapse in each task first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regdesk.functions.calls import (
    agm_caller, extension_caller, handling_extension, internal_call, internal_route, self_ended,
)
from regdesk.functions.times import (
    duration_seconds, parse_call_time, report_date_from_name, round_half_even,
)
from regdesk.operators.topk import top_k_counts
from regdesk.sources.call_reports import daily_report_name
from regdesk.sources.tables import CALL_LEGS, read_table

INCOMING = "Incoming"
OUTGOING = "Outgoing"
# Directions recoded for the published tables.
DIRECTION_NAMES = {"Inbound": INCOMING, "Outbound": OUTGOING}
# Legs that are not calls with an outside party.
DROPPED_STATUSES = ("Waiting",)
DROPPED_DIRECTIONS = ("Internal", "Inbound Queue")
FOOTER = "Totals"
# As-of time the registered daily report loader runs at.
DEFAULT_AS_OF = dt.datetime(2025, 6, 27, 12, 0, 0)

CLEAN_COLUMNS = (
    "row_id", "report_file", "call_time", "call_date", "caller", "callee", "direction",
    "status", "details", "ringing_sec", "talking_min", "is_incoming",
)


def distinct_legs(legs: DataFrame) -> DataFrame:
    """One row per ``row_id``. Rows sharing a ``row_id`` are identical copies,
    so a plain ``distinct`` (hash aggregation on the row) removes them."""
    return legs.distinct()


def _not_in(c: str, values) -> F.Column:
    return ~F.coalesce(F.col(c).isin(list(values)), F.lit(False))


def talking_minutes(talking: F.Column, status: F.Column) -> F.Column:
    """0 for unanswered calls, else talk time in minutes, half-even to 2 places."""
    return F.when(F.coalesce(status == "Unanswered", F.lit(False)), F.lit(0.0)).otherwise(
        round_half_even(duration_seconds(talking) / 60.0, 2))


def clean_legs(legs: DataFrame) -> DataFrame:
    """Row-wise cleaning of already de-duplicated legs; usable on a stream too.

    Drops legs without a readable call time, waiting legs, internal and queue
    directions, internal calls and the registrar's own AGM lines; NULL fields
    never cause a drop. Converts durations and recodes the direction.
    """
    direction = F.col("direction")
    recoded = F.when(direction == "Inbound", F.lit(INCOMING)).when(
        direction == "Outbound", F.lit(OUTGOING)).otherwise(direction)
    kept = (legs.withColumn("call_ts", parse_call_time("call_time"))
            .where(F.col("call_ts").isNotNull()
                   & _not_in("status", DROPPED_STATUSES)
                   & _not_in("direction", DROPPED_DIRECTIONS)
                   & ~internal_call("caller", "details")
                   & ~agm_caller("caller")))
    return kept.select(
        "row_id", "report_file",
        F.col("call_ts").alias("call_time"),
        F.to_date("call_ts").alias("call_date"),
        "caller", "callee",
        recoded.alias("direction"),
        "status", "details",
        duration_seconds("ringing").alias("ringing_sec"),
        talking_minutes(F.col("talking"), F.col("status")).alias("talking_min"),
        F.coalesce((recoded == INCOMING).cast("int"), F.lit(0)).alias("is_incoming"),
    )


def clean_calls(legs: DataFrame, columns: tuple[str, ...] = CLEAN_COLUMNS) -> DataFrame:
    """The cleaned 'all' table: one row per kept ``row_id``, every direction.

    ``columns`` narrows the cleaned rows before copies are removed (``row_id``
    is always kept). Copies of a ``row_id`` are identical, so the narrowed
    ``distinct`` still leaves one row per call, while the shuffle carries only
    the columns a measure reads; Catalyst cannot prune a projection through
    ``distinct`` by itself, so measures pass the columns they use.
    """
    kept = ("row_id",) + tuple(c for c in columns if c != "row_id")
    return distinct_legs(clean_legs(legs).select(*kept))


def split_by_direction(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Incoming and outgoing subsets; each keeps its rows' ``row_id``."""
    return (clean.where(F.col("direction") == INCOMING),
            clean.where(F.col("direction") == OUTGOING))


def call_durations(legs: DataFrame) -> DataFrame:
    """Ringing and talking durations of every call leg, once per ``row_id``: seconds, and talk minutes (0 for unanswered calls)."""
    talk = duration_seconds("talking")
    return distinct_legs(legs.select(
        "row_id",
        duration_seconds("ringing").alias("ringing_sec"),
        talk.alias("talking_sec"),
        talking_minutes(F.col("talking"), F.col("status")).alias("talking_min"),
    ))


def internal_call_flags(legs: DataFrame) -> DataFrame:
    """The internal-call tests of every call leg, once per ``row_id``, so a reviewer can see why a leg was dropped."""
    ext = extension_caller("caller")
    route = internal_route("details")
    own = self_ended("caller", "details")
    return distinct_legs(legs.select(
        "row_id", ext.alias("ext_caller"), route.alias("internal_route"),
        own.alias("self_ended"), (ext & (route | own)).alias("internal")))


def exact_minutes_sum(c: str) -> F.Column:
    """Sum of minutes already rounded to 2 places, added as decimals so that the
    total does not depend on the order rows arrive in (tasks, batches)."""
    return F.sum(F.col(c).cast("decimal(20,2)")).cast("double")


# Cleaned columns daily_call_volume reads.
DAILY_CALL_VOLUME_COLUMNS = ('call_date', 'direction', 'status', 'talking_min')


def daily_call_volume(clean: DataFrame) -> DataFrame:
    """Calls per day and direction of cleaned calls."""
    status = F.col("status")
    return (clean.groupBy("call_date", "direction")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count(F.when(status == "Answered", 1)).alias("answered"),
                 F.count(F.when(status == "Unanswered", 1)).alias("unanswered"),
                 F.coalesce(exact_minutes_sum("talking_min"), F.lit(0.0)).alias("talk_minutes")))


def add_call_volumes(volumes: DataFrame) -> DataFrame:
    """One row per day and direction of daily volumes that count different calls."""
    return volumes.groupBy("call_date", "direction").agg(
        *(F.sum(c).alias(c) for c in ("calls", "answered", "unanswered")), exact_minutes_sum("talk_minutes").alias("talk_minutes"))


# Cleaned columns unanswered_rate_by_day reads.
UNANSWERED_RATE_BY_DAY_COLUMNS = ('call_date', 'direction', 'status')


def unanswered_rate_by_day(clean: DataFrame) -> DataFrame:
    """Share of cleaned incoming calls left unanswered, per day."""
    incoming = clean.where(F.col("direction") == INCOMING)
    return (incoming.groupBy("call_date")
            .agg(F.count(F.lit(1)).alias("incoming"),
                 F.count(F.when(F.col("status") == "Unanswered", 1)).alias("unanswered"))
            .withColumn("rate", F.col("unanswered") / F.col("incoming")))


# Cleaned columns call_load_by_weekday_hour reads.
CALL_LOAD_BY_WEEKDAY_HOUR_COLUMNS = ('call_time', 'direction', 'status', 'talking_min')


def call_load_by_weekday_hour(clean: DataFrame) -> DataFrame:
    """Incoming calls by weekday (1 = Monday) and hour, with how many went
    unanswered and the talk time, for staffing the phone desk."""
    incoming = clean.where(F.col("direction") == INCOMING)
    return (incoming.groupBy((F.weekday("call_time") + 1).cast("int").alias("weekday"),
                             F.hour("call_time").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count(F.when(F.col("status") == "Unanswered", 1)).alias("unanswered"),
                 F.coalesce(exact_minutes_sum("talking_min"), F.lit(0.0)).alias("talk_minutes")))


# Cleaned columns extension_call_handling reads.
EXTENSION_CALL_HANDLING_COLUMNS = ('call_date', 'callee', 'direction', 'status', 'details', 'talking_min')


def extension_call_handling(clean: DataFrame) -> DataFrame:
    """Incoming calls per day and desk extension that took them (read from the
    routing text), with how many were answered and missed and the talk time.
    Calls whose route names no desk stay in a row with a NULL extension, so the
    day's rows add up to all its incoming calls.

    One hash aggregation on (day, extension): partial counts are combined in
    each task before the shuffle, so a desk that takes a third of all calls
    sends one partial row per task, not its calls.
    """
    incoming = clean.where(F.col("direction") == INCOMING)
    status = F.col("status")
    return (incoming.groupBy("call_date", handling_extension("callee", "details").alias("extension"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count(F.when(status == "Answered", 1)).alias("answered"),
                 F.count(F.when(status == "Unanswered", 1)).alias("unanswered"),
                 F.coalesce(exact_minutes_sum("talking_min"), F.lit(0.0)).alias("talk_minutes")))


# Cleaned columns missed_call_returns reads.
MISSED_CALL_RETURNS_COLUMNS = ('call_date', 'call_time', 'caller', 'callee', 'direction', 'status')


def missed_call_returns(clean: DataFrame, within_hours: int = 24, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every unanswered incoming call from an outside number, with the first
    outgoing call to that number at or after it within ``within_hours`` hours
    (at most 24), so the desk can see which missed callers were never called
    back.

    This is a forward as-of lookup done without pairing calls: missed calls
    and returns of one number and hour are ordered backwards in a window, whose
    running minimum is the next return within the hour; later ones come from the
    first return of each hour of that day and the next, at most 48 to a number
    and day. A number that many callers share is thus spread over its hours.
    ``carry`` names further columns of the missed calls to keep in the result.
    """
    from pyspark.sql import Window

    if not 0 < within_hours <= 24:
        raise ValueError("within_hours must lie in (0, 24]")
    missed = (clean.where((F.col("direction") == INCOMING) & (F.col("status") == "Unanswered")
                          & F.col("caller").isNotNull() & ~extension_caller("caller"))
              .select("row_id", F.col("caller").alias("number"), "call_date", F.col("call_time").alias("t"),
                      F.lit(None).cast("timestamp_ntz").alias("ret"), F.lit(0).alias("kind"), *carry))
    returns = (clean.where((F.col("direction") == OUTGOING) & F.col("callee").isNotNull())
               .select(F.lit(None).cast("bigint").alias("row_id"), F.col("callee").alias("number"), "call_date",
                       F.col("call_time").alias("t"), F.col("call_time").alias("ret"), F.lit(1).alias("kind"),
                       *[F.lit(None).cast(clean.schema[c].dataType).alias(c) for c in carry]))
    later_same_hour = (Window.partitionBy("number", "call_date", F.hour("t")).orderBy(F.desc("t"), F.desc("kind"))
                       .rowsBetween(Window.unboundedPreceding, -1))
    with_next = (missed.unionByName(returns)
                 .withColumn("same_hour", F.min("ret").over(later_same_hour))
                 .where(F.col("kind") == 0))
    hourly_firsts = (returns.groupBy("number", "call_date", F.hour("t")).agg(F.min("ret").alias("ret"))
                     .select("number", "ret", F.explode(F.array("call_date", F.date_sub("call_date", 1))).alias("call_date"))
                     .groupBy("number", "call_date").agg(F.collect_list("ret").alias("firsts")))
    found = with_next.join(hourly_firsts, ["number", "call_date"], "left")
    later = F.array_min(F.filter("firsts", lambda ret: ret >= F.col("t")))
    first = F.coalesce("same_hour", later)
    in_time = first <= F.col("t") + F.make_dt_interval(hours=F.lit(within_hours))
    returned_at = F.when(in_time, first)
    return found.select(
        "row_id", "call_date", F.col("number").alias("caller"), F.col("t").alias("missed_at"),
        returned_at.alias("returned_at"),
        round_half_even((F.unix_micros(returned_at.cast("timestamp")) - F.unix_micros(F.col("t").cast("timestamp")))
                        / 60e6, 1).alias("minutes_to_return"), *carry)


# Cleaned columns missed_calls_by_extension reads.
MISSED_CALLS_BY_EXTENSION_COLUMNS = MISSED_CALL_RETURNS_COLUMNS + ("details",)


def missed_calls_by_extension(clean: DataFrame, within_hours: int = 24) -> DataFrame:
    """Per day and desk extension the missed call rang (read from the routing
    text, as in ``extension_call_handling``): unanswered incoming calls from
    outside numbers, how many were called back within ``within_hours`` hours,
    how many were not, and the longest wait in minutes before a call back.

    The extension rides along the forward lookup of ``missed_call_returns``,
    so no join back to the calls is needed; the per-desk totals are one hash
    aggregation with partial counts combined before the shuffle.
    """
    with_desk = clean.withColumn("extension", handling_extension("callee", "details"))
    found = missed_call_returns(with_desk, within_hours, carry=("extension",))
    return (found.groupBy("call_date", "extension")
            .agg(F.count(F.lit(1)).alias("missed"),
                 F.count("returned_at").alias("returned"),
                 F.count(F.when(F.col("returned_at").isNull(), 1)).alias("not_returned"),
                 F.max("minutes_to_return").alias("longest_wait_min")))


# Cleaned columns top_callers reads.
TOP_CALLERS_COLUMNS = ('caller', 'direction', 'talking_min')


def top_callers(clean: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` outside numbers that called in most often."""
    outside = clean.where((F.col("direction") == INCOMING) & F.col("caller").isNotNull()
                          & ~extension_caller("caller"))
    return top_k_counts(outside.select("caller", "talking_min"), "caller", k, measure="calls",
                        extra_aggs=[exact_minutes_sum("talking_min").alias("talk_minutes")])


# Cleaned columns distinct_callers_approx reads.
DISTINCT_CALLERS_APPROX_COLUMNS = ('call_date', 'caller', 'direction')


def distinct_callers_approx(clean: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct incoming callers per day from HyperLogLog sketches.

    Repeated rows do not change a sketch, so cleaned legs need not be unique."""
    incoming = clean.where((F.col("direction") == INCOMING) & F.col("caller").isNotNull())
    return (incoming.groupBy("call_date")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("caller", lg_config_k)).alias("callers_approx")))


def call_report_audit(legs: DataFrame) -> DataFrame:
    """Load check per report file: rows, repeated loads, footers, unreadable
    times, span of call times and calls that arrived late.

    Copies are first collapsed per (report, row_id, call time) with their
    count (copies are identical rows), so the per-report step aggregates each
    distinct row once; both steps are hash aggregations.
    """
    call_ts = parse_call_time("call_time")
    footer = F.coalesce(F.col("call_time") == FOOTER, F.lit(False))
    rows = (legs.groupBy("report_file", "row_id", "call_time")
            .agg(F.count(F.lit(1)).alias("copies"))
            .select("report_file", "copies", footer.alias("footer"), call_ts.alias("call_ts"),
                    report_date_from_name("report_file").alias("report_date")))
    late = F.col("call_ts") < F.date_sub("report_date", 1).cast("timestamp_ntz")
    return (rows.groupBy("report_file", "report_date")
            .agg(F.sum("copies").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.coalesce(F.sum(F.when(F.col("footer"), F.col("copies"))), F.lit(0)).cast("bigint").alias("footer_rows"),
                 F.coalesce(F.sum(F.when(~F.col("footer") & F.col("call_ts").isNull(), F.col("copies"))), F.lit(0)).cast("bigint").alias("bad_times"),
                 F.min("call_ts").alias("first_call"),
                 F.max("call_ts").alias("last_call"),
                 F.count(F.when(late, 1)).alias("late_rows")))


def load_daily_call_report(legs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The day's report as loaded: rows of the report named for the day before
    ``as_of``, once each, every column kept as text."""
    name = daily_report_name(as_of)
    return distinct_legs(legs.where(F.col("report_file") == name))


def publish_clean_calls(clean: DataFrame, target: str) -> None:
    """Replace the all, incoming and outgoing tables under ``target``.

    The 'all' table is written once; the two subsets are read back from it, so
    the cleaning plan runs once for the three tables.
    """
    all_path = f"{target.rstrip('/')}/all"
    clean.write.mode("overwrite").parquet(all_path)
    written = clean.sparkSession.read.parquet(all_path)
    incoming, outgoing = split_by_direction(written)
    incoming.write.mode("overwrite").parquet(f"{target.rstrip('/')}/incoming")
    outgoing.write.mode("overwrite").parquet(f"{target.rstrip('/')}/outgoing")


def _legs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CALL_LEGS)


def clean_calls_from(spark: SparkSession, folder: str) -> DataFrame:
    return clean_calls(_legs(spark, folder))


def call_durations_from(spark: SparkSession, folder: str) -> DataFrame:
    return call_durations(_legs(spark, folder))


def internal_call_flags_from(spark: SparkSession, folder: str) -> DataFrame:
    return internal_call_flags(_legs(spark, folder))


def daily_call_volume_from(spark: SparkSession, folder: str) -> DataFrame:
    return daily_call_volume(clean_calls(_legs(spark, folder), DAILY_CALL_VOLUME_COLUMNS))


def unanswered_rate_by_day_from(spark: SparkSession, folder: str) -> DataFrame:
    return unanswered_rate_by_day(clean_calls(_legs(spark, folder), UNANSWERED_RATE_BY_DAY_COLUMNS))


def call_load_by_weekday_hour_from(spark: SparkSession, folder: str) -> DataFrame:
    return call_load_by_weekday_hour(clean_calls(_legs(spark, folder), CALL_LOAD_BY_WEEKDAY_HOUR_COLUMNS))


def extension_call_handling_from(spark: SparkSession, folder: str) -> DataFrame:
    return extension_call_handling(clean_calls(_legs(spark, folder), EXTENSION_CALL_HANDLING_COLUMNS))


def missed_call_returns_from(spark: SparkSession, folder: str) -> DataFrame:
    return missed_call_returns(clean_calls(_legs(spark, folder), MISSED_CALL_RETURNS_COLUMNS))


def missed_calls_by_extension_from(spark: SparkSession, folder: str) -> DataFrame:
    return missed_calls_by_extension(clean_calls(_legs(spark, folder), MISSED_CALLS_BY_EXTENSION_COLUMNS))


def top_callers_from(spark: SparkSession, folder: str) -> DataFrame:
    return top_callers(clean_calls(_legs(spark, folder), TOP_CALLERS_COLUMNS))


def distinct_callers_approx_from(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_callers_approx(clean_legs(_legs(spark, folder)))


def call_report_audit_from(spark: SparkSession, folder: str) -> DataFrame:
    return call_report_audit(_legs(spark, folder))


def load_daily_call_report_from(spark: SparkSession, folder: str) -> DataFrame:
    return load_daily_call_report(_legs(spark, folder), DEFAULT_AS_OF)


# DuckDB SQL stating the results of the call jobs, over the raw call legs.
def _calls_sql() -> dict[str, str]:
    from regdesk.functions.sql import WHITE_SPACE as WS
    from regdesk.functions.sql import call_time_sql, duration_seconds_sql, round_half_even_sql

    ext = f"coalesce(regexp_full_match(caller, '.+{WS}\\([0-9]{{4}}\\)|[0-9]{{4}}'), FALSE)"
    routes = [
        f".\\([0-9]{{4}}\\){WS}→{WS}Via trunk: .+{WS}→{WS}Ended by .+\\([0-9]{{4}}\\)",
        f"^Dialed: .+?\\([0-9]{{4}}\\)(?:{WS}?\\?| →)",
        "^[0-9]{4}$",
        f"Inbound: .+?\\([0-9]{{4}}\\)(?:{WS}?\\?| →)",
    ]
    route = "coalesce(" + " OR ".join(f"regexp_matches(details, '{r}')" for r in routes) + ", FALSE)"
    ended = "instr(details, 'Ended by ')"
    own = (f"coalesce(regexp_full_match(caller, '[0-9]{{4}}') AND {ended} > 0 "
           f"AND contains(substr(details, {ended} + 9), '(' || caller || ')'), FALSE)")
    legs = "(SELECT DISTINCT ON (row_id) * FROM call_legs ORDER BY row_id)"
    talk = duration_seconds_sql("talking")
    talking_min = f"CASE WHEN status = 'Unanswered' THEN 0.0 ELSE {round_half_even_sql(f'{talk} / 60')} END"
    clean = f"""(
SELECT row_id, report_file, ts AS call_time, CAST(ts AS DATE) AS call_date, caller, callee,
       CASE direction WHEN 'Inbound' THEN 'Incoming' WHEN 'Outbound' THEN 'Outgoing' ELSE direction END AS direction,
       status, details, {duration_seconds_sql('ringing')} AS ringing_sec, {talking_min} AS talking_min,
       CASE WHEN direction = 'Inbound' THEN 1 ELSE 0 END AS is_incoming
FROM (SELECT *, {call_time_sql()} AS ts, {ext} AS ext, {route} AS route, {own} AS own FROM {legs})
WHERE ts IS NOT NULL AND status IS DISTINCT FROM 'Waiting'
  AND (direction IS NULL OR direction NOT IN ('Internal', 'Inbound Queue'))
  AND NOT (ext AND (route OR own)) AND NOT coalesce(starts_with(caller, 'AGM'), FALSE))"""
    footer = "coalesce(call_time = 'Totals', FALSE)"
    report_date = ("(CASE WHEN regexp_full_match(report_file, '3CX_Report_[0-9]{8}\\.csv') THEN "
                   "TRY_CAST(substr(report_file, 12, 4) || '-' || substr(report_file, 18, 2) || '-' || "
                   "substr(report_file, 16, 2) AS DATE) END)")
    return {
        "clean_calls": f"SELECT * FROM {clean}",
        "internal_call_flags": f"""
SELECT row_id, ext AS ext_caller, route AS internal_route, own AS self_ended, ext AND (route OR own) AS internal
FROM (SELECT row_id, {ext} AS ext, {route} AS route, {own} AS own FROM {legs})""",
        "call_durations": f"""
SELECT row_id, {duration_seconds_sql('ringing')} AS ringing_sec, {talk} AS talking_sec, {talking_min} AS talking_min
FROM {legs}""",
        "daily_call_volume": f"""
SELECT call_date, direction, count(*) AS calls, count(*) FILTER (WHERE status = 'Answered') AS answered,
       count(*) FILTER (WHERE status = 'Unanswered') AS unanswered, coalesce(sum(talking_min), 0) AS talk_minutes
FROM {clean} GROUP BY call_date, direction""",
        "unanswered_rate_by_day": f"""
SELECT call_date, count(*) AS incoming, count(*) FILTER (WHERE status = 'Unanswered') AS unanswered,
       count(*) FILTER (WHERE status = 'Unanswered') / count(*) AS rate
FROM {clean} WHERE direction = 'Incoming' GROUP BY call_date""",
        "call_load_by_weekday_hour": f"""
SELECT CAST(isodow(call_time) AS INTEGER) AS weekday, CAST(hour(call_time) AS INTEGER) AS hour, count(*) AS calls,
       count(*) FILTER (WHERE status = 'Unanswered') AS unanswered, coalesce(sum(talking_min), 0) AS talk_minutes
FROM {clean} WHERE direction = 'Incoming' GROUP BY 1, 2""",
        "extension_call_handling": f"""
SELECT call_date,
       coalesce(nullif(regexp_extract(details, '(?s).*\\(([0-9]{{4}})\\)', 1), ''),
                CASE WHEN regexp_full_match(callee, '[0-9]{{4}}') THEN callee END,
                CASE WHEN regexp_full_match(details, '[0-9]{{4}}') THEN details END) AS extension,
       count(*) AS calls, count(*) FILTER (WHERE status = 'Answered') AS answered,
       count(*) FILTER (WHERE status = 'Unanswered') AS unanswered, coalesce(sum(talking_min), 0) AS talk_minutes
FROM {clean} WHERE direction = 'Incoming' GROUP BY 1, 2""",
        "missed_call_returns": f"""
WITH c AS (SELECT * FROM {clean}),
m AS (SELECT row_id, call_date, caller, call_time AS missed_at,
             (SELECT min(o.call_time) FROM c o WHERE o.direction = 'Outgoing' AND o.callee = c.caller
                AND o.call_time >= c.call_time AND o.call_time <= c.call_time + INTERVAL 24 HOUR) AS returned_at
      FROM c WHERE direction = 'Incoming' AND status = 'Unanswered' AND caller IS NOT NULL AND NOT {ext})
SELECT row_id, call_date, caller, missed_at, returned_at,
       {round_half_even_sql("epoch_us(returned_at - missed_at) / 60e6", 1)} AS minutes_to_return
FROM m""",
        "missed_calls_by_extension": f"""
WITH c AS (SELECT * FROM {clean}),
m AS (SELECT call_date,
             coalesce(nullif(regexp_extract(details, '(?s).*\\(([0-9]{{4}})\\)', 1), ''),
                      CASE WHEN regexp_full_match(callee, '[0-9]{{4}}') THEN callee END,
                      CASE WHEN regexp_full_match(details, '[0-9]{{4}}') THEN details END) AS extension,
             call_time AS missed_at,
             (SELECT min(o.call_time) FROM c o WHERE o.direction = 'Outgoing' AND o.callee = c.caller
                AND o.call_time >= c.call_time AND o.call_time <= c.call_time + INTERVAL 24 HOUR) AS returned_at
      FROM c WHERE direction = 'Incoming' AND status = 'Unanswered' AND caller IS NOT NULL AND NOT {ext})
SELECT call_date, extension, count(*) AS missed, count(returned_at) AS returned,
       count(*) FILTER (WHERE returned_at IS NULL) AS not_returned,
       max({round_half_even_sql("epoch_us(returned_at - missed_at) / 60e6", 1)}) AS longest_wait_min
FROM m GROUP BY 1, 2""",
        "top_callers": f"""
SELECT CAST(row_number() OVER (ORDER BY calls DESC, caller) AS INTEGER) AS rank, caller, calls, talk_minutes
FROM (SELECT caller, count(*) AS calls, sum(talking_min) AS talk_minutes FROM {clean}
      WHERE direction = 'Incoming' AND caller IS NOT NULL AND NOT {ext}
      GROUP BY caller ORDER BY calls DESC, caller LIMIT 20)""",
        "call_report_audit": f"""
SELECT report_file, any_value(rd) AS report_date, count(*) AS rows, count(DISTINCT row_id) AS distinct_rows,
       count(*) FILTER (WHERE {footer}) AS footer_rows,
       count(*) FILTER (WHERE NOT {footer} AND ts IS NULL) AS bad_times,
       min(ts) AS first_call, max(ts) AS last_call,
       count(DISTINCT row_id) FILTER (WHERE CAST(ts AS DATE) < rd - 1) AS late_rows
FROM (SELECT *, {call_time_sql()} AS ts, {report_date} AS rd FROM call_legs) GROUP BY report_file""",
        "load_daily_call_report": f"""
SELECT DISTINCT ON (row_id) row_id, call_time, caller, callee, direction, status, ringing, talking, details,
       call_id, sentiment, summary, transcription, report_file
FROM call_legs WHERE report_file = '3CX_Report_20252606.csv' ORDER BY row_id""",
    }


CALLS_SQL = _calls_sql()
CLEAN_CALLS_SQL = CALLS_SQL["clean_calls"]
INTERNAL_CALL_FLAGS_SQL = CALLS_SQL["internal_call_flags"]
CALL_DURATIONS_SQL = CALLS_SQL["call_durations"]
DAILY_CALL_VOLUME_SQL = CALLS_SQL["daily_call_volume"]
UNANSWERED_RATE_BY_DAY_SQL = CALLS_SQL["unanswered_rate_by_day"]
TOP_CALLERS_SQL = CALLS_SQL["top_callers"]
CALL_LOAD_BY_WEEKDAY_HOUR_SQL = CALLS_SQL["call_load_by_weekday_hour"]
MISSED_CALL_RETURNS_SQL = CALLS_SQL["missed_call_returns"]
EXTENSION_CALL_HANDLING_SQL = CALLS_SQL["extension_call_handling"]
MISSED_CALLS_BY_EXTENSION_SQL = CALLS_SQL["missed_calls_by_extension"]
CALL_REPORT_AUDIT_SQL = CALLS_SQL["call_report_audit"]
LOAD_DAILY_CALL_REPORT_SQL = CALLS_SQL["load_daily_call_report"]
