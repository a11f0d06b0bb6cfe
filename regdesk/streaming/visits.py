"""Scorecards and the busiest-hours measure kept current as visits arrive.

Scorecard state is a row of sums per agent and clock hour with visits, so it grows
with the calendar, not with the visits; those keyed in late simply add to their
hour, and nothing is dropped for lateness. After each micro-batch the periods are
added up from the hours, as they lie at the ``as_of`` of this run, and the
published tables are replaced. Restarting from the checkpoint resumes the state
without counting any visit twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regdesk.functions.times import parse_visit_time
from regdesk.operators.scoring import score_agents
from regdesk.plans.dashboard import feed_rows
from regdesk.plans.scorecard import (
    AGENT_ALLOWLIST, DEFAULT_AS_OF, PERIODS, hourly_totals, period_totals, publish_scorecards, read_scorecards,
    stats_from_totals, timed_kept_visits,
)
from regdesk.session import work_folder
from regdesk.sources.tables import WALKIN_VISITS
from regdesk.streaming.sources import run_to_end, table_stream


def refresh_scorecard(visits: DataFrame, target: str, checkpoint: str,
                      as_of: dt.datetime = DEFAULT_AS_OF,
                      allowlist: Sequence[str] = AGENT_ALLOWLIST,
                      periods: Sequence[str] = PERIODS, trigger: dict | None = None) -> StreamingQuery:
    """Start the streaming scorecard refresh of ``visits`` (a streaming
    DataFrame); the scorecards of every period are republished to ``target``
    after each micro-batch, a table each. A run may resume a checkpoint with a later
    ``as_of``, which must be a full hour. Returns the started query."""
    if as_of != as_of.replace(minute=0, second=0, microsecond=0):
        raise ValueError("as_of must be a full hour")

    def publish(batch: DataFrame, epoch_id: int) -> None:
        time = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))
        totals = period_totals(batch.withColumn("visit_time", time), as_of, periods)
        publish_scorecards(score_agents(stats_from_totals(totals, periods), by=["period"]), target)

    return (hourly_totals(timed_kept_visits(visits, allowlist)).writeStream.outputMode("complete")
            .foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def stream_busiest_hours(visits: DataFrame, target: str, checkpoint: str,
                         allowlist: Sequence[str] = AGENT_ALLOWLIST, trigger: dict | None = None):
    """Start the streaming visits-per-hour measure; republished each batch."""
    hours = (feed_rows(visits, allowlist)
             .select(F.hour(parse_visit_time("visit_ts")).cast("int").alias("hour"))
             .where(F.col("hour").isNotNull())
             .groupBy("hour").agg(F.count(F.lit(1)).alias("visits")))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return (hours.writeStream.outputMode("complete")
            .foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def refresh_scorecard_from(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the visit table of ``folder`` through the refresh and return the
    published scorecards."""
    work = work_folder(spark, "refresh_scorecard")
    query = refresh_scorecard(table_stream(spark, folder, WALKIN_VISITS),
                              f"{work}/scorecards", f"{work}/checkpoint")
    run_to_end(query)
    return read_scorecards(spark, f"{work}/scorecards")


def stream_busiest_hours_from(spark: SparkSession, folder: str) -> DataFrame:
    work = work_folder(spark, "stream_busiest_hours")
    query = stream_busiest_hours(table_stream(spark, folder, WALKIN_VISITS),
                                 f"{work}/busiest_hours", f"{work}/checkpoint")
    run_to_end(query)
    return spark.read.parquet(f"{work}/busiest_hours")
