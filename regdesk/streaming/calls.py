"""Call tables kept current as daily call reports land.

``refresh_calls`` publishes the cleaned rows of the newest report: each
micro-batch finds the newest report date among its rows (dated by file name)
and compares it with the published one. A newer report replaces the published
tables, more rows of the same report are merged in, and older or re-sent
reports change nothing, whatever order the reports arrive in. Each
publication is a new version folder holding the all, incoming and outgoing
tables, and a small pointer table names the current one, so the three tables
change together; a micro-batch replayed after a failure finds its own version
already published and does nothing.

``stream_call_volume`` adds up calls per day as reports arrive. A report may be
re-sent at any time, so the ids of all its rows are remembered, as one compressed
set per report (and block of ids, so that a huge report is shared out): about a byte
a row where ids are consecutive. A set is read and written only when its own report
comes again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from regdesk.functions.times import report_date_from_name
from regdesk.plans.calls import (
    DAILY_CALL_VOLUME_COLUMNS, add_call_volumes, clean_calls, clean_legs, daily_call_volume, publish_clean_calls,
)
from regdesk.session import work_folder
from regdesk.sources.tables import CALL_LEGS
from regdesk.streaming.sources import run_to_end, table_stream

POINTER = "_current"
ENTRY = "number long, report_date date, version string"
# Rows of a report are shared out over so many states, in runs of 2^15 consecutive ids.
ID_BLOCKS = 64


def read_pointer(spark: SparkSession, target: str):
    """The newest entry ``(number, report_date, version)`` of the publications, or ``None``.

    Entries are only ever added, so a stop in between leaves the last one standing.
    """
    try:
        entries = spark.read.schema(ENTRY).parquet(f"{target}/{POINTER}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return entries.orderBy(F.col("number").desc()).first()


def read_published_calls(spark: SparkSession, target: str, table: str = "all") -> DataFrame:
    """The current published call table: ``all``, ``incoming`` or ``outgoing``."""
    current = read_pointer(spark, target)
    if current is None:
        raise FileNotFoundError(f"no call tables published under {target}")
    return spark.read.parquet(f"{target}/{current.version}/{table}")


def publish_newest_report(batch: DataFrame, epoch_id: int, target: str) -> None:
    """Merge one micro-batch of raw call legs into the published call tables.

    A version is named by the streaming query and its epoch: epochs alone start
    again with each new checkpoint."""
    spark = batch.sparkSession
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
    version = f"v-{query}-{epoch_id}"
    dated = batch.withColumn("_report_date", report_date_from_name("report_file"))
    newest = dated.agg(F.max("_report_date")).first()[0]
    if newest is None:
        return
    current = read_pointer(spark, target)
    if current is not None:
        if current.version == version or newest < current.report_date:
            return
    rows = clean_calls(dated.where(F.col("_report_date") == F.lit(newest)).drop("_report_date"))
    if current is not None and newest == current.report_date:
        published = spark.read.parquet(f"{target}/{current.version}/all")
        rows = published.unionByName(rows).dropDuplicates(["row_id"])
    publish_clean_calls(rows, f"{target}/{version}")
    entry = spark.createDataFrame([(current.number + 1 if current else 0, newest, version)], ENTRY)
    entry.coalesce(1).write.mode("append").parquet(f"{target}/{POINTER}")


def refresh_calls(legs: DataFrame, target: str, checkpoint: str, trigger: dict | None = None):
    """Start the refresh of the published call tables from a stream of raw legs."""
    return (legs.writeStream
            .foreachBatch(lambda batch, epoch_id: publish_newest_report(batch, epoch_id, target))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def pack_ids(ids: np.ndarray) -> bytes:
    """A sorted set of ids, as the compressed steps between them."""
    return zlib.compress(np.diff(ids, prepend=np.int64(0)).tobytes())


def unpack_ids(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(data), np.int64))


def unseen_calls(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Rows of one report whose id has not come before; the state remembers their ids."""
    known = unpack_ids(state.get[0]) if state.exists else np.zeros(0, np.int64)
    before = len(known)
    for batch in batches:
        new = batch[~batch["row_id"].isin(known)].drop_duplicates("row_id")
        if len(new):
            known = np.union1d(known, new["row_id"].to_numpy(np.int64))
            yield new[list(DAILY_CALL_VOLUME_COLUMNS)]
    if len(known) > before:
        state.update((pack_ids(known),))


def stream_call_volume(legs: DataFrame, target: str, checkpoint: str, trigger: dict | None = None):
    """Start the streaming daily call volume; republished after each batch.

    The volume up to a batch lies beside the stream's own state, in two folders that
    take turns: a batch adds to what the one before it left, so one that is repeated
    after a stop counts once.
    """
    calls = clean_legs(legs).select(
        "report_file", F.pmod(F.shiftright("row_id", 15), F.lit(ID_BLOCKS)).alias("block"), "row_id", *DAILY_CALL_VOLUME_COLUMNS)
    unseen = calls.groupBy("report_file", "block").applyInPandasWithState(
        unseen_calls, calls.select(*DAILY_CALL_VOLUME_COLUMNS).schema, "ids binary", "append", GroupStateTimeout.NoTimeout)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        spark, volume, totals = batch.sparkSession, daily_call_volume(batch), f"{checkpoint}/call_volume"
        if epoch_id:
            volume = add_call_volumes(spark.read.parquet(f"{totals}/{(epoch_id - 1) % 2}").unionByName(volume))
        volume.write.mode("overwrite").parquet(f"{totals}/{epoch_id % 2}")
        spark.read.parquet(f"{totals}/{epoch_id % 2}").write.mode("overwrite").parquet(target)

    return (unseen.writeStream.outputMode("append")
            .foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def refresh_calls_from(spark: SparkSession, folder: str) -> DataFrame:
    work = work_folder(spark, "refresh_calls")
    run_to_end(refresh_calls(table_stream(spark, folder, CALL_LEGS), f"{work}/calls", f"{work}/checkpoint"))
    return read_published_calls(spark, f"{work}/calls")


def stream_call_volume_from(spark: SparkSession, folder: str) -> DataFrame:
    work = work_folder(spark, "stream_call_volume")
    run_to_end(stream_call_volume(table_stream(spark, folder, CALL_LEGS),
                                  f"{work}/call_volume", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/call_volume")
