"""Payment files matched against the ledger as they stream in.

Each micro-batch of staged rows is matched against the ledger (fixed during the
run) with the batch preview plan: only the ledger shards the batch names are
read, and the ledger is reduced to the batch's keys before any shuffle. Output
goes to one partition per batch, replaced if the batch is replayed, so a restart
from the checkpoint never repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regdesk.operators.matching import preview
from regdesk.session import work_folder
from regdesk.sources.tables import DIVIDEND_LEDGER, PAYMENT_STAGING, read_table
from regdesk.streaming.sources import run_to_end, table_stream


def stream_payment_matching(staging: DataFrame, ledger: DataFrame, target: str, checkpoint: str,
                            trigger: dict | None = None):
    """Start tagging streamed staging rows Matched or Unmatched."""
    def publish(batch: DataFrame, epoch_id: int) -> None:
        tagged = preview(ledger, batch).withColumn("epoch", F.lit(epoch_id))
        (tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(target))

    return (staging.writeStream.foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def read_matched_stream(spark: SparkSession, target: str) -> DataFrame:
    """Every tagged row written by ``stream_payment_matching``."""
    return spark.read.parquet(target).drop("epoch")


def stream_payment_matching_from(spark: SparkSession, folder: str) -> DataFrame:
    work = work_folder(spark, "stream_payment_matching")
    ledger = read_table(spark, folder, DIVIDEND_LEDGER)
    run_to_end(stream_payment_matching(table_stream(spark, folder, PAYMENT_STAGING), ledger,
                                       f"{work}/preview", f"{work}/checkpoint"))
    return read_matched_stream(spark, f"{work}/preview")
