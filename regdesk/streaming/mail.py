"""Report files extracted from the mailbox as messages arrive.

The state keeps one number per (folder, file name): which message and attachment the
newest version came from. Contents never enter the state; those of the files that
changed in a micro-batch are fetched from the mail archive, the table that the stream
itself reads. An older message arriving late leaves the number, and so the file, as it
is. An index of the versions written (one partition per batch, replaced when a batch is
replayed) gives the current file table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regdesk.plans.mail import DEFAULT_REPORT_YEAR, newest_files, report_files, with_content
from regdesk.session import work_folder
from regdesk.sinks.files import write_files
from regdesk.sources.tables import MAIL_MESSAGES, read_table
from regdesk.streaming.sources import run_to_end, table_stream


def stream_mail_reports(messages: DataFrame, archive: Callable[[], DataFrame], target: str, checkpoint: str,
                        year: int = DEFAULT_REPORT_YEAR, trigger: dict | None = None):
    """Start the extraction; files go to ``target/files``, the index to ``target/index``.

    ``archive`` reads the messages received so far, those of the running batch included.
    """
    def publish(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        (batch.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(f"{target}/index"))
        changed = spark.read.parquet(f"{target}/index").where(F.col("epoch") == epoch_id).drop("epoch")
        span = changed.agg(F.min("message_id"), F.max("message_id")).first()
        if span[0] is not None:
            # The range reaches the scan, so only files of the archive that hold such messages are read.
            write_files(with_content(changed, archive().where(F.col("message_id").between(*span))), f"{target}/files")

    return (newest_files(report_files(messages, year)).writeStream.outputMode("update")
            .foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def read_mail_index(spark: SparkSession, target: str) -> DataFrame:
    """Current files by (folder, file_name): the message and position that each came from."""
    return newest_files(spark.read.parquet(f"{target}/index"))


def stream_mail_reports_from(spark: SparkSession, folder: str) -> DataFrame:
    work, archive = work_folder(spark, "stream_mail_reports"), lambda: read_table(spark, folder, MAIL_MESSAGES)
    run_to_end(stream_mail_reports(table_stream(spark, folder, MAIL_MESSAGES), archive, f"{work}/reports", f"{work}/checkpoint"))
    return with_content(read_mail_index(spark, f"{work}/reports"), archive()).select(
        "folder", "file_name", "content", "message_id")
