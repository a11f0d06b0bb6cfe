"""The full call history from the month-to-date reports in the mailbox.

A report repeats the calls of the month's earlier ones, and mails are re-sent, so
calls are told apart by what the report says of them, not by where they stand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regdesk.plans.calls import clean_legs, publish_clean_calls
from regdesk.plans.mail import report_attachments
from regdesk.session import work_folder
from regdesk.sinks.tables import replace_table
from regdesk.sources.call_reports import parse_reports
from regdesk.sources.tables import REPORT_MAIL, read_table

MONTH_TO_DATE_NAME = r"^thismonth_[0-9]{4}_"
CALL_FIELDS = ("call_time", "caller", "callee", "direction", "status", "ringing", "talking", "details")


def mailed_calls(messages: DataFrame) -> DataFrame:
    """``parse_reports`` of every month-to-date report in the mailbox, named ``<message>/<file>``."""
    reports = report_attachments(messages).where(F.col("file_name").rlike(MONTH_TO_DATE_NAME))
    return parse_reports(reports.select(F.concat_ws("/", "message_id", "file_name").alias("report_file"), "content"))


def call_history(calls: DataFrame) -> DataFrame:
    """Cleaned calls of ``mailed_calls``, each once: rows equal in ``CALL_FIELDS`` are one call."""
    each = calls.where("not unreadable").select(*CALL_FIELDS).distinct()
    nowhere = (F.lit(None).cast("long").alias("row_id"), F.lit(None).cast("string").alias("report_file"))
    return clean_legs(each.select(*nowhere, "*")).drop("row_id", "report_file")


def publish_call_history(messages: DataFrame, target: str) -> None:
    """Replace the ``all``, ``incoming`` and ``outgoing`` tables under ``target``
    by the history in the mailbox, and ``unreadable`` by the reports that could
    not be read; the others still load."""
    spark, work = messages.sparkSession, work_folder(messages.sparkSession, "call_history")
    mailed_calls(messages).write.parquet(work)
    calls = spark.read.parquet(work)
    replace_table(calls.where("unreadable").select("report_file"), f"{target}/unreadable")
    publish_clean_calls(call_history(calls), target)


def call_history_from_mail_from(spark: SparkSession, folder: str) -> DataFrame:
    target = work_folder(spark, "call_tables")
    publish_call_history(read_table(spark, folder, REPORT_MAIL), target)
    return spark.read.parquet(f"{target}/all")
