"""The report mailbox as tables: report messages, their attachments under the
names the report store expects, and the files that saving them would leave.

Saving mail in arrival order lets a later message overwrite an earlier file at
the same path. Which file stays is decided on names and numbers alone: one number
orders files by message and position, and its greatest value per path is aggregated
partially in every task, so a folder that receives a third of all mail is still spread
over all tasks. Only then are the contents of the files that stay fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regdesk.functions.text import BODY_FILE_NAME, REPORT_SUBJECT, attachment_name, subject_folder
from regdesk.operators.joins import broadcast_if_small
from regdesk.sources.tables import MAIL_MESSAGES, read_table

# Year the dated report names carry.
DEFAULT_REPORT_YEAR = 2025
# More than any message has attachments: message numbers are multiplied by it to order files.
POSITIONS = 10**9
# Files whose names are sent to every task to find their contents.
MAX_BROADCAST_FILES = 200_000


def report_messages(messages: DataFrame, subject: str = REPORT_SUBJECT) -> DataFrame:
    """Messages whose subject contains ``subject`` (case-sensitive)."""
    return messages.where(F.coalesce(F.col("subject").contains(subject), F.lit(False)))


def attachments(messages: DataFrame) -> DataFrame:
    """One row per attachment, ``position`` counted from 1 in stored order."""
    return messages.select(
        "message_id", "subject",
        F.posexplode("attachments").alias("pos", "attachment"),
    ).select("message_id", "subject", (F.col("pos") + 1).cast("int").alias("position"),
             F.col("attachment.file_name").alias("file_name"),
             F.col("attachment.content").alias("content"))


def report_attachments(messages: DataFrame) -> DataFrame:
    """One row per attachment of the report messages, numbered from 1 in stored order."""
    return attachments(report_messages(messages)).select("message_id", "position", "file_name", "content")


def sanitize_subjects(messages: DataFrame) -> DataFrame:
    """The folder name each subject maps to."""
    return (messages.where(F.col("subject").isNotNull())
            .select("message_id", "subject", subject_folder("subject").alias("folder")))


def named_attachments(messages: DataFrame, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    """Attachments with their folder and stored name; their contents are not read."""
    names = messages.select("message_id", "subject", F.posexplode("attachments.file_name").alias("pos", "original"))
    folder, position = subject_folder("subject"), (F.col("pos") + 1).cast("int")
    return names.select("message_id", position.alias("position"), "original", folder.alias("folder"),
                        attachment_name(F.col("original"), position, folder, year).alias("file_name"))


def attachment_names(messages: DataFrame, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    """Every attachment of every message with the folder and name the report store gives it."""
    return named_attachments(messages, year)


def newest_files(files: DataFrame, *extra: Column) -> DataFrame:
    """The file that stays at each (folder, file_name): greatest ``message_id``, then
    greatest ``position``. ``extra`` aggregates are added."""
    arrival = F.col("message_id").cast("decimal(20,0)") * POSITIONS + F.col("position")
    newest = files.groupBy("folder", "file_name").agg(F.max(arrival).alias("arrival"), *extra)
    message = F.floor(F.col("arrival") / POSITIONS)
    return newest.withColumns({"message_id": message.cast("long"), "position": (
        F.col("arrival") - message * POSITIONS).cast("int")}).drop("arrival")


def with_content(files: DataFrame, messages: DataFrame) -> DataFrame:
    """``files`` (message_id, position and others) with their ``content`` from the messages; position 0 is the body.

    Up to ``MAX_BROADCAST_FILES`` files are looked up where the messages lie, so that no
    content is moved; more are joined by a shuffle.
    """
    held = messages.select("message_id", "body", F.col("attachments.content").alias("contents"))
    content = F.when(F.col("position") == 0, F.encode(F.coalesce("body", F.lit("")), "UTF-8")).otherwise(
        F.get("contents", F.col("position") - 1))
    return held.join(broadcast_if_small(files, MAX_BROADCAST_FILES), "message_id").select(
        *files.columns, content.alias("content"))


def latest_per_path(messages: DataFrame, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    """Every attachment of every message with a subject; one row per path."""
    files = named_attachments(messages.where(F.col("subject").isNotNull()), year)
    newest = newest_files(files, F.count(F.lit(1)).alias("versions"))
    return with_content(newest, messages).select("folder", "file_name", "message_id", "position", "content", "versions")


def report_files(messages: DataFrame, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    """All files report messages produce: a body file (position 0) and each
    renamed attachment; several may share a path."""
    reports = report_messages(messages)
    bodies = reports.select("message_id", F.lit(0).alias("position"), subject_folder("subject").alias("folder"),
                            F.lit(BODY_FILE_NAME).alias("file_name"))
    return bodies.unionByName(named_attachments(reports, year).drop("original"))


def extract_mail_reports(messages: DataFrame, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    """The files left after saving every report message in order."""
    return with_content(newest_files(report_files(messages, year)), messages).select(
        "folder", "file_name", "content", "message_id")


def save_mail_reports(messages: DataFrame, root: str, year: int = DEFAULT_REPORT_YEAR) -> None:
    """Write the extracted report files under ``root/<folder>/<file name>``; the
    call reports land with the names the dated-report reader looks for."""
    from regdesk.sinks.files import write_files

    write_files(extract_mail_reports(messages, year), root)


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MAIL_MESSAGES)


def report_attachments_from(spark: SparkSession, folder: str) -> DataFrame:
    return report_attachments(_messages(spark, folder))


def sanitize_subjects_from(spark: SparkSession, folder: str) -> DataFrame:
    return sanitize_subjects(_messages(spark, folder))


def attachment_names_from(spark: SparkSession, folder: str) -> DataFrame:
    return attachment_names(_messages(spark, folder))


def latest_per_path_from(spark: SparkSession, folder: str) -> DataFrame:
    return latest_per_path(_messages(spark, folder))


def extract_mail_reports_from(spark: SparkSession, folder: str) -> DataFrame:
    return extract_mail_reports(_messages(spark, folder))


# DuckDB SQL stating the results of the mailbox jobs.
def _mail_sql() -> dict[str, str]:
    from regdesk.functions.sql import strip_space_sql

    folder = strip_space_sql("substr(regexp_replace(subject, '[<>:\"/\\\\|?*]', '_', 'g'), 1, 80)")
    att = ("(SELECT message_id, subject, CAST(generate_subscripts(attachments, 1) AS INTEGER) AS position, "
           "unnest(attachments) AS a FROM mail_messages)")
    suffix = "regexp_extract(regexp_extract(a.file_name, '([^/\\\\]*)$', 1), '(\\.[^.]*)$', 1)"
    renamed = (f"(CASE WHEN a.file_name IS NULL THEN 'attachment_' || position || '.dat' "
               f"WHEN regexp_matches(a.file_name, '^thismonth_[0-9]{{4}}_') THEN "
               f"'3CX_Report_2025' || substr(a.file_name, 11, 4) || '.csv' "
               f"ELSE 'attachment_' || position || {suffix} END)")
    name = (f"(CASE WHEN length('/mail/' || {folder} || '/' || {renamed}) >= 240 "
            f"THEN 'attachment_' || position || '.dat' ELSE {renamed} END)")
    named = (f"(SELECT message_id, position, a.file_name AS original, {folder} AS folder, {name} AS file_name, "
             f"a.content AS content, subject FROM {att})")
    reports = "contains(subject, 'Your Scheduled Call Reports are ready')"
    files = f"""(
SELECT message_id, 0 AS position, {folder} AS folder, 'EMAIL_BODY.txt' AS file_name,
       encode(coalesce(body, '')) AS content FROM mail_messages WHERE {reports}
UNION ALL
SELECT message_id, position, folder, file_name, content FROM {named} WHERE {reports})"""
    return {
        "report_attachments": f"""
SELECT message_id, position, a.file_name AS file_name, a.content AS content FROM {att} WHERE {reports}""",
        "sanitize_subjects": f"SELECT message_id, subject, {folder} AS folder FROM mail_messages WHERE subject IS NOT NULL",
        "attachment_names": f"SELECT message_id, position, original, folder, file_name FROM {named}",
        "latest_per_path": f"""
SELECT folder, file_name, arg_max(message_id, message_id * 1000 + position) AS message_id,
       arg_max(position, message_id * 1000 + position) AS position,
       arg_max(content, message_id * 1000 + position) AS content, count(*) AS versions
FROM {named} WHERE subject IS NOT NULL GROUP BY folder, file_name""",
        "extract_mail_reports": f"""
SELECT folder, file_name, arg_max(content, message_id * 1000 + position) AS content,
       max(message_id) AS message_id
FROM {files} GROUP BY folder, file_name""",
    }


MAIL_SQL = _mail_sql()
REPORT_ATTACHMENTS_SQL = MAIL_SQL["report_attachments"]
SANITIZE_SUBJECTS_SQL = MAIL_SQL["sanitize_subjects"]
ATTACHMENT_NAMES_SQL = MAIL_SQL["attachment_names"]
LATEST_PER_PATH_SQL = MAIL_SQL["latest_per_path"]
EXTRACT_MAIL_REPORTS_SQL = MAIL_SQL["extract_mail_reports"]
