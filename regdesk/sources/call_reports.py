"""Daily call reports of the phone system.

Each day the phone system mails a CSV report named ``3CX_Report_<yyyy><dd><MM>.csv``
(year, day, month) that mostly holds the previous day's calls. Reports are read
with a declared all-text schema; nothing is inferred, so a footer row or an odd
value never changes a column's type.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import sys
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regdesk.functions.times import report_file_name

# Column headers of the phone system's report and the names the tables use.
REPORT_HEADERS = {
    "Call Time": "call_time", "From": "caller", "To": "callee", "Direction": "direction",
    "Status": "status", "Ringing": "ringing", "Talking": "talking",
    "Call Activity Details": "details", "Call ID": "call_id", "Sentiment": "sentiment",
    "Summary": "summary", "Transcription": "transcription",
}
CALL_REPORT_COLUMNS = tuple(REPORT_HEADERS.values())


def report_day(as_of: dt.datetime) -> dt.date:
    """The day a run at ``as_of`` reports on: the day before."""
    return as_of.date() - dt.timedelta(days=1)


def daily_report_name(as_of: dt.datetime) -> str:
    """File name of the report a run at ``as_of`` reads."""
    return report_file_name(report_day(as_of))


def read_call_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV call reports (a file, folder or glob of files sharing one header)
    with every field as text. Columns are found by their header names, so a
    report with fewer columns or another order reads the same; absent columns
    are NULL. Only empty fields are NULL (``NA`` and ``n/a`` stay text). Each row
    gets its report's file name and a ``row_id`` hashed from the file name and
    the row, so a report loaded twice repeats its ids exactly."""
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("escape", '"').option("multiLine", True).option("mode", "PERMISSIVE")
           .option("nullValue", "").option("encoding", "UTF-8")
           .csv(path))
    raw = raw.toDF(*[c.lstrip("\ufeff").strip() for c in raw.columns])
    text = [F.col(f"`{header}`").cast("string").alias(name) if header in raw.columns
            else F.lit(None).cast("string").alias(name)
            for header, name in REPORT_HEADERS.items()]
    named = raw.select(*text, F.element_at(F.split(F.input_file_name(), "/"), -1).alias("report_file"))
    return named.select(F.xxhash64("report_file", *CALL_REPORT_COLUMNS).alias("row_id"), "*")


def _calls(content: bytes | None) -> Iterator[tuple[str | None, ...]]:
    """Rows of a CSV report, fields found by header name and put in table order."""
    text = (content or b"").decode("utf-8-sig", "replace").replace("\r\n", "\n")
    lines = csv.reader(io.StringIO(text, newline=""))
    header = [name.strip() for name in next(lines, [])]
    places = [header.index(name) if name in header else len(header) for name in REPORT_HEADERS]
    if header and min(places) == len(header):
        raise ValueError("no column of a call report")
    return (tuple((fields[i] or None) if i < min(len(fields), len(header)) else None for i in places)
            for fields in lines if fields)


def parse_reports(files: DataFrame) -> DataFrame:
    """Calls in whole CSV reports (``report_file``, ``content`` binary), every field as text.

    As in ``read_call_reports``, but each report has its own columns in its own
    order. A report with none of the known columns gives one row, ``unreadable``.
    """
    names = ["report_file", "unreadable", *CALL_REPORT_COLUMNS]
    kinds = [pa.string(), pa.bool_(), *[pa.string()] * len(CALL_REPORT_COLUMNS)]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for name, content in zip(batch.column("report_file").to_pylist(), batch.column("content")):
                try:
                    rows = ((name, False, *call) for call in _calls(content.as_py()))
                except ValueError:
                    rows = iter([(name, True, *[None] * len(CALL_REPORT_COLUMNS))])
                for some in batched(rows, 10_000):
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*some), kinds)], names)

    return files.select("report_file", "content").mapInArrow(
        parse, ", ".join(f"{n} {'boolean' if n == 'unreadable' else 'string'}" for n in names))


def read_daily_report(spark: SparkSession, folder: str, as_of: dt.datetime) -> DataFrame:
    """The CSV report for the day before ``as_of``, picked by its file name."""
    return read_call_reports(spark, f"{folder.rstrip('/')}/{daily_report_name(as_of)}")
