"""Streaming readers for the registrar's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regdesk.sources.call_reports import CALL_REPORT_COLUMNS, parse_reports
from regdesk.sources.tables import read_table

# What Spark's binary file source gives for a file.
FILE_COLUMNS = "path string, modificationTime timestamp, length long, content binary"


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of table ``name`` in ``folder`` as a stream, with the schema the
    table already has (streams never infer). The path is written as a one-name
    glob so that a table stored as one file and a table stored as a folder of
    files stream alike; new files that land in a folder table join the stream."""
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")


def path_stream(spark: SparkSession, path: str, schema,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing under ``path`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def call_report_stream(spark: SparkSession, folder: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily CSV call reports landing in ``folder`` as a stream of text call legs,
    equal to what ``read_call_reports`` gives for each file: columns are found by
    header name, and fields may hold line breaks."""
    reader = (spark.readStream.format("binaryFile").schema(FILE_COLUMNS)
              .option("pathGlobFilter", "3CX_Report_*.csv"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(folder).select(F.element_at(F.split("path", "/"), -1).alias("report_file"), "content")
    legs = parse_reports(files).where("not unreadable").select(*CALL_REPORT_COLUMNS, "report_file")
    return legs.select(F.xxhash64("report_file", *CALL_REPORT_COLUMNS).alias("row_id"), "*")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising failures."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
