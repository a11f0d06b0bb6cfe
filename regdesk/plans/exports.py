"""Workbooks for managers and operators who read reports rather than tables.

Scorecards become one workbook per period; a payment preview becomes, for each payment
file of a register, a workbook with Matched, Unmatched and All sheets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from regdesk.operators.matching import preview_sheets
from regdesk.plans.reconcile import payment_preview
from regdesk.plans.scorecard import DEFAULT_AS_OF, agent_scorecards
from regdesk.session import work_folder
from regdesk.sinks.workbooks import file_title, write_workbooks
from regdesk.sources.tables import DIVIDEND_LEDGER, PAYMENT_STAGING, WALKIN_VISITS, read_table
from regdesk.sources.workbooks import read_workbook_rows

# Register (issuer database) the registered preview export is filed under.
DEFAULT_REGISTER = "register"


def export_scorecard_reports(scorecards: DataFrame, path: str) -> None:
    """One workbook per period, named after it, rows in rank order."""
    write_workbooks(scorecards, path, file_title("period"), order_by=["rank"])


def export_preview_sections(preview: DataFrame, path: str, register: str) -> None:
    """One workbook per payment file under ``path/<register>``, named after the file."""
    write_workbooks(preview, f"{path.rstrip('/')}/{register}", file_title("batch_file"), preview_sheets(), ["staging_row"])


def export_scorecard_reports_from(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write the reports and read every row of them back."""
    path = f"{work_folder(spark, 'scorecard_reports')}/reports"
    cards = agent_scorecards(read_table(spark, folder, WALKIN_VISITS), as_of)
    export_scorecard_reports(cards, path)
    return read_workbook_rows(spark, path, cards.schema)


def export_preview_sections_from(spark: SparkSession, folder: str) -> DataFrame:
    """Write the previews and read every row of them back."""
    path = f"{work_folder(spark, 'preview_reports')}/reports"
    preview = payment_preview(read_table(spark, folder, DIVIDEND_LEDGER), read_table(spark, folder, PAYMENT_STAGING))
    export_preview_sections(preview, path, DEFAULT_REGISTER)
    return read_workbook_rows(spark, f"{path}/{DEFAULT_REGISTER}", preview.schema)
