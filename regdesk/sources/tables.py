"""The registrar's tables as parquet datasets in one folder, one dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WALKIN_VISITS = "walkin_visits"
CALL_LEGS = "call_legs"
DIVIDEND_LEDGER = "dividend_ledger"
PAYMENT_STAGING = "payment_staging"
PAYMENT_METHODS = "payment_methods"
MAIL_MESSAGES = "mail_messages"
SHEET_CELLS = "sheet_cells"
REPORT_MAIL = "report_mail"
REGISTER_LEDGER = "register_ledger"
PAYMENT_FILES = "payment_files"
REGISTER_PAYMENTS = "register_payments"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``. Parquet keeps filters and column
    pruning at the scan, so callers select and filter freely."""
    return spark.read.parquet(table_path(folder, name))
