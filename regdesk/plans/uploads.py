"""From uploaded payment workbooks to an updated dividend ledger."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regdesk.functions.sql import dividend_number_sql
from regdesk.plans.reconcile import DEFAULT_METHOD_CODE, commit_reconciliation, reconcile_payments
from regdesk.plans.staging import IMPORT_STAGING_SQL, import_staging
from regdesk.session import work_folder
from regdesk.sinks.tables import replace_table
from regdesk.sources.tables import DIVIDEND_LEDGER, PAYMENT_METHODS, SHEET_CELLS, read_table


def staged_uploads(cells: DataFrame) -> DataFrame:
    """Uploaded rows in the form of the payment staging table, ``matched`` empty.

    ``staging_row`` is hashed from where the row stands, so importing a workbook
    again gives the same numbers; ``batch_file`` is the workbook.
    """
    return import_staging(cells).select(
        F.xxhash64("file_name", "sheet_name", "row_no").alias("staging_row"), "sno", "divno",
        F.col("paydate").alias("pay_date"), "matched", F.col("holdername").alias("holder_name"), "amount",
        F.lit(None).cast("string").alias("bank_ref"), F.col("file_name").alias("batch_file"))


def method_file_name(methods: DataFrame, code: int) -> str:
    """The description of a payment method as part of a file name; the code when it has none."""
    found = methods.where(F.col("code") == code).agg(F.min("description")).first()[0]
    return re.sub(r"[^\w-]+", "_", found or str(code))


def reconcile_uploads(cells: DataFrame, methods: DataFrame, ledger_path: str, staging_path: str, report_dir: str,
                      work_dir: str, method_code: int = DEFAULT_METHOD_CODE, dry_run: bool = False) -> None:
    """Stage the uploaded rows, preview them, and mark what they pay in the ledger.

    ``ledger_path`` holds the ledger partitioned by ``shard_no``. See
    :func:`regdesk.plans.reconcile.commit_reconciliation` for the reports, the
    order of writing and how a stopped run is repeated; a dry run ends after the
    preview, with the ledger untouched.
    """
    spark = cells.sparkSession
    replace_table(staged_uploads(cells), staging_path)
    run = reconcile_payments(spark.read.parquet(ledger_path), spark.read.parquet(staging_path), method_code)
    commit_reconciliation(run, ledger_path, staging_path, report_dir, work_dir,
                          method_label=method_file_name(methods, method_code), dry_run=dry_run)


def reconcile_uploads_from(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job on a copy of the ledger in ``folder`` and return the updated copy."""
    work = work_folder(spark, "reconcile_uploads")
    ledger = read_table(spark, folder, DIVIDEND_LEDGER)
    replace_table(ledger, f"{work}/ledger", ["shard_no"])
    reconcile_uploads(read_table(spark, folder, SHEET_CELLS), read_table(spark, folder, PAYMENT_METHODS),
                      f"{work}/ledger", f"{work}/staging", f"{work}/reports", f"{work}/steps")
    return spark.read.schema(ledger.schema).parquet(f"{work}/ledger").select(*ledger.columns)


# DuckDB SQL stating the updated ledger.
RECONCILE_UPLOADS_SQL = f"""
WITH uploads AS (SELECT *, {dividend_number_sql()} AS dividend_no FROM ({IMPORT_STAGING_SQL})),
paid AS (SELECT sno, dividend_no, max(paydate) AS day FROM uploads
         WHERE sno IS NOT NULL AND dividend_no IS NOT NULL GROUP BY ALL)
SELECT l.shard_no, l.shareholder_no, l.dividend_no,
       CASE WHEN p.sno IS NULL THEN l.payment_date ELSE p.day END AS payment_date,
       CASE WHEN p.sno IS NULL THEN l.method_code ELSE {DEFAULT_METHOD_CODE} END AS method_code,
       CASE WHEN p.sno IS NULL THEN l.paid ELSE 1 END AS paid, l.shares, l.amount
FROM dividend_ledger l LEFT JOIN paid p ON p.sno = l.shareholder_no AND p.dividend_no = l.dividend_no"""
