"""Dividend ledgers of several registers, brought up to date from all payment files received.

A payment belongs to the register of its file, and matches the ledger rows of that
register with its shareholder and dividend number. Payments are reduced to one update per
ledger key before they meet the ledger, so a holder paid many times costs one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regdesk.functions.dividends import dividend_number
from regdesk.functions.sql import dividend_number_sql
from regdesk.functions.text import fold_text
from regdesk.operators.joins import broadcast_if_small
from regdesk.operators.matching import MATCHED, UNMATCHED, preview_sheets
from regdesk.operators.names import close_names
from regdesk.session import work_folder
from regdesk.sinks.tables import replace_table
from regdesk.sinks.versions import publish_version, read_version, stage_version
from regdesk.sinks.workbooks import file_title, write_workbooks
from regdesk.sources.tables import (
    PAYMENT_FILES, PAYMENT_METHODS, REGISTER_LEDGER, REGISTER_PAYMENTS, read_table,
)
from regdesk.sources.workbooks import read_workbook_rows

KEY = ["register", "shareholder_no", "dividend_no"]
# Registers whose ledgers keep their own method codes.
KEEP_METHOD = ("savana_tea",)
# Payment files and methods joined by broadcast; more are joined by shuffle.
MAX_LOOKUP_ROWS = 1_000_000
EXCEPTION_COLUMNS = ["payment_row", "file_id", "sno", "divno", "pay_date", "holder_name", "amount", "bank_ref"]


def keyed_payments(payments: DataFrame, files: DataFrame) -> DataFrame:
    """Payments with the register, name and method of their file, and their ledger key; unreadable parts are NULL."""
    about = files.select("file_id", "register", "file_name", "method_code")
    return payments.join(broadcast_if_small(about, MAX_LOOKUP_ROWS), "file_id", "left").select(
        *payments.columns, "register", "file_name", "method_code",
        F.col("sno").alias("shareholder_no"), dividend_number("divno").alias("dividend_no"))


def _has_key() -> Column:
    return F.col("register").isNotNull() & F.col("shareholder_no").isNotNull() & F.col("dividend_no").isNotNull()


def with_match_status(ledger: DataFrame, keyed: DataFrame) -> DataFrame:
    """Payments with ``match_status``. Those without a full key skip the join."""
    able = keyed.where(_has_key())
    hits = ledger.select(*KEY).join(able.select(*KEY).distinct(), KEY, "left_semi").distinct()
    marked = able.join(hits.withColumn("hit", F.lit(MATCHED)), KEY, "left").select(
        *keyed.columns, F.coalesce("hit", F.lit(UNMATCHED)).alias("match_status"))
    return marked.unionByName(keyed.where(~_has_key()).withColumn("match_status", F.lit(UNMATCHED)))


def updated_ledger(ledger: DataFrame, keyed: DataFrame, keep_method: Sequence[str] = KEEP_METHOD) -> DataFrame:
    """The ledger after all payments, with ``updated_by``: the file that decided a row, NULL where none did.

    Of the files that pay a row the last received counts: its latest payment date and its
    method. Applying the same payments again changes nothing.
    """
    last = keyed.where(_has_key()).groupBy(*KEY).agg(F.max(F.struct("file_id", "pay_date", "method_code")).alias("last"))
    hit = F.col("last").isNotNull()
    new = {
        "payment_date": F.when(hit, F.col("last.pay_date")),
        "method_code": F.when(hit & ~F.col("register").isin(*keep_method), F.col("last.method_code")),
        "paid": F.when(hit, F.lit(1)),
    }
    kept = {"payment_date": ~hit, "method_code": ~hit | F.col("register").isin(*keep_method), "paid": ~hit}
    return ledger.join(last, KEY, "left").select(
        *(F.when(kept[c], F.col(c)).otherwise(new[c]).cast(ledger.schema[c].dataType).alias(c) if c in new else c
          for c in ledger.columns), F.col("last.file_id").alias("updated_by"))


def missing_dividends(ledger: DataFrame, keyed: DataFrame) -> DataFrame:
    """Dividend numbers that payments name but their register has no ledger of."""
    named = keyed.where(F.col("register").isNotNull() & F.col("dividend_no").isNotNull()).select("register", "dividend_no")
    return named.distinct().join(ledger.select("register", "dividend_no").distinct(), ["register", "dividend_no"], "left_anti")


def update_counts(updated: DataFrame) -> DataFrame:
    """Ledger rows updated per register and dividend, per register, and in all (NULL for what a row sums over)."""
    return updated.where("updated_by is not null").rollup("register", "dividend_no").agg(F.count("*").alias("rows_updated"))


def write_exceptions(marked: DataFrame, methods: DataFrame, path: str) -> None:
    """Payments that match nothing, as one workbook per register and payment method for follow-up by hand."""
    labels = methods.groupBy(F.col("code").alias("method_code")).agg(F.min("description").alias("method"))
    rows = marked.where(F.col("match_status") == UNMATCHED).join(
        broadcast_if_small(labels, MAX_LOOKUP_ROWS), "method_code", "left")
    title = F.when(F.col("register").isNull(), F.lit("unknown")).otherwise(
        file_title("register", F.coalesce("method", F.col("method_code").cast("string"))))
    write_workbooks(rows, path, F.concat(F.lit("DIVS_NOT_UPDATED_"), title), order_by=["payment_row"], columns=EXCEPTION_COLUMNS)


@dataclass
class RegisterRun:
    """One run over all registers, as lazy DataFrames."""

    payments: DataFrame
    ledger: DataFrame
    missing: DataFrame
    methods: DataFrame


def reconcile_registers(ledger: DataFrame, files: DataFrame, payments: DataFrame, methods: DataFrame,
                        keep_method: Sequence[str] = KEEP_METHOD) -> RegisterRun:
    """Match every payment and work out the new ledger; ``commit_registers`` writes it."""
    keyed = keyed_payments(payments, files)
    return RegisterRun(with_match_status(ledger, keyed), updated_ledger(ledger, keyed, keep_method),
                       missing_dividends(ledger, keyed), methods)


def commit_registers(run: RegisterRun, ledger_root: str, report_dir: str, dry_run: bool = False) -> None:
    """Write the reports and then publish the new ledger.

    1. A preview workbook per register and payment file, with Matched, Unmatched and All
       sheets. A ``dry_run`` ends here.
    2. The new ledger, beside the current one; counts of the rows it updates are taken
       from it, so payments are matched once.
    3. Exception workbooks, and the dividend numbers without a ledger.
    4. The new ledger becomes the current one (``sinks.versions``).

    A run that fails before the last step has changed no ledger, and one that is
    repeated gives the same ledger again.
    """
    spark, marked = run.ledger.sparkSession, f"{report_dir}/payments"
    replace_table(run.payments, marked)
    payments = spark.read.parquet(marked)
    title = file_title("register", F.col("file_id").cast("string"), F.regexp_replace("file_name", r"(?i)\.xlsx$", ""))
    write_workbooks(payments, f"{report_dir}/preview", F.when(F.col("register").isNull(), F.lit("unknown")).otherwise(title),
                    preview_sheets(), ["payment_row"], [*EXCEPTION_COLUMNS, "match_status"])
    if dry_run:
        return
    version = stage_version(run.ledger, ledger_root, ["register"])
    replace_table(update_counts(read_version(spark, ledger_root, version)), f"{report_dir}/rows_updated")
    replace_table(run.missing, f"{report_dir}/missing_dividends")
    write_exceptions(payments, run.methods, f"{report_dir}/exceptions")
    publish_version(spark, ledger_root, version)


def likely_holders(ledger: DataFrame, files: DataFrame, payments: DataFrame, most: int = 2) -> DataFrame:
    """Holders that unmatched payments were probably meant for, by the name typed.

    Names are learnt from payments that did match. A holder of the same register is
    likely when one of the names known for them differs from the typed one in ``most``
    characters or fewer; those with the payment's amount in the ledger come first
    among equally close ones. Payments are matched once and kept under the checkpoint folder.
    """
    marked = with_match_status(ledger, keyed_payments(payments, files)).withColumn("name", fold_text("holder_name"))
    named = marked.where("name is not null and register is not null").select(
        "payment_row", *KEY, "amount", "name", "match_status").checkpoint()
    known = named.where(F.col("match_status") == MATCHED).select(
        "register", "shareholder_no", F.col("name").alias("known_name")).distinct()
    unmatched = named.where(F.col("match_status") == UNMATCHED)
    close = close_names(unmatched.select("register", "name").distinct(),
                        known.select("register", F.col("known_name").alias("name")).distinct(), "register", most)
    holders = close.join(known, ["register", "known_name"]).groupBy("register", "name", "shareholder_no").agg(
        F.min("distance").alias("distance"))
    rows = unmatched.select("payment_row", "register", "name", "dividend_no", "amount").join(holders, ["register", "name"]).checkpoint()
    due = [*KEY, "amount"]
    owed = ledger.select(*due).join(rows.select(*due).distinct(), due, "left_semi").distinct()
    order = Window.partitionBy("payment_row").orderBy("distance", F.col("same_amount").desc(), "shareholder_no")
    return rows.join(owed.withColumn("owed", F.lit(True)), due, "left").select(
        "payment_row", "shareholder_no", "distance", F.coalesce("owed", F.lit(False)).alias("same_amount")).withColumn(
        "rank", F.row_number().over(order))


def _tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [read_table(spark, folder, t) for t in (REGISTER_LEDGER, PAYMENT_FILES, REGISTER_PAYMENTS)]


def reconcile_registers_from(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile and publish in a new work folder; the new ledger."""
    ledger, files, payments = _tables(spark, folder)
    work = work_folder(spark, "registers")
    run = reconcile_registers(ledger, files, payments, read_table(spark, folder, PAYMENT_METHODS))
    commit_registers(run, f"{work}/ledger", f"{work}/reports")
    return read_version(spark, f"{work}/ledger").select(*ledger.columns)


def exception_workbooks_from(spark: SparkSession, folder: str) -> DataFrame:
    """Write the exception workbooks in a new work folder and read them back."""
    ledger, files, payments = _tables(spark, folder)
    path = f"{work_folder(spark, 'exceptions')}/workbooks"
    write_exceptions(with_match_status(ledger, keyed_payments(payments, files)), read_table(spark, folder, PAYMENT_METHODS), path)
    rows = read_workbook_rows(spark, path, payments.select(*EXCEPTION_COLUMNS).schema)
    return rows.select(F.col("workbook_name").alias("workbook"), *EXCEPTION_COLUMNS)


def likely_holders_from(spark: SparkSession, folder: str) -> DataFrame:
    return likely_holders(*_tables(spark, folder))


# DuckDB SQL stating the results.
_KEYED = f"""(SELECT p.*, f.register, f.method_code, {dividend_number_sql('p.divno')} AS dividend_no
  FROM register_payments p LEFT JOIN payment_files f USING (file_id))"""
_MATCHED = """EXISTS (SELECT 1 FROM register_ledger l
  WHERE l.register = k.register AND l.shareholder_no = k.sno AND l.dividend_no = k.dividend_no)"""

RECONCILE_REGISTERS_SQL = f"""
WITH per_file AS (SELECT register, sno, dividend_no, file_id, any_value(method_code) AS method_code, max(pay_date) AS pay_date
  FROM {_KEYED} GROUP BY ALL),
last AS (SELECT * FROM per_file WHERE sno IS NOT NULL AND dividend_no IS NOT NULL AND register IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY register, sno, dividend_no ORDER BY file_id DESC) = 1)
SELECT l.register, l.dividend_no, l.shareholder_no,
       CASE WHEN u.file_id IS NULL THEN l.payment_date ELSE u.pay_date END AS payment_date,
       CASE WHEN u.file_id IS NULL OR l.register = 'savana_tea' THEN l.method_code ELSE u.method_code END AS method_code,
       CASE WHEN u.file_id IS NULL THEN l.paid ELSE 1 END AS paid, l.shares, l.amount
FROM register_ledger l LEFT JOIN last u
  ON u.register = l.register AND u.sno = l.shareholder_no AND u.dividend_no = l.dividend_no"""

EXCEPTION_WORKBOOKS_SQL = f"""
SELECT 'DIVS_NOT_UPDATED_' || CASE WHEN register IS NULL THEN 'unknown' ELSE regexp_replace(register || '_' ||
         coalesce((SELECT min(description) FROM payment_methods m WHERE m.code = k.method_code), k.method_code::VARCHAR),
         '[<>:"/\\\\|?*]', '_', 'g') END || '.xlsx' AS workbook,
       payment_row, file_id, sno, nullif(divno, '') AS divno, pay_date, nullif(holder_name, '') AS holder_name, amount,
       nullif(bank_ref, '') AS bank_ref
FROM {_KEYED} k WHERE NOT {_MATCHED}"""

LIKELY_HOLDERS_SQL = f"""
WITH named AS (SELECT *, lower(trim(regexp_replace(holder_name, '\\s+', ' ', 'g'))) AS name, {_MATCHED} AS matched FROM {_KEYED} k),
known AS (SELECT DISTINCT register, sno, name FROM named WHERE matched AND name <> ''),
close AS (SELECT n.payment_row, n.register, n.dividend_no, n.amount, h.sno AS shareholder_no,
    min(levenshtein(n.name, h.name)) AS distance
  FROM named n JOIN known h ON n.register = h.register AND levenshtein(n.name, h.name) <= 2
  WHERE NOT n.matched AND n.name <> '' GROUP BY ALL),
judged AS (SELECT payment_row, shareholder_no, distance, EXISTS (SELECT 1 FROM register_ledger l WHERE l.register = c.register
    AND l.shareholder_no = c.shareholder_no AND l.dividend_no = c.dividend_no AND l.amount = c.amount) AS same_amount FROM close c)
SELECT *, row_number() OVER (PARTITION BY payment_row ORDER BY distance, same_amount DESC, shareholder_no) AS rank FROM judged"""
