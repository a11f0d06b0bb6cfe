"""Dividend payment reconciliation and the ledger reports around it.

A payment file is staged (see ``plans.staging``), matched against the sharded
dividend ledger, and then applied: matched ledger rows are marked paid, matched
staging rows are marked matched, and what is left becomes an exception report.
``reconcile_payments`` builds every output lazily; ``commit_reconciliation``
writes them in a safe order (preview first, then the ledger shards that change,
then staging), and a failed commit can simply be run again: applying the same
staging to its own result gives the same rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from regdesk.functions.dividends import NO_SHARD, dividend_number, routing_problem
from regdesk.operators import matching
from regdesk.operators.joins import broadcast_if_small
from regdesk.sinks.tables import replace_partitions, replace_table, store_for_joins
from regdesk.sinks.workbooks import file_title, write_workbooks
from regdesk.sources.tables import DIVIDEND_LEDGER, PAYMENT_METHODS, PAYMENT_STAGING, read_table

# Method code the registered reconciliation jobs apply.
DEFAULT_METHOD_CODE = 4
# Search text of the registered payment-method listing.
DEFAULT_METHOD_SEARCH = "eft"
UPDATED = "updated"
MISSING = "missing"
TOTAL = "total"
UNKNOWN_METHOD = "unknown"
# Most payment methods the lookup joins broadcast; a larger list is shuffled.
MAX_BROADCAST_METHODS = 100_000


def _ledger_dividends(ledger: DataFrame) -> DataFrame:
    """Distinct ``dividend_no`` of the ledger, flagged as present."""
    return ledger.select("dividend_no").distinct().withColumn("_has_shard", F.lit(True))


def payment_preview(ledger: DataFrame, staging: DataFrame) -> DataFrame:
    """Dry-run preview: each staged row once per matching ledger row as Matched, or once as Unmatched."""
    return matching.preview(ledger, staging)


def matched_payments(ledger: DataFrame, staging: DataFrame) -> DataFrame:
    """Staged rows that find their holder and dividend in the ledger, once per matching ledger row."""
    return matching.matched_rows(ledger, staging)


def unmatched_payments(ledger: DataFrame, staging: DataFrame) -> DataFrame:
    """Staged rows with no ledger row for their holder and dividend, keyless rows included."""
    return matching.unmatched_rows(ledger, staging)


def match_counts(preview: DataFrame) -> DataFrame:
    """Preview rows per status; both statuses are always present."""
    counts = preview.agg(*[F.count(F.when(F.col("match_status") == s, 1)).alias(s)
                           for s in (matching.MATCHED, matching.UNMATCHED)])
    pairs = F.array(*[F.struct(F.lit(s).alias("match_status"), F.col(s).alias("rows"))
                      for s in (matching.MATCHED, matching.UNMATCHED)])
    return counts.select(F.inline(pairs))


def mark_matched(ledger: DataFrame, staging: DataFrame) -> DataFrame:
    """Staging with ``matched = 1`` on every row that matches the ledger; other rows keep their value."""
    return matching.mark_matched(ledger, staging)


def pending_payments(marked_staging: DataFrame) -> DataFrame:
    """Exception report: staging rows whose ``matched`` is still NULL after marking."""
    return marked_staging.where(F.col("matched").isNull())


def pending_by_batch(marked_staging: DataFrame) -> DataFrame:
    """Exception counts and amounts per payment file, after marking."""
    return (pending_payments(marked_staging).groupBy("batch_file")
            .agg(F.count(F.lit(1)).alias("pending_rows"),
                 F.sum("amount").cast("decimal(28,2)").alias("pending_amount")))


def apply_payments(ledger: DataFrame, staging: DataFrame, method_code: int | None = DEFAULT_METHOD_CODE,
                   profile: str = "full", duplicates: str = "latest") -> DataFrame:
    """The ledger after applying the staged payments (see ``operators.matching.apply_payments``)."""
    return matching.apply_payments(ledger, staging, method_code, profile, duplicates)


def staged_dividends(staging: DataFrame) -> DataFrame:
    """Distinct dividend numbers a payment file names."""
    return matching.staged_dividends(matching.with_dividend_no(staging))


def staged_ledger_keys(ledger: DataFrame, staging: DataFrame) -> DataFrame:
    """Key columns of the ledger shards that staging names, read as one set."""
    keyed = matching.with_dividend_no(staging)
    known = keyed.join(_ledger_dividends(ledger), "dividend_no", "left_semi")
    return matching.staged_ledger_rows(ledger, known).select("shard_no", "shareholder_no", "dividend_no")


def check_shards(ledger: DataFrame, staging: DataFrame) -> DataFrame:
    """Staged dividend numbers, their staging rows and whether a shard exists."""
    keyed = matching.with_dividend_no(staging).where(F.col("dividend_no").isNotNull())
    per_number = keyed.groupBy("dividend_no").agg(F.count(F.lit(1)).alias("staging_rows"))
    return (per_number.join(_ledger_dividends(ledger), "dividend_no", "left")
            .select("dividend_no", F.coalesce("_has_shard", F.lit(False)).alias("has_shard"),
                    "staging_rows"))


def ledger_dividend_list(ledger: DataFrame, limit: int = matching.MAX_LITERAL_SHARDS) -> list[int] | None:
    """The ledger's dividend numbers as a driver-side list when there are at
    most ``limit`` (one per dividend ever declared), else ``None``."""
    rows = ledger.select("dividend_no").distinct().limit(limit + 1).collect()
    return None if len(rows) > limit else sorted(r[0] for r in rows if r[0] is not None)


def route_dividend_shard(ledger: DataFrame, staging: DataFrame) -> DataFrame:
    """Each staging row's shard, or why it cannot be routed.

    A payment file usually pays one dividend, so nearly all its rows share one
    dividend number; a join on that number would put them all in one task. The
    ledger's short list of dividend numbers is therefore a literal ``IN`` test
    on every row, with a size-checked broadcast join only beyond the list limit.
    """
    parsed = staging.select("staging_row", F.trim("divno").alias("divno"),
                            routing_problem("divno").alias("_problem"),
                            dividend_number("divno").alias("dividend_no"))
    known = ledger_dividend_list(ledger)
    if known is not None:
        routed = parsed.withColumn("_has_shard", F.when(F.col("dividend_no").isin(known), F.lit(True)))
    else:
        routed = parsed.join(broadcast_if_small(_ledger_dividends(ledger), 10 * matching.MAX_LITERAL_SHARDS),
                             "dividend_no", "left")
    reason = F.coalesce(F.col("_problem"), F.when(F.col("_has_shard").isNull(), F.lit(NO_SHARD)))
    return routed.select("staging_row", "divno",
                         F.when(reason.isNull(), F.col("dividend_no")).alias("shard_no"),
                         reason.alias("reject_reason"))


def update_summary(ledger: DataFrame, staging: DataFrame) -> DataFrame:
    """Ledger rows a reconciliation updates per staged shard, shards reported
    missing, and a total row (``shard_no`` NULL)."""
    keyed = matching.with_dividend_no(staging)
    return _summary(matching.ledger_hits(ledger, keyed), ledger, keyed)


def _summary(paid: DataFrame, ledger: DataFrame, keyed: DataFrame) -> DataFrame:
    """The update summary, given the ledger rows ``paid`` that payments match."""
    updated = (matching.staged_ledger_rows(paid, keyed)
               .groupBy(F.col("shard_no").alias("dividend_no"))
               .agg(F.count(F.lit(1)).alias("_rows")))
    per_shard = (matching.staged_dividends(keyed)
                 .join(_ledger_dividends(ledger), "dividend_no", "left")
                 .join(updated, "dividend_no", "left")
                 .select(F.col("dividend_no").alias("shard_no"),
                         F.when(F.col("_has_shard"), F.lit(UPDATED)).otherwise(F.lit(MISSING)).alias("outcome"),
                         F.when(F.col("_has_shard"), F.coalesce("_rows", F.lit(0))).otherwise(F.lit(0))
                         .cast("bigint").alias("rows_updated")))
    # One rollup over the per-shard rows gives them and the total in one pass;
    # a zero total row is added so that the total exists even when staging
    # names no dividend at all (a rollup of no rows has no rows).
    total = F.grouping("shard_no") == 1
    rolled = (per_shard.rollup("shard_no")
              .agg(F.when(total, F.lit(TOTAL)).otherwise(F.max("outcome")).alias("outcome"),
                   F.sum("rows_updated").cast("bigint").alias("rows_updated")))
    zero = keyed.sparkSession.createDataFrame([(None, TOTAL, 0)], rolled.schema)
    return (rolled.unionByName(zero).groupBy("shard_no", "outcome")
            .agg(F.sum("rows_updated").cast("bigint").alias("rows_updated")))


def payment_file_summary(ledger: DataFrame, staging: DataFrame) -> DataFrame:
    """Per staged payment file, what a confirmation would act on: rows, amount,
    rows that match the ledger, rows that cannot (no holder or no readable
    dividend number), other unmatched rows, and distinct holders."""
    keyed = matching.with_dividend_no(staging)
    rows = matching.with_ledger_rows(ledger, keyed)
    keyless = F.col("sno").isNull() | F.col("dividend_no").isNull()
    return (rows.groupBy("batch_file")
            .agg(F.count(F.lit(1)).alias("staged_rows"),
                 F.sum("amount").cast("decimal(28,2)").alias("staged_amount"),
                 F.count(F.when(F.col("ledger_rows").isNotNull(), 1)).alias("matched_rows"),
                 F.count(F.when(keyless, 1)).alias("keyless_rows"),
                 F.count(F.when(F.col("ledger_rows").isNull() & ~keyless, 1)).alias("unmatched_rows"),
                 F.countDistinct("sno").alias("holders")))


def duplicate_staging_keys(staging: DataFrame) -> DataFrame:
    """(holder, dividend) pairs staged more than once, with their date spread."""
    keyed = matching.with_dividend_no(staging)
    return (keyed.where(F.col("sno").isNotNull() & F.col("dividend_no").isNotNull())
            .groupBy("sno", "dividend_no")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("pay_date").alias("first_date"),
                 F.max("pay_date").alias("last_date"), F.countDistinct("pay_date").alias("dates"))
            .where(F.col("rows") >= 2))


def method_labels(methods: DataFrame) -> DataFrame:
    """``(code, description)`` lookup, broadcast when its size is checked small."""
    return broadcast_if_small(methods.select("code", "description"), MAX_BROADCAST_METHODS)


def resolve_payment_method(ledger: DataFrame, methods: DataFrame) -> DataFrame:
    """Each method code used in the ledger with its description, or the code
    itself as text when unlisted, and its paid rows."""
    used = (ledger.where(F.col("method_code").isNotNull())
            .groupBy("method_code")
            .agg(F.count(F.when(F.col("paid") == 1, 1)).alias("paid_rows")))
    labels = method_labels(methods)
    joined = used.join(labels, used["method_code"] == labels["code"], "left")
    return joined.select("method_code",
                         F.coalesce("description", F.col("method_code").cast("string")).alias("description"),
                         "paid_rows")


def canonical_payment_methods(methods: DataFrame) -> DataFrame:
    """The lowest code of each distinct description (exact text)."""
    return (methods.where(F.col("description").isNotNull())
            .groupBy("description").agg(F.min("code").alias("code")))


def list_payment_methods(methods: DataFrame, search: str | None = DEFAULT_METHOD_SEARCH) -> DataFrame:
    """Methods whose description contains ``search`` (case ignored), numbered
    in description order (case ignored), then by code."""
    from pyspark.sql import Window

    rows = methods if search is None else methods.where(
        F.lower("description").contains(search.lower()))
    order = Window.orderBy(F.lower("description"), F.col("code"))
    return rows.select(F.row_number().over(order).cast("int").alias("position"), "code", "description")


def unpaid_dividends(ledger: DataFrame) -> DataFrame:
    """Per dividend: unpaid ledger rows, distinct unpaid holders and the unpaid amount."""
    unpaid = F.col("paid") == 0
    return (ledger.groupBy("dividend_no")
            .agg(F.count(F.when(unpaid, 1)).alias("unpaid_rows"),
                 F.countDistinct(F.when(unpaid, F.col("shareholder_no"))).alias("unpaid_holders"),
                 F.coalesce(F.sum(F.when(unpaid, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("unpaid_amount")))


def payments_by_method_month(ledger: DataFrame, methods: DataFrame) -> DataFrame:
    """Payments made per month and method, codes labelled by description."""
    paid = ledger.where((F.col("paid") == 1) & F.col("payment_date").isNotNull())
    per_code = (paid.groupBy(F.trunc("payment_date", "month").alias("month"), "method_code")
                .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount")))
    labels = method_labels(methods)
    labelled = per_code.join(labels, per_code["method_code"] == labels["code"], "left").select(
        "month",
        F.when(F.col("method_code").isNull(), F.lit(UNKNOWN_METHOD))
        .otherwise(F.coalesce("description", F.col("method_code").cast("string"))).alias("method"),
        "payments", "amount")
    return (labelled.groupBy("month", "method")
            .agg(F.sum("payments").alias("payments"),
                 F.sum("amount").cast("decimal(28,2)").alias("amount")))


def holder_statement(ledger: DataFrame, methods: DataFrame) -> DataFrame:
    """A holder's statement, one row per (shareholder, dividend) over distinct
    ledger rows: shares and amount entitled, whether any row is paid, the
    latest payment date and the method of that latest payment, labelled by
    its description (the code as text when unlisted, ``unknown`` when none),
    so the desk answers a holder from one lookup."""
    per_dividend = (ledger.distinct()
                    .groupBy("shareholder_no", "dividend_no")
                    .agg(F.sum("shares").alias("shares"),
                         F.sum("amount").cast("decimal(28,2)").alias("amount"),
                         F.max("paid").alias("paid"),
                         F.max("payment_date").alias("last_payment"),
                         F.max(F.struct("payment_date", "method_code")).alias("_latest")))
    labels = method_labels(methods)
    code = F.col("_latest.method_code")
    joined = per_dividend.join(labels, code == labels["code"], "left")
    return joined.select(
        "shareholder_no", "dividend_no", "shares", "amount", "paid", "last_payment",
        F.when(code.isNull(), F.lit(UNKNOWN_METHOD))
        .otherwise(F.coalesce("description", code.cast("string"))).alias("method"))


def holder_outstanding(ledger: DataFrame) -> DataFrame:
    """Per shareholder: dividends entitled, paid and unpaid amount owed, over
    distinct ledger rows. Aggregated per (holder, dividend) first, then per
    holder, so no step keeps more than one row per key and task."""
    per_dividend = (ledger.distinct()
                    .groupBy("shareholder_no", "dividend_no")
                    .agg(F.max((F.col("paid") == 1).cast("int")).alias("_paid"),
                         F.sum(F.when(F.col("paid") == 0, F.col("amount"))).alias("_unpaid"),
                         F.max("payment_date").alias("_last")))
    return (per_dividend.groupBy("shareholder_no")
            .agg(F.count(F.lit(1)).alias("entitled"),
                 F.count(F.when(F.col("_paid") == 1, 1)).alias("paid_dividends"),
                 F.coalesce(F.sum("_unpaid"), F.lit(0)).cast("decimal(28,2)").alias("unpaid_amount"),
                 F.max("_last").alias("last_payment")))


# Column of the new ledger that says which rows this run paid.
PAID_NOW = "_paid_now"


@dataclass
class Reconciliation:
    """Every output of one reconciliation run, as lazy DataFrames."""

    preview: DataFrame
    ledger: DataFrame
    staging: DataFrame
    summary: DataFrame
    exceptions: DataFrame
    missing_shards: DataFrame
    source_ledger: DataFrame
    marked_ledger: DataFrame


def reconcile_payments(ledger: DataFrame, staging: DataFrame, method_code: int | None = DEFAULT_METHOD_CODE,
                       profile: str = "full", duplicates: str = "latest") -> Reconciliation:
    """Preview, new ledger, marked staging, per-shard summary, exception report
    and the staged dividend numbers that have no shard. A staged number without
    a shard matches nothing; it is reported, never fatal."""
    marked = mark_matched(ledger, staging)
    new_ledger = matching.apply_payments(ledger, staging, method_code, profile, duplicates, PAID_NOW)
    return Reconciliation(
        preview=payment_preview(ledger, staging),
        ledger=new_ledger.drop(PAID_NOW),
        staging=marked,
        summary=update_summary(ledger, staging),
        exceptions=pending_payments(marked),
        missing_shards=check_shards(ledger, staging).where(~F.col("has_shard")),
        source_ledger=ledger,
        marked_ledger=new_ledger,
    )


def store_ledger(ledger: DataFrame, table: str, buckets: int, path: str | None = None) -> DataFrame:
    """Keep the ledger as a catalog table that previews and updates join without shuffling it,
    also when a payment file is too large to be sent to every task."""
    return store_for_joins(ledger, table, ["shareholder_no", "dividend_no"], buckets, path)


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DIVIDEND_LEDGER)


def _staging(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PAYMENT_STAGING)


def _methods(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PAYMENT_METHODS)


def reconcile_payments_from(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile_payments(_ledger(spark, folder), _staging(spark, folder), DEFAULT_METHOD_CODE).ledger


def apply_payments_from(spark: SparkSession, folder: str) -> DataFrame:
    return apply_payments(_ledger(spark, folder), _staging(spark, folder), DEFAULT_METHOD_CODE, "full")


def apply_payments_keep_method_from(spark: SparkSession, folder: str) -> DataFrame:
    return apply_payments(_ledger(spark, folder), _staging(spark, folder), None, "keep_method")


def apply_payments_keep_paid_from(spark: SparkSession, folder: str) -> DataFrame:
    return apply_payments(_ledger(spark, folder), _staging(spark, folder), DEFAULT_METHOD_CODE, "keep_paid")


def payment_preview_from(spark: SparkSession, folder: str) -> DataFrame:
    return payment_preview(_ledger(spark, folder), _staging(spark, folder))


def matched_payments_from(spark: SparkSession, folder: str) -> DataFrame:
    return matched_payments(_ledger(spark, folder), _staging(spark, folder))


def unmatched_payments_from(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_payments(_ledger(spark, folder), _staging(spark, folder))


def match_counts_from(spark: SparkSession, folder: str) -> DataFrame:
    return match_counts(payment_preview(_ledger(spark, folder), _staging(spark, folder)))


def mark_matched_from(spark: SparkSession, folder: str) -> DataFrame:
    return mark_matched(_ledger(spark, folder), _staging(spark, folder))


def pending_payments_from(spark: SparkSession, folder: str) -> DataFrame:
    return pending_payments(mark_matched(_ledger(spark, folder), _staging(spark, folder)))


def pending_by_batch_from(spark: SparkSession, folder: str) -> DataFrame:
    return pending_by_batch(mark_matched(_ledger(spark, folder), _staging(spark, folder)))


def check_shards_from(spark: SparkSession, folder: str) -> DataFrame:
    return check_shards(_ledger(spark, folder), _staging(spark, folder))


def route_dividend_shard_from(spark: SparkSession, folder: str) -> DataFrame:
    return route_dividend_shard(_ledger(spark, folder), _staging(spark, folder))


def staged_dividends_from(spark: SparkSession, folder: str) -> DataFrame:
    return staged_dividends(_staging(spark, folder))


def staged_ledger_keys_from(spark: SparkSession, folder: str) -> DataFrame:
    return staged_ledger_keys(_ledger(spark, folder), _staging(spark, folder))


def update_summary_from(spark: SparkSession, folder: str) -> DataFrame:
    return update_summary(_ledger(spark, folder), _staging(spark, folder))


def payment_file_summary_from(spark: SparkSession, folder: str) -> DataFrame:
    return payment_file_summary(_ledger(spark, folder), _staging(spark, folder))


def duplicate_staging_keys_from(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_staging_keys(_staging(spark, folder))


def resolve_payment_method_from(spark: SparkSession, folder: str) -> DataFrame:
    return resolve_payment_method(_ledger(spark, folder), _methods(spark, folder))


def canonical_payment_methods_from(spark: SparkSession, folder: str) -> DataFrame:
    return canonical_payment_methods(_methods(spark, folder))


def list_payment_methods_from(spark: SparkSession, folder: str) -> DataFrame:
    return list_payment_methods(_methods(spark, folder), DEFAULT_METHOD_SEARCH)


def unpaid_dividends_from(spark: SparkSession, folder: str) -> DataFrame:
    return unpaid_dividends(_ledger(spark, folder))


def payments_by_method_month_from(spark: SparkSession, folder: str) -> DataFrame:
    return payments_by_method_month(_ledger(spark, folder), _methods(spark, folder))


def holder_statement_from(spark: SparkSession, folder: str) -> DataFrame:
    return holder_statement(_ledger(spark, folder), _methods(spark, folder))


def holder_outstanding_from(spark: SparkSession, folder: str) -> DataFrame:
    return holder_outstanding(_ledger(spark, folder))


class UnfinishedCommitError(RuntimeError):
    """An earlier commit stopped while it was publishing other payments."""


COMMITS = "attempt string, payments string, ledger_changes boolean, done boolean"


def _unfinished_commit(spark: SparkSession, work_dir: str) -> Row | None:
    """The commit that began to publish from ``work_dir`` and did not end, if any."""
    try:
        steps = spark.read.schema(COMMITS).parquet(f"{work_dir}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return steps.groupBy("attempt", "payments", "ledger_changes").agg(F.max("done").alias("done")).where("not done").first()


def _note_commit(spark: SparkSession, work_dir: str, commit: tuple, done: bool) -> None:
    spark.createDataFrame([(*commit, done)], COMMITS).coalesce(1).write.mode("append").parquet(f"{work_dir}/commits")


def _publish(spark: SparkSession, work_dir: str, commit: tuple, ledger_path: str, staging_path: str) -> None:
    attempt, _, ledger_changes = commit
    if ledger_changes:
        replace_partitions(spark.read.parquet(f"{work_dir}/{attempt}/ledger").drop(PAID_NOW), ledger_path, ["shard_no"])
    replace_table(spark.read.parquet(f"{work_dir}/{attempt}/staging"), staging_path)
    _note_commit(spark, work_dir, commit, done=True)


def finish_commit(spark: SparkSession, ledger_path: str, staging_path: str, work_dir: str) -> bool:
    """Finish a commit that stopped while publishing, from its staged copies; False if there is none.

    Works even when the stop left the ledger or the staging table unreadable.
    """
    left = _unfinished_commit(spark, work_dir)
    if left:
        _publish(spark, work_dir, tuple(left)[:3], ledger_path, staging_path)
    return left is not None


def commit_reconciliation(run: Reconciliation, ledger_path: str, staging_path: str, report_dir: str,
                          work_dir: str, register: str = "register", method_label: str = "method",
                          dry_run: bool = False) -> None:
    """Write a reconciliation in a repeatable order.

    1. The preview (a workbook per payment file with Matched, Unmatched and All sheets)
       goes out first.
    2. With ``dry_run`` nothing else is written.
    3. The marked staging table, and the new rows of the ledger shards that change,
       are staged in a new folder under ``work_dir``. The update summary, the
       exception report (named by register and method) and the staged dividend
       numbers without a shard are taken from these copies, so payments are
       matched once for each copy and the ledger is not read again for the reports.
    4. The staged shards replace only their own partitions of the ledger
       (partitioned by ``shard_no``); shards holding no row of a staged dividend
       number are never rewritten. Then the staged copy replaces staging.

    No table is overwritten while it is being read. Use one ``work_dir`` for a
    ledger. A commit that stopped before step 4 is simply run again. One that
    stopped within it is finished from its staged copies when the same payments are
    committed again, or by :func:`finish_commit`; until then other payments are
    refused with :class:`UnfinishedCommitError`.
    """
    spark = run.preview.sparkSession
    write_workbooks(run.preview, f"{report_dir}/preview/{register}", file_title("batch_file"), matching.preview_sheets(),
                    ["staging_row"])
    if dry_run:
        return
    attempt = uuid.uuid4().hex
    staged = f"{work_dir}/{attempt}"
    run.staging.write.parquet(f"{staged}/staging")
    staging = spark.read.schema(run.staging.schema).parquet(f"{staged}/staging")
    marks = staging.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*staging.columns))).first()
    payments = f"{marks[0]}-{marks[1]}"
    if left := _unfinished_commit(spark, work_dir):
        if left.payments != payments:
            raise UnfinishedCommitError(f"finish the commit {left.attempt} in {work_dir} first")
        _publish(spark, work_dir, tuple(left)[:3], ledger_path, staging_path)
        return
    keyed = matching.with_dividend_no(staging)
    touched, _ = matching.split_by_staged_dividends(run.source_ledger, keyed)
    holding = touched.select("shard_no").distinct()
    rows = holding.limit(matching.MAX_LITERAL_SHARDS + 1).collect()
    ledger = spark.createDataFrame([], run.marked_ledger.schema)
    if rows:
        if len(rows) <= matching.MAX_LITERAL_SHARDS:
            changed = run.marked_ledger.where(F.col("shard_no").isin([r["shard_no"] for r in rows]))
        else:
            changed = run.marked_ledger.join(holding, "shard_no", "left_semi")
        changed.write.partitionBy("shard_no").parquet(f"{staged}/ledger")
        ledger = spark.read.schema(changed.schema).parquet(f"{staged}/ledger")
    replace_table(_summary(ledger.where(PAID_NOW), ledger, keyed), f"{report_dir}/summary")
    replace_table(check_shards(ledger, staging).where(~F.col("has_shard")), f"{report_dir}/missing_shards")
    (pending_payments(staging).write.mode("overwrite").option("header", True)
     .csv(f"{report_dir}/exceptions/{register}_{method_label}"))
    commit = (attempt, payments, bool(rows))
    _note_commit(spark, work_dir, commit, done=False)
    _publish(spark, work_dir, commit, ledger_path, staging_path)


# DuckDB SQL stating the results of the reconciliation jobs, over ledger, staging and methods.
def _reconcile_sql() -> dict[str, str]:
    from regdesk.functions.sql import dividend_number_sql

    staging_cols = ", ".join("s." + c for c in (
        "staging_row", "sno", "divno", "pay_date", "matched", "holder_name", "amount", "bank_ref", "batch_file"))
    s = f"(SELECT *, {dividend_number_sql()} AS dividend_no FROM payment_staging)"
    hit = ("EXISTS (SELECT 1 FROM dividend_ledger l WHERE l.shareholder_no = s.sno "
           "AND l.dividend_no = s.dividend_no)")
    preview = f"""(
SELECT {staging_cols}, s.dividend_no, 'Matched' AS match_status
FROM {s} s JOIN dividend_ledger l ON l.shareholder_no = s.sno AND l.dividend_no = s.dividend_no
UNION ALL
SELECT {staging_cols}, s.dividend_no, 'Unmatched' FROM {s} s WHERE NOT {hit})"""
    marked = f"""(
SELECT staging_row, sno, divno, pay_date, CASE WHEN {hit} THEN 1 ELSE matched END AS matched,
       holder_name, amount, bank_ref, batch_file FROM {s} s)"""
    updates = (f"(SELECT sno, dividend_no, max(pay_date) AS d FROM {s} "
               f"WHERE sno IS NOT NULL AND dividend_no IS NOT NULL GROUP BY sno, dividend_no)")

    def apply(date: bool, method: bool, paid: bool) -> str:
        h = "u.sno IS NOT NULL"
        return f"""
SELECT l.shard_no, l.shareholder_no, l.dividend_no,
       {f'CASE WHEN {h} THEN u.d ELSE l.payment_date END' if date else 'l.payment_date'} AS payment_date,
       {f'CASE WHEN {h} THEN 4 ELSE l.method_code END' if method else 'l.method_code'} AS method_code,
       {f'CASE WHEN {h} THEN 1 ELSE l.paid END' if paid else 'l.paid'} AS paid, l.shares, l.amount
FROM dividend_ledger l LEFT JOIN {updates} u ON l.shareholder_no = u.sno AND l.dividend_no = u.dividend_no"""

    staged = f"(SELECT DISTINCT dividend_no FROM {s} WHERE dividend_no IS NOT NULL)"
    has_shard = "EXISTS (SELECT 1 FROM dividend_ledger l WHERE l.dividend_no = d.dividend_no)"
    hits = (f"(SELECT l.* FROM dividend_ledger l WHERE EXISTS (SELECT 1 FROM {s} s WHERE "
            f"s.sno = l.shareholder_no AND s.dividend_no = l.dividend_no))")
    t = "trim(divno, ' ')"
    label = "coalesce(m.description, CAST(x.method_code AS VARCHAR))"
    return {
        "payment_preview": f"SELECT * FROM {preview}",
        "matched_payments": f"SELECT * FROM {preview} WHERE match_status = 'Matched'",
        "unmatched_payments": f"SELECT * FROM {preview} WHERE match_status = 'Unmatched'",
        "match_counts": f"""
SELECT st AS match_status, (SELECT count(*) FROM {preview} p WHERE p.match_status = st) AS rows
FROM (VALUES ('Matched'), ('Unmatched')) v(st)""",
        "mark_matched": f"SELECT * FROM {marked}",
        "pending_payments": f"SELECT * FROM {marked} WHERE matched IS NULL",
        "pending_by_batch": f"""
SELECT batch_file, count(*) AS pending_rows, sum(amount) AS pending_amount
FROM {marked} WHERE matched IS NULL GROUP BY batch_file""",
        "apply_payments": apply(True, True, True),
        "apply_payments_keep_method": apply(True, False, True),
        "apply_payments_keep_paid": apply(True, True, False),
        "reconcile_payments": apply(True, True, True),
        "staged_dividends": f"SELECT * FROM {staged}",
        "staged_ledger_keys": f"""
SELECT shard_no, shareholder_no, dividend_no FROM dividend_ledger WHERE shard_no IN (SELECT dividend_no FROM {staged} d WHERE {has_shard})""",
        "check_shards": f"""
SELECT d.dividend_no, {has_shard} AS has_shard, count(*) AS staging_rows
FROM {s} d WHERE d.dividend_no IS NOT NULL GROUP BY d.dividend_no""",
        "route_dividend_shard": f"""
SELECT staging_row, {t} AS divno,
       CASE WHEN reason IS NULL THEN dividend_no END AS shard_no, reason AS reject_reason
FROM (SELECT staging_row, divno, dividend_no,
        CASE WHEN {t} IS NULL OR {t} = '' THEN 'missing'
             WHEN NOT regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN 'not a number'
             WHEN NOT regexp_full_match({t}, '[+-]?([0-9]+(\\.0*)?|\\.0+)') THEN 'not whole'
             WHEN NOT EXISTS (SELECT 1 FROM dividend_ledger l WHERE l.dividend_no = s.dividend_no) THEN 'no shard'
        END AS reason
      FROM {s} s)""",
        "update_summary": f"""
SELECT d.dividend_no AS shard_no, CASE WHEN {has_shard} THEN 'updated' ELSE 'missing' END AS outcome,
       (SELECT count(*) FROM {hits} h WHERE h.shard_no = d.dividend_no AND {has_shard}) AS rows_updated
FROM {staged} d
UNION ALL
SELECT NULL, 'total', (SELECT count(*) FROM {hits} h WHERE h.shard_no IN (SELECT dividend_no FROM {staged} d WHERE {has_shard}))""",
        "payment_file_summary": f"""
SELECT batch_file, count(*) AS staged_rows, sum(amount) AS staged_amount,
       count(*) FILTER (WHERE {hit}) AS matched_rows,
       count(*) FILTER (WHERE sno IS NULL OR dividend_no IS NULL) AS keyless_rows,
       count(*) FILTER (WHERE NOT {hit} AND sno IS NOT NULL AND dividend_no IS NOT NULL) AS unmatched_rows,
       count(DISTINCT sno) AS holders
FROM {s} s GROUP BY batch_file""",
        "duplicate_staging_keys": f"""
SELECT sno, dividend_no, count(*) AS rows, min(pay_date) AS first_date, max(pay_date) AS last_date,
       count(DISTINCT pay_date) AS dates
FROM {s} WHERE sno IS NOT NULL AND dividend_no IS NOT NULL GROUP BY sno, dividend_no HAVING count(*) >= 2""",
        "resolve_payment_method": f"""
SELECT x.method_code, {label} AS description, x.paid_rows
FROM (SELECT method_code, count(*) FILTER (WHERE paid = 1) AS paid_rows FROM dividend_ledger
      WHERE method_code IS NOT NULL GROUP BY method_code) x
LEFT JOIN payment_methods m ON m.code = x.method_code""",
        "canonical_payment_methods": """
SELECT description, min(code) AS code FROM payment_methods WHERE description IS NOT NULL GROUP BY description""",
        "list_payment_methods": """
SELECT CAST(row_number() OVER (ORDER BY lower(description), code) AS INTEGER) AS position, code, description
FROM payment_methods WHERE contains(lower(description), 'eft')""",
        "unpaid_dividends": """
SELECT dividend_no, count(*) FILTER (WHERE paid = 0) AS unpaid_rows,
       count(DISTINCT shareholder_no) FILTER (WHERE paid = 0) AS unpaid_holders,
       coalesce(sum(amount) FILTER (WHERE paid = 0), 0) AS unpaid_amount
FROM dividend_ledger GROUP BY dividend_no""",
        "payments_by_method_month": f"""
SELECT CAST(date_trunc('month', x.payment_date) AS DATE) AS month,
       CASE WHEN x.method_code IS NULL THEN 'unknown' ELSE {label} END AS method,
       count(*) AS payments, sum(x.amount) AS amount
FROM dividend_ledger x LEFT JOIN payment_methods m ON m.code = x.method_code
WHERE x.paid = 1 AND x.payment_date IS NOT NULL GROUP BY 1, 2""",
        "holder_statement": """
WITH d AS (SELECT *, max(payment_date) OVER (PARTITION BY shareholder_no, dividend_no) AS lp
           FROM (SELECT DISTINCT * FROM dividend_ledger)),
g AS (SELECT shareholder_no, dividend_no, sum(shares) AS shares, sum(amount) AS amount, max(paid) AS paid,
             max(payment_date) AS last_payment,
             CASE WHEN max(payment_date) IS NULL THEN max(method_code)
                  ELSE max(method_code) FILTER (WHERE payment_date = lp) END AS latest_code
      FROM d GROUP BY shareholder_no, dividend_no)
SELECT shareholder_no, dividend_no, shares, amount, paid, last_payment,
       CASE WHEN latest_code IS NULL THEN 'unknown'
            ELSE coalesce(m.description, CAST(latest_code AS VARCHAR)) END AS method
FROM g LEFT JOIN payment_methods m ON m.code = g.latest_code""",
        "holder_outstanding": """
SELECT shareholder_no, count(DISTINCT dividend_no) AS entitled,
       count(DISTINCT dividend_no) FILTER (WHERE paid = 1) AS paid_dividends,
       coalesce(sum(amount) FILTER (WHERE paid = 0), 0) AS unpaid_amount, max(payment_date) AS last_payment
FROM (SELECT DISTINCT * FROM dividend_ledger) GROUP BY shareholder_no""",
    }


RECONCILE_SQL = _reconcile_sql()
PAYMENT_PREVIEW_SQL = RECONCILE_SQL["payment_preview"]
MATCHED_PAYMENTS_SQL = RECONCILE_SQL["matched_payments"]
UNMATCHED_PAYMENTS_SQL = RECONCILE_SQL["unmatched_payments"]
MATCH_COUNTS_SQL = RECONCILE_SQL["match_counts"]
MARK_MATCHED_SQL = RECONCILE_SQL["mark_matched"]
PENDING_PAYMENTS_SQL = RECONCILE_SQL["pending_payments"]
PENDING_BY_BATCH_SQL = RECONCILE_SQL["pending_by_batch"]
APPLY_PAYMENTS_SQL = RECONCILE_SQL["apply_payments"]
APPLY_PAYMENTS_KEEP_METHOD_SQL = RECONCILE_SQL["apply_payments_keep_method"]
APPLY_PAYMENTS_KEEP_PAID_SQL = RECONCILE_SQL["apply_payments_keep_paid"]
RECONCILE_PAYMENTS_SQL = RECONCILE_SQL["reconcile_payments"]
STAGED_DIVIDENDS_SQL = RECONCILE_SQL["staged_dividends"]
STAGED_LEDGER_KEYS_SQL = RECONCILE_SQL["staged_ledger_keys"]
CHECK_SHARDS_SQL = RECONCILE_SQL["check_shards"]
ROUTE_DIVIDEND_SHARD_SQL = RECONCILE_SQL["route_dividend_shard"]
UPDATE_SUMMARY_SQL = RECONCILE_SQL["update_summary"]
DUPLICATE_STAGING_KEYS_SQL = RECONCILE_SQL["duplicate_staging_keys"]
PAYMENT_FILE_SUMMARY_SQL = RECONCILE_SQL["payment_file_summary"]
RESOLVE_PAYMENT_METHOD_SQL = RECONCILE_SQL["resolve_payment_method"]
CANONICAL_PAYMENT_METHODS_SQL = RECONCILE_SQL["canonical_payment_methods"]
LIST_PAYMENT_METHODS_SQL = RECONCILE_SQL["list_payment_methods"]
UNPAID_DIVIDENDS_SQL = RECONCILE_SQL["unpaid_dividends"]
PAYMENTS_BY_METHOD_MONTH_SQL = RECONCILE_SQL["payments_by_method_month"]
HOLDER_OUTSTANDING_SQL = RECONCILE_SQL["holder_outstanding"]
HOLDER_STATEMENT_SQL = RECONCILE_SQL["holder_statement"]
