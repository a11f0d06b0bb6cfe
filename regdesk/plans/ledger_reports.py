"""Reports that check the dividend ledger and the payments staged for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regdesk.functions.sql import dividend_number_sql
from regdesk.operators.joins import broadcast_if_small
from regdesk.operators.matching import split_by_staged_dividends, with_dividend_no
from regdesk.plans.reconcile import MAX_BROADCAST_METHODS
from regdesk.sources.tables import DIVIDEND_LEDGER, PAYMENT_METHODS, PAYMENT_STAGING, read_table

# Stands for the month of a payment without a date, which counts before all others.
UNDATED = "0001-01-01"


def dividend_payout_progress(ledger: DataFrame) -> DataFrame:
    """Per dividend and month of payment: holders and amount paid in it, paid so
    far, and still unpaid after it. Paid rows without a date come first, in a row
    with a NULL month that every dividend has. Repeated ledger rows count once.

    A holder's rows of a dividend are first summed by month, so that distinct
    holders can be counted by adding: a holder joins the paid ones in the first
    month paid, and leaves the unpaid ones in the last, if nothing is left open.
    The window runs over a dividend's months.
    """
    undated = F.lit(UNDATED).cast("date")
    month = F.when(F.col("paid") == 1, F.coalesce(F.trunc("payment_date", "month"), undated))
    key = ["dividend_no", "shareholder_no"]
    holders = (ledger.distinct().groupBy(*key, month.alias("month")).agg(F.sum("amount").alias("amount"))
               .groupBy(*key).agg(
                   F.collect_list(F.struct("month", "amount", F.lit(0).alias("holders"))).alias("parts"),
                   F.min("month").alias("first"),
                   F.when(F.count("month") == F.count(F.lit(1)), F.max("month")).alias("settled")))
    # One more part counts the holder, and gives every dividend its undated row.
    whole = F.array(F.struct(F.lit(None).cast("date").alias("month"), F.lit(None).cast("decimal(28,2)").alias("amount"),
                             F.lit(1).alias("holders")))
    parts = holders.select("dividend_no", "first", "settled", F.explode(F.concat("parts", whole)).alias("p"))
    paid = F.col("p.month").isNotNull()
    count = lambda condition: F.count(F.when(condition, 1))
    months = parts.groupBy("dividend_no", F.coalesce("p.month", undated).alias("month")).agg(
        count(paid).alias("holders_paid"), F.sum(F.when(paid, F.col("p.amount"))).alias("amount_paid"),
        count(F.col("p.month") == F.col("first")).alias("joined"), count(F.col("p.month") == F.col("settled")).alias("left"),
        F.sum("p.holders").alias("holders"), F.sum("p.amount").alias("amount"))
    whole_dividend = Window.partitionBy("dividend_no")
    so_far = whole_dividend.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    money = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(28,2)")
    to_date = money(F.sum("amount_paid").over(so_far))
    return months.select(
        "dividend_no", F.when(F.col("month") != undated, F.col("month")).alias("month"),
        "holders_paid", money(F.col("amount_paid")).alias("amount_paid"),
        F.sum("joined").over(so_far).alias("holders_to_date"), to_date.alias("amount_to_date"),
        (F.sum("holders").over(whole_dividend) - F.sum("left").over(so_far)).alias("holders_unpaid"),
        money(money(F.sum("amount").over(whole_dividend)) - to_date).alias("amount_unpaid"))


def double_payment_report(ledger: DataFrame, staging: DataFrame) -> DataFrame:
    """Staged payments that would pay a holder's dividend a second time: the
    ledger shows it paid (``already paid``, with the latest date), or another
    staged row pays it (``staged twice``: one applied before, or of a lower
    ``staging_row``). Rows applied before (``matched = 1``) are not reported.

    Both sides are reduced to one row per holder and dividend before they meet.
    """
    keyed = with_dividend_no(staging).where("sno is not null and dividend_no is not null")
    held, _ = split_by_staged_dividends(ledger, keyed)
    key = ["sno", "dividend_no"]
    paid = (held.where(F.col("paid") == 1).groupBy(F.col("shareholder_no").alias("sno"), "dividend_no")
            .agg(F.max("payment_date").alias("paid_on"), F.lit(True).alias("in_ledger")))
    staged = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"), F.min("staging_row").alias("first_row"),
                                     F.coalesce(F.bool_or(F.col("matched") == 1), F.lit(False)).alias("applied"))
    doubtful = staged.join(paid, key, "left").where("in_ledger or rows > 1").drop("rows")
    reason = F.when(F.col("in_ledger"), F.lit("already paid")).when(
        F.col("applied") | (F.col("first_row") < F.col("staging_row")), F.lit("staged twice"))
    return (keyed.where("matched is null or matched <> 1").join(doubtful, key).withColumn("reason", reason)
            .where("reason is not null")
            .select("staging_row", "sno", "dividend_no", "pay_date", "amount", "batch_file", "reason", "paid_on"))


def ledger_quality_report(ledger: DataFrame, methods: DataFrame) -> DataFrame:
    """Per ledger shard: its rows, and those that would mislead a reconciliation.

    Equal rows are counted together first, then the rows of a holder and dividend,
    then shards: each step combines in its tasks before it shuffles.
    """
    codes = broadcast_if_small(methods.select(F.col("code").alias("method_code")).distinct()
                               .withColumn("listed", F.lit(True)), MAX_BROADCAST_METHODS)
    rows = ledger.groupBy(*ledger.columns).agg(F.count(F.lit(1)).alias("n")).join(codes, "method_code", "left")
    paid, dated = F.col("paid") == 1, F.col("payment_date").isNotNull()
    headings = {
        "misplaced_rows": F.col("dividend_no") != F.col("shard_no"),
        "paid_undated": paid & ~dated,
        "unpaid_dated": (F.col("paid") == 0) & dated,
        "unlisted_method": F.col("method_code").isNotNull() & F.col("listed").isNull(),
        "missing_amount": F.col("amount").isNull(),
    }
    per_key = rows.groupBy("shard_no", "shareholder_no", "dividend_no").agg(
        F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("repeated_rows"),
        *(F.sum(F.when(test, F.col("n")).otherwise(0)).alias(name) for name, test in headings.items()),
        (F.bool_or(paid) & F.bool_or(F.col("paid") == 0)).cast("long").alias("contradictory_keys"))
    return per_key.groupBy("shard_no").agg(*(
        F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows", "repeated_rows", *headings, "contradictory_keys")))


def dividend_payout_progress_from(spark: SparkSession, folder: str) -> DataFrame:
    return dividend_payout_progress(read_table(spark, folder, DIVIDEND_LEDGER))


def double_payment_report_from(spark: SparkSession, folder: str) -> DataFrame:
    return double_payment_report(read_table(spark, folder, DIVIDEND_LEDGER), read_table(spark, folder, PAYMENT_STAGING))


def ledger_quality_report_from(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_quality_report(read_table(spark, folder, DIVIDEND_LEDGER), read_table(spark, folder, PAYMENT_METHODS))


# DuckDB SQL stating the results of these reports.
DIVIDEND_PAYOUT_PROGRESS_SQL = """
WITH rows AS (
    SELECT *, CASE WHEN paid = 1 THEN coalesce(date_trunc('month', payment_date), DATE '0001-01-01')
                   ELSE DATE '9999-01-01' END AS m
    FROM (SELECT DISTINCT * FROM dividend_ledger)),
months AS (SELECT dividend_no, m FROM rows WHERE paid = 1 UNION SELECT dividend_no, DATE '0001-01-01' FROM rows)
SELECT k.dividend_no, CAST(nullif(k.m, DATE '0001-01-01') AS DATE) AS month,
       count(DISTINCT shareholder_no) FILTER (r.m = k.m) AS holders_paid,
       coalesce(sum(amount) FILTER (r.m = k.m), 0) AS amount_paid,
       count(DISTINCT shareholder_no) FILTER (r.m <= k.m) AS holders_to_date,
       coalesce(sum(amount) FILTER (r.m <= k.m), 0) AS amount_to_date,
       count(DISTINCT shareholder_no) FILTER (r.m > k.m) AS holders_unpaid,
       coalesce(sum(amount) FILTER (r.m > k.m), 0) AS amount_unpaid
FROM months k JOIN rows r USING (dividend_no) GROUP BY k.dividend_no, k.m"""

DOUBLE_PAYMENT_REPORT_SQL = f"""
WITH staged AS (SELECT * FROM (SELECT *, {dividend_number_sql()} AS dividend_no FROM payment_staging)
                WHERE sno IS NOT NULL AND dividend_no IS NOT NULL),
paid AS (SELECT shareholder_no AS sno, dividend_no, max(payment_date) AS paid_on
         FROM dividend_ledger WHERE paid = 1 GROUP BY ALL),
judged AS (
    SELECT s.*, p.paid_on, CASE
        WHEN p.sno IS NOT NULL THEN 'already paid'
        WHEN EXISTS (SELECT 1 FROM staged o WHERE o.sno = s.sno AND o.dividend_no = s.dividend_no
                     AND o.staging_row <> s.staging_row
                     AND (o.matched = 1 OR o.staging_row < s.staging_row)) THEN 'staged twice' END AS reason
    FROM staged s LEFT JOIN paid p ON p.sno = s.sno AND p.dividend_no = s.dividend_no
    WHERE s.matched IS DISTINCT FROM 1)
SELECT staging_row, sno, dividend_no, pay_date, amount, batch_file, reason, paid_on
FROM judged WHERE reason IS NOT NULL"""

LEDGER_QUALITY_REPORT_SQL = """
WITH keys AS (SELECT shard_no, count(*) AS n FROM (
    SELECT shard_no, shareholder_no, dividend_no FROM dividend_ledger GROUP BY ALL
    HAVING count(*) FILTER (paid = 1) > 0 AND count(*) FILTER (paid = 0) > 0) GROUP BY shard_no),
different AS (SELECT shard_no, count(*) AS n FROM (SELECT DISTINCT * FROM dividend_ledger) GROUP BY shard_no)
SELECT l.shard_no, count(*) AS rows, count(*) - any_value(d.n) AS repeated_rows,
       count(*) FILTER (dividend_no <> l.shard_no) AS misplaced_rows,
       count(*) FILTER (paid = 1 AND payment_date IS NULL) AS paid_undated,
       count(*) FILTER (paid = 0 AND payment_date IS NOT NULL) AS unpaid_dated,
       count(*) FILTER (method_code IS NOT NULL AND method_code NOT IN (SELECT code FROM payment_methods)) AS unlisted_method,
       count(*) FILTER (amount IS NULL) AS missing_amount,
       coalesce(any_value(k.n), 0) AS contradictory_keys
FROM dividend_ledger l JOIN different d ON d.shard_no = l.shard_no LEFT JOIN keys k ON k.shard_no = l.shard_no
GROUP BY l.shard_no"""
