"""Reconciliation on a small hand-made ledger and payment file."""

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from regdesk.plans import reconcile
from regdesk.sources.workbooks import read_workbook_rows

LEDGER_SCHEMA = ("shard_no int, shareholder_no bigint, dividend_no int, payment_date date, "
                 "method_code int, paid int, shares bigint, amount decimal(18,2)")
STAGING_SCHEMA = ("staging_row bigint, sno bigint, divno string, pay_date date, matched int, "
                  "holder_name string, amount decimal(18,2), bank_ref string, batch_file string")
D = dt.date


def ledger(spark):
    return spark.createDataFrame([
        (1, 1, 1, None, None, 0, 10, None), (1, 2, 1, None, None, 0, 10, None),
        (2, 1, 2, None, None, 0, 10, None), (2, 3, 2, None, None, 0, 10, None),
        (2, 3, 2, None, None, 0, 10, None),  # an exact repeat
        (3, 5, 3, D(2024, 1, 1), 2, 1, 10, None),  # a shard no payment names
    ], LEDGER_SCHEMA)


def staging(spark):
    # Holder names and batch files are made up for the test.
    return spark.createDataFrame([
        (1, 1, "1", D(2024, 3, 1), None, "h", None, None, "b1"),
        (2, 1, " 1.0 ", D(2024, 3, 5), None, "h", None, None, "b1"),
        (3, 3, "2", None, None, "h", None, None, "b1"),
        (4, 9, "1", D(2024, 3, 1), None, "h", None, None, "b2"),
        (5, 8, "1", D(2024, 3, 1), 0, "h", None, None, "b2"),
        (6, 1, "99", D(2024, 3, 1), None, "h", None, None, "b2"),
        (7, 2, None, D(2024, 3, 1), None, "h", None, None, "b2"),
        (8, None, "1", D(2024, 3, 1), None, "h", None, None, "b2"),
        (9, 2, "XI", D(2024, 3, 1), None, "h", None, None, "b2"),
    ], STAGING_SCHEMA)


def test_preview(spark):
    p = reconcile.payment_preview(ledger(spark), staging(spark))
    got = sorted((r["staging_row"], r["match_status"]) for r in p.collect())
    assert got == [(1, "Matched"), (2, "Matched"), (3, "Matched"), (3, "Matched"), (4, "Unmatched"),
                   (5, "Unmatched"), (6, "Unmatched"), (7, "Unmatched"), (8, "Unmatched"), (9, "Unmatched")]
    counts = {r["match_status"]: r["rows"] for r in reconcile.match_counts(p).collect()}
    assert counts == {"Matched": 4, "Unmatched": 6}


def test_apply_full_and_rerun(spark):
    new = reconcile.apply_payments(ledger(spark), staging(spark), 7, "full")
    rows = sorted(tuple(r) for r in new.select("shard_no", "shareholder_no", "payment_date", "method_code", "paid").collect())
    assert rows == [
        (1, 1, D(2024, 3, 5), 7, 1), (1, 2, None, None, 0),
        (2, 1, None, None, 0), (2, 3, None, 7, 1), (2, 3, None, 7, 1),
        (3, 5, D(2024, 1, 1), 2, 1),
    ]
    again = reconcile.apply_payments(new, staging(spark), 7, "full")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, new.collect()))


def test_profiles(spark):
    keep_method = reconcile.apply_payments(ledger(spark), staging(spark), None, "keep_method")
    r = keep_method.where("shareholder_no = 1 AND dividend_no = 1").first()
    assert (r["payment_date"], r["method_code"], r["paid"]) == (D(2024, 3, 5), None, 1)
    keep_paid = reconcile.apply_payments(ledger(spark), staging(spark), 7, "keep_paid")
    r = keep_paid.where("shareholder_no = 1 AND dividend_no = 1").first()
    assert (r["payment_date"], r["method_code"], r["paid"]) == (D(2024, 3, 5), 7, 0)


def test_marking_and_exceptions(spark):
    marked = reconcile.mark_matched(ledger(spark), staging(spark))
    got = dict((r["staging_row"], r["matched"]) for r in marked.collect())
    assert got == {1: 1, 2: 1, 3: 1, 4: None, 5: 0, 6: None, 7: None, 8: None, 9: None}
    pending = sorted(r["staging_row"] for r in reconcile.pending_payments(marked).collect())
    assert pending == [4, 6, 7, 8, 9]
    again = reconcile.mark_matched(ledger(spark), marked)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, marked.collect()))


def test_summary_and_shards(spark):
    summary = {(r["shard_no"], r["outcome"]): r["rows_updated"]
               for r in reconcile.update_summary(ledger(spark), staging(spark)).collect()}
    assert summary == {(1, "updated"): 1, (2, "updated"): 2, (99, "missing"): 0, (None, "total"): 3}
    nothing = reconcile.update_summary(ledger(spark), staging(spark).where("divno = 'XI'"))
    assert [tuple(r) for r in nothing.collect()] == [(None, "total", 0)]
    shards = {r["dividend_no"]: (r["has_shard"], r["staging_rows"])
              for r in reconcile.check_shards(ledger(spark), staging(spark)).collect()}
    assert shards == {1: (True, 5), 2: (True, 1), 99: (False, 1)}
    routes = {r["staging_row"]: (r["shard_no"], r["reject_reason"])
              for r in reconcile.route_dividend_shard(ledger(spark), staging(spark)).collect()}
    assert routes[2] == (1, None) and routes[6] == (None, "no shard")
    assert routes[7] == (None, "missing") and routes[9] == (None, "not a number")


def test_commit_rewrites_only_named_shards_and_can_be_repeated(spark, scratch):
    ledger_path, staging_path = f"{scratch}/ledger", f"{scratch}/staging"
    ledger(spark).write.partitionBy("shard_no").parquet(ledger_path)
    staging(spark).write.parquet(staging_path)
    untouched_files = sorted(os.listdir(f"{ledger_path}/shard_no=3"))

    def run(work, dry_run=False):
        run = reconcile.reconcile_payments(spark.read.parquet(ledger_path), spark.read.parquet(staging_path), 7)
        reconcile.commit_reconciliation(run, ledger_path, staging_path, f"{scratch}/reports",
                                        f"{scratch}/{work}", dry_run=dry_run)

    run("dry", dry_run=True)
    assert spark.read.parquet(ledger_path).where("paid = 1").count() == 1
    columns = StructType([StructField("staging_row", LongType())])
    assert read_workbook_rows(spark, f"{scratch}/reports/preview", columns).count() == 20
    run("first")
    after = sorted(map(tuple, spark.read.parquet(ledger_path).collect()))
    assert spark.read.parquet(ledger_path).where("paid = 1").count() == 4
    assert sorted(os.listdir(f"{ledger_path}/shard_no=3")) == untouched_files
    marked = {r["staging_row"]: r["matched"] for r in spark.read.parquet(staging_path).collect()}
    assert marked[1] == 1 and marked[4] is None
    run("second")
    assert sorted(map(tuple, spark.read.parquet(ledger_path).collect())) == after
    run("first")  # resumed from the copies staged by the first attempt
    assert sorted(map(tuple, spark.read.parquet(ledger_path).collect())) == after
    assert {r["staging_row"]: r["matched"] for r in spark.read.parquet(staging_path).collect()} == marked
    totals = spark.read.parquet(f"{scratch}/reports/summary").where(F.col("outcome") == "total").first()
    assert totals["rows_updated"] == 3


def commit(spark, scratch, rows, work="work"):
    """Stage ``rows`` and commit them against the ledger in ``scratch``."""
    spark.createDataFrame(rows, STAGING_SCHEMA).write.mode("overwrite").parquet(f"{scratch}/staging")
    run = reconcile.reconcile_payments(spark.read.parquet(f"{scratch}/ledger"), spark.read.parquet(f"{scratch}/staging"), 7)
    reconcile.commit_reconciliation(run, f"{scratch}/ledger", f"{scratch}/staging", f"{scratch}/reports", f"{scratch}/{work}")


def payment(row, sno, divno):
    return (row, sno, divno, D(2024, 5, 1), None, "h", None, None, "made-up file")


def paid(spark, scratch):
    rows = spark.read.parquet(f"{scratch}/ledger").where("paid = 1 and shard_no < 3").collect()
    return {(r["shareholder_no"], r["dividend_no"]) for r in rows}


def test_second_payment_file_with_the_same_work_folder_is_applied(spark, scratch):
    ledger(spark).write.partitionBy("shard_no").parquet(f"{scratch}/ledger")
    commit(spark, scratch, [payment(1, 1, "1")])
    commit(spark, scratch, [payment(2, 3, "2")])
    assert paid(spark, scratch) == {(1, 1), (3, 2)}
    assert [r["staging_row"] for r in spark.read.parquet(f"{scratch}/staging").collect()] == [2]


def test_payment_file_without_a_known_dividend_finishes_with_its_reports(spark, scratch):
    ledger(spark).write.partitionBy("shard_no").parquet(f"{scratch}/ledger")
    commit(spark, scratch, [payment(1, 1, "99")])
    assert paid(spark, scratch) == set()
    assert [r[0] for r in spark.read.parquet(f"{scratch}/reports/missing_shards").select("dividend_no").collect()] == [99]


def test_commit_stopped_between_ledger_and_staging_is_finished(spark, scratch, monkeypatch):
    import pytest

    ledger(spark).write.partitionBy("shard_no").parquet(f"{scratch}/ledger")
    replace = reconcile.replace_table

    def stop(df, path, *args):
        if path == f"{scratch}/staging":
            raise OSError("stopped")
        replace(df, path, *args)

    with monkeypatch.context() as patch:
        patch.setattr(reconcile, "replace_table", stop)
        with pytest.raises(OSError):
            commit(spark, scratch, [payment(1, 1, "1")])
    assert reconcile.finish_commit(spark, f"{scratch}/ledger", f"{scratch}/staging", f"{scratch}/work")
    assert not reconcile.finish_commit(spark, f"{scratch}/ledger", f"{scratch}/staging", f"{scratch}/work")
    assert spark.read.parquet(f"{scratch}/staging").first()["matched"] == 1
    assert paid(spark, scratch) == {(1, 1)}


def test_shard_number_that_is_no_dividend_number(spark):
    books = spark.createDataFrame([(7, 1, 1, None, None, 0, 10, None), (1, 2, 1, None, None, 0, 10, None)], LEDGER_SCHEMA)
    named = spark.createDataFrame([payment(1, 1, "7"), payment(2, 1, "1")], STAGING_SCHEMA)
    assert [tuple(r) for r in reconcile.staged_ledger_keys(books, named).collect()] == [(1, 2, 1)]
    outcome = {r["shard_no"]: (r["outcome"], r["rows_updated"]) for r in reconcile.update_summary(books, named).collect()}
    assert outcome[7] == ("missing", 0)


def test_preview_reads_only_the_staged_dividends(spark, scratch):
    ledger(spark).write.parquet(f"{scratch}/books")
    books = spark.read.parquet(f"{scratch}/books")
    for job in (reconcile.payment_preview, reconcile.mark_matched, reconcile.matched_payments, reconcile.unmatched_payments):
        plan = job(books, staging(spark))._jdf.queryExecution().executedPlan().toString()
        assert "In(dividend_no" in plan, job.__name__


def test_duplicate_payments_can_be_refused(spark):
    import pytest

    from regdesk.operators.matching import DuplicatePaymentsError

    with pytest.raises(DuplicatePaymentsError):
        reconcile.apply_payments(ledger(spark), staging(spark), 7, duplicates="fail")
    once = staging(spark).where("staging_row <> 1")
    assert reconcile.apply_payments(ledger(spark), once, 7, duplicates="fail").count() == 6
