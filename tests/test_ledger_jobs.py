"""Ledger reports, reconciliation of uploads and the mailed call history, each on a
few made-up rows with results worked out by hand, and over the sample tables."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from regdesk.plans import call_history, dashboard, ledger_reports, uploads
from regdesk.sources.call_reports import read_call_reports
from tests.compare import same_rows

LEDGER = ("shard_no int, shareholder_no long, dividend_no int, payment_date date, method_code int, paid int, "
          "shares long, amount decimal(18,2)")
STAGING = ("staging_row long, sno long, divno string, pay_date date, matched int, holder_name string, "
           "amount decimal(18,2), bank_ref string, batch_file string")
JOBS = {
    "dividend_payout_progress": (ledger_reports.dividend_payout_progress_from, ledger_reports.DIVIDEND_PAYOUT_PROGRESS_SQL),
    "double_payment_report": (ledger_reports.double_payment_report_from, ledger_reports.DOUBLE_PAYMENT_REPORT_SQL),
    "ledger_quality_report": (ledger_reports.ledger_quality_report_from, ledger_reports.LEDGER_QUALITY_REPORT_SQL),
    "reconcile_uploads": (uploads.reconcile_uploads_from, uploads.RECONCILE_UPLOADS_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_result_sql(spark, name, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    job, sql = JOBS[name]
    ok, why = same_rows(job(spark, folder), folder, sql)
    assert ok, f"{name} at {scale}: {why}"


def day(month, number=5):
    return dt.date(2025, month, number)


def test_payout_progress_by_hand(spark):
    ledger = spark.createDataFrame([
        (1, 10, 1, day(2), 4, 1, 5, Decimal(10)), (1, 10, 1, day(3), 4, 1, 5, Decimal(1)),
        (1, 11, 1, None, 4, 1, 5, Decimal(20)), (1, 12, 1, None, None, 0, 5, Decimal(40)),
        (1, 12, 1, None, None, 0, 5, Decimal(40)), (1, 10, 1, None, None, 0, 5, None)], LEDGER)
    got = sorted(map(tuple, ledger_reports.dividend_payout_progress(ledger).collect()), key=lambda r: str(r[1] or ""))
    assert got == [(1, None, 1, 20, 1, 20, 2, 51), (1, day(2, 1), 1, 10, 2, 30, 2, 41), (1, day(3, 1), 1, 1, 2, 31, 2, 40)]


def test_double_payments_by_hand(spark):
    ledger = spark.createDataFrame([(1, 10, 1, day(2), 4, 1, 5, None), (1, 11, 1, None, None, 0, 5, None)], LEDGER)
    row = lambda n, sno, divno, matched=None: (n, sno, divno, day(4), matched, None, None, None, "f")
    staging = spark.createDataFrame([
        row(1, 10, "1.0"), row(2, 11, " 1 "), row(3, 11, "1"), row(4, 12, "1", 1), row(5, 12, "1"), row(6, 13, "x"),
        row(7, None, "1"), row(8, 10, "1", 1)], STAGING)
    got = {(r.staging_row, r.reason, r.paid_on) for r in ledger_reports.double_payment_report(ledger, staging).collect()}
    assert got == {(1, "already paid", day(2)), (3, "staged twice", None), (5, "staged twice", None)}


def test_dry_run_of_uploads_leaves_the_ledger(spark, scratch):
    cells = spark.createDataFrame([
        ("f.xlsx", "S", r, c, v) for r, line in enumerate([("S No", "Div No", "Pay Date"), ("10", "1", "2025-04-05"),
                                                            ("99", "7", "2025-04-05")]) for c, v in enumerate(line)],
        "file_name string, sheet_name string, row_no int, col_no int, cell_value string")
    methods = spark.createDataFrame([(4, "Bank / EFT")], "code int, description string")
    ledger = [(1, 10, 1, None, None, 0, 5, None), (2, 10, 2, None, None, 0, 5, None)]
    spark.createDataFrame(ledger, LEDGER).write.partitionBy("shard_no").parquet(f"{scratch}/ledger")
    run = lambda dry: uploads.reconcile_uploads(cells, methods, f"{scratch}/ledger", f"{scratch}/staging",
                                                f"{scratch}/reports", f"{scratch}/work", dry_run=dry)
    paid = lambda: {r.dividend_no: (r.paid, r.payment_date) for r in spark.read.parquet(f"{scratch}/ledger").collect()}
    run(True)
    assert paid() == {1: (0, None), 2: (0, None)} and os.listdir(f"{scratch}/reports") == ["preview"]
    for _ in range(2):
        run(False)
        assert paid() == {1: (1, day(4)), 2: (0, None)}
    assert {r.sno: r.matched for r in spark.read.parquet(f"{scratch}/staging").collect()} == {10: 1, 99: None}
    assert os.listdir(f"{scratch}/reports/exceptions") == ["register_Bank_EFT"]


# A made-up report: columns out of order, a field with a line break, doubled quotes and a comma.
REPORT = ('﻿To,Call Time,From,Direction,Status,Talking,Transcription\r\n'
          '1001,2025-06-02 09:00:00,0700000001,Inbound,Answered,00:01:30,"one\r\ntwo, ""three"""\r\n'
          '1001,2025-06-02 10:00:00,0700000002,Inbound,Unanswered,,\r\n').encode()


def test_call_history_from_mail(spark, scratch):
    mail = spark.createDataFrame([
        (1, "FW: Your Scheduled Call Reports are ready", [("thismonth_0206_a.csv", bytearray(REPORT)), ("thismonth_x.csv", None)]),
        (2, "Your Scheduled Call Reports are ready", [("thismonth_0306_b.csv", bytearray(REPORT)), ("thismonth_0406_c.csv", None),
                                                      ("thismonth_0506_d.csv", bytearray(b"\x00\xff\x01 no report"))]),
        (3, "something else", [("thismonth_0306_b.csv", bytearray(REPORT.replace(b"0002", b"0009")))])],
        "message_id long, subject string, attachments array<struct<file_name:string,content:binary>>")
    call_history.publish_call_history(mail, scratch)
    calls = spark.read.parquet(f"{scratch}/all").collect()
    assert {(r.caller, r.callee, r.direction, r.talking_min, r.ringing_sec) for r in calls} == {
        ("0700000001", "1001", "Incoming", 1.5, None), ("0700000002", "1001", "Incoming", 0.0, None)} and len(calls) == 2
    assert [r[0] for r in spark.read.parquet(f"{scratch}/unreadable").collect()] == ["2/thismonth_0506_d.csv"]


def test_streamed_reports_read_as_in_batch(spark, scratch):
    from regdesk.streaming.sources import call_report_stream, run_to_end

    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/3CX_Report_20250206.csv", "wb") as file:
        file.write(REPORT)
    run_to_end(call_report_stream(spark, f"{scratch}/in").writeStream.format("parquet").trigger(availableNow=True)
               .option("checkpointLocation", f"{scratch}/ck").start(f"{scratch}/out"))
    batch = read_call_reports(spark, f"{scratch}/in")
    streamed = spark.read.parquet(f"{scratch}/out").select(*batch.columns)
    assert sorted(map(str, streamed.collect())) == sorted(map(str, batch.collect())) and batch.count() == 2


def test_dashboard_feed_by_hand(spark):
    schema = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "walkin_visits.parquet")).schema
    # Made-up visits: one of a scored agent, one of a login that differs in case, one without a login.
    row = {"visit_id": 1, "username": "agent.echo", "visit_ts": "05/06/2025 09:30", "enter_time": "09:30:00",
           "callout_time": "24:00:00", "wait_min": 2.5, "serve_min": float("nan"), "details": "Address"}
    made = spark.createDataFrame([tuple((row | more).get(c) for c in schema.names) for more in (
        {}, {"visit_id": 2, "username": "AGENT.ECHO"}, {"visit_id": 3, "username": None})],
        ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema))
    (feed,) = dashboard.dashboard_feed(made).collect()
    assert {c: v for c, v in feed.asDict().items() if v is not None} == {
        "visit_id": 1, "username": "agent.echo", "visit_time": dt.datetime(2025, 6, 5, 9, 30), "enter_time": "09:30:00",
        "wait_min": 2, "details": "Address"}
