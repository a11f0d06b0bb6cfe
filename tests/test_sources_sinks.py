"""Readers and writers: CSV call reports, mailed report files."""

import datetime as dt
import os

from pyspark.sql import functions as F

from regdesk.plans import mail
from regdesk.sources.call_reports import daily_report_name, read_call_reports, read_daily_report
from regdesk.sources.tables import read_table


def test_csv_report_read_as_text(spark, scratch):
    # A made-up report: byte-order mark, quoted comma, blank fields, a footer row.
    text = ("\\ufeffCall Time,From,To,Direction,Status,Ringing,Talking,Call Activity Details\\n"
            '2025-06-26 09:00:00,1001,0700000001,Inbound,Answered,00:00:05,00:01:00,"Ended by Desk, (1001)"\\n'
            "2025-06-26 09:05:00,,0700000002,Outbound,Unanswered,,n/a,\\n"
            "Totals,,,,,,226:04:03,\\n")
    name = daily_report_name(dt.datetime(2025, 6, 27, 8))
    assert name == "3CX_Report_20252606.csv"
    with open(os.path.join(scratch, name), "w", encoding="utf-8") as f:
        f.write(text.encode().decode("unicode_escape"))
    df = read_daily_report(spark, scratch, dt.datetime(2025, 6, 27, 8))
    rows = df.orderBy("call_time").collect()
    assert [r["call_time"] for r in rows] == ["2025-06-26 09:00:00", "2025-06-26 09:05:00", "Totals"]
    assert rows[0]["details"] == "Ended by Desk, (1001)"
    assert rows[1]["caller"] is None and rows[1]["talking"] == "n/a"
    assert rows[0]["transcription"] is None and rows[0]["report_file"] == name
    assert dict(df.dtypes)["ringing"] == "string"
    again = read_daily_report(spark, scratch, dt.datetime(2025, 6, 27, 8))
    assert sorted(r[0] for r in again.select("row_id").collect()) == sorted(r["row_id"] for r in rows)


def test_mail_reports_land_as_files_the_report_reader_finds(spark, scratch):
    messages = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "mail_messages")
    root = os.path.join(scratch, "mail")
    mail.save_mail_reports(messages, root)
    files = mail.extract_mail_reports(messages).collect()
    for f in files:
        with open(os.path.join(root, f["folder"], f["file_name"]), "rb") as handle:
            assert handle.read() == bytes(f["content"])
    reports = [f for f in files if f["file_name"].startswith("3CX_Report_")]
    assert reports
    one = reports[0]
    legs = read_call_reports(spark, os.path.join(root, one["folder"], one["file_name"]))
    lines = bytes(one["content"]).decode("utf-8").strip().splitlines()
    assert legs.count() == len(lines) - 1
    assert legs.where(F.col("call_time").isNull()).count() == 0
