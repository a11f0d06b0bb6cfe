"""Column rules on small hand-made rows, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regdesk.functions import calls as C
from regdesk.functions.dividends import dividend_number, routing_problem
from regdesk.functions.text import attachment_name, fold_text, header_column_name, subject_folder
from regdesk.functions.times import duration_seconds, parse_call_time, parse_visit_time, report_date_from_name
from regdesk.plans.calls import talking_minutes

# Caller, routing details and whether the leg is an internal call. The names
# and extensions are made up for the test.
INTERNAL_CASES = [
    ("1001", "Desk (1002) → Via trunk: T → Ended by Desk (1003)", True),
    ("Desk (1001)", "Dialed: Desk (1002) → x", True),
    ("1001", "x Dialed: Desk (1002) → y", False),
    ("1001", "1002", True),
    ("1001", "x Inbound: Desk (1002)?", True),
    ("1001", "Ended by Desk (1001)", True),
    ("1001", "Ended by Desk (1002)", False),
    ("Desk (1001)", "Ended by Desk (1001)", False),
    ("0700000001", "1002", False),
    ("1001", None, False),
    (None, "1002", False),
    ("(+[", "Ended by x", False),
    ("1001", "(1001) before Ended by Desk", False),
    ("Mañana Desk (1059)", "1002", True),
]


def test_internal_call_cases(spark):
    df = spark.createDataFrame(INTERNAL_CASES, "caller string, details string, expected boolean")
    rows = df.select("caller", "details", "expected",
                     C.internal_call("caller", "details").alias("got")).collect()
    for r in rows:
        assert r["got"] is r["expected"], (r["caller"], r["details"])


# Callee, routing details and the desk extension that took the call. The names
# and extensions are made up for the test.
HANDLING_CASES = [
    ("0700000001", "Inbound: Desk (1065) → Queue → Ended by Registry (1050)", "1050"),
    ("0700000001", "Dialed: Mañana Desk (1091) → Answered by Mañana Desk (1091)", "1091"),
    ("1063", "Ended by Registry (1064)", "1064"),
    ("1063", None, "1063"),
    ("0700000001", "1056", "1056"),
    ("0700000001", "Call answered by queue; caller asked about dividend", None),
    ("0700000001", "Desk (1001)\nline two → Ended by Desk (1002)\n", "1002"),
    ("0700000001", "Ended by Desk (12345)", None),
    ("10631", None, None),
    (None, None, None),
]


def test_handling_extension_cases(spark):
    df = spark.createDataFrame(HANDLING_CASES, "callee string, details string, expected string")
    rows = df.select("details", "expected", C.handling_extension("callee", "details").alias("got")).collect()
    for r in rows:
        assert r["got"] == r["expected"], r["details"]


def test_agm_prefix_is_case_sensitive(spark):
    df = spark.createDataFrame([("AGM line",), ("agm line",), (None,)], "caller string")
    assert [r[0] for r in df.select(C.agm_caller("caller")).collect()] == [True, False, False]


@pytest.mark.parametrize("text, seconds", [
    ("00:02:30", 150.0), ("00:00:07", 7.0), ("226:04:03", 813843.0), ("00:00", None),
    ("n/a", None), ("00:61:00", None), (None, None), (" 00:00:01", None), ("1:00:00", 3600.0),
])
def test_duration_seconds(spark, text, seconds):
    got = spark.createDataFrame([(text,)], "t string").select(duration_seconds("t")).first()[0]
    assert got == seconds


def test_talking_minutes(spark):
    df = spark.createDataFrame([("00:02:30", "Answered"), ("00:02:30", "Unanswered"),
                                ("n/a", "Answered"), ("n/a", "Unanswered"), ("00:00:20", None)],
                               "talking string, status string")
    got = [r[0] for r in df.select(talking_minutes(F.col("talking"), F.col("status"))).collect()]
    assert got == [2.5, 0.0, None, 0.0, 0.33]


@pytest.mark.parametrize("text, expected", [
    ("2024-03-05 10:11:12", dt.datetime(2024, 3, 5, 10, 11, 12)),
    ("2024-03-05T10:11:12", dt.datetime(2024, 3, 5, 10, 11, 12)),
    ("2024-03-05 10:11:12.5", dt.datetime(2024, 3, 5, 10, 11, 12, 500000)),
    ("2024-03-05 10:11:12.123456", dt.datetime(2024, 3, 5, 10, 11, 12, 123456)),
    ("2024-03-05 10:11:12.1234567", None),
    ("05/03/2024 10:11", dt.datetime(2024, 3, 5, 10, 11)),
    ("31/02/2024 10:11", None),
    ("2024-02-30 10:00:00", None),
    ("0000-00-00 00:00:00", None),
    (" 2024-03-05 10:11:12", None),
    ("2024-03-05 10:11:12\n", None),
    ("N/A", None), ("", None), (None, None),
])
def test_parse_visit_time(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_visit_time("t")).first()[0]
    assert got == expected


def test_parse_call_time_only_one_shape(spark):
    df = spark.createDataFrame([("2024-03-05 10:11:12",), ("2024-03-05T10:11:12",), ("Totals",)], "t string")
    got = [r[0] for r in df.select(parse_call_time("t")).collect()]
    assert got == [dt.datetime(2024, 3, 5, 10, 11, 12), None, None]


@pytest.mark.parametrize("text, number, problem", [
    ("11", 11, None), ("11.0", 11, None), (" 11 ", 11, None), ("+7", 7, None), ("11.5", None, "not whole"),
    ("XI", None, "not a number"), ("", None, "missing"), ("   ", None, "missing"), (None, None, "missing"),
    ("1e3", None, "not a number"), ("99999999999", None, None), ("11.000", 11, None),
])
def test_dividend_number(spark, text, number, problem):
    row = spark.createDataFrame([(text,)], "d string").select(
        dividend_number("d"), routing_problem("d")).first()
    assert (row[0], row[1]) == (number, problem)


def test_names(spark):
    assert spark.createDataFrame([(" Pay Date ",)], "h string").select(
        header_column_name("h")).first()[0] == "paydate"
    assert spark.createDataFrame([("Re: a/b?",)], "s string").select(
        subject_folder("s")).first()[0] == "Re_ a_b_"
    long_subject = "Re: " + "x" * 100 + " "
    assert spark.createDataFrame([(long_subject,)], "s string").select(
        F.length(subject_folder("s"))).first()[0] == 80
    folded = spark.createDataFrame([("  Jane  DOE \t",), ("   ",), (None,)], "n string").select(fold_text("n"))
    assert [r[0] for r in folded.collect()] == ["jane doe", None, None]


@pytest.mark.parametrize("name, pos, expected", [
    ("thismonth_0907_x.csv", 1, "3CX_Report_20250907.csv"),
    ("notes.tar.gz", 2, "attachment_2.gz"),
    ("notes", 1, "attachment_1"),
    (None, 3, "attachment_3.dat"),
    ("weekly/queue " + "y" * 230 + ".xlsx", 1, "attachment_1.xlsx"),
    ("dir/file.txt", 4, "attachment_4.txt"),
])
def test_attachment_name(spark, name, pos, expected):
    df = spark.createDataFrame([(name, pos, "Reports")], "f string, p int, folder string")
    assert df.select(attachment_name(F.col("f"), F.col("p"), F.col("folder"), 2025)).first()[0] == expected


def test_long_path_gets_short_name(spark):
    folder = "F" * 230
    df = spark.createDataFrame([("notes.tar.gz", 2, folder)], "f string, p int, folder string")
    assert df.select(attachment_name(F.col("f"), F.col("p"), F.col("folder"), 2025)).first()[0] == "attachment_2.dat"


def test_report_date_from_name(spark):
    df = spark.createDataFrame([("3CX_Report_20252606.csv",), ("3CX_Report_20253106.csv",), ("x.csv",)], "n string")
    assert [r[0] for r in df.select(report_date_from_name("n")).collect()] == [dt.date(2025, 6, 26), None, None]
