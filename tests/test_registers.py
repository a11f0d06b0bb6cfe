"""Ledgers of several registers on a few hand-made rows."""

import datetime as dt
import os
import random
from decimal import Decimal
from functools import cache

import pytest
from pyspark.sql import functions as F

from regdesk.operators.names import close_names
from regdesk.plans import registers
from regdesk.sinks.versions import read_version
from regdesk.sources.workbooks import read_workbook_rows

D = dt.date


@pytest.fixture(scope="module")
def tables(spark):
    money = Decimal("5.00")
    ledger = spark.createDataFrame([
        ("a", 1, 10, None, None, 0, 1, money), ("a", 1, 10, None, None, 0, 1, money), ("a", 2, 10, None, None, 0, 1, money),
        ("b", 1, 10, D(2020, 1, 1), 9, 1, 1, money), ("savana_tea", 1, 10, None, 8, 0, 1, money), ("a", 1, 11, None, None, 0, 1, money),
    ], "register string, dividend_no int, shareholder_no bigint, payment_date date, method_code int, paid int, shares bigint, amount decimal(18,2)")
    files = spark.createDataFrame([
        (1, "one.xlsx", "a", 4), (2, "one.xlsx", "a", 5), (3, "tea.xlsx", "savana_tea", 4), (4, "b.xlsx", "b", 4),
    ], "file_id bigint, file_name string, register string, method_code int")
    payments = spark.createDataFrame([
        (1, 1, 10, "1", D(2025, 1, 9), money, "Ann  Bee", None), (2, 2, 10, " 1.0 ", D(2025, 1, 2), money, "ANN BEE", None),
        (3, 2, 10, "1", None, money, None, None), (4, 3, 10, "1", D(2025, 1, 3), money, "Tea", None),
        (5, 4, 10, "1", None, money, "Bo", None), (6, 1, 99, "2", D(2025, 1, 1), money, "Anna Bea", "r"),
        (7, 1, 10, "3", None, None, " ", None), (8, 77, 10, "1", None, None, "Ann Bee", None), (9, 2, None, "XI", None, None, "Bo", None),
    ], "payment_row bigint, file_id bigint, sno bigint, divno string, pay_date date, amount decimal(18,2), holder_name string, bank_ref string")
    methods = spark.createDataFrame([(4, "EFT/now")], "code int, description string")
    return ledger, files, payments, methods


def test_last_file_decides_and_nothing_changes_before_the_end(spark, tables, scratch):
    root, reports = f"{scratch}/ledger", f"{scratch}/reports"
    run = registers.reconcile_registers(*tables)
    registers.commit_registers(run, root, reports, dry_run=True)
    assert sorted(os.listdir(f"{reports}/preview")) == ["a_1_one.xlsx", "a_2_one.xlsx", "b_4_b.xlsx", "savana_tea_3_tea.xlsx", "unknown.xlsx"]
    assert not os.path.exists(root)
    registers.commit_registers(run, root, reports)
    ledger = read_version(spark, root)
    got = sorted(tuple(r) for r in ledger.select("register", "dividend_no", "shareholder_no", F.col("payment_date").cast("string"),
                                                 F.coalesce("method_code", F.lit(0)), "paid").collect())
    assert got == [("a", 1, 10, "2025-01-02", 5, 1), ("a", 1, 10, "2025-01-02", 5, 1), ("a", 1, 11, None, 0, 0),
                   ("a", 2, 10, None, 0, 0), ("b", 1, 10, None, 4, 1), ("savana_tea", 1, 10, "2025-01-03", 8, 1)]
    counts = {tuple(r) for r in spark.read.parquet(f"{reports}/rows_updated").collect()}
    assert {(None, None, 4), ("a", None, 2), ("a", 1, 2), ("b", 1, 1)} < counts
    assert [tuple(r) for r in spark.read.parquet(f"{reports}/missing_dividends").collect()] == [("a", 3)]
    assert sorted(os.listdir(f"{reports}/exceptions")) == [
        "DIVS_NOT_UPDATED_a_5.xlsx", "DIVS_NOT_UPDATED_a_EFT_now.xlsx", "DIVS_NOT_UPDATED_unknown.xlsx"]
    sheet = read_workbook_rows(spark, f"{reports}/preview/a_1_one.xlsx", tables[2].select("payment_row").schema, "Unmatched")
    assert [r.payment_row for r in sheet.orderBy("row_no").collect()] == [6, 7]
    again = registers.updated_ledger(ledger.drop("updated_by"), registers.keyed_payments(tables[2], tables[1]))
    assert sorted(map(str, again.select(ledger.columns).collect())) == sorted(map(str, ledger.collect()))


def test_holders_learnt_from_matched_payments(tables):
    got = [tuple(r) for r in registers.likely_holders(*tables[:3]).collect()]
    assert got == [(6, 10, 2, True, 1)]


@cache
def distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    return min(distance(a[1:], b) + 1, distance(a, b[1:]) + 1, distance(a[1:], b[1:]) + (a[0] != b[0]))


@pytest.mark.parametrize("most", [1, 2])
def test_close_names_finds_every_close_pair(spark, most):
    chance = random.Random(2)
    names = [{"".join(chance.choices("abé ", k=chance.randint(1, 7))) for _ in range(120)} for _ in range(2)]
    frames = [spark.createDataFrame([(g, n) for n in some for g in "xy"], "g string, name string") for some in names]
    got = [tuple(r) for r in close_names(*frames, "g", most).collect()]
    want = {(g, a, b, d) for a in names[0] for b in names[1] if (d := distance(a, b)) <= most for g in "xy"}
    assert len(got) == len(want) and set(got) == want
