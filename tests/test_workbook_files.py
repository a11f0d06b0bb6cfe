"""Workbooks written from tables and read back. All rows are made up for the tests."""

import datetime as dt
import os
import zipfile
from decimal import Decimal
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from regdesk.sinks import workbooks
from regdesk.sinks.workbooks import file_title, write_workbooks
from regdesk.sources.workbooks import read_workbook_rows

SCHEMA = "n bigint, name string, amount decimal(18,2), day date, share double, ok boolean"
ROWS = [
    (1, " 007 ", Decimal("12.50"), dt.date(2025, 2, 28), 0.1, True),
    (2, "=SUM(A1)", Decimal("1234567890123456.78"), dt.date(1899, 1, 1), 1e300, False),
    (9_007_199_254_740_993, "two\nlines\r\nand\ttab", Decimal("-0.01"), dt.date(1900, 3, 1), -2.5, None),
    (4, "a & <b> \x01 _x0041_ é 😀", None, None, None, True),
    (5, None, Decimal("0.00"), dt.date(9999, 12, 31), 3.0, True),
]


def read(spark, path, schema):
    return [tuple(r)[3:] for r in read_workbook_rows(spark, path, schema).orderBy("workbook_name", "sheet_name", "row_no").collect()]


def test_values_come_back_as_they_were(spark, scratch):
    df = spark.createDataFrame([*ROWS, (6, "", None, None, None, None), (7, "x" * 40_000, None, None, None, None)], SCHEMA)
    write_workbooks(df, f"{scratch}/out", F.lit("all"), order_by=["name"])
    got = {r[0]: r for r in read(spark, f"{scratch}/out", df.schema)}
    assert got == {r[0]: r for r in ROWS} | {6: (6, *[None] * 5), 7: (7, "x" * 32_767, *[None] * 4)}
    assert os.listdir(f"{scratch}/out") == ["all.xlsx"]
    with zipfile.ZipFile(f"{scratch}/out/all.xlsx") as book:
        assert book.testzip() is None
        for name in book.namelist():
            ElementTree.fromstring(book.read(name))


def test_one_workbook_per_key_with_all_its_sheets(spark, scratch):
    df = spark.range(60).select("id", F.format_string("k/%d", F.col("id") % 3).alias("key"))
    sheets = {"Even": F.col("id") % 2 == 0, "None": F.lit(False), "All": F.lit(True)}
    write_workbooks(df, scratch, file_title(F.lit("report"), "key"), sheets, ["id"])
    assert sorted(os.listdir(scratch)) == ["report_k_0.xlsx", "report_k_1.xlsx", "report_k_2.xlsx"]
    rows = read_workbook_rows(spark, scratch, df.schema).collect()
    for k in range(3):
        for sheet, step in (("Even", 2), ("All", 1), ("None", 0)):
            got = [r.id for r in sorted(rows, key=lambda r: r.row_no) if (r.workbook_name, r.sheet_name) == (f"report_k_{k}.xlsx", sheet)]
            assert got == [i for i in range(60) if i % 3 == k and step and i % step == 0]
    with zipfile.ZipFile(f"{scratch}/report_k_0.xlsx") as book:
        assert [s.get("name") for s in ElementTree.fromstring(book.read("xl/workbook.xml"))[0]] == list(sheets)


def test_full_sheets_go_on(tmp_path, monkeypatch):
    monkeypatch.setattr(workbooks, "SHEET_ROWS", 4)
    with open(tmp_path / "long.xlsx", "wb") as out:
        book = workbooks._Workbook(out, "<row/>", ["First", "Second"])
        for n in range(7):
            book.add(0, f"<row><c><v>{n}</v></c></row>")
        book.close()
    assert book.names == ["First", "First 2", "First 3", "Second"]


def test_a_failed_run_leaves_nothing(spark, scratch):
    df = spark.range(100).repartition(5)
    write_workbooks(df, scratch, F.lit("report"))
    before = open(f"{scratch}/report.xlsx", "rb").read()
    late = df.select(F.when(F.col("id") == 99, F.raise_error(F.lit("broken row"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="broken row"):
        write_workbooks(late, scratch, F.concat(F.lit("report"), F.col("id") % 2))
    assert os.listdir(scratch) == ["report.xlsx"] and open(f"{scratch}/report.xlsx", "rb").read() == before


def test_no_rows_write_no_workbook(spark, scratch):
    write_workbooks(spark.range(0), f"{scratch}/none", F.lit("report"))
    assert os.listdir(f"{scratch}/none") == []


def test_sheets_of_a_workbook_are_read_by_several_tasks(spark, scratch):
    """Four sheets of 50,000 rows in one workbook."""
    df = spark.range(50_000).select(F.lit("one").alias("book"), "id", F.concat(F.lit("name "), "id").alias("name"))
    write_workbooks(df, scratch, F.col("book"), {f"S{n}": F.lit(True) for n in range(4)}, ["id"], ["id", "name"])
    rows = read_workbook_rows(spark, scratch, df.select("id", "name").schema)
    got = rows.groupBy("sheet_name").agg(F.count("*"), F.sum("id"), F.countDistinct("name")).collect()
    assert sorted(map(tuple, got)) == [(f"S{n}", 50_000, 50_000 * 49_999 // 2, 50_000) for n in range(4)]
    assert rows.select(F.spark_partition_id()).distinct().count() > 1
    assert read_workbook_rows(spark, scratch, df.select("id").schema, "S2").count() == 50_000
