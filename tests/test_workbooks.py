"""Workbook files decoded into cells and loaded as staging rows."""

import datetime as dt
import decimal
import os
import zipfile

from regdesk.plans.staging import import_workbooks
from regdesk.sources.workbooks import column_number, read_workbook_cells

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_xlsx(path, sheets, shared):
    """A minimal workbook; the payment rows in it are made up for the test."""
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
                   + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   + "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml" Type="x"/>'
                             for i in range(len(sheets)))
                   + "</Relationships>")
        z.writestr("xl/sharedStrings.xml",
                   f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        for i, (_, xml_rows) in enumerate(sheets):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml",
                       f'<worksheet xmlns="{MAIN}"><sheetData>{xml_rows}</sheetData></worksheet>')


def test_column_numbers():
    assert [column_number(c) for c in ("A", "Z", "AA", "AZ", "BA")] == [0, 25, 26, 51, 52]


def test_workbook_to_staging(spark, scratch):
    shared = [" Sno", "DIV NO", " pay date", "HolderName", " amount ", "11.0", "Jane Doe"]
    rows = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
        '<c r="D1" t="s"><v>3</v></c><c r="E1" t="s"><v>4</v></c></row>'
        '<row r="2"><c r="A2"><v>1001</v></c><c r="B2" t="s"><v>5</v></c><c r="C2"><v>45292</v></c>'
        '<c r="D2" t="s"><v>6</v></c><c r="E2"><v>1250.5</v></c></row>'
        '<row r="4"><c r="A4"><v>1002</v></c><c r="C4" t="inlineStr"><is><t>2024-02-29</t></is></c></row>'
    )
    write_xlsx(os.path.join(scratch, "upload_1.xlsx"), [("Payments", rows), ("Notes", '<row r="1"><c r="A1" t="b"><v>1</v></c></row>')], shared)
    cells = read_workbook_cells(spark, scratch)
    assert cells.count() == 12
    assert cells.where("row_no = 0 AND col_no = 4").first()["cell_value"] == " amount "
    assert read_workbook_cells(spark, scratch, sheet="Notes").first()["cell_value"] == "TRUE"
    staged = {r["row_no"]: r for r in import_workbooks(spark, scratch).collect()}
    assert sorted(staged) == [1, 3]
    one, three = staged[1], staged[3]
    assert (one["sno"], one["divno"], one["paydate"], one["holdername"], one["amount"]) == (
        1001, "11.0", dt.date(2024, 1, 1), "Jane Doe", decimal.Decimal("1250.50"))
    assert (three["sno"], three["divno"], three["paydate"], three["amount"]) == (1002, None, dt.date(2024, 2, 29), None)
    assert one["matched"] is None and one["file_name"] == "upload_1.xlsx" and one["sheet_name"] == "Payments"


def test_any_sheet_as_text_table(spark):
    # Made-up cells of an upload with an unexpected extra column and a repeated header.
    cells = spark.createDataFrame([
        ("f.xlsx", "S", 0, 0, " Sno"), ("f.xlsx", "S", 0, 1, "Branch Code"), ("f.xlsx", "S", 0, 2, "SNO"),
        ("f.xlsx", "S", 1, 0, "7"), ("f.xlsx", "S", 1, 1, "B-01"), ("f.xlsx", "S", 1, 2, "8"),
        ("f.xlsx", "S", 2, 1, ""),
    ], "file_name string, sheet_name string, row_no int, col_no int, cell_value string")
    from regdesk.plans.staging import sheet_rows, sheet_table

    table = sheet_table(cells, ["branchcode", "sno"])
    assert table.columns == ["file_name", "sheet_name", "row_no", "branchcode", "sno"]
    rows = {r["row_no"]: (r["sno"], r["branchcode"]) for r in table.collect()}
    assert rows == {1: ("7", "B-01"), 2: (None, None)}
    maps = {r["row_no"]: r["cells"] for r in sheet_rows(cells).collect()}
    assert maps == {1: {"sno": "7", "branchcode": "B-01"}, 2: {"branchcode": None}}
    typed = {r["row_no"]: r["cells"] for r in sheet_rows(cells, normalize=False).collect()}
    assert typed[1] == {" Sno": "7", "Branch Code": "B-01", "SNO": "8"}


def test_uploads_with_many_different_headers(spark):
    # Made-up uploads, one a row, each with a header of its own.
    from regdesk.plans.staging import sheet_rows

    cells = spark.range(40_000).selectExpr(
        "concat('f', id div 2) as file_name", "'S' as sheet_name", "int(id % 2) as row_no", "0 as col_no",
        "if(id % 2 = 0, concat('Head ', id div 2), 'x') as cell_value")
    names = sheet_rows(cells).selectExpr("explode(map_keys(cells)) as name").distinct()
    assert names.count() == 20_000
