"""Spreadsheet workbooks written from executors, one ``.xlsx`` file per key.

Each row becomes its sheet XML by built-in functions, wherever the row is. Rows are then
dealt out by workbook, and the task that has a workbook streams its rows into one file:
memory does not grow with the sheet, and what is left to that task is compressing text.
Files are written under a hidden folder and moved to their names once every task is done,
so a run that fails leaves no workbook half written.
"""

from __future__ import annotations

import json
import uuid
import zipfile
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from xml.sax.saxutils import quoteattr

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import BooleanType, DataType, DateType, NumericType, StructType

from regdesk.functions.text import PATH_CHARACTERS
from regdesk.sinks.files import open_store, qualified

# Limits of the format: characters in a cell, rows in a sheet, digits that a number cell keeps.
CELL_LENGTH = 32_767
SHEET_ROWS = 1_048_576
NUMBER_DIGITS = 15
# Day serials count from the first date; before the second, programs disagree about them.
SERIAL_EPOCH, FIRST_SERIAL_DATE = "1899-12-30", "1900-03-01"
SHEET_NAME_LENGTH = 31

# What a cell's text cannot hold as it is: markup, control characters, and what looks like an escape.
SPECIAL = r"[&<>\x00-\x08\x0b-\x1f\ufffe\uffff]|_x[0-9A-Fa-f]{4}_"
CONTROL = r"[\x00-\x08\x0b-\x1f\ufffe\uffff]"

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006"
TYPES = "application/vnd.openxmlformats-officedocument.spreadsheetml"
HEAD = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
# Cell formats: 0 as typed, 1 a date.
STYLES = (f'{HEAD}<styleSheet xmlns="{MAIN}"><fonts count="1"><font/></fonts>'
          '<fills count="2"><fill/><fill><patternFill patternType="gray125"/></fill></fills>'
          '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
          '<cellXfs count="2"><xf/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>')


def _escaped(text: Column) -> Column:
    """Text as a cell holds it: control characters as ``_xHHHH_``."""
    plain = F.regexp_replace(text, r"_(?=x[0-9A-Fa-f]{4}_)", "_x005F_")
    for character, name in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        plain = F.replace(plain, F.lit(character), F.lit(name))
    code = lambda c: F.when(c.rlike(CONTROL), F.concat(
        F.lit("_x"), F.lpad(F.hex(F.ascii(c)), 4, "0"), F.lit("_"))).otherwise(c)
    coded = F.when(plain.rlike(CONTROL), F.array_join(F.transform(F.split(plain, ""), code), "")).otherwise(plain)
    return F.when(text.rlike(SPECIAL), coded).otherwise(text)


def _text_cell(text: Column) -> Column:
    return F.concat(F.lit('<c t="inlineStr"><is><t xml:space="preserve">'), _escaped(F.substring(text, 1, CELL_LENGTH)),
                    F.lit("</t></is></c>"))


def cell_xml(value: Column, kind: DataType) -> Column:
    """A value as a spreadsheet cell: numbers and dates as such where the format keeps them whole, else as text."""
    text = value.cast("string")
    cell = _text_cell(text)
    if isinstance(kind, BooleanType):
        cell = F.concat(F.lit('<c t="b"><v>'), value.cast("int").cast("string"), F.lit("</v></c>"))
    elif isinstance(kind, NumericType):
        digits = F.length(F.regexp_replace(F.regexp_replace(text, "E.*", ""), "[^0-9]", ""))
        kept = digits.between(1, NUMBER_DIGITS)
        cell = F.when(kept, F.concat(F.lit("<c><v>"), text, F.lit("</v></c>"))).otherwise(cell)
    elif isinstance(kind, DateType):
        serial = F.datediff(value, F.lit(SERIAL_EPOCH).cast("date")).cast("string")
        cell = F.when(value.between(FIRST_SERIAL_DATE, "9999-12-31"), F.concat(
            F.lit('<c s="1"><v>'), serial, F.lit("</v></c>"))).otherwise(cell)
    return F.when(value.isNull() | (text == ""), F.lit("<c/>")).otherwise(cell)


def file_title(*parts: Column | str) -> Column:
    """A file name from texts, joined by ``_``, without characters that names cannot hold."""
    return F.regexp_replace(F.concat_ws("_", *parts), PATH_CHARACTERS, "_")


class _Workbook:
    """One workbook being written: sheets in order, each continued on another one when it is full."""

    def __init__(self, out, header: str, sheets: list[str]):
        self.zip, self.header, self.planned = zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED, compresslevel=1), header, sheets
        self.names: list[str] = []
        self.sheet, self.at, self.rows = None, -1, 0

    def add(self, number: int, row: str) -> None:
        while self.at < number:
            self.at += 1
            self._begin(self.planned[self.at])
        if self.rows == SHEET_ROWS:
            self._begin(self.planned[self.at])
        self.sheet.write(row.encode("utf-8", "replace"))
        self.rows += 1

    def _begin(self, title: str) -> None:
        self._end()
        turn, name = 1, title
        while name in self.names:
            turn += 1
            name = f"{title[:SHEET_NAME_LENGTH - 1 - len(str(turn))]} {turn}"
        self.names.append(name)
        self.sheet = self.zip.open(f"xl/worksheets/sheet{len(self.names)}.xml", "w", force_zip64=True)
        self.sheet.write(f'{HEAD}<worksheet xmlns="{MAIN}"><sheetData>{self.header}'.encode())
        self.rows = 1

    def _end(self) -> None:
        if self.sheet:
            self.sheet.write(b"</sheetData></worksheet>")
            self.sheet.close()

    def close(self) -> None:
        for title in self.planned[self.at + 1:]:
            self._begin(title)
        self._end()
        numbers = range(1, len(self.names) + 1)
        sheets = "".join(f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>' for n, name in zip(numbers, self.names))
        links = "".join(f'<Relationship Id="rId{n}" Type="{OFFICE}/worksheet" Target="worksheets/sheet{n}.xml"/>' for n in numbers)
        parts = "".join(f'<Override PartName="/xl/worksheets/sheet{n}.xml" ContentType="{TYPES}.worksheet+xml"/>' for n in numbers)
        for name, text in {
            "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{OFFICE}"><sheets>{sheets}</sheets></workbook>',
            "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE}/relationships">{links}<Relationship Id="rId0" '
                                          f'Type="{OFFICE}/styles" Target="styles.xml"/></Relationships>',
            "_rels/.rels": f'<Relationships xmlns="{PACKAGE}/relationships"><Relationship Id="rId1" '
                           f'Type="{OFFICE}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
            "[Content_Types].xml": f'<Types xmlns="{PACKAGE}/content-types"><Default Extension="rels" '
                                   'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                                   f'<Override PartName="/xl/workbook.xml" ContentType="{TYPES}.sheet.main+xml"/>'
                                   f'<Override PartName="/xl/styles.xml" ContentType="{TYPES}.styles+xml"/>{parts}</Types>',
        }.items():
            self.zip.writestr(name, HEAD + text)
        self.zip.writestr("xl/styles.xml", STYLES)
        self.zip.close()


@dataclass
class _Written(WriterCommitMessage):
    folder: str
    names: list[str]


class _WorkbookWriter(DataSourceArrowWriter):
    def __init__(self, path: str, header: str, sheets: list[str]):
        self.path, self.header, self.sheets = path, header, sheets
        self.pending = f".pending-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, home = open_store(self.path)
        done = _Written(f"{home}/{self.pending}/{uuid.uuid4().hex}", [])
        out = book = None
        for batch in iterator:
            for name, sheet, row in zip(*(column.to_pylist() for column in batch.columns)):
                if not done.names or name != done.names[-1]:
                    if book:
                        book.close()
                        out.close()
                    store.create_dir(done.folder, recursive=True)
                    out = store.open_output_stream(f"{done.folder}/{name}", compression=None)
                    book = _Workbook(out, self.header, self.sheets)
                    done.names.append(name)
                book.add(sheet, row)
        if book:
            book.close()
            out.close()
        return done

    def _clear(self) -> None:
        store, home = open_store(self.path)
        store.create_dir(f"{home}/{self.pending}", recursive=True)
        store.delete_dir(f"{home}/{self.pending}")

    def commit(self, messages: list[_Written | None]) -> None:
        store, home = open_store(self.path)
        for part in filter(None, messages):
            for name in part.names:
                store.move(f"{part.folder}/{name}", f"{home}/{name}")
        self._clear()

    def abort(self, messages: list[_Written | None]) -> None:
        self._clear()


class WorkbookFiles(DataSource):
    """Spark data source that writes rows (workbook, sheet number, row XML), sorted within tasks, as workbooks."""

    @classmethod
    def name(cls) -> str:
        return "workbook_files"

    def writer(self, schema: StructType, overwrite: bool) -> _WorkbookWriter:
        return _WorkbookWriter(self.options["path"], self.options["header"], json.loads(self.options["sheets"]))


def write_workbooks(df: DataFrame, path: str, workbook: Column, sheets: dict[str, Column] | None = None,
                    order_by: Sequence[str] = (), columns: Sequence[str] | None = None) -> None:
    """Write ``df`` under ``path`` as one workbook per value of ``workbook``, its file name without ``.xlsx``.

    ``sheets`` names each sheet and says which rows it holds; a row may stand in
    several, and every workbook has all of them. By default there is one. ``columns`` are
    those written, by default all; their names are in the first row. Rows beyond a sheet's limit go on to further sheets, text
    beyond a cell's is cut, and a workbook of the same name is replaced.
    """
    spark, sheets, columns = df.sparkSession, sheets or {"Sheet1": F.lit(True)}, columns or df.columns
    header = "".join(f"<c t=\"inlineStr\"><is><t>{name}</t></is></c>" for name in
                     (c.replace("&", "&amp;").replace("<", "&lt;") for c in columns))
    row = F.concat(F.lit("<row>"), *(cell_xml(F.col(f"`{c}`"), df.schema[c].dataType) for c in columns), F.lit("</row>"))
    held = F.array_compact(F.array(*(F.when(test, F.lit(n)) for n, test in enumerate(sheets.values()))))
    keys = {f"key{n}": F.col(c) for n, c in enumerate(order_by)}
    rows = df.select(F.concat(workbook, F.lit(".xlsx")).alias("workbook"), held.alias("held"), row.alias("row"),
                     *(c.alias(k) for k, c in keys.items()))
    rows = rows.select("workbook", F.explode("held").alias("sheet"), "row", *keys)
    spark.dataSource.register(WorkbookFiles)
    (rows.repartition("workbook").sortWithinPartitions("workbook", "sheet", *keys).select("workbook", "sheet", "row")
     .write.format("workbook_files").mode("append").option("path", qualified(spark, path))
     .option("header", f"<row>{header}</row>").option("sheets", json.dumps(list(sheets))).save())
