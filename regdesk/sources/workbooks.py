"""Uploaded ``.xlsx`` workbooks as a table of cells.

An ``.xlsx`` file is a zip of XML parts, read here with the standard library only.
Workbook files are listed with Spark's ``binaryFile`` source, and taken apart into their
sheets without unpacking them: a row for each sheet asked for, with its part and the
shared strings still compressed. The sheets are then dealt out, so those of one large
workbook are decoded side by side, and each row by row: a task holds a compressed sheet,
the shared strings and one batch of rows. The result has the ``sheet_cells`` shape (file,
sheet, row, column, text; row 0 is the header), so ``plans.staging.import_staging`` turns
it into staging rows.
``read_workbook_rows`` takes the first row of each sheet as column names instead and
gives typed rows.

Cell text is kept as stored: shared and inline strings as text, numbers (dates
included, as day serials) as their stored decimal text, booleans as ``TRUE`` or
``FALSE``. Empty cells are absent.
"""

from __future__ import annotations

import io
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, StructType

CELLS_SCHEMA = "file_name string, sheet_name string, row_no int, col_no int, cell_value string"
SHEET_COLUMNS = ["workbook_name", "sheet_name", "method", "part", "strings_method", "strings"]
SHEETS = "workbook_name string, sheet_name string, method int, part binary, strings_method int, strings binary"
STRINGS = "xl/sharedStrings.xml"
# Bytes of a part unpacked at once.
PART_BUFFER = 1 << 16

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
# A character that XML cannot hold, by its code.
ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")
# Cells or rows handed to Spark at once.
BATCH = 10_000


def column_number(letters: str) -> int:
    """Zero-based column of a column name: A is 0, Z is 25, AA is 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text(node) -> str:
    text = "".join(t.text or "" for t in node.iter(f"{MAIN}t"))
    return ESCAPED.sub(lambda m: chr(int(m[1], 16)), text) if "_x" in text else text


def _sheet_parts(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL}Relationship")}
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    parts = []
    for sheet in workbook.iter(f"{MAIN}sheet"):
        target = targets[sheet.get(f"{DOC_REL}id")]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        parts.append((sheet.get("name"), path))
    return parts


def _packed(content: bytes, book: zipfile.ZipFile, part: str) -> tuple[int, bytes]:
    """(compression method, bytes) of a part as the file holds it."""
    info = book.getinfo(part)
    # The name and extra field before the data have their lengths at bytes 26 to 30 of its header.
    name, extra = struct.unpack_from("<HH", content, info.header_offset + 26)
    start = info.header_offset + 30 + name + extra
    return info.compress_type, content[start:start + info.compress_size]


class _Unpacked(io.RawIOBase):
    """A part as a stream of text, unpacked while it is read."""

    def __init__(self, method: int, data: bytes) -> None:
        if method not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
            raise ValueError(f"workbook part packed by unknown method {method}")
        self.left, self.unpack = data, zlib.decompressobj(-15) if method else None
        self.at = 0

    def readable(self) -> bool:
        return True

    def readinto(self, into) -> int:
        if self.unpack:
            out = self.unpack.decompress(self.left, len(into))
            self.left = self.unpack.unconsumed_tail
        else:
            out = self.left[self.at:self.at + len(into)]
            self.at += len(out)
        into[:len(out)] = out
        return len(out)


def _open(method: int, data: bytes) -> io.BufferedReader:
    return io.BufferedReader(_Unpacked(method, data), PART_BUFFER)


def split_workbook(content: bytes, sheet: str | None = None) -> Iterator[tuple]:
    """``(sheet name, method, part, method, shared strings)`` of the first sheet, or of the
    sheet named ``sheet`` (``"*"``: of all), as the file holds them."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        strings = _packed(content, book, STRINGS) if STRINGS in book.namelist() else (0, b"")
        parts = _sheet_parts(book)
        for name, part in parts[:1] if sheet is None else parts:
            if sheet in (None, "*", name):
                yield name, *_packed(content, book, part), *strings


def decode_sheet(method: int, part: bytes, strings_method: int, strings: bytes) -> Iterator[tuple[int, int, str]]:
    """``(row_no, col_no, text)`` for every non-empty cell of a sheet."""
    shared = []
    if strings:
        for _, node in ElementTree.iterparse(_open(strings_method, strings)):
            if node.tag == f"{MAIN}si":
                shared.append(_text(node))
                node.clear()
    row_no, parents = -1, []
    for event, node in ElementTree.iterparse(_open(method, part), ("start", "end")):
        if event == "start":
            parents.append(node)
            continue
        parents.pop()
        if node.tag != f"{MAIN}row":
            continue
        row_no = int(node.get("r")) - 1 if node.get("r") else row_no + 1
        col_no = -1
        for cell in node.iter(f"{MAIN}c"):
            ref = CELL_REF.fullmatch(cell.get("r") or "")
            col_no = column_number(ref.group(1)) if ref else col_no + 1
            kind = cell.get("t")
            value = cell.find(f"{MAIN}v")
            if kind == "inlineStr":
                holder = cell.find(f"{MAIN}is")
                text = _text(holder) if holder is not None else None
            elif value is None or value.text is None:
                text = None
            elif kind == "s":
                text = shared[int(value.text)]
            elif kind == "b":
                text = "TRUE" if value.text == "1" else "FALSE"
            else:
                text = value.text
            if text is not None:
                yield row_no, col_no, text
        parents[-1].clear()  # rows already read


def _batches(rows: Iterable[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    rows = iter(rows)
    while some := list(islice(rows, BATCH)):
        yield pd.DataFrame(some, columns=columns)


def _sheets(spark: SparkSession, path: str, glob: str, sheet: str | None) -> DataFrame:
    """``SHEETS`` of every workbook under ``path``, dealt out one by one.

    The number of partitions is given, as adaptive execution would put sheets together by
    their packed size, a small part of what they hold."""
    def split(batches):
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                for found in split_workbook(bytes(content), sheet):
                    yield pd.DataFrame([(posixpath.basename(file_path), *found)], columns=SHEET_COLUMNS)

    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.mapInPandas(split, SHEETS).repartition(tasks, "workbook_name", "sheet_name")


def _decoded(sheets: Iterator[pd.DataFrame]) -> Iterator[Iterator[tuple]]:
    """The cells of each sheet, after the names of its workbook and of itself."""
    for batch in sheets:
        for workbook, name, *parts in batch.itertuples(index=False):
            yield ((workbook, name, *cell) for cell in decode_sheet(*parts))


def read_workbook_cells(spark: SparkSession, path: str, sheet: str | None = None,
                        glob: str = "*.xlsx") -> DataFrame:
    """Cells of every workbook under ``path`` (a folder or glob) matching ``glob``: those of
    its first sheet, or of the sheet named ``sheet`` (``"*"``: of all)."""
    columns = ["file_name", "sheet_name", "row_no", "col_no", "cell_value"]

    def decode(batches):
        for cells in _decoded(batches):
            yield from _batches(cells, columns)

    return _sheets(spark, path, glob, sheet).mapInPandas(decode, CELLS_SCHEMA)


def _named_rows(cells: Iterable[tuple], columns: list[str]) -> Iterator[tuple]:
    """Rows of text under their sheet's headers; of headers that are alike the first counts."""
    places: dict[int, int] = {}
    for (workbook, sheet, row_no), row in groupby(cells, lambda cell: cell[:3]):
        if row_no == 0:
            names = {text: col_no for *_, col_no, text in reversed(list(row))}
            places = {names[c]: at for at, c in enumerate(columns) if c in names}
            continue
        values: list[str | None] = [None] * len(columns)
        for *_, col_no, text in row:
            if col_no in places:
                values[places[col_no]] = text or None
        yield workbook, sheet, row_no, *values


def _typed(text: Column, kind: DataType) -> Column:
    if isinstance(kind, DateType):
        serial = F.date_add(F.lit("1899-12-30").cast("date"), text.try_cast("int"))
        return F.when(text.rlike(r"^[0-9]+\z"), serial).otherwise(text.try_cast("date"))
    return text if isinstance(kind, StringType) else text.try_cast(kind)


def read_workbook_rows(spark: SparkSession, path: str, schema: StructType, sheet: str | None = "*",
                       glob: str = "*.xlsx") -> DataFrame:
    """Rows of the workbooks under ``path`` with the columns of ``schema``, as the first
    row of each sheet names them, after ``workbook_name``, ``sheet_name`` and ``row_no``.
    Empty cells, columns that a sheet lacks and text that is not of the column's type
    are NULL; a row without any cell is left out."""
    keys = ["workbook_name", "sheet_name", "row_no"]
    named = keys + [f"c{n}" for n in range(len(schema))]

    def decode(batches):
        for cells in _decoded(batches):
            yield from _batches(_named_rows(cells, schema.names), named)

    rows = _sheets(spark, path, glob, sheet).mapInPandas(
        decode, ", ".join(f"{c} {'int' if c == 'row_no' else 'string'}" for c in named))
    return rows.select(*keys, *(_typed(F.col(f"c{n}"), f.dataType).alias(f.name) for n, f in enumerate(schema)))
