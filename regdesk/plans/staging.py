"""Loading uploaded payment workbooks into the payment staging table.

Workbooks arrive as cells (file, sheet, row, column, text); row 0 holds the
headers, typed with varying case and spacing. Headers are normalised, each
cell is tagged with its column's name, and a pivot with a fixed list of columns
turns cells back into rows in one aggregation (no extra pass to discover the
column names).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regdesk.functions.text import header_column_name
from regdesk.sources.tables import SHEET_CELLS, read_table

ROW_KEY = ["file_name", "sheet_name", "row_no"]
# Columns of a payment file, by normalised header name.
STAGING_COLUMNS = ("sno", "divno", "paydate", "holdername", "amount")
# Spreadsheet day serials count from this date.
SERIAL_EPOCH = "1899-12-30"

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_SERIAL = r"^[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def normalize_headers(cells: DataFrame, normalize: bool = True) -> DataFrame:
    """Each header cell with the column name it stands for: spaces removed and
    lower-cased, or the header text as typed when ``normalize`` is off."""
    name = header_column_name("cell_value") if normalize else F.col("cell_value")
    return (cells.where(F.col("row_no") == 0)
            .select("file_name", "sheet_name", "col_no", F.col("cell_value").alias("header"),
                    name.alias("column_name")))


def parse_sheet_date(c: F.Column) -> F.Column:
    """``yyyy-MM-dd`` text or a whole spreadsheet day serial to a date."""
    serial = F.date_add(F.lit(SERIAL_EPOCH).cast("date"), c.try_cast("int"))
    return F.when(c.rlike(ISO_DATE), c.try_cast("date")).when(c.rlike(DAY_SERIAL), serial)


def _named_cells(cells: DataFrame, normalize: bool) -> DataFrame:
    """Cells below the headers, with the name of their column; empty text is NULL."""
    headers = normalize_headers(cells, normalize).select("file_name", "sheet_name", "col_no", "column_name")
    return (cells.where(F.col("row_no") > 0)
            .join(headers, ["file_name", "sheet_name", "col_no"], "left")
            .select(*ROW_KEY, "column_name", "col_no",
                    F.when(F.col("cell_value") != "", F.col("cell_value")).alias("value")))


def sheet_table(cells: DataFrame, columns: list[str], normalize: bool = True) -> DataFrame:
    """Any uploaded sheet as a table of text ``columns``, one row per (file, sheet,
    row > 0) with a cell, named by the normalised headers (or the headers as
    typed). When two columns carry the same name, the leftmost one's cell is kept."""
    wide = (_named_cells(cells, normalize).groupBy(*ROW_KEY).pivot("column_name", list(columns))
            .agg(F.min(F.struct("col_no", "value")).alias("cell")))
    return wide.select(*ROW_KEY, *[F.col(f"`{c}`.value").alias(c) for c in columns])


def sheet_rows(cells: DataFrame, normalize: bool = True) -> DataFrame:
    """As ``sheet_table`` for columns not known beforehand: each row's named cells
    are a map (``cells``) from column name to text, so uploads may differ in
    their columns without limit."""
    cell = F.struct("column_name", "col_no", "value")
    row = _named_cells(cells, normalize).groupBy(*ROW_KEY).agg(F.sort_array(F.collect_list(
        F.when(F.col("column_name") != "", cell))).alias("row"))
    first_of_name = F.filter("row", lambda c, i: (i == 0) | (F.get("row", i - 1)["column_name"] != c["column_name"]))
    entries = F.transform(first_of_name, lambda c: F.struct(c["column_name"], c["value"]))
    return row.select(*ROW_KEY, F.map_from_entries(entries).alias("cells"))


def import_staging(cells: DataFrame, normalize: bool = True) -> DataFrame:
    """Staging rows from workbook cells, typed, with ``matched`` NULL. Each
    (file, sheet, row, column) holds one cell."""
    # Should two columns carry the same name, the leftmost one's cell is kept,
    # so the result never depends on the order rows arrive in.
    wide = sheet_table(cells, list(STAGING_COLUMNS), normalize)
    sno, paydate, amount = F.col("sno"), F.col("paydate"), F.col("amount")
    return wide.select(
        *ROW_KEY,
        F.when(sno.rlike(WHOLE_NUMBER), sno.try_cast("bigint")).alias("sno"),
        F.col("divno"),
        parse_sheet_date(paydate).alias("paydate"),
        F.col("holdername"),
        F.when(amount.rlike(DECIMAL_TEXT), amount.try_cast("decimal(18,2)")).alias("amount"),
        F.lit(None).cast("int").alias("matched"),
    )


def import_workbooks(spark: SparkSession, path: str, sheet: str | None = None) -> DataFrame:
    """Staging rows straight from uploaded ``.xlsx`` files under ``path``."""
    from regdesk.sources.workbooks import read_workbook_cells

    return import_staging(read_workbook_cells(spark, path, sheet))


def normalize_headers_from(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_headers(read_table(spark, folder, SHEET_CELLS))


def import_staging_from(spark: SparkSession, folder: str) -> DataFrame:
    return import_staging(read_table(spark, folder, SHEET_CELLS))


# DuckDB SQL stating the results of the workbook loaders.
NORMALIZE_HEADERS_SQL = """
SELECT DISTINCT file_name, sheet_name, col_no, cell_value AS header,
       lower(replace(cell_value, ' ', '')) AS column_name
FROM sheet_cells WHERE row_no = 0"""

IMPORT_STAGING_SQL = """
WITH cells AS (SELECT DISTINCT file_name, sheet_name, row_no, col_no, cell_value FROM sheet_cells),
heads AS (SELECT file_name, sheet_name, col_no, lower(replace(cell_value, ' ', '')) AS name
          FROM cells WHERE row_no = 0),
body AS (SELECT c.file_name, c.sheet_name, c.row_no, c.col_no, h.name, nullif(c.cell_value, '') AS v
         FROM cells c LEFT JOIN heads h USING (file_name, sheet_name, col_no) WHERE c.row_no > 0),
wide AS (SELECT file_name, sheet_name, row_no,
                arg_min(v, col_no) FILTER (WHERE name = 'sno') AS sno,
                arg_min(v, col_no) FILTER (WHERE name = 'divno') AS divno,
                arg_min(v, col_no) FILTER (WHERE name = 'paydate') AS paydate,
                arg_min(v, col_no) FILTER (WHERE name = 'holdername') AS holdername,
                arg_min(v, col_no) FILTER (WHERE name = 'amount') AS amount
         FROM body GROUP BY file_name, sheet_name, row_no)
SELECT file_name, sheet_name, row_no,
       CASE WHEN regexp_full_match(sno, '[+-]?[0-9]+') THEN TRY_CAST(sno AS BIGINT) END AS sno,
       divno,
       CASE WHEN regexp_full_match(paydate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(paydate AS DATE)
            WHEN regexp_full_match(paydate, '[0-9]+') THEN CAST(DATE '1899-12-30' + TRY_CAST(paydate AS INTEGER) AS DATE)
       END AS paydate,
       holdername,
       CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(amount AS DECIMAL(18, 2)) END AS amount,
       CAST(NULL AS INTEGER) AS matched
FROM wide"""
