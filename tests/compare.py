"""Comparison of a Spark result with DuckDB SQL stating the result, over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("walkin_visits", "call_legs", "dividend_ledger", "payment_staging", "payment_methods",
          "mail_messages", "sheet_cells", "report_mail",
          "register_ledger", "payment_files", "register_payments")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(spark_df, folder: str, sql: str) -> tuple[bool, str]:
    cols, expected = duckdb_rows(folder, sql)
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    got.sort(key=_key)
    want.sort(key=_key)
    if got == want:
        return True, ""
    extra = [r for r in got if r not in want][:5]
    missing = [r for r in want if r not in got][:5]
    return False, f"{len(got)} vs {len(want)} rows; only spark: {extra}; only duckdb: {missing}"
