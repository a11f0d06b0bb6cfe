"""Readers: parquet tables, CSV call reports, uploaded workbooks, JDBC tables."""
