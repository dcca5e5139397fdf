"""Readers for Parquet tables, CSV exports, workbooks and ZIP archives."""
