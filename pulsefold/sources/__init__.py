"""Readers for Parquet tables, folders of whole files, and the CSV, XLSX and TCX formats."""
