"""Readers and writers: parquet tables, delimited text deliveries and report files."""
