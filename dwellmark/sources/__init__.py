"""Readers and writers for Parquet tables, delimited event and report files, and shared folders."""
