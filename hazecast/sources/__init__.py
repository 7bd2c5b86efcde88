"""Readers and writers for the raw log, CSV tables and keyed Parquet tables."""
