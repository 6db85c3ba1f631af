"""Readers and writers: stored Parquet tables, CSV exports, JDBC."""
