"""Readers and writers: text dumps, Parquet tables, CSV exports and relational databases."""
