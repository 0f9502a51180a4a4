"""Readers and writers: Parquet tables, raw CSV lines, headerless CSV files."""
