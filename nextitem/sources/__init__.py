"""Readers and writers: parquet tables, delimited log folders and model files."""
