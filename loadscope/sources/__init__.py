"""Readers and writers: parquet tables, the JSON snapshot log and extracts."""
