"""Readers and writers: Parquet, CSV, workbooks and report sinks."""
