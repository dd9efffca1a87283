"""Readers and writers: click CSV, Parquet datasets and message topics."""
