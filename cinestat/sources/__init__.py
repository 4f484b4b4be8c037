"""Readers and writers: landed tables, JSON records, Parquet and CSV sinks."""
