"""Readers and writers: Parquet log tables, raw text log layouts, the hit lake."""
