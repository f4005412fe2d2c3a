"""Readers and writers: Parquet tables, CSV series, JSON documents."""
