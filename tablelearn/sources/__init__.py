"""Readers and writers: explicit-schema Parquet and CSV tables."""
