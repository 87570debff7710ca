"""Readers and writers: parquet tables, raw CSV text and CSV deliveries."""
