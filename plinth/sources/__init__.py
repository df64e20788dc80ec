"""Readers and writers: Parquet tables, hour-partitioned JSON logs, CSV
exports, one-record-per-line text, and JSON feed files."""
