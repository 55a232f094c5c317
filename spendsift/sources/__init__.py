"""Readers and writers: Parquet tables, CSV exports, reports and saved model state."""
