"""Readers and writers: Parquet tables, CSV exports, JDBC sources and versioned snapshots."""
