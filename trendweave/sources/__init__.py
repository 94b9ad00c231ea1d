"""Readers and writers: Parquet tables, CSV report files, series files, JDBC, snapshots."""
