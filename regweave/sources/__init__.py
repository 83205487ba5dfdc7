"""Readers and writers: Parquet tables, text scans, headed CSV and dated snapshots."""
