"""Readers and writers: Parquet tables, versioned table folders, CSV feeds."""
