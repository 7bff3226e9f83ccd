"""Data sources and sinks: input directories, catalog tables and path-based Parquet tables."""
