"""Data sources and sinks: Parquet datasets, delimited files and the warehouse."""
