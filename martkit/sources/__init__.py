"""Data sources and sinks: Parquet tables, dump files, artifact files and databases."""
