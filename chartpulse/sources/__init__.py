"""Data sources and sinks: Parquet tables, message topics and relational databases."""
