"""Data sources and sinks: Parquet tables, broker topics, CSV archives and scratch space."""
