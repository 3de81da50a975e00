"""Data sources and sinks: Parquet tables, the web API, landing zones, databases and scratch storage."""
