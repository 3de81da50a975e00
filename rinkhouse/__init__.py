"""A hockey data warehouse on PySpark: API ingestion, validated loads, reports, streaming jobs and models."""

__version__ = "0.2.0"
