"""Health monitoring for the API and the ingestion runs."""
