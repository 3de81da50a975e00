"""Ingest web API responses into the raw store, recording every attempt in the run ledger."""
