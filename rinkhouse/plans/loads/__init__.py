"""Dimension, fact and snapshot loads. Rows are validated before writing, and rejected rows are quarantined."""
