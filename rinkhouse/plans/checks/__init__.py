"""Data quality reports on warehouse constraint violations and inconsistencies."""
