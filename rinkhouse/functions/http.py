"""Column expressions for API request URLs and HTTP status codes."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, isnull, lit


def request_url(base_url: str, endpoint: Column | str = "endpoint") -> Column:
    """Concatenate the base URL and the endpoint without normalizing either."""
    return concat(lit(base_url), endpoint)


def call_error(status_column: str = "http_status") -> Column:
    """Return a request's error type, or null. Only 400-599 are HTTP errors; a null status means no response."""
    return expr(f"""CASE
        WHEN {status_column} IS NULL THEN 'transport_error'
        WHEN {status_column} BETWEEN 400 AND 599 THEN 'http_error' END""")


def call_succeeded(status_column: str = "http_status") -> Column:
    """Return whether the request received a response with a non-error status; never null."""
    return isnull(call_error(status_column))
