"""Strict casts to column types. Invalid values become null instead of raising an error or being coerced."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Accepted boolean strings (case-insensitive).
TRUE_STRINGS = ("true", "t", "yes", "y", "on", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "off", "0")

_ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d\z"


def _parse_date_sql(text_sql: str) -> str:
    return f"CASE WHEN {text_sql} RLIKE r'{_ISO_DATE}' THEN try_cast({text_sql} AS date) END"


def cast_string(column: str, data_type: str) -> Column:
    """Trim a string column and cast it to `data_type`. Dates must be valid and formatted as YYYY-MM-DD."""
    trimmed_sql = f"trim({column})"
    if data_type == "date":
        return expr(_parse_date_sql(trimmed_sql))
    if data_type == "boolean":
        lower_sql = f"lower({trimmed_sql})"
        return expr(
            f"CASE WHEN {lower_sql} IN {TRUE_STRINGS} THEN true WHEN {lower_sql} IN {FALSE_STRINGS} THEN false END"
        )
    return expr(f"try_cast({trimmed_sql} AS {data_type})")


def cast_json_value(column: str, data_type: str) -> Column:
    """Cast a variant to `data_type` if its JSON type matches. Integer types also accept a string of digits."""
    schema_sql = f"schema_of_variant({column})"
    text_sql = f"string({column})"
    if data_type in ("int", "bigint"):
        # Casting a variant is much slower than serializing it, so plain integers take a to_json fast path.
        return expr(rf"""CASE
            WHEN to_json({column}) RLIKE r'^-?\d+\z' THEN try_cast(to_json({column}) AS {data_type})
            WHEN {text_sql} RLIKE r'^\d+\z' OR ({text_sql} RLIKE r'^-\d+\z' AND {schema_sql} <> 'STRING')
            THEN try_cast({text_sql} AS {data_type}) END""")
    if data_type == "date":
        return expr(_parse_date_sql(text_sql))
    if data_type in ("string", "boolean"):
        return expr(
            f"CASE WHEN {schema_sql} = '{data_type.upper()}' THEN try_cast({column} AS {data_type}) END"
        )
    raise ValueError(f"no JSON value converts to {data_type}")
