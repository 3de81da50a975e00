"""Column expressions for parsing, serializing and inspecting JSON documents.

Parsed documents are variants. SQL null means missing or invalid and is distinct from JSON null, which is a
value. Keys are case-sensitive, and duplicate keys resolve to the last value (see `session.configure`).
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    expr,
    isnotnull,
    length,
    lit,
    map_keys,
    parse_json,
    schema_of_variant,
    to_json,
    try_variant_get,
    when,
)

from rinkhouse.functions import literals
from rinkhouse.functions.oversized import (
    MAX_DEPTH,
    MAX_DIGITS,
    MAX_NAME,
    parse_oversized_json,
)


def _no_trailing_content_sql(json_sql: str) -> str:
    """Build a SQL predicate that only whitespace follows the first JSON value, which Spark's parser doesn't check.

    The text is wrapped in an object and followed by a sentinel key derived from its hash. Trailing content either
    makes that object invalid or changes its list of keys.
    """
    sentinel_key = f"string(xxhash64({json_sql}))"
    return f"""json_object_keys('{{"value":' || {json_sql} || ',"' || {sentinel_key} || '":0}}') <=> array('value', {sentinel_key})"""


def _is_valid_json_sql(json_sql: str) -> str:
    return f"({_no_trailing_content_sql(json_sql)} AND try_parse_json({json_sql}) IS NOT NULL)"


def oversized(column: str, records_field: str = "standings") -> Column:
    """Return the `parse_oversized_json` result for valid JSON that exceeds Spark's parser limits, otherwise null."""
    may_exceed_limits = rf"""octet_length({column}) > {MAX_DIGITS} AND (
        octet_length({column}) > {MAX_NAME}
        OR octet_length({column}) - octet_length(replace(replace({column}, '[', ''), '{{', '')) > {MAX_DEPTH}
        OR {column} RLIKE r'\d{{{MAX_DIGITS // 3}}}')"""
    return parse_oversized_json(
        expr(
            f"IF({may_exceed_limits} AND NOT {_is_valid_json_sql(column)}, {column}, NULL)"
        ),
        records_field,
    )


def is_valid(column: str) -> Column:
    """Return whether the text is exactly one RFC 8259 JSON value, regardless of size; false for null."""
    return expr(_is_valid_json_sql(column)) | isnotnull(oversized(column))


def decode(column: str) -> Column:
    """Parse JSON text into a variant. Return null if it isn't exactly one valid value or is `oversized`."""
    return expr(
        f"""CASE
        WHEN NOT {_no_trailing_content_sql(column)} THEN NULL
        WHEN {column} NOT RLIKE r'{literals.INEXACT_NUMBER}' THEN try_parse_json({column})
        WHEN try_parse_json({column}) IS NOT NULL THEN try_parse_json({literals.expand_scientific_notation(column)}) END"""
    )


def normalize(column: str, variant_column: str) -> Column:
    """Return the canonical form of JSON text, given its parsed value in `variant_column`; null if invalid.

    Keys are sorted, whitespace is removed, and each string and number has a single representation, so two
    texts have the same canonical form if and only if their values are equal.
    """
    lossless_sql = literals.canonicalize_json_lossless(column)
    return expr(f"""CASE
        WHEN {variant_column} IS NULL THEN NULL
        WHEN {column} RLIKE r'{literals.INEXACT_NUMBER}' OR {column} RLIKE r'{literals.SURROGATE}' THEN {lossless_sql}
        ELSE to_json({variant_column}) END""")


def encode(value: Column | str) -> Column:
    """Serialize a variant, struct, map or array to JSON, including null fields."""
    return to_json(
        value,
        {
            "ignoreNullFields": "false",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        },
    )


def member(document: Column | str, path: str, default: str | None = None) -> Column:
    """Extract the field at a dotted path. `default` (JSON text) applies to a missing field, but not to JSON null."""
    value = try_variant_get(document, f"$.{path}", "variant")
    return value if default is None else coalesce(value, parse_json(lit(default)))


def _member_count(document: Column | str, path: str) -> Column:
    # Casting the values to boolean lets Spark count them without copying them.
    return array_size(map_keys(try_variant_get(document, path, "map<string,boolean>")))


def is_object(value: Column | str) -> Column:
    """Return whether the value is a JSON object; false for SQL null."""
    # Any object can be cast to a struct, and fields outside the struct's schema are never read.
    return isnotnull(try_variant_get(value, "$", "struct<_: boolean>"))


def record_count(document: Column | str, records_field: str = "standings") -> Column:
    """Count the array elements, object keys or string code points in a top-level field; 0 if it is missing.

    Returns null if the field is null, a number or a boolean, or if the document isn't an object.
    """
    path = f"$.{records_field}"
    value = member(document, records_field, default='""')
    return coalesce(
        array_size(try_variant_get(document, path, "array<boolean>")),
        _member_count(document, path),
        when(
            is_object(document) & (schema_of_variant(value) == "STRING"),
            length(value.cast("string")),
        ),
    )
