"""Parse JSON documents into typed rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    struct,
    when,
)

from rinkhouse.functions.conversions import cast_json_value
from rinkhouse.functions.documents import (
    decode,
    is_object,
    member,
    normalize,
    oversized,
    record_count,
)
from rinkhouse.schema import TableSpec

HAS_DOCUMENT = "(document IS NOT NULL OR oversized IS NOT NULL)"


def with_optimizer_barrier(column: Column) -> Column:
    """Wrap an expensive expression in a single-element generator to prevent repeated evaluation.

    The optimizer inlines a plain expression into every filter that references it, but does not inline generators.
    """
    return explode(array(column))


def with_parsed_document(df: DataFrame, text_column: str) -> DataFrame:
    """Parse JSON text into `document`, which is null for invalid input. Use `HAS_DOCUMENT` to test validity.

    If the text exceeds the limits of Spark's parser, `oversized` holds the fallback parse result and `document`
    holds the abridged form. `parsed_text` is the text that was actually decoded.
    """
    return (
        df.withColumn("oversized", with_optimizer_barrier(oversized(text_column)))
        .withColumn("parsed_text", coalesce("oversized.abridged", text_column))
        .withColumn("document", with_optimizer_barrier(decode("parsed_text")))
    )


def canonical_text() -> Column:
    """Return the full document as canonical JSON, or null if invalid. Requires `with_parsed_document`."""
    is_complete = expr("oversized.canonical <=> oversized.abridged")
    return coalesce(
        when(is_complete, normalize("parsed_text", "document")), "oversized.canonical"
    )


def standings_count() -> Column:
    """Return the `record_count` of the full document's `standings`. Requires `with_parsed_document`."""
    return when(isnull("oversized"), record_count("document")).otherwise(
        col("oversized.records")
    )


def explode_array_entries(payloads: DataFrame, array_name: str) -> DataFrame:
    """Explode a top-level JSON array into one row per `entry`, with `payload_id`, `fetched_at` and `entry_no`."""
    # Skip parsing payloads that cannot contain the array: its name must appear literally or use a Unicode escape.
    candidates = payloads.filter(
        rf"""contains(payload, '"{array_name}"') OR contains(payload, r'\u')"""
    )
    # A valid document that exceeds the variant size limit even when abridged yields a single SQL null entry.
    entries_sql = f"""IF(document IS NULL AND {HAS_DOCUMENT}, array(NULL),
        try_variant_get(document, '$.{array_name}', 'array<variant>'))"""
    return with_parsed_document(candidates, "payload").selectExpr(
        "id AS payload_id",
        "fetched_at",
        f"posexplode({entries_sql}) AS (entry_no, entry)",
    )


def extract_typed_records(
    payloads: DataFrame, array_name: str, spec: TableSpec, paths: Mapping[str, str]
) -> DataFrame:
    """Extract typed columns from `explode_array_entries`. `paths` maps `spec` columns to dotted paths in an entry.

    Missing fields take the column default, while JSON nulls stay null. The rejection `reason` is `not_object` for
    a non-object entry, `bad_type` if a value fails to cast (and becomes null), or `too_large` if the document is
    too large to read at all. Only rejected rows retain `entry`, as JSON text.
    """
    parent_paths = sorted({path.rpartition(".")[0] for path in paths.values()} - {""})
    parent_paths = {
        f"container_{index}": path for index, path in enumerate(parent_paths)
    }
    raw_columns = {
        f"given_{name}": member("entry", path)
        for name, path in {**paths, **parent_paths}.items()
    }
    cast_columns = {
        name: cast_json_value(f"given_{name}", spec.field(name).type) for name in paths
    }
    cast_columns |= {
        name: when(is_object(f"given_{name}"), True) for name in parent_paths
    }

    cast_failed_sql = " OR ".join(
        f"{name} IS NULL AND given_{name} IS NOT NULL AND NOT is_variant_null(given_{name})"
        for name in cast_columns
    )
    field_exprs = [
        f"IF(is_object AND given_{name} IS NULL, {spec.field(name).default or 'NULL'}, {name}) AS {name}"
        for name in paths
    ]
    field_exprs.append(f"""CASE
        WHEN entry IS NULL THEN 'too_large' WHEN NOT is_object THEN 'not_object' WHEN {cast_failed_sql} THEN 'bad_type'
        END AS reason""")
    return (
        explode_array_entries(payloads, array_name)
        .withColumns(raw_columns)
        .withColumns(cast_columns | {"is_object": is_object("entry")})
        .withColumn("record", with_optimizer_barrier(struct(*map(expr, field_exprs))))
        .selectExpr(
            "payload_id",
            "fetched_at",
            "entry_no",
            "record.*",
            "nvl2(record.reason, to_json(entry), NULL) AS entry",
        )
    )
