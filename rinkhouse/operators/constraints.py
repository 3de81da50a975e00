"""Relational constraint checks on DataFrames, since Parquet does not enforce constraints."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rinkhouse.functions.clock import timestamp
from rinkhouse.functions.conversions import cast_string
from rinkhouse.operators.joins import join_aggregate, filter_by_batch_keys, union_all
from rinkhouse.schema import NOW, TABLES, TODAY, TableSpec

TableReader = Callable[[str], DataFrame]


def with_defaults(
    df: DataFrame, spec: TableSpec, now: datetime | None = None
) -> DataFrame:
    """Add any missing `spec` columns with their default values. Nulls in existing columns are not filled."""
    time_defaults = {NOW: timestamp(now), TODAY: timestamp(now)}
    missing_fields = [field for field in spec.fields if field.name not in df.columns]
    return df.withColumns(
        {
            field.name: time_defaults.get(
                field.default, expr(field.default or "NULL")
            ).cast(field.type)
            for field in missing_fields
        }
    )


def with_declared_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast mismatched columns to their declared types and add a `bad_<column>` for each.

    A value that fails to cast becomes null, and the original is preserved in `bad_<column>`.
    """
    source_types = dict(df.dtypes)
    mismatched_fields = [
        field
        for field in spec.fields
        if source_types.get(field.name, field.type) != field.type
    ]
    cast_columns = {
        field.name: (
            cast_string(field.name, field.type)
            if source_types[field.name] == "string"
            else expr(f"try_cast({field.name} AS {field.type})")
        )
        for field in mismatched_fields
    }
    raw_columns = {f"bad_{name}": expr(name) for name in cast_columns}
    cast_failures = {
        f"bad_{name}": expr(f"IF({name} IS NULL, bad_{name}, NULL)")
        for name in cast_columns
    }
    return df.withColumns(cast_columns | raw_columns).withColumns(cast_failures)


def find_missing_values(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return each row once per null required column, identified by `column_name`."""
    null_columns_sql = ", ".join(
        f"IF({column} IS NULL, '{column}', NULL)" for column in required
    )
    return df.filter(_any_null_sql(required)).selectExpr(
        "*", f"explode(array_compact(array({null_columns_sql}))) AS column_name"
    )


def with_foreign_key_violations(
    df: DataFrame, spec: TableSpec, read: TableReader
) -> DataFrame:
    """Add `unknown`, an array of foreign key violations as (column_name, missing_id, parent_table).

    Null foreign keys are valid.
    """
    violation_exprs = []
    for column, parent in spec.parents.items():
        parent_keys = read(parent).selectExpr(
            f"{TABLES[parent].key} AS _parent_{column}"
        )
        df = df.join(parent_keys, expr(f"{column} = _parent_{column}"), "left")
        violation_sql = f"struct('{column}' AS column_name, {column} AS missing_id, '{parent}' AS parent_table)"
        violation_exprs.append(
            f"IF({column} IS NOT NULL AND _parent_{column} IS NULL, array({violation_sql}), array())"
        )
    violations = expr(f"concat({', '.join(violation_exprs) or 'array()'})")
    return df.withColumn("unknown", violations).drop(
        *(f"_parent_{column}" for column in spec.parents)
    )


def primary_key_violations(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return batch keys that are null or would be duplicated on insert, with `batch_rows` and `stored_rows` counts."""
    return _key_counts(batch, stored, [key]).filter(
        f"{key} IS NULL OR batch_rows + stored_rows > 1"
    )


def unique_key_violations(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `primary_key_violations`, but keys containing a null are allowed and never count as duplicates."""
    return _key_counts(batch, stored, keys).filter(
        f"NOT ({_any_null_sql(keys)}) AND batch_rows + stored_rows > 1"
    )


def _key_counts(batch: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        union_all(
            [
                batch.selectExpr(*keys, "true AS in_batch"),
                stored.selectExpr(*keys, "false AS in_batch"),
            ]
        )
        .groupBy(*keys)
        .agg(
            expr("count_if(in_batch) AS batch_rows"),
            expr("count_if(NOT in_batch) AS stored_rows"),
        )
        .filter("batch_rows > 0")
    )


def reference_counts(parent: str, read: TableReader) -> DataFrame:
    """Count foreign key references to each `parent` key across the warehouse, as `parent_id` and `reference_count`."""
    reference_dfs = [
        read(child.name).selectExpr(f"{column} AS parent_id")
        for child in TABLES.values()
        for column, target in child.parents.items()
        if target == parent
    ]
    return (
        union_all(reference_dfs)
        .groupBy("parent_id")
        .agg(expr("count(*) AS reference_count"))
    )


def reject_where(df: DataFrame, condition: str, reason: str) -> DataFrame:
    """Set the rejection `reason` on rows that match `condition` and are not already rejected."""
    existing_reason = "reason" if "reason" in df.columns else "NULL"
    return df.withColumn(
        "reason",
        expr(f"coalesce({existing_reason}, IF({condition}, '{reason}', NULL))"),
    )


def check_rows(df: DataFrame, spec: TableSpec, read: TableReader) -> DataFrame:
    """Cast to the declared types and set `reason` to the first row-level check that each row fails.

    The checks are `bad_type`, `missing_value` and `unknown_reference`, in that order.
    """
    input_columns = df.columns
    typed_df = with_declared_types(df, spec)
    cast_failures = [
        f"{column} IS NOT NULL"
        for column in typed_df.columns
        if column not in input_columns
    ]
    checked_df = reject_where(
        typed_df, " OR ".join(cast_failures) or "false", "bad_type"
    )
    checked_df = reject_where(
        checked_df,
        _any_null_sql([name for name in spec.required if name in input_columns]),
        "missing_value",
    )
    checked_df = with_foreign_key_violations(checked_df, spec, read)
    return reject_where(checked_df, "size(unknown) > 0", "unknown_reference").drop(
        "unknown"
    )


def check_unique(df: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reject all remaining valid rows whose key is duplicated in the batch (`duplicate_in_batch`) or already stored."""
    valid_df = df.filter("reason IS NULL") if "reason" in df.columns else df
    checked_df = join_aggregate(
        df,
        unique_key_violations(
            valid_df, filter_by_batch_keys(stored, valid_df, keys[0]), keys
        ),
        keys,
    )
    checked_df = reject_where(checked_df, "batch_rows > 1", "duplicate_in_batch")
    return reject_where(checked_df, "stored_rows > 0", "already_stored").drop(
        "batch_rows", "stored_rows"
    )


def _any_null_sql(columns: Sequence[str]) -> str:
    return " OR ".join(f"{column} IS NULL" for column in columns) or "false"
