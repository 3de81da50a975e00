"""Audit stored tables against their declared constraints. Loads enforce them, but migrated data is not validated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rinkhouse.functions.documents import is_valid
from rinkhouse.operators.constraints import (
    TableReader,
    unique_key_violations,
    with_foreign_key_violations,
)
from rinkhouse.operators.joins import union_all
from rinkhouse.plans.loads.bootstrap import SOURCE_TABLES
from rinkhouse.schema import RAW_API_PAYLOADS, TABLES, TableSpec
from rinkhouse.sources.tables import table_reader


def audit_table(spec: TableSpec, reader: TableReader) -> DataFrame:
    """Return the number of violating rows for each constraint of a table. Row-level checks share a single scan."""
    df = reader(spec.name)
    flagged = with_foreign_key_violations(df, spec, reader)
    violation_conditions = {
        ("not_null", column): f"{column} IS NULL" for column in spec.required
    }
    violation_conditions |= {
        ("foreign_key", column): f"array_contains(unknown.column_name, '{column}')"
        for column in spec.parents
    }
    if spec is RAW_API_PAYLOADS:
        flagged = flagged.withColumn("is_valid", is_valid("payload"))
        violation_conditions["valid_json", "payload"] = "NOT is_valid"

    def build_stack_expr(count_exprs: dict[tuple[str, str], str]) -> str:
        stack_args = ", ".join(
            f"'{rule}', '{columns}', {count_expr}"
            for (rule, columns), count_expr in count_exprs.items()
        )
        return f"stack({len(count_exprs)}, {stack_args}) AS (rule, column_names, violations)"

    violation_counts = [
        flagged.selectExpr(
            build_stack_expr(
                {
                    rule: f"count_if({condition})"
                    for rule, condition in violation_conditions.items()
                }
            )
        )
    ]
    for rule, key in (("primary_key", (spec.key,)), ("unique", spec.unique)):
        if key:
            duplicates = unique_key_violations(df, df.filter("false"), key)
            violation_counts.append(
                duplicates.selectExpr(
                    build_stack_expr(
                        {(rule, ", ".join(key)): "coalesce(sum(batch_rows), 0)"}
                    )
                )
            )
    return union_all(violation_counts).select(lit(spec.name).alias("table_name"), "*")


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows violating each primary key, unique, not-null and foreign key constraint of the stored tables."""
    reader = table_reader(spark, data_dir)
    return union_all(audit_table(TABLES[name], reader) for name in SOURCE_TABLES)
