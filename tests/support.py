"""Helpers for building small tables and comparing results."""

import json
import math
import os
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rinkhouse.schema import FACT_QUARANTINES, FEEDS, TABLES

SPECS = {
    name: spec
    for name, spec in (TABLES | FEEDS | FACT_QUARANTINES).items()
    if name != "seasons"
}
INVALID = object()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULT_VALUES = {"string": "x", "timestamp_ntz": datetime(2025, 1, 1)}
_STRING_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


def sample_dir(scale: str) -> str:
    """The folder of the sample tables of a scale, such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from partial rows, filling in sequential keys, required-column defaults and nulls elsewhere."""
    spec, rows = SPECS[table_name], list(rows)
    assert all(set(row) <= set(spec.columns) for row in rows)
    columns = {}
    for field in spec.fields:
        default = _DEFAULT_VALUES.get(field.type) if field.required else None
        values = [
            row.get(field.name, row_num if field.name == spec.key else default)
            for row_num, row in enumerate(rows, 1)
        ]
        if field.type in _STRING_PARSERS:
            values = [
                _STRING_PARSERS[field.type](value) if isinstance(value, str) else value
                for value in values
            ]
        columns[field.name] = pa.array(values, _ARROW_TYPES[field.type])
    return pa.table(columns)


def frame(spark: SparkSession, table_name: str, *rows: Mapping) -> DataFrame:
    """Create a DataFrame from partial rows using the named table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SPECS[table_name].ddl
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that reading it needs no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given rows as Parquet tables in `data_dir`. Unspecified tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SPECS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def exact_json(text: str | None):
    """Parse JSON with lossless numbers for exact comparison, or return `INVALID` if parsing fails."""

    def parse_number(literal: str) -> tuple:
        return ("number", Decimal(literal))

    try:
        return json.loads(
            text, parse_int=parse_number, parse_float=parse_number, parse_constant=int
        )
    except (TypeError, ValueError):
        return INVALID


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def with_read_counter(df: DataFrame, accumulator: Accumulator) -> DataFrame:
    """Wrap `df` so that every evaluation adds the number of rows read to `accumulator`."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def get_input_files(df: DataFrame) -> list[Path]:
    """Return the local paths of the DataFrame's input files."""
    return [Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()]


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SPECS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql))


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows as sorted tuples with nulls first, optionally selecting `columns` from a DataFrame."""
    if isinstance(data, DataFrame):
        data = (data.selectExpr(*columns) if columns else data).toArrow()
    tuples = zip(*(column.to_pylist() for column in data.columns))
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding errors."""
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    for got, wanted in zip(to_sorted_tuples(actual), to_sorted_tuples(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"
    assert actual.num_rows == expected.num_rows


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
