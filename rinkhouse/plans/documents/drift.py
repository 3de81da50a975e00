"""Profile the structure of the schemaless raw documents to detect schema drift."""

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.operators.joins import union_all
from rinkhouse.operators.records import with_parsed_document
from rinkhouse.plans.definitions import alias_expressions
from rinkhouse.sources.scratch import materialize
from rinkhouse.sources.tables import repartition_small_scan, read_table

_LEVELS_PER_PASS = 5
_JSON_TYPE = """CASE
    WHEN value IS NULL THEN json_type
    WHEN members IS NOT NULL THEN 'object'
    WHEN elements IS NOT NULL THEN 'array'
    ELSE coalesce(map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')[schema_of_variant(value)], 'number')
END"""


def profile_json_paths(payloads: DataFrame) -> DataFrame:
    """Return the occurrence count, document count and first and last seen times for each JSON path and type.

    Each pass flattens several nesting levels without a shuffle. Deeper values, which are rare, are materialized
    and flattened in the next pass, so there is no depth limit.
    """
    nodes = with_parsed_document(payloads, "payload").selectExpr(
        "id",
        "fetched_at",
        "'$' AS json_path",
        "string(NULL) AS json_type",
        "document AS value",
    )
    counts_per_pass = []
    while True:
        nodes = nodes.filter("value IS NOT NULL")
        nodes = materialize(nodes) if counts_per_pass else nodes
        for _ in range(_LEVELS_PER_PASS):
            nodes = _explode_json_level(nodes)
        counts_per_pass.append(
            materialize(
                nodes.groupBy("id", "fetched_at", "json_path", "json_type").count()
            )
        )
        if counts_per_pass[-1].filter("json_type IS NULL").isEmpty():
            break
    metrics = alias_expressions(
        occurrences="sum(count)",
        documents="count(DISTINCT id)",
        first_seen="min(fetched_at)",
        last_seen="max(fetched_at)",
    )
    return (
        union_all(counts_per_pass)
        .filter("json_type IS NOT NULL")
        .groupBy("json_path", "json_type")
        .agg(*metrics)
    )


def _explode_json_level(nodes: DataFrame) -> DataFrame:
    """Explode each row that has a `value` into one row with its `json_type` and one row per child `value`."""
    container_columns = alias_expressions(
        members="try_cast(value AS map<string, variant>)",
        elements="try_cast(value AS array<variant>)",
    )
    node_columns = alias_expressions(
        json_type=_JSON_TYPE,
        names="map_keys(members)",
        children="coalesce(map_values(members), elements, array())",
    )
    output_columns = alias_expressions(
        json_path="IF(value IS NULL, json_path, json_path || coalesce('.' || names[index], '[]'))",
        json_type="IF(value IS NULL, json_type, NULL)",
    )
    return (
        nodes.select("*", *container_columns)
        .select("id", "fetched_at", "json_path", *node_columns)
        .selectExpr("*", "posexplode(array_append(children, NULL)) AS (index, value)")
        .select("id", "fetched_at", *output_columns, "value")
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON paths and types in the raw documents, with their counts and first and last seen times.

    Paths have the form `$.games[].home.score`, and objects and arrays are counted as well as scalars. A new path,
    or a second type for an existing path, is an early sign of an API change.
    """
    return profile_json_paths(
        repartition_small_scan(read_table(spark, data_dir, "raw_api_payloads"))
    )
