"""Detect duplicate document content. Comparing SHA-256 digests avoids using the full text as a shuffle key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from rinkhouse.operators.joins import join_aggregate
from rinkhouse.operators.ordered import order_within_keys
from rinkhouse.operators.records import canonical_text, with_parsed_document
from rinkhouse.plans.definitions import alias_expressions
from rinkhouse.sources.scratch import materialize
from rinkhouse.sources.tables import read_table


def canonicalize_bodies(responses: DataFrame) -> DataFrame:
    """Return each request's body as canonical JSON, along with the lowest request id that has the same content."""
    bodies = with_parsed_document(
        responses.select("request_id", "body").dropDuplicates(["request_id"]), "body"
    )
    canonical = bodies.select("request_id", canonical_text().alias("normalized"))
    canonical = materialize(canonical.withColumn("digest", sha2("normalized", 256)))
    first_id_by_digest = canonical.groupBy("digest").agg(
        *alias_expressions(first_equal_id="min(request_id)")
    )
    return join_aggregate(canonical, first_id_by_digest, ["digest"]).selectExpr(
        "request_id", "normalized IS NOT NULL AS valid", "normalized", "first_equal_id"
    )


def build_content_versions(payloads: DataFrame) -> DataFrame:
    """Group each endpoint's consecutive identical documents into versions; reverted content starts a new version."""
    digests = payloads.selectExpr(
        "endpoint", "id", "fetched_at", "sha2(payload, 256) AS digest"
    )
    return (
        order_within_keys(digests, ["endpoint"], ["id"])
        .runs("version_no", "digest")
        .rows.groupBy("endpoint", "version_no")
        .agg(
            *alias_expressions(
                first_id="min(id)",
                last_id="max(id)",
                copies="count(*)",
                first_seen="min(fetched_at)",
                last_seen="max(fetched_at)",
            )
        )
    )


def payload_json_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every response body to canonical JSON so that duplicates can be detected.

    Returns one row per request, regardless of status. Whitespace, key order, escaping and number formatting are
    ignored. `first_equal_id` is the lowest request id with the same content, or null for an invalid body.
    """
    return canonicalize_bodies(read_table(spark, data_dir, "api_responses"))


def payload_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the content change history of each endpoint.

    Each row covers consecutive documents with identical text, in insertion order, and gives the number of copies
    and their first and last fetch times.
    """
    return build_content_versions(read_table(spark, data_dir, "raw_api_payloads"))
