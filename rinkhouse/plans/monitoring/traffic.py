"""Reports on API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, spark_partition_id

from rinkhouse.functions.http import call_succeeded
from rinkhouse.operators.ordered import order_within_keys
from rinkhouse.plans.definitions import alias_expressions
from rinkhouse.sources.tables import read_table

# With this many counters, the frequent-items sketch's error is below 0.05% of the total row count.
_SKETCH_COUNTERS = 8192
_SKETCH_MERGERS = 256


def detect_outages(responses: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find streaks of at least `min_failures` consecutive failed calls per endpoint, with their recovery times."""
    calls = responses.select(
        "endpoint", "requested_at", "request_id", call_succeeded().alias("ok")
    ).distinct()
    return (
        order_within_keys(
            calls, ["endpoint"], ["requested_at", "request_id"], sized_like=responses
        )
        .following(next_at="requested_at")
        .running_sum(successes_so_far="int(ok)")
        .rows.filter("NOT ok")
        .groupBy("endpoint", "successes_so_far")
        .agg(
            *alias_expressions(
                first_request_id="min_by(request_id, struct(requested_at, request_id))",
                started_at="min(requested_at)",
                last_failed_at="max(requested_at)",
                failures="count(*)",
                recovered_at="max_by(next_at, struct(requested_at, request_id))",
            )
        )
        .filter(f"failures >= {min_failures}")
        .drop("successes_so_far")
    )


def estimate_frequent_endpoints(
    responses: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Estimate which endpoints account for at least `min_share` of the rows, in one pass with bounded memory.

    Sketches are merged in two stages, so that no task receives one from every input partition.
    """
    return (
        responses.groupBy(pmod(spark_partition_id(), lit(_SKETCH_MERGERS)))
        .agg(
            *alias_expressions(
                sketch=f"approx_top_k_accumulate(endpoint, {_SKETCH_COUNTERS})",
                total="count(*)",
            )
        )
        # Without a grouping key, a task that has no sketch would emit an empty one, which Spark can't serialize.
        .groupBy(lit("all"))
        .agg(
            *alias_expressions(
                sketch=f"approx_top_k_combine(sketch, {_SKETCH_COUNTERS})",
                total="sum(total)",
            )
        )
        .selectExpr(
            "total",
            f"inline(approx_top_k_estimate(sketch, {min(int(2 / min_share), _SKETCH_COUNTERS)}))",
        )
        .filter(f"count >= {min_share} * total")
        .selectExpr("item AS endpoint", "count AS estimated_rows")
    )


def endpoint_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each endpoint's outages and recovery times.

    An outage is two or more consecutive failed calls, regardless of the time between them; the response body is
    ignored. `recovered_at` is null for an ongoing outage.
    """
    return detect_outages(read_table(spark, data_dir, "api_responses"))


def approx_frequent_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter endpoints: all with at least 0.5% of requests, and none below 0.4%."""
    return estimate_frequent_endpoints(read_table(spark, data_dir, "api_responses"))
