"""Reports on late-arriving and duplicate feed events."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.functions.clock import seconds_between
from rinkhouse.operators.joins import union_all
from rinkhouse.operators.ordered import order_within_keys
from rinkhouse.plans.definitions import alias_expressions
from rinkhouse.schema import FEEDS
from rinkhouse.sources.tables import read_table


def summarize_late_arrivals(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count distinct events and their duplicates by feed and whole days of lateness.

    A feed's first two columns must be its id, a proxy for arrival order, and its event time. As with a watermark,
    lateness is measured against the maximum event time seen so far.
    """
    arrivals = union_all(
        df.selectExpr(
            f"'{name}' AS feed", f"{df.columns[0]} AS id", f"{df.columns[1]} AS moment"
        )
        for name, df in feeds.items()
    )
    events = arrivals.groupBy("feed", "id", "moment").count()
    return (
        order_within_keys(events, ["feed"], ["id"], sized_like=arrivals)
        .running_max(latest="moment")
        .rows.withColumn("seconds_late", seconds_between("moment", "latest"))
        .groupBy("feed", *alias_expressions(days_late="seconds_late DIV 86400"))
        .agg(*alias_expressions(events="count(*)", repeats="sum(count - 1)"))
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lateness and duplicate counts per feed, which show how long daily aggregates may keep changing."""
    return summarize_late_arrivals(
        {name: read_table(spark, data_dir, name) for name in FEEDS}
    )
