"""Archive old documents to limit the growth of the raw table."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull

from rinkhouse.functions.clock import timestamp
from rinkhouse.operators.joins import union_all
from rinkhouse.plans.definitions import alias_expressions
from rinkhouse.schema import RAW_API_PAYLOADS
from rinkhouse.sources.scratch import materialize
from rinkhouse.warehouse import Warehouse

_MONTH = "date_format(to_date(fetched_at), 'yyyy-MM')"
ARCHIVE = replace(
    RAW_API_PAYLOADS, name="raw_api_payloads_archive", partition_by=_MONTH
)


def archive_payloads(warehouse: Warehouse, before: datetime) -> None:
    """Move documents fetched before the cutoff to the month-partitioned archive, except each endpoint's latest.

    Documents are upserted into the archive by id before being deleted from the raw table, so a failure between
    the two writes loses no data and a rerun creates no duplicates.
    """
    raw_table = warehouse.table(RAW_API_PAYLOADS)
    latest_ids = materialize(
        raw_table.read()
        .groupBy("endpoint")
        .agg(*alias_expressions(id="max(id)"))
        .selectExpr("id", "true AS is_last")
    )
    should_archive = (col("fetched_at") < timestamp(before)) & isnull("is_last")

    def filter_payloads(payloads: DataFrame, condition: Column) -> DataFrame:
        return payloads.join(latest_ids, "id", "left").filter(condition).drop("is_last")

    payloads_to_archive = filter_payloads(raw_table.read(), should_archive)
    warehouse.table(ARCHIVE).upsert(payloads_to_archive, ["id"])
    raw_table.merge(
        payloads_to_archive,
        lambda existing: filter_payloads(existing, ~should_archive.eqNullSafe(True)),
    )


def raw_payload_archive(
    spark: SparkSession, data_dir: str, before: datetime = datetime(2024, 12, 1)
) -> DataFrame:
    """Archive old documents and return every document with its `archive_month`, which is null if not archived.

    The raw table retains each endpoint's latest document regardless of age, and any document without a fetch time.
    """
    warehouse = Warehouse.branch(spark, data_dir, "raw_api_payloads")
    archive_payloads(warehouse, before)
    archived = warehouse.read(ARCHIVE).withColumn("archive_month", expr(_MONTH))
    return union_all([warehouse.read(RAW_API_PAYLOADS), archived])
