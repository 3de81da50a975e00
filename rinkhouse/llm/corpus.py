"""Corpus loading and DataFrame helpers shared by the operators."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    expr,
    max_by,
    sort_array,
    struct,
    to_json,
)

from rinkhouse.operators.joins import MAX_BROADCAST_ROWS
from rinkhouse.session import configure, overriding
from rinkhouse.sources.scratch import materialize

EMPTY_SPANS = "CAST(array() AS array<struct<start: bigint, end: bigint>>)"

_CHECKPOINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches are held off-heap, with one copy in the executor and another in its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and let Spark clean up upstream shuffle files."""
    with overriding(df.sparkSession, _CHECKPOINT_SETTINGS):
        return materialize(df)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Drop rows with a null key and deduplicate by key, keeping the row with the maximum `content_column`.

    Duplicates are detected from the key column alone to avoid shuffling the content of unique rows.
    """
    df = df.filter(col(key).isNotNull())
    duplicate_keys_df = (
        df.select(key).groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicate_keys_df.count() == 0:
        return df
    duplicate_keys_df, row_struct = beside_texts(duplicate_keys_df), struct("*")
    unique_df, duplicates_df = (
        df.join(duplicate_keys_df, df[key] == duplicate_keys_df[key], how)
        for how in ("anti", "semi")
    )
    max_row = max_by(row_struct, struct(content_column, to_json(row_struct)))
    return unique_df.union(
        duplicates_df.groupBy(key).agg(max_row.alias("best")).select("best.*")
    )


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document, with a bigint `doc_id` and a non-null `text`."""
    texts_df = docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "coalesce(CAST(text AS string), '') AS text"
    )
    return deduplicate_by_id(texts_df)


def beside_texts(ids: DataFrame, entries: str = "1") -> DataFrame:
    """Checkpoint a narrow numeric DataFrame for a join with wide rows, adding a broadcast hint if it is small enough.

    `entries` is a SQL expression for how much each row counts toward `MAX_BROADCAST_ROWS`, such as an array's
    length. Larger inputs fall back to a shuffle join.
    """
    ids = checkpoint(ids)
    entry_count = ids.agg(F.sum(expr(entries))).first()[0] or 0
    return broadcast(ids) if entry_count <= MAX_BROADCAST_ROWS else ids


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the documents not in `rejected_df`, deduplicated by `doc_id` and with all columns preserved."""
    docs = deduplicate_by_id(docs)
    rejected_df = beside_texts(rejected_df.select("doc_id"))
    return docs.join(rejected_df, docs["doc_id"] == rejected_df["doc_id"], "anti")


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent half-open spans (`doc_id`, `start`, `end`) into sorted `spans` per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn("after_gap", col("start") > max_previous_end)
        .withColumn(
            "run",
            count_if("after_gap").over(
                doc_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("doc_id", "run")
        .agg(
            F.min("start").cast("bigint").alias("start"),
            F.max("end").cast("bigint").alias("end"),
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
