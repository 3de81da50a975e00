"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    length,
    regexp_replace,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from rinkhouse.llm.corpus import (
    beside_texts,
    checkpoint,
    get_document_texts,
    read_corpus,
    exclude_documents,
)
from rinkhouse.operators.joins import join_aggregate

# Matches any whitespace run except a single space, for which the replacement would be a no-op.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def normalized(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space and return the text as UTF-8 bytes."""
    return regexp_replace(text, _IRREGULAR_SPACE, " ").cast("binary")


def find_copies(docs: DataFrame, prefix_bytes: int = 256) -> DataFrame:
    """Group documents with identical `normalized` text, returning (`doc_id`, `keep_id`, `group_size`, `kept`).

    The first scan computes each text's length and a hash of its first `prefix_bytes`. Documents with a unique
    length, or a unique prefix within that length, can't be duplicates. Only the remaining candidates are read again
    to compute a SHA-256 of their full content. Groups are aggregated rather than collected, so they can be any size.

    The smallest ID in each group is kept. Null and empty texts form one group. Rows with a null ID are dropped, the
    rest are deduplicated by ID, other columns are ignored, and empty input produces empty output.
    """
    texts_df = get_document_texts(docs)
    signatures_df = checkpoint(
        texts_df.select("doc_id", normalized("text").alias("content")).select(
            "doc_id",
            length("content").alias("length"),
            xxhash64(substring("content", 1, prefix_bytes)).alias("prefix_hash"),
        )
    )
    same_length_df = _filter_duplicate_keys(signatures_df, ["length"])
    same_prefix_df = _filter_duplicate_keys(same_length_df, ["length", "prefix_hash"])
    candidates_df = texts_df.join(
        beside_texts(same_prefix_df.select("doc_id")), "doc_id", "semi"
    )
    hashed_df = checkpoint(
        candidates_df.select(
            "doc_id", unhex(sha2(normalized("text"), 256)).alias("full_hash")
        )
    )
    groups_df = hashed_df.groupBy("full_hash").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return (
        signatures_df.join(
            join_aggregate(hashed_df, groups_df, ["full_hash"], "inner"),
            "doc_id",
            "left",
        )
        .selectExpr(
            "doc_id",
            "coalesce(keep_id, doc_id) AS keep_id",
            "coalesce(group_size, 1) AS group_size",
        )
        .withColumn("kept", expr("doc_id = keep_id"))
    )


def _filter_duplicate_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    return join_aggregate(
        rows, rows.groupBy(*keys).count().filter("count > 1"), keys, "semi"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Drop the duplicates found by `find_copies`, preserving all columns."""
    return exclude_documents(docs, find_copies(docs).filter("NOT kept"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its duplicate group's retained ID and size, and a SHA-256 of its normalized text."""
    docs = read_corpus(spark, data_dir)
    digests_df = get_document_texts(docs).select(
        "doc_id", sha2(normalized("text"), 256).alias("text_sha256")
    )
    return find_copies(docs).join(digests_df, "doc_id")
