"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous one's output.

A stage is a function of (spark, docs, sf_dir), where `sf_dir` is the data directory with `labels` and `benchmark`.
Every stage except the last only filters rows and preserves all input columns, regardless of name. Null text is
treated as empty, rows with a null `doc_id` are dropped, rows are deduplicated by `doc_id`, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.llm.corpus import read_corpus
from rinkhouse.llm.decontamination import drop_contaminated
from rinkhouse.llm.exact_copies import drop_exact_duplicates
from rinkhouse.llm.near_copies import drop_near_duplicates
from rinkhouse.llm.packing import packing_plan
from rinkhouse.llm.toxicity import drop_toxic
from rinkhouse.llm.toxicity_training import train_model_from_labels
from rinkhouse.sources.scratch import materialize_with_cleanup


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels and drop documents scoring 0.7 or higher. Empty texts are kept."""
    return drop_toxic(docs, train_model_from_labels(spark, docs, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest ID. One empty text is kept."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (5-word shingles, 0.8 similarity). Empty texts are kept."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences of at most 4,096, one row per chunk. An empty text yields only its end token."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("jaccard_join", without_near_copies),
    ("decontamination", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each output as Parquet in the shared scratch directory.

    Once a stage's output is written, its intermediate tables and the previous output are deleted, so the directory
    never holds the output of more than two stages.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus(spark, sf_dir)
        *upstream_stages, (_, stage_fn) = stages
        return materialize_with_cleanup(
            spark, lambda: stage_fn(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
