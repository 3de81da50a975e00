"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

_SYLLABLES = "ba ke di lo mu na re si to vu pé qua zor fin wel ßa".split()


def generate_text(rng: random.Random, words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts)).coalesce(
        num_partitions
    )


def read_texts(data_dir: str) -> dict[int, str | None]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def index_by_id(df: DataFrame, key_col: str = "doc_id") -> dict[int, dict]:
    """Collect the rows into a dict keyed by `key_col`, which must be unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key_col] for row in rows}) == len(rows)
    return {row[key_col]: row for row in rows}


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql))


def positions_to_spans(positions: Iterable[int]) -> list[dict]:
    """Merge consecutive positions into maximal half-open spans."""
    spans = []
    for position in sorted(set(positions)):
        if spans and spans[-1]["end"] == position:
            spans[-1]["end"] += 1
        else:
            spans.append({"start": position, "end": position + 1})
    return spans
