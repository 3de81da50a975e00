"""Deduplication for streams with at-least-once delivery."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicate rows, however late they arrive. Rows with the same `keys` must be identical.

    Streaming deduplication has no map-side step, so a heavily duplicated row would overload one task. Each
    Arrow batch is therefore deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrow_table = pa.Table.from_batches([batch])
            yield from arrow_table.group_by(
                arrow_table.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )
