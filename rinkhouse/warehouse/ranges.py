"""Range partitioning, which lets a merge rewrite only the ranges that contain changed keys.

A table of n rows has about sqrt(n) / 16 ranges. This balances the write amplification of a single-row change against
the number of parts: a million rows give 60 ranges of 16,000 rows, and a trillion give 60,000 ranges of 16 million.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, rand

# Lower bound of the first range, which also holds rows with a null key.
MIN_KEY = -(2**63)

# The column that holds the number of rows each key represents.
WEIGHT = "_weight"

_RANGE_SIZE_FACTOR = 256
_SAMPLES_PER_RANGE = 20


def find_range_start(key: str, range_starts: Sequence[int]) -> Column:
    """Binary-search the ascending `range_starts` for the greatest value less than or equal to the key."""
    starts_array = f"from_json('{list(range_starts)}', 'array<bigint>')"
    steps = ", ".join(
        str(1 << power) for power in reversed(range(len(range_starts).bit_length()))
    )
    index = f"aggregate(array({steps}), 0, (i, step) -> IF(get({starts_array}, i + step) <= {key}, i + step, i))"
    return expr(f"get({starts_array}, {index})")


def split_oversized_ranges(
    weighted_keys: DataFrame, range_starts: Sequence[int], new_row_count: int
) -> list[int]:
    """Return `range_starts` plus split points for each range estimated to exceed twice the target size.

    Sizes are estimated by sampling `weighted_keys`, which has two columns: the key and its `WEIGHT`.
    """
    target_size = math.sqrt(
        _RANGE_SIZE_FACTOR
        * (_RANGE_SIZE_FACTOR * len(range_starts) ** 2 + new_row_count)
    )
    sample_count = floor(
        col(WEIGHT) * (_SAMPLES_PER_RANGE / target_size) + rand(seed=0)
    )
    sampled_rows = (
        weighted_keys.dropna()
        .withColumn(WEIGHT, sample_count)
        .filter(col(WEIGHT) > 0)
        .collect()
    )
    sampled_keys = sorted(key for key, count in sampled_rows for _ in range(count))
    boundaries = set(range_starts)
    for _, (*range_samples,) in groupby(
        sampled_keys, lambda key: bisect_right(range_starts, key)
    ):
        if len(range_samples) > 2 * _SAMPLES_PER_RANGE:
            boundaries.update(
                range_samples[
                    _SAMPLES_PER_RANGE : -_SAMPLES_PER_RANGE // 2 : _SAMPLES_PER_RANGE
                ]
            )
    return sorted(boundaries)
