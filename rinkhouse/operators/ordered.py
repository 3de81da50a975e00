"""Skew-tolerant window functions.

A standard window sends all rows for a key to one task. This module first counts rows per key, then range-partitions
hot keys (those larger than an average shuffle partition) into evenly sized slices. Each window is evaluated
within a slice and combined with one summary row from each of the key's other slices. Both the number of hot keys
and the number of slices are bounded by the shuffle partition count, so the summaries are safe to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    desc,
    expr,
    lit,
    row_number,
    spark_partition_id,
)

from rinkhouse.session import get_shuffle_partitions
from rinkhouse.sources.scratch import materialize

HOT_KEY_ROWS_SETTING = "spark.rinkhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Sentinel slice ID for keys that are not split.
_UNSPLIT = -1

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def order_within_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sized_like: DataFrame | None = None,
) -> "Ordered":
    """Define a window partitioned by `keys` and sorted ascending by `order_by`, which must be unique within each key.

    `sized_like` is an optional cheaper DataFrame for detecting hot keys, such as the source of `df` before a join.
    It only needs a subset of the key columns.
    """
    hot_keys = _find_hot_keys(df if sized_like is None else sized_like, keys)
    if hot_keys is None:
        return Ordered(df, tuple(keys), tuple(order_by), sliced=False)
    join_condition = [df[key].eqNullSafe(hot_keys[key]) for key in hot_keys.columns]
    hot_df, regular_df = (
        df.join(broadcast(hot_keys), join_condition, how) for how in ("semi", "anti")
    )
    hot_df = hot_df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys, *order_by
    )
    hot_df = materialize(hot_df.withColumn("_slice", spark_partition_id()))
    return Ordered(
        hot_df.union(regular_df.withColumn("_slice", lit(_UNSPLIT))),
        tuple(keys),
        tuple(order_by),
        sliced=True,
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return keys larger than both the average partition and the configured threshold, or None if there are none."""
    spark = df.sparkSession
    key_counts = df.groupBy(*(key for key in keys if key in df.columns)).agg(
        count("*").alias("_size")
    )
    max_rows, total_rows = (
        key_counts.agg(F.max("_size"), F.sum("_size")).fillna(0).first()
    )
    configured_threshold = int(
        spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    threshold = max(configured_threshold, total_rows // get_shuffle_partitions(spark))
    return (
        materialize(key_counts.filter(f"_size > {threshold}").drop("_size"))
        if max_rows > threshold
        else None
    )


@dataclass(frozen=True)
class Ordered:
    """A DataFrame with window keys and ordering. Methods add columns from `new_column="SQL expression"` arguments."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    sliced: bool

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop("_slice")

    def derive(self, **exprs: str) -> "Ordered":
        """Add columns computed from row-level expressions."""
        return replace(
            self,
            frame=self.frame.withColumns(
                {name: expr(sql) for name, sql in exprs.items()}
            ),
        )

    def previous(self, **exprs: str) -> "Ordered":
        """Add the previous row's value (lag), or null for the first row of a key."""
        return self._window(
            exprs,
            local="lag({value}) OVER ({rows})",
            summary="max_by({value}, struct({order}))",
            carry="lag({summary}) OVER ({slices})",
            combined="IF(row_number() OVER ({rows}) = 1, {carry}, {local})",
        )

    def following(self, **exprs: str) -> "Ordered":
        """Add the next row's value (lead), or null for the last row of a key."""
        return self._window(
            exprs,
            local="lead({value}) OVER ({rows})",
            summary="min_by({value}, struct({order}))",
            carry="lead({summary}) OVER ({slices})",
            combined="IF(lead(1) OVER ({rows}) IS NULL, {carry}, {local})",
        )

    def running_sum(self, **exprs: str) -> "Ordered":
        """Add the cumulative sum up to and including the current row, treating null as 0."""
        return self._window(
            exprs,
            local=f"coalesce(sum({{value}}) OVER ({{rows}} {_CUMULATIVE_FRAME}), 0)",
            summary="sum({value})",
            carry=f"sum({{summary}}) OVER ({{slices}} {_PRECEDING_FRAME})",
            combined="{local} + coalesce({carry}, 0)",
        )

    def running_max(self, **exprs: str) -> "Ordered":
        """Add the cumulative maximum up to and including the current row, ignoring nulls."""
        return self._window(
            exprs,
            local=f"max({{value}}) OVER ({{rows}} {_CUMULATIVE_FRAME})",
            summary="max({value})",
            carry=f"max({{summary}}) OVER ({{slices}} {_PRECEDING_FRAME})",
            combined="greatest({local}, {carry})",
        )

    def total(self, **exprs: str) -> "Ordered":
        """Add the sum over all rows with the same key."""
        return self._window(
            exprs,
            local=f"sum({{value}}) OVER ({{rows}} {_UNBOUNDED_FRAME})",
            summary="sum({value})",
            carry=f"sum({{summary}}) OVER ({{slices}} {_UNBOUNDED_FRAME})",
            combined="coalesce({carry}, {local})",
        )

    def trailing_sum(self, length: int, **exprs: str) -> "Ordered":
        """Add a rolling integer sum over the current row and up to `length - 1` preceding rows, treating null as 0."""
        preceding_slices = f"{{slices}} ROWS BETWEEN {length} PRECEDING AND 1 PRECEDING"
        rows_needed = f"{length} - row_number() OVER ({{rows}})"
        carry_sum = f"aggregate(slice({{carry}}, 1, {rows_needed}), 0L, (total, value) -> total + value)"
        return self._window(
            exprs,
            local=f"coalesce(sum({{value}}) OVER ({{rows}} ROWS BETWEEN {length - 1} PRECEDING AND CURRENT ROW), 0)",
            summary="sort_array(collect_list(struct(_from_end, coalesce({value}, 0) AS value))).value",
            carry=f"flatten(reverse(collect_list({{summary}}) OVER ({preceding_slices})))",
            combined=f"{{local}} + IF({{carry}} IS NOT NULL AND {rows_needed} > 0, {carry_sum}, 0)",
            reach=length,
        )

    def runs(self, name: str, *columns: str) -> "Ordered":
        """Number runs of consecutive rows with equal `columns` from 1 (gaps and islands), using null-safe equality."""
        value = f"struct({', '.join(columns)})"
        return (
            self.previous(_before=value)
            .running_sum(**{name: f"int(NOT {value} <=> _before)"})
            ._drop("_before")
        )

    def rank(self, name: str) -> "Ordered":
        """Rank by all order columns except the last, which is the tie-breaker. Ties share a rank and leave a gap."""
        rank_columns = self.order[:-1]
        if not self.sliced:
            window = (
                f"PARTITION BY {self._partition} ORDER BY {', '.join(rank_columns)}"
            )
            return self.derive(**{name: f"bigint(rank() OVER ({window}))"})
        numbered = replace(
            self.running_sum(_in_key="1"), keys=self.keys + rank_columns
        ).running_sum(_in_tie="1")
        return (
            replace(numbered, keys=self.keys)
            .derive(**{name: "_in_key - _in_tie + 1"})
            ._drop("_in_key", "_in_tie")
        )

    @property
    def _partition(self) -> str:
        return ", ".join((*self.keys, "_slice") if self.sliced else self.keys)

    def _slice_ends(self, reach: int | None) -> DataFrame:
        """Return all hot-key rows or, if `reach` is set, the last `reach` per slice, reverse-numbered in `_from_end`."""
        hot_df = self.frame.filter(f"_slice <> {_UNSPLIT}")
        if reach is None:
            return hot_df
        desc_window = Window.partitionBy(*self.keys, "_slice").orderBy(
            *map(desc, self.order)
        )
        return hot_df.withColumn("_from_end", row_number().over(desc_window)).filter(
            f"_from_end <= {reach}"
        )

    def _drop(self, *columns: str) -> "Ordered":
        return replace(self, frame=self.frame.drop(*columns))

    def _window(
        self,
        exprs: dict[str, str],
        local: str,
        summary: str,
        carry: str,
        combined: str,
        reach: int | None = None,
    ) -> "Ordered":
        """Evaluate a window function defined by four SQL templates.

        `local` evaluates the function within a slice, `summary` aggregates a slice to one value, `carry` computes
        the contribution of the key's other slices from their summaries, and `combined` merges `local` and `carry`.
        If `reach` is set, each summary covers only the last `reach` rows of its slice.
        """
        keys_sql = ", ".join(self.keys)
        order_sql = ", ".join(self.order)
        row_window = f"PARTITION BY {self._partition} ORDER BY {order_sql}"
        slice_window = f"PARTITION BY {keys_sql} ORDER BY _slice"
        local_exprs = {
            name: local.format(value=value, rows=row_window)
            for name, value in exprs.items()
        }
        if not self.sliced:
            return self.derive(**local_exprs)

        summary_exprs = [
            f"{summary.format(value=value, order=order_sql)} AS _of_{name}"
            for name, value in exprs.items()
        ]
        carry_exprs = [
            f"{carry.format(summary=f'_of_{name}', slices=slice_window)} AS _carry_{name}"
            for name in exprs
        ]
        join_key = f"struct({keys_sql}, _slice) AS _piece"
        carry_df = (
            self._slice_ends(reach)
            .groupBy(*self.keys, "_slice")
            .agg(*map(expr, summary_exprs))
            .selectExpr(
                join_key,
                *carry_exprs,
                f"count(*) OVER ({slice_window} {_UNBOUNDED_FRAME}) AS _pieces",
            )
            .filter("_pieces > 1")
        )
        joined = replace(
            self,
            frame=self.frame.selectExpr("*", join_key).join(
                broadcast(carry_df), "_piece", "left"
            ),
        )
        combined_exprs = {
            name: combined.format(local=sql, carry=f"_carry_{name}", rows=row_window)
            for name, sql in local_exprs.items()
        }
        return joined.derive(**combined_exprs)._drop(*carry_df.columns)
