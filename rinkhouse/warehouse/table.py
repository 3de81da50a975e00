"""Versioned Parquet tables with atomic commits.

Spark can't update Parquet in place, and overwriting a folder exposes readers to partial data. A table is
therefore a set of named parts, each an immutable folder. A commit writes new folders and then adds a small
version file that lists the current ones. Readers see the previous snapshot until that file appears, so a
job that fails midway leaves the table unchanged. Files are never deleted. Each table supports one writer at a time.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, explode, expr, lit

from rinkhouse.operators.joins import union_all
from rinkhouse.schema import TableSpec
from rinkhouse.sources.files import SharedFolder
from rinkhouse.sources.scratch import materialize
from rinkhouse.warehouse.ranges import (
    MIN_KEY,
    WEIGHT,
    find_range_start,
    split_oversized_ranges,
)

log = logging.getLogger(__name__)

PART = "part"
BASE = "base"
_PARTITION_PREFIX = "partition-"


class DuplicateKeyError(ValueError):
    """Raised when a write contains a key that already exists in the table."""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: each part's folder, the folders `added` by this commit, and the latest change ID.

    `last_key` is the high-water mark of all keys ever stored or reserved. If this commit wrote a named
    `batch`, `key_before_batch` is the high-water mark before that batch's first attempt.
    """

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    added: list[str] = field(default_factory=list)
    change_id: str | None = None
    last_key: int | None = None
    batch: str | None = None
    key_before_batch: int | None = None


@dataclass(frozen=True)
class _WriteResult:
    """The folders of new parts and, for tables with generated keys, the `low` and `high` keys observed on write."""

    folders: dict[str, str]
    keys: Observation


class Table:
    """A versioned table that stores its spec's columns, lineage columns and each row's part name."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        location: str,
        on_commit: Callable[["Table"], None] | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.location = location
        self.types = {column.name: column.type for column in spec.fields + spec.lineage}
        self._versions = SharedFolder(spark, f"{location}/_versions")
        self._on_commit = on_commit

    def exists(self) -> bool:
        return self._versions.has(_version_file(1))

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given or latest version. Versions are contiguous, so a binary search avoids listing files."""
        if number is None:
            upper_bound = 1
            while self._versions.has(_version_file(upper_bound)):
                upper_bound *= 2
            number = (
                bisect_left(
                    range(upper_bound),
                    True,
                    upper_bound // 2 + 1,
                    key=self._lacks_version,
                )
                - 1
            )
        return (
            TableVersion(**json.loads(self._versions.read_text(_version_file(number))))
            if number
            else TableVersion()
        )

    def create(self, source: TableVersion = TableVersion()) -> None:
        """Create the table if it doesn't exist, either empty or as a shallow clone of `source`."""
        if not self.exists():
            self._commit(
                TableVersion(),
                TableVersion(folders=source.folders, last_key=self._last_key(source)),
            )

    def read(
        self, only: Collection[str] | None = None, without: str | None = None
    ) -> DataFrame:
        """Read all or selected parts of the current snapshot. Later commits don't affect the returned DataFrame."""
        folders = self.version().folders
        names = folders.keys() if only is None else folders.keys() & set(only)
        return self._rows(folders[name] for name in sorted(names) if name != without)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read only the parts that a merge of `df` would scan."""
        version = self.version()
        target_parts = (
            df.select(self._home(df, _range_starts(self.spec, version)))
            .distinct()
            .collect()
        )
        return self.read(
            only={name for (name,) in target_parts} | self.unsorted_parts()
        )

    def unsorted_parts(self) -> set[str]:
        """Return the appended or attached parts that the next merge will redistribute into partitions."""
        partitioned = self.spec.partition_by or self.spec.range_key
        return {
            name
            for name in self.version().folders
            if partitioned and not name.startswith(_PARTITION_PREFIX)
        }

    def commits(self) -> DataFrame:
        """Stream the commit log, one row per version, for use with `added_by`. Uncommitted folders never appear."""
        self.create()
        return self.spark.readStream.schema("added array<string>").json(
            self._versions.location
        )

    def added_by(self, commits_df: DataFrame) -> DataFrame:
        """Return the rows attached, written or rewritten by a batch of commits."""
        return self._rows(
            folder for (folder,) in commits_df.select(explode("added")).collect()
        )

    def last_key(self, batch: str | None = None) -> int:
        """Return the key that the sequence resumes from. Replaying the last commit's `batch` reuses its keys."""
        return self._last_key(self.version(), batch) or 0

    def reserve_keys(self, up_to: int) -> None:
        """Advance the sequence to reserve keys that are recorded elsewhere before being written to this table."""
        current = self.version()
        self._commit(
            current, replace(current, last_key=max(up_to, self.last_key()), batch=None)
        )

    def write(self, df: DataFrame, part: str | Column) -> list[str]:
        """Write `df` as one named part, or split into parts by a column, and return the part names.

        Existing parts with the same name are replaced, so replays are idempotent. Other parts are untouched. With
        generated keys, a key that exists in another part raises `DuplicateKeyError` and nothing is committed.
        """
        current = self.version()
        batch = part if isinstance(part, str) else None
        written = self._write_part(df, batch) if batch else self._write_parts(df, part)
        self._commit(
            current,
            self._changed(current, written.folders, written, batch, check_keys=True),
        )
        return list(written.folders)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from the table's current contents."""
        current, key = self.version(), self.spec.range_key
        if key and (count := df.count()):
            written = self._write_homes(
                df,
                split_oversized_ranges(
                    _with_unit_weight(df.select(key)), [MIN_KEY], count
                ),
            )
        else:
            written = self._write_part(df, BASE)
        self._commit(current, self._changed(current, current.folders, written))

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        change_id: str | None = None,
        leaving: Collection[str] = (),
    ) -> None:
        """Rewrite only the parts affected by `changes_df`, applying `merge_fn` to their existing rows.

        Also redistributes `unsorted_parts` into their partitions and splits oversized key ranges.
        `leaving` lists unsorted parts that contain none of the changed rows; they are neither read nor rewritten.
        A non-idempotent change needs a `change_id`, and is skipped if that ID was the last one applied.
        """
        current = self.version()
        unsorted = self.unsorted_parts() - set(leaving)
        key = self.spec.range_key
        if change_id is not None and change_id == current.change_id:
            return
        range_starts = _range_starts(self.spec, current)
        incoming_dfs = self._arriving(changes_df, unsorted)
        assigned_df = union_all(
            df.select(self._home(df, range_starts).alias(PART), WEIGHT)
            for df in incoming_dfs
        )
        part_counts = dict(assigned_df.groupBy(PART).sum(WEIGHT).collect())
        if not part_counts:
            return
        existing_df = self.read(only=part_counts.keys() | unsorted)
        new_starts = range_starts
        if key:
            keys_df = union_all(
                df.select(key, WEIGHT)
                for df in [
                    _with_unit_weight(self.read(only=part_counts)),
                    *incoming_dfs,
                ]
            )
            new_starts = split_oversized_ranges(
                keys_df, range_starts, sum(part_counts.values())
            )
        if len(part_counts) == 1 and new_starts == range_starts:
            written = self._write_part(merge_fn(existing_df), *part_counts)
        else:
            written = self._write_homes(merge_fn(existing_df), new_starts)
        updated = self._changed(current, part_counts.keys() | unsorted, written)
        self._commit(
            current, replace(updated, change_id=change_id or current.change_id)
        )

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Insert `df`, replacing all existing rows with a matching key."""
        self.merge(
            df,
            lambda existing_df: existing_df.join(
                df, list(key_cols), "anti"
            ).unionByName(df, True),
        )

    def fuse(self, parts: Sequence[str]) -> None:
        """Compact several parts into one, named after the first. Their batches can't be replayed afterwards."""
        if len(parts) > 1:
            current = self.version()
            written = self._write_part(
                self.read(only=parts).hint("rebalance"), parts[0]
            )
            self._commit(current, self._changed(current, parts, written))

    def _arriving(
        self, changes_df: DataFrame, unsorted: Collection[str]
    ) -> list[DataFrame]:
        """Return the rows that a merge must assign to parts, with a `WEIGHT` column.

        Unsorted parts can be large. If the range key isn't unique, they are scanned once and counted per key.
        """
        source_dfs = [changes_df, self.read(only=unsorted)]
        key = self.spec.range_key
        if not unsorted or key in (None, self.spec.key):
            return [_with_unit_weight(df) for df in source_dfs]
        keys_df = union_all(df.select(key) for df in source_dfs)
        return [materialize(keys_df.groupBy(key).agg(F.count("*").alias(WEIGHT)))]

    def _lacks_version(self, number: int) -> bool:
        return not self._versions.has(_version_file(number))

    def _rows(self, folders: Iterable[str]) -> DataFrame:
        if not (folders := list(folders)):
            return self._conform(
                self.spark.range(1).select().filter("false"), lit(BASE)
            )
        schema = ", ".join(
            f"{name} {type_}" for name, type_ in {**self.types, PART: "string"}.items()
        )
        return self.spark.read.schema(schema).parquet(*folders).fillna(BASE, PART)

    def _last_key(self, version: TableVersion, batch: str | None = None) -> int | None:
        if batch is not None and batch == version.batch:
            return version.key_before_batch
        if self.spec.serial and version.last_key is None and version.folders:
            return (
                self._rows(version.folders.values())
                .agg(F.max(self.spec.key))
                .first()[0]
            )
        return version.last_key

    def _changed(
        self,
        current: TableVersion,
        dropped_parts: Collection[str],
        written: _WriteResult,
        batch: str | None = None,
        check_keys: bool = False,
    ) -> TableVersion:
        """Build the next version, replacing `dropped_parts` with the written parts and advancing the key sequence."""
        retained = {
            name: folder
            for name, folder in current.folders.items()
            if name not in dropped_parts
        }
        updated = replace(current, folders=retained | written.folders, batch=batch)
        if not self.spec.serial:
            return updated
        key = self.spec.key
        previous_max = self._last_key(current, batch)
        key_stats = written.keys.get
        min_key = key_stats["low"]
        max_key = key_stats["high"]
        if (
            check_keys
            and retained
            and None not in (min_key, previous_max)
            and min_key <= previous_max
        ):
            existing_df = self._rows(retained.values()).filter(
                col(key).between(min_key, max_key)
            )
            if (
                duplicate := existing_df.join(
                    self._rows(written.folders.values()), key, "semi"
                )
                .select(key)
                .first()
            ):
                raise DuplicateKeyError(
                    f"{self.spec.name} already holds {key} {duplicate[0]}"
                )
        last_key = max(
            (
                value
                for value in (self._last_key(current), max_key)
                if value is not None
            ),
            default=None,
        )
        return replace(updated, last_key=last_key, key_before_batch=previous_max)

    def _home(self, df: DataFrame, range_starts: Sequence[int]) -> Column:
        """Return each row's target part in a merge: its key range or partition, falling back to its current part."""
        if self.spec.range_key:
            return concat(
                lit(_PARTITION_PREFIX),
                find_range_start(self.spec.range_key, range_starts),
            )
        if self.spec.partition_by:
            return expr(f"concat('{_PARTITION_PREFIX}', {self.spec.partition_by})")
        return coalesce(PART, lit(BASE)) if PART in df.columns else lit(BASE)

    def _conform(self, df: DataFrame, part: Column) -> DataFrame:
        """Project and cast `df` to the storage schema, filling missing columns with null."""
        input_cols = set(df.columns)
        columns = [
            expr(f"CAST({name if name in input_cols else 'NULL'} AS {type_}) AS {name}")
            for name, type_ in self.types.items()
        ]
        return df.select(*columns, part.cast("string").alias(PART))

    def _to_store(
        self, df: DataFrame, part: Column, key_stats: Observation
    ) -> DataFrame:
        """Conform `df` to the storage schema and observe its min and max generated keys to avoid reading them back."""
        df, key = self._conform(df, part), self.spec.key
        return (
            df.observe(key_stats, F.min(key).alias("low"), F.max(key).alias("high"))
            if self.spec.serial
            else df
        )

    def _write_part(self, df: DataFrame, part: str) -> _WriteResult:
        folder = f"{self.location}/{uuid4().hex}"
        key_stats = Observation()
        self._to_store(df, lit(part), key_stats).write.parquet(folder)
        return _WriteResult({part: folder}, key_stats)

    def _write_parts(self, df: DataFrame, part: Column) -> _WriteResult:
        root = f"{self.location}/{uuid4().hex}"
        key_stats = Observation()
        self._to_store(df, part, key_stats).withColumn(
            "folder", col(PART)
        ).write.partitionBy("folder").parquet(root)
        names = SharedFolder(self.spark, root).names("folder=*")
        return _WriteResult(
            {unquote(name.removeprefix("folder=")): f"{root}/{name}" for name in names},
            key_stats,
        )

    def _write_homes(self, df: DataFrame, range_starts: Sequence[int]) -> _WriteResult:
        return self._write_parts(
            df.withColumn(PART, self._home(df, range_starts)).hint("rebalance", PART),
            col(PART),
        )

    def _commit(self, current: TableVersion, updated: TableVersion) -> None:
        """Commit the next version. Raises `FileExistsError` if a concurrent writer committed first."""
        added = sorted(set(updated.folders.values()) - set(current.folders.values()))
        updated = replace(updated, number=current.number + 1, added=added)
        self._versions.create_text(
            _version_file(updated.number), json.dumps(asdict(updated))
        )
        log.info(
            "%s is now at version %d, with %d parts",
            self.location,
            updated.number,
            len(updated.folders),
        )
        if self._on_commit:
            self._on_commit(self)


def _with_unit_weight(df: DataFrame) -> DataFrame:
    return df.withColumn(WEIGHT, lit(1))


def _range_starts(spec: TableSpec, version: TableVersion) -> list[int]:
    """Return the lower bound of each key range, parsed from its part name."""
    names = [
        name
        for name in version.folders
        if spec.range_key and name.startswith(_PARTITION_PREFIX)
    ]
    return sorted(
        {MIN_KEY, *(int(name.removeprefix(_PARTITION_PREFIX)) for name in names)}
    )


def _version_file(number: int) -> str:
    return f"{number:012d}.json"
