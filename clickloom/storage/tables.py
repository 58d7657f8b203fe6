"""Parquet tables stored as numbered, immutable versions.

A write is staged in a hidden directory and becomes visible when that directory is renamed to ``version=<n>``.
Nothing is modified in place, so readers always see a consistent snapshot and an interrupted job exposes no
partial data. Like Spark checkpoints, this requires a file system with atomic directory renames.
"""

import json
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    from_json,
    lit,
    try_element_at,
    zeroifnull,
)

from clickloom.operators.lookup import null_safe_join, null_safe_semi_join
from clickloom.operators.ranking import first_per_key
from clickloom.operators.sizing import Sized, sized
from clickloom.runtime import run_in_parallel
from clickloom.schemas import Schema, to_ddl
from clickloom.storage.files import Files
from clickloom.storage.pruning import (
    SMALL_PAGE_OPTIONS,
    build_pruning_filter,
    collect_distinct_dates,
    on_days,
)

# Optional tombstone column for upserts: true deletes the stored row with that key.
DELETED = "_deleted"

MAX_LAYERS = 8

# Below this size, a full scan is faster than building a pruning filter.
_MIN_PRUNING_BYTES = 1024 * 1024

_REJECTED = "set_aside"
_CLEARED = "_cleared"
_LAYERS_FILE = "_layers.json"
_REPLACES_FILE = "_replaces.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LISTED_FILE = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


class Table:
    """Base class for versioned tables. ``AppendTable`` and ``KeyedTable`` define how versions are combined."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.files = Files(spark, path)
        self._last_seen = 0

    def folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def versions(self, pattern: str = "version=*") -> list[int]:
        """Return the version numbers of the paths matching a glob pattern (all by default), oldest first."""
        return sorted(map(_parse_version, self.files.glob(self.path, pattern)))

    @property
    def version(self) -> int:
        """The latest version, or 0 before the first write. Lists the directory once, then probes for new versions."""
        # Cleanup leaves gaps in the version sequence, so resume from its marker, which is past the gaps.
        self._last_seen = max(
            [self._last_seen, *self.versions(f"{_CLEARED}/version=*")]
        )
        if not self.files.exists(self.folder(self._last_seen)):
            self._last_seen = max(self.versions(), default=0)
        while self.files.exists(self.folder(self._last_seen + 1)):
            self._last_seen += 1
        return self._last_seen

    def no_rows(self, schema: Schema | None = None) -> DataFrame:
        """Return a DataFrame that the optimizer knows is empty, with the table's schema by default."""
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS `{name}`"
            for name, dtype in (schema or self.schema).items()
        )
        return self.spark.sql(f"SELECT {null_columns} WHERE false")

    def superseded(self) -> list[str]:
        """Return the directories that are no longer part of the current snapshot."""
        return []

    def clear(self) -> list[str]:
        """Delete superseded directories written by this run. Those from earlier runs are kept and returned.

        Any read planned before its directories were superseded must have finished.
        """
        superseded = self.superseded()
        marker = f"{self.path}/{_CLEARED}/version={self.version}"
        if self.version and not self.files.exists(marker):
            old_markers = self.files.glob(self.path, f"{_CLEARED}/version=*")
            self.files.create_json(marker, None)
            for old_marker in old_markers:
                self.files.discard(old_marker)
        for staging_dir in self.files.glob(self.path, "_staged/*"):
            if all(
                path.endswith("/_SUCCESS") for path in self.files.glob(staging_dir, "*")
            ):
                self.files.discard(staging_dir)
        return [folder for folder in superseded if not self.files.discard(folder)]


class StagedVersion(NamedTuple):
    """A written but unpublished version. If ``version`` is None, it is published under the next free number."""

    table: str
    folder: str
    version: int | None

    def publish(self, table: Table) -> None:
        """Make the version visible to readers. No-op if it is already published or was never written."""
        while table.files.exists(self.folder):
            try:
                table.files.rename(
                    self.folder, table.folder(self.version or table.version + 1)
                )
            except FileExistsError:
                if self.version:
                    raise


@dataclass(frozen=True)
class TableWrite:
    """A pending write to a table, and optionally to an ``aside`` table for rejected rows, applied by ``commit``."""

    table: Table
    rows: DataFrame
    partition_by: Sequence[str] = ()
    version: int | None = None
    side_files: dict[str, Any] = field(default_factory=dict)
    aside: Table | None = None
    options: dict[str, Any] = field(default_factory=dict)
    aside_files: dict[str, Any] = field(default_factory=dict)

    def stage(self) -> list[StagedVersion]:
        staging_dir = f"{self.table.path}/_staged/{uuid.uuid4().hex}"
        self.rows.write.options(**self.options).partitionBy(*self.partition_by).parquet(
            staging_dir
        )
        self.table.files.note_made(staging_dir)
        staged_paths = {self.table: staging_dir}
        if self.aside:
            staged_paths = {
                self.table: f"{staging_dir}/{_REJECTED}=false",
                self.aside: f"{staging_dir}/{_REJECTED}=true",
            }
        for path, sidecar_files in zip(
            staged_paths.values(), (self.side_files, self.aside_files)
        ):
            for name, content in sidecar_files.items():
                self.table.files.create_json(f"{path}/{name}", content)
        return [
            StagedVersion(table.path, path, self.version)
            for table, path in staged_paths.items()
        ]


def stage(spark: SparkSession, writes: Sequence[TableWrite]) -> list[StagedVersion]:
    """Stage writes to different tables in parallel, without publishing them."""
    return [
        staged
        for staged_versions in run_in_parallel(spark, TableWrite.stage, writes)
        for staged in staged_versions
    ]


def commit(*writes: TableWrite) -> None:
    """Stage the writes, then publish them in the order given."""
    tables = {
        table.path: table
        for write in writes
        for table in (write.table, write.aside)
        if table
    }
    for staged in stage(writes[0].table.spark, writes):
        staged.publish(tables[staged.table])


class AppendTable(Table):
    """A table where each version appends rows, optionally partitioned by a date column.

    Concurrent appends are safe, but only one job at a time may overwrite or compact partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        day_column: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.day_column = day_column

    def appending(self, df: DataFrame) -> TableWrite:
        return self._write(df.selectExpr(*self.schema))

    def appending_unless(
        self, df: DataFrame, reject_condition: Column, aside: "AppendTable"
    ) -> TableWrite:
        """Build a single-pass append that routes rejected rows to ``aside`` and the rest to this table.

        Both tables must have the same layout and be on the same file system.
        """
        return self._write(
            df.select(*self.schema, reject_condition.eqNullSafe(True).alias(_REJECTED)),
            aside=aside,
        )

    def replacing_days(
        self,
        df: DataFrame,
        days: Sequence[date | None] = (),
        through: int | None = None,
    ) -> TableWrite:
        """Build a write that overwrites every day partition in ``df`` or ``days``, including the null partition.

        If ``df`` was derived from this table, pass the version it was read from as ``through`` to preserve
        rows appended since then.
        """
        metadata = _replacement_metadata(
            days, self.version if through is None else through
        )
        return self._write(df.selectExpr(*self.schema), side_files=metadata)

    def replacing_days_unless(
        self,
        df: DataFrame,
        reject_condition: Column,
        aside: "AppendTable",
        days: Sequence[date | None],
        through: tuple[int, int],
    ) -> TableWrite:
        """Build a single-pass overwrite of day partitions in this table and ``aside``, which gets the rejected rows.

        ``through`` holds the version read from each table. Both tables must have the same layout and be on the
        same file system. ``df`` is not shuffled, so it should already be clustered by day, as it is after a read.
        """
        flagged_df = df.select(
            *self.schema, reject_condition.eqNullSafe(True).alias(_REJECTED)
        )
        metadata, rejected_metadata = (
            _replacement_metadata(days, version) for version in through
        )
        return TableWrite(
            self,
            flagged_df,
            [_REJECTED, self.day_column],
            side_files=metadata,
            aside=aside,
            aside_files=rejected_metadata,
        )

    def compacting(self, partition_filter: Column) -> TableWrite:
        """Build a write that compacts the matching day partitions. Concurrent appends are safe."""
        latest_version = self.version
        return self.replacing_days(
            self.read(latest_version).where(partition_filter), through=latest_version
        )

    def revise(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``transform`` to the whole table and rewrite only the partitions with a row flagged ``revised``."""
        latest_version = self.version
        df = transform(self.read(latest_version))
        if days := collect_distinct_dates(df.where("revised"), self.day_column):
            commit(
                self.replacing_days(
                    df.where(self.on_days(days)), through=latest_version
                )
            )

    def on_days(self, days: Sequence[date | None]) -> Column:
        return on_days(self.day_column, days)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a version, the latest by default."""
        return self._read(
            "parquet", self.schema, self.version if version is None else version
        )

    def data_files(self) -> DataFrame:
        """Return the partition day and size in ``bytes`` of each data file in the current snapshot."""
        files_df = self._read(
            "binaryFile", {**_LISTED_FILE, self.day_column: "date"}, self.version
        )
        return files_df.select(self.day_column, col("length").alias("bytes"))

    def superseded(self) -> list[str]:
        """Return the partition directories that later versions have overwritten."""
        replaced_through = self._replaced_through(self.version)
        partition_dirs = (
            self.files.glob(self.path, f"version=*/{self.day_column}=*")
            if replaced_through
            else []
        )
        return [
            path
            for path in partition_dirs
            if _parse_version(path)
            <= replaced_through.get(_parse_partition_day(path), 0)
        ]

    def clear(self) -> list[str]:
        """Extend cleanup to empty versions, unless their metadata masks superseded rows that are still on disk."""
        latest_version, remaining_dirs = self.version, super().clear()
        required_versions = self.versions("version=*/[!_]*") + (
            self.versions(f"version=*/{_REPLACES_FILE}") if remaining_dirs else []
        )
        for version in set(self.versions()) - set(required_versions):
            if version < latest_version:
                self.files.discard(self.folder(version))
        return remaining_dirs

    def _read(self, file_format: str, schema: Schema, as_of_version: int) -> DataFrame:
        """Read a snapshot. The version and day filters are applied by partition pruning, not row by row."""
        if not as_of_version:
            return self.no_rows(schema)
        df = (
            self.spark.read.format(file_format)
            .schema(to_ddl({**schema, "version": "bigint"}))
            .load(self.path)
        )
        if replaced_through := self._replaced_through(as_of_version):
            cutoff_by_day = from_json(
                lit(json.dumps(replaced_through)), "map<string, bigint>"
            )
            day = coalesce(col(self.day_column).cast("string"), lit(_NULL_PARTITION))
            df = df.where(
                col("version") > zeroifnull(try_element_at(cutoff_by_day, day))
            )
        return df.where(col("version") <= as_of_version).select(*schema)

    def _write(self, df: DataFrame, **kwargs: Any) -> TableWrite:
        partition_columns = [
            name for name in (_REJECTED, self.day_column) if name in df.columns
        ]
        # Rebalancing coalesces each small partition into one file and splits large ones across tasks.
        return TableWrite(
            self,
            df.hint("rebalance", *partition_columns) if partition_columns else df,
            partition_columns,
            **kwargs,
        )

    def _replaced_through(self, as_of_version: int) -> dict[str, int]:
        """Map each overwritten day to the highest version whose rows for that day are superseded."""
        replaced_through: dict[str, int] = {}
        overwrite_versions = (
            self.versions(f"version=*/{_REPLACES_FILE}") if self.day_column else []
        )
        for version_dir in (
            self.folder(version)
            for version in overwrite_versions
            if version <= as_of_version
        ):
            metadata = self.files.read_json(f"{version_dir}/{_REPLACES_FILE}")
            for day in [
                *metadata["days"],
                *map(
                    _parse_partition_day,
                    self.files.glob(version_dir, f"{self.day_column}=*"),
                ),
            ]:
                if metadata["through"] > replaced_through.get(day, 0):
                    replaced_through[day] = metadata["through"]
        return replaced_through


class KeyedTable(Table):
    """A single-writer, merge-on-read table with one row per key. Null is a valid key value.

    An upsert writes only the changed rows, as a new layer on top of the existing ones. At ``MAX_LAYERS``,
    the next upsert also compacts the most recent layers to keep reads cheap. Layers are sorted by
    ``time_column`` if set, otherwise by the first key, so reads of a few days or keys can skip other data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        time_column: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.time_column = time_column
        self._order = list(dict.fromkeys([time_column, *keys] if time_column else keys))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a version, the latest by default."""
        return self._visible(
            [
                self._layer(layer_version)
                for layer_version in self.layers(version or self.version)
            ]
        )

    def read_keys(
        self,
        lookup_keys: Sized,
        on: Sequence[str] | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Read the rows that match ``lookup_keys`` on the ``on`` columns, which default to the table's keys.

        Layers are filtered before they are merged, so a small batch never shuffles the table. If ``on`` includes
        the leading sort column, only the Parquet pages that may contain the requested values are read.
        """
        on, version = on or self.keys, version or self.version
        can_prune = self._order[0] in on and self.size(version) >= _MIN_PRUNING_BYTES
        pruning_filter = (
            build_pruning_filter(lookup_keys, self._order[0])
            if can_prune
            else lit(True)
        )

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return null_safe_semi_join(df, lookup_keys, on, unique_by=self.keys)

        layers = [
            filter_by_keys(self._layer(layer_version).where(pruning_filter))
            for layer_version in self.layers(version)
        ]
        if len(layers) < 2 or set(on) <= set(self.keys):
            return self._visible(layers)
        # A newer layer may have replaced a matching row with one that doesn't match.
        candidate_keys = sized(reduce(DataFrame.union, layers).select(*self.keys))
        return filter_by_keys(self.read_keys(candidate_keys, version=version))

    def replacing(self, df: DataFrame) -> TableWrite:
        """Build a write that overwrites the whole table with ``df``, which must be unique by key."""
        return self._write(
            self._flagged(df).orderBy(*self._order), self.version, beneath=[]
        )

    def upserting(self, df: DataFrame, retain: Column | None = None) -> TableWrite:
        """Build a write that applies the upserts and deletes in ``df``, which must be unique by key.

        Stored rows that fail the ``retain`` condition are considered expired and are eventually dropped.
        """
        latest_version = self.version
        base_layers = self.layers(latest_version)
        changes_df = self._flagged(df)
        needs_compaction = len(base_layers) >= MAX_LAYERS
        if needs_compaction:
            num_retained = self._layers_to_keep(base_layers)
            changes_df = self._overlay(
                [*map(self._layer, base_layers[num_retained:]), changes_df]
            )
            base_layers = base_layers[:num_retained]
        if not base_layers:
            changes_df = changes_df.where(
                ~col(DELETED) if retain is None else ~col(DELETED) & retain
            )
        # Sort potentially large layers globally so file ranges don't overlap. A single batch isn't worth the shuffle.
        sort = (
            changes_df.orderBy
            if needs_compaction or not base_layers
            else changes_df.sortWithinPartitions
        )
        return self._write(sort(*self._order), latest_version, base_layers)

    def layers(self, version: int) -> list[int]:
        """Return the layer versions that make up the snapshot at ``version``, oldest first."""
        return (
            [*self.files.read_json(f"{self.folder(version)}/{_LAYERS_FILE}"), version]
            if version
            else []
        )

    def superseded(self) -> list[str]:
        """Return the directories of compacted or overwritten layers, oldest first."""
        latest_version = self.version
        active_layers = self.layers(latest_version)
        return [
            self.folder(version)
            for version in self.versions()
            if version < latest_version and version not in active_layers
        ]

    def size(self, version: int) -> int:
        """Return the total size in bytes of a version's layers."""
        return sum(
            self.files.size(self.folder(layer)) for layer in self.layers(version)
        )

    def _layers_to_keep(self, layers: list[int]) -> int:
        """Return how many of the oldest layers to exclude from compaction.

        Apart from the last two, a layer is rewritten only once the newer layers together reach its size
        or an older layer is rewritten.
        """
        sizes = [self.files.size(self.folder(layer)) for layer in layers]
        compactable_indexes = (
            i for i in range(len(sizes)) if sizes[i] <= sum(sizes[i + 1 :])
        )
        return next(compactable_indexes, len(sizes) - 2)

    def _write(
        self, df: DataFrame, latest_version: int, beneath: list[int]
    ) -> TableWrite:
        return TableWrite(
            self,
            df,
            version=latest_version + 1,
            side_files={_LAYERS_FILE: beneath},
            options=SMALL_PAGE_OPTIONS,
        )

    def _flagged(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *self.schema, DELETED if DELETED in df.columns else f"false AS {DELETED}"
        )

    def _layer(self, version: int) -> DataFrame:
        return self.spark.read.schema(
            to_ddl({**self.schema, DELETED: "boolean"})
        ).parquet(self.folder(version))

    def _visible(self, layers: list[DataFrame]) -> DataFrame:
        return (
            self._overlay(layers).where(~col(DELETED)).drop(DELETED)
            if layers
            else self.no_rows()
        )

    def _overlay(self, layers: list[DataFrame]) -> DataFrame:
        """Merge layers into the latest row per key. The base layer, usually by far the largest, is only anti-joined."""
        base_df, *delta_dfs = layers
        if not delta_dfs:
            return base_df
        changes_df = delta_dfs[0]
        if len(delta_dfs) > 1:
            tagged_dfs = (
                df.withColumn("_layer", lit(i)) for i, df in enumerate(delta_dfs)
            )
            changes_df = first_per_key(
                reduce(DataFrame.union, tagged_dfs), self.keys, [desc("_layer")]
            ).drop("_layer")
        return null_safe_join(
            base_df, changes_df.select(*self.keys), self.keys, "left_anti"
        ).unionByName(changes_df)


def overwrite_table(df: DataFrame, path: str, keys: Sequence[str]) -> KeyedTable:
    """Overwrite the table at ``path`` with ``df``, which must be unique by key."""
    table = KeyedTable(df.sparkSession, path, dict(df.dtypes), keys)
    commit(table.replacing(df))
    return table


def overwrite_day_partitions(df: DataFrame, path: str, day_column: str) -> AppendTable:
    """Write ``df`` to the table at ``path``, overwriting only the day partitions present in ``df``."""
    table = AppendTable(df.sparkSession, path, dict(df.dtypes), day_column)
    commit(table.replacing_days(df))
    return table


def list_keyed_tables(spark: SparkSession, folder: str) -> list[KeyedTable]:
    """List the keyed tables directly under ``folder``. Schemas and keys are left empty, which is enough for cleanup."""
    layer_files = Files(spark, folder).glob(folder, f"*/version=*/{_LAYERS_FILE}")
    return [
        KeyedTable(spark, path, {}, [])
        for path in sorted({layer_file.rsplit("/", 2)[0] for layer_file in layer_files})
    ]


def _replacement_metadata(days: Sequence[date | None], through: int) -> dict[str, Any]:
    """Build the sidecar file that marks ``days`` as superseded in all versions up to and including ``through``."""
    return {
        _REPLACES_FILE: {
            "through": through,
            "days": [day.isoformat() if day else _NULL_PARTITION for day in days],
        }
    }


def _parse_version(path: str) -> int:
    return int(re.findall(r"/version=(\d+)", path)[-1])


def _parse_partition_day(folder: str) -> str:
    return folder.rsplit("=", 1)[1]
