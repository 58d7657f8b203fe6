"""The three stored dimensions, refreshed whenever events are enriched."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    first,
    format_string,
    isnotnull,
    raise_error,
    when,
)

from clickloom.dimensions.widening import GEO, PAGE, USER, Dimension, widen
from clickloom.operators.columns import with_pushdown_barrier_column
from clickloom.operators.sizing import Sized, broadcast_limit, sized
from clickloom.runtime import checkpointed, run_in_parallel
from clickloom.schemas import to_ddl
from clickloom.sources.tables import Inputs
from clickloom.storage.tables import commit

# After an update, a dimension is only read in full again once it has been unchanged for this many batches.
_STEADY_BATCHES = 12


@dataclass(frozen=True)
class DimensionPaths:
    """Storage paths of the dimensions. Each is either a job-maintained table or plain Parquet."""

    users: str
    areas: str
    pages: str


def store_dimension(inputs: Inputs, dimension: Dimension, base_path: str) -> str:
    """Build a dimension in batch, write it under ``base_path`` and return its path."""
    table = dimension.table(inputs.spark, f"{base_path}/{dimension.name}")
    commit(table.replacing(dimension.build(inputs)))
    return table.path


def store_dimensions(inputs: Inputs, base_path: str) -> DimensionPaths:
    """Build and store the user and geo dimensions. The manually maintained page dimension is used in place."""
    users_path, areas_path = run_in_parallel(
        inputs.spark,
        lambda dimension: store_dimension(inputs, dimension, base_path),
        [USER, GEO],
    )
    return DimensionPaths(users_path, areas_path, inputs.path("page_info"))


class StoredDimension:
    """A stored dimension whose updates are visible to the next lookup."""

    def __init__(self, spark: SparkSession, dimension: Dimension, path: str):
        self.dimension = dimension
        self.table = dimension.table(spark, path)
        self.version_read = 0
        self._whole: Sized | None = None
        self._is_large = False
        self._steady_for = _STEADY_BATCHES

    def read(self) -> DataFrame:
        """Read the current rows in their storage schema."""
        return self._read(self.table.version)

    def rows_for(self, events: DataFrame, new_events: int | None = None) -> Sized:
        """Return the current dimension rows that the events may need, validating key uniqueness.

        A broadcastable dimension is read in full and cached until it changes. A larger or frequently
        updated one is first filtered to the events' join keys, which usually makes it small enough to broadcast.

        ``new_events`` is the number of new events in the batch, if known. When it is given, a cached dimension
        with many rows is filtered only if the batch has fewer rows than the dimension.
        """
        version = self.table.version
        is_cached = self._whole and 0 < version == self.version_read
        if not is_cached:
            self._steady_for = (
                0 if self.version_read not in (0, version) else self._steady_for + 1
            )
            self.version_read, self._whole = version, None
            recently_changed = self._steady_for < _STEADY_BATCHES
            if (
                recently_changed
                or self._is_large
                or self._stored_bytes(version) > broadcast_limit(self.table.spark)
            ):
                return self._checked(self._read_for(events, version))
            self._whole = self._checked(self._read(version))
            self._is_large = not self._whole.is_small
        full_dimension = self._whole
        is_cheap_to_broadcast = full_dimension.is_small and (
            full_dimension.is_few or new_events is None
        )
        if is_cheap_to_broadcast or full_dimension.count <= (new_events or 0):
            return full_dimension
        if is_cached and self._is_large:
            return self._checked(self._read_for(events, version))
        return self._narrowed(full_dimension, events)

    def _read(self, version: int) -> DataFrame:
        table = self.table
        return (
            table.read(version)
            if version
            else table.spark.read.schema(to_ddl(table.schema)).parquet(table.path)
        )

    def _read_for(self, events: DataFrame, version: int) -> DataFrame:
        join_key = self.dimension.stored_key
        event_keys = self._wanted(events, join_key)
        if version:
            return self.table.read_keys(event_keys, version=version)
        return self._read(version).join(event_keys.for_join, join_key, "left_semi")

    def _narrowed(self, full_dimension: Sized, events: DataFrame) -> Sized:
        join_key = self.dimension.key
        return sized(
            full_dimension.rows.join(
                self._wanted(events, join_key).for_join, join_key, "left_semi"
            )
        )

    def _wanted(self, events: DataFrame, join_key: str) -> Sized:
        return sized(
            events.select(self.dimension.event_key().alias(join_key)).distinct()
        )

    def _stored_bytes(self, version: int) -> int:
        return (
            self.table.size(version)
            if version
            else self.table.files.size(self.table.path)
        )

    def _checked(self, stored: DataFrame) -> Sized:
        key = self.dimension.stored_key
        error_message = format_string(
            f"The {self.dimension.name} dimension has several rows for the key %s", key
        )
        unique_row = when(count("*") == 1, first("f")).otherwise(
            raise_error(error_message)
        )
        return self.dimension.prepare(
            stored.where(isnotnull(key)).groupBy(key).agg(unique_row.alias("f"))
        )


class StoredDimensions:
    """Enriches events with the latest stored user, geo and page dimensions."""

    def __init__(self, spark: SparkSession, paths: DimensionPaths):
        dim_paths = {USER: paths.users, GEO: paths.areas, PAGE: paths.pages}
        self._stored = {
            dimension: StoredDimension(spark, dimension, path)
            for dimension, path in dim_paths.items()
        }

    def widen(
        self,
        events: DataFrame,
        for_reuse: bool = False,
        by_session: bool = False,
        new_events: int | None = None,
    ) -> DataFrame:
        """Enrich events. ``for_reuse`` checkpoints the result if a join needs a shuffle, so consumers don't repeat it.

        ``by_session`` first sorts each partition by session. A session's events tend to share
        their member, location and device, so downstream shuffles and files compress better.
        """
        spark = events.sparkSession
        dim_rows = run_in_parallel(
            spark,
            lambda stored: stored.rows_for(events, new_events),
            self._stored.values(),
        )
        if by_session:
            # Spark's optimizer eliminates a sort directly below a join, but not one below a generator.
            events = with_pushdown_barrier_column(
                events.sortWithinPartitions("session_id"),
                "session_id",
                col("session_id"),
            )
        enriched = widen(events, dict(zip(self._stored, dim_rows)))
        return (
            checkpointed(enriched)
            if for_reuse and not all(rows.is_small for rows in dim_rows)
            else enriched
        )
