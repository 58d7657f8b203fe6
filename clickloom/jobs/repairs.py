"""Update existing rows in the analytic and rejects tables, rewriting only the affected day partitions."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    first,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from clickloom import schemas
from clickloom.dimensions.members import (
    key_by_username,
    is_upsert,
    get_latest_entries,
    snapshot_to_log_entries,
)
from clickloom.dimensions.stored import DimensionPaths, StoredDimension, store_dimension
from clickloom.dimensions.widening import GEO, USER
from clickloom.functions.geohash import is_valid_coordinate
from clickloom.jobs.geo import load_areas
from clickloom.operators.lookup import lookup
from clickloom.operators.sizing import Sized, sized
from clickloom.runtime import checkpointed, new_work_dir
from clickloom.sinks.analytic import ANALYTIC_ROW, analytic_table, is_too_long
from clickloom.sources.tables import Inputs, TableSource, read_table
from clickloom.storage.pruning import collect_distinct_dates, on_days
from clickloom.storage.tables import TableWrite, overwrite_table
from clickloom.streaming.batches import DRAIN, CommitLog, JobState
from clickloom.streaming.publishing import start_analytic_load

_log = logging.getLogger(__name__)


def repair_analytic(
    spark: SparkSession,
    target: str,
    rejects: str,
    users: str,
    areas: str,
    days: tuple[date, date] | None = None,
) -> None:
    """Backfill missing members and refresh GPS area names from the stored dimensions, for all days or a date range.

    Rows that already have a member keep it. Length limits are then re-evaluated, so rows may move in either
    direction between the analytic and rejects tables. The stream can keep appending concurrently.
    """

    def apply_repairs(df: DataFrame) -> DataFrame:
        # Each step flags its own changes, so finding the affected partitions doesn't require joining full rows.
        flagged_df = df.withColumn("revised", is_too_long() != col("rejected"))
        members = StoredDimension(spark, USER, users).rows_for(
            df.where(_is_missing_member())
        )
        corrections = _find_area_corrections(df, StoredDimension(spark, GEO, areas))
        return _backfill_members(
            _apply_area_corrections(flagged_df, corrections), members
        ).withColumn("rejected", is_too_long())

    _rewrite_revised_partitions(spark, target, rejects, apply_repairs, days)


def erase_members(
    spark: SparkSession,
    target: str,
    rejects: str,
    snapshot: TableSource,
    changes: TableSource,
) -> list[str]:
    """Null out the username and registration data in stored events of snapshot members who have been deleted.

    Rows never move between tables. Old versions of the rewritten partitions are deleted if this application run
    wrote them. Any other paths are logged and returned: the erasure is incomplete until those are deleted too.
    """
    latest_changes = get_latest_entries(
        read_table(spark, changes, schemas.MEMBER_CHANGE)
    )
    deleted_members = latest_changes.where(~is_upsert()).join(
        read_table(spark, snapshot, schemas.MEMBER), "id", "left_semi"
    )
    deleted_ids = sized(
        deleted_members.select(col("id").alias("user_id"), lit(True).alias("revised"))
    )
    redacted_columns = {
        name: when(isnull("revised"), col(name)) for name in ("username", *USER.columns)
    }

    def redact_members(df: DataFrame) -> DataFrame:
        return _join_changes(
            df, deleted_ids, "user_id", among=isnotnull("user_id")
        ).withColumns(redacted_columns)

    _rewrite_revised_partitions(spark, target, rejects, redact_members)
    stale_dirs = [
        stale_dir
        for path in (target, rejects)
        for stale_dir in analytic_table(spark, path).clear()
    ]
    for stale_dir in stale_dirs:
        _log.warning(
            "Still holds earlier versions of rows, and has to be removed: %s", stale_dir
        )
    return stale_dirs


def _is_missing_member() -> Column:
    return isnull("user_id") & isnotnull("username")


def _backfill_members(df: DataFrame, members: Sized) -> DataFrame:
    """Backfill missing members by username and flag the updated rows as ``revised``."""
    member_struct = struct(*USER.columns)
    matched_member = col("member")
    joined_df = _join_changes(
        df,
        members.select(USER.key, member_struct.alias("member")),
        USER.key,
        among=_is_missing_member(),
    )
    should_backfill = (
        _is_missing_member()
        & isnotnull(matched_member)
        & (matched_member != member_struct)
    )
    backfilled_columns = {
        name: when(should_backfill, matched_member[name]).otherwise(col(name))
        for name in USER.columns
    }
    return joined_df.withColumns(
        {**backfilled_columns, "revised": col("revised") | should_backfill}
    )


def _find_area_corrections(df: DataFrame, areas: StoredDimension) -> Sized:
    """Return the current names, as ``area``, for geohash cells with stale rows. Unmatched cells get null names."""
    area_names = struct(*GEO.columns)
    coordinate_aggs = (first(name).alias(name) for name in ("lat", "lng"))
    cells = checkpointed(
        GEO.keyed(df).groupBy(GEO.key, area_names.alias("stored")).agg(*coordinate_aggs)
    )
    joined_df = cells.where(isnotnull(GEO.key)).join(
        areas.rows_for(cells).for_join, GEO.key, "left"
    )
    return sized(
        joined_df.where(area_names != col("stored"))
        .select(GEO.key, area_names.alias("area"))
        .distinct()
    )


def _apply_area_corrections(df: DataFrame, corrections: Sized) -> DataFrame:
    """Correct the GPS area names, null them for rows without a geohash, and flag changed rows as ``revised``."""
    has_valid_coordinates = is_valid_coordinate("lat", "lng").eqNullSafe(True)
    joined_df = _join_changes(
        GEO.keyed(df), corrections, GEO.key, among=has_valid_coordinates
    )
    is_current = isnotnull(GEO.key) & isnull("area")
    corrected_columns = {
        name: when(is_current, col(name)).otherwise(col("area")[name])
        for name in GEO.columns
    }
    has_changed = array(*corrected_columns.values()) != array(*GEO.columns)
    return joined_df.withColumns(
        {**corrected_columns, "revised": col("revised") | has_changed}
    )


def _join_changes(
    df: DataFrame, changes: Sized, join_key: str, among: Column
) -> DataFrame:
    """Left-join stored rows to ``changes`` (one row per key), keeping the result clustered by day.

    If ``changes`` is too large to broadcast, only the rows that satisfy ``among`` are shuffled and joined.
    """
    if changes.is_small:
        return lookup(df, changes, join_key, spread_by="msg_id")
    rebalanced_df = lookup(df.where(among), changes, join_key, spread_by="msg_id").hint(
        "rebalance", "dt"
    )
    return rebalanced_df.unionByName(df.where(~among), allowMissingColumns=True)


def _rewrite_revised_partitions(
    spark: SparkSession,
    target: str,
    rejects: str,
    transform: Callable[[DataFrame], DataFrame],
    days: tuple[date, date] | None = None,
) -> None:
    """Overwrite the day partitions where ``transform`` flags a row as ``revised``, in one commit for both tables.

    The ``rejected`` column identifies a row's source and target table. ``transform`` must keep rows clustered by day.
    """
    tables = {
        False: analytic_table(spark, target),
        True: analytic_table(spark, rejects),
    }

    def build_writes(_: JobState) -> list[TableWrite]:
        versions = {is_rejected: table.version for is_rejected, table in tables.items()}
        valid_df, rejected_df = (
            tables[is_rejected]
            .read(versions[is_rejected])
            .withColumn("rejected", lit(is_rejected))
            for is_rejected in tables
        )
        transformed_df = transform(
            valid_df.union(rejected_df).where(
                col("dt").between(*days) if days else lit(True)
            )
        )
        affected_days = collect_distinct_dates(transformed_df.where("revised"), "dt")
        if not affected_days:
            return []
        replacement_df = transformed_df.where(on_days("dt", affected_days))
        read_versions = (versions[False], versions[True])
        return [
            tables[False].replacing_days_unless(
                replacement_df,
                col("rejected"),
                tables[True],
                affected_days,
                read_versions,
            )
        ]

    CommitLog(spark, f"{target}/_rewrites").commit_next(build_writes)


def warehouse_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the analytic and rejects tables with stale dimensions, repair them with current ones, and return both."""
    inputs = Inputs(spark, data_dir)
    work_dir = new_work_dir(spark, "repair")
    output_paths = _load_with_member_snapshot(
        inputs, inputs.path("geo_store"), work_dir
    )
    areas = load_areas(
        spark,
        inputs.path("areas"),
        f"{work_dir}/areas",
        initial=inputs.path("geo_store"),
    )
    repair_analytic(
        spark, *output_paths, store_dimension(inputs, USER, work_dir), areas.path
    )
    return _read_analytic_with_rejects(spark, *output_paths)


def member_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the analytic and rejects tables, erase the members deleted since the snapshot, and return both."""
    inputs = Inputs(spark, data_dir)
    work_dir = new_work_dir(spark, "erasure")
    output_paths = _load_with_member_snapshot(
        inputs, store_dimension(inputs, GEO, work_dir), work_dir
    )
    erase_members(
        spark, *output_paths, inputs.path("members"), inputs.path("member_changes")
    )
    return _read_analytic_with_rejects(spark, *output_paths)


def _load_with_member_snapshot(
    inputs: Inputs, areas: str, work_dir: str
) -> tuple[str, str]:
    """Stream the event log into the analytic and rejects tables, using only the snapshot for member lookups."""
    users = overwrite_table(
        key_by_username(snapshot_to_log_entries(inputs.members())),
        f"{work_dir}/snapshot-users",
        ["username"],
    )
    dimensions = DimensionPaths(users.path, areas, inputs.path("page_info"))
    output_paths = f"{work_dir}/analytic", f"{work_dir}/rejects"
    source = inputs.path("mall_events")
    checkpoint = f"{work_dir}/checkpoint"
    start_analytic_load(
        inputs.spark, source, dimensions, *output_paths, checkpoint, pace=DRAIN
    ).awaitTermination()
    return output_paths


def _read_analytic_with_rejects(
    spark: SparkSession, target: str, rejects: str
) -> DataFrame:
    key_column, *other_columns = ANALYTIC_ROW
    valid_df, rejected_df = (
        analytic_table(spark, path)
        .read()
        .select(key_column, lit(name).alias("stored_in"), *other_columns)
        for name, path in (("analytic", target), ("rejects", rejects))
    )
    return valid_df.union(rejected_df)
