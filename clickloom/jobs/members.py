"""Batch jobs for member tables: the mirror, version history, activity profiles and lookup backfills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, struct

from clickloom import schemas
from clickloom.dimensions.arrival import lookup_members_at_arrival
from clickloom.dimensions.members import (
    changes_to_log_entries,
    build_member_log,
    build_member_versions,
    snapshot_to_log_entries,
)
from clickloom.dimensions.mirror import MemberMirror
from clickloom.dimensions.widening import USER, enrich_events
from clickloom.functions.clock import arrival_day
from clickloom.operators.lookup import lookup
from clickloom.plans.traffic import activity_profiles
from clickloom.runtime import new_work_dir
from clickloom.sources.tables import Inputs
from clickloom.storage.tables import (
    AppendTable,
    commit,
    overwrite_table,
    overwrite_day_partitions,
)


def mirror_members(
    snapshot: DataFrame, changes: DataFrame, target: str
) -> MemberMirror:
    """Merge CDC records by id into the member mirror at ``target``, seeding it from the snapshot on the first run."""
    mirror = MemberMirror(snapshot.sparkSession, target)
    if not mirror.version:
        commit(mirror.replacing(snapshot_to_log_entries(snapshot)))
    commit(mirror.upserting(mirror.news(changes_to_log_entries(changes))))
    return mirror


def backfill_missing_users(events: AppendTable, users: DataFrame) -> None:
    """Backfill the member columns of unmatched stored events from an up-to-date user dimension.

    ``events`` must have ``msg_id``, ``username``, ``user_id`` and ``repaired``; other member columns are
    optional. Matched events are left unchanged, and only day partitions with a repaired row are rewritten.
    """
    columns = [name for name in USER.columns if name in events.schema]
    members = USER.prepare(users, columns).select(
        "username", struct(*columns).alias("found")
    )
    backfilled_columns = {
        name: expr(f"if(revised, found.{name}, {name})") for name in columns
    }

    def apply_backfill(df: DataFrame) -> DataFrame:
        return (
            lookup(df, members, "username", spread_by="msg_id")
            .withColumn("revised", isnull("user_id") & isnotnull("found"))
            .withColumns(
                {**backfilled_columns, "repaired": expr("repaired OR revised")}
            )
        )

    events.revise(apply_backfill)


def member_current(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the member snapshot with all inserts, updates and deletes merged by id, and return the current rows."""
    inputs = Inputs(spark, data_dir)
    mirror = mirror_members(
        inputs.members(),
        inputs.member_changes(),
        target or new_work_dir(spark, "members"),
    )
    return mirror.live().select(*schemas.MEMBER, col("seq").alias("last_seq"))


def member_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history table: every member version with its validity period."""
    versions = build_member_versions(build_member_log(Inputs(spark, data_dir)))
    return overwrite_table(
        versions, target or new_work_dir(spark, "member-history"), ["id", "version"]
    ).read()


def member_activity_profile(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return each member's profile: recency, frequency, orders, and most frequent province and service."""
    inputs = Inputs(spark, data_dir)
    profiles = activity_profiles(
        enrich_events(inputs, "gps_province", "page_service"), USER.build(inputs)
    )
    return overwrite_table(
        profiles, target or new_work_dir(spark, "member-profiles"), ["user_id"]
    ).read()


def wide_user_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store events joined to members as of arrival time, backfill the unmatched ones, and return the result."""
    inputs = Inputs(spark, data_dir)
    enriched_df = lookup_members_at_arrival(inputs.events(), build_member_log(inputs))
    initial_df = enriched_df.withColumns(
        {"repaired": lit(False), "received_day": arrival_day()}
    )
    events = overwrite_day_partitions(
        initial_df.drop("received_at", "retries"),
        new_work_dir(spark, "looked-up-events"),
        "received_day",
    )
    backfill_missing_users(events, USER.build(inputs))
    return events.read().drop("received_day")
