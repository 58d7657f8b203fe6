"""Apply the member CDC stream to the user dimension and the member counts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from clickloom import schemas
from clickloom.dimensions.members import (
    key_by_username,
    changes_to_log_entries,
    is_upsert,
    snapshot_to_log_entries,
)
from clickloom.dimensions.mirror import MemberMirror
from clickloom.dimensions.widening import USER
from clickloom.operators.sizing import sized
from clickloom.runtime import new_work_dir
from clickloom.sources.tables import Inputs, TableSource, read_table
from clickloom.sources.topics import (
    Topic,
    read_envelope_stream,
    read_member_change_stream,
)
from clickloom.storage.tables import DELETED, KeyedTable, TableWrite
from clickloom.streaming.batches import (
    CONTINUOUS,
    DRAIN,
    CommitLog,
    JobState,
    TriggerConfig,
    start_batch_handler,
)
from clickloom.streaming.counters import increment_counts

_SEGMENT = ["province", "status", "source_type"]


def member_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        {**schemas.select_fields(schemas.MEMBER, _SEGMENT), "member_count": "bigint"},
        _SEGMENT,
    )


def start_member_sync(
    spark: SparkSession,
    snapshot: TableSource,
    changes: Topic,
    target: str,
    checkpoint: str,
    pace: TriggerConfig = CONTINUOUS,
) -> StreamingQuery:
    """Sync the user dimension at ``target``, keyed by username, from a snapshot and a CDC stream.

    The source is keyed by id, so each batch recomputes both the old and new usernames of changed members:
    a rename releases the old username, and deleting the owner of a shared username promotes the next member.
    """
    return _sync_users(
        snapshot,
        read_member_change_stream(spark, changes, pace.batch_bytes),
        target,
        checkpoint,
        pace,
    )


def start_envelope_sync(
    spark: SparkSession,
    envelopes: Topic,
    target: str,
    checkpoint: str,
    pace: TriggerConfig = CONTINUOUS,
) -> StreamingQuery:
    """Sync the user dimension at ``target`` from a topic of CDC envelopes that begins with the snapshot.

    Changes are ordered only by source log position, so the topic may have any number of partitions.
    """
    return _sync_users(
        None,
        read_envelope_stream(spark, envelopes, pace.batch_bytes),
        target,
        checkpoint,
        pace,
    )


def users_with_positions(
    spark: SparkSession, target: str, checkpoint: str
) -> DataFrame:
    """Return the user dimension with ``source_pos``, the log position of each member's last change, for auditing."""
    positions = (
        _open_member_mirror(spark, checkpoint)
        .read()
        .select("id", col("seq").alias("source_pos"))
    )
    users = USER.table(spark, target).read().select("username", "f.*")
    return users.join(positions, "id").select(*users.columns, "source_pos")


def start_member_counts(
    spark: SparkSession,
    snapshot: TableSource,
    changes: Topic,
    target: str,
    checkpoint: str,
    pace: TriggerConfig = CONTINUOUS,
) -> StreamingQuery:
    """Maintain member counts by province, status and source, retracting the old row on update or delete."""
    counts = member_counts_table(spark, target)

    def on_snapshot(members: DataFrame) -> list[TableWrite]:
        return [
            counts.replacing(
                members.groupBy(*_SEGMENT)
                .count()
                .withColumnRenamed("count", "member_count")
            )
        ]

    def on_changes(new_changes: DataFrame) -> list[TableWrite]:
        retractions = new_changes.where("before IS NOT NULL").selectExpr(
            "before.*", "-1 AS member_count"
        )
        additions = new_changes.where(is_upsert()).selectExpr(
            *schemas.MEMBER, "1 AS member_count"
        )
        return [increment_counts(counts, retractions.unionByName(additions))]

    change_stream = read_member_change_stream(spark, changes, pace.batch_bytes)
    return _start_cdc_sync(
        snapshot, change_stream, checkpoint, pace, on_snapshot, on_changes
    )


def _sync_users(
    snapshot: TableSource | None,
    changes: DataFrame,
    target: str,
    checkpoint: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    """Sync the user dimension, tracking all members per username so that a batch reads only the affected usernames."""
    users = USER.table(changes.sparkSession, target)
    holders = KeyedTable(
        changes.sparkSession,
        f"{checkpoint}/holders",
        schemas.MEMBER_CHANGE,
        ["username", "id"],
    )

    def on_snapshot(members: DataFrame) -> list[TableWrite]:
        return [
            holders.replacing(members.where("username <> ''")),
            users.replacing(key_by_username(members)),
        ]

    def on_changes(new_changes: DataFrame) -> list[TableWrite]:
        upserts = new_changes.where(is_upsert() & (col("username") != "")).drop(
            "before"
        )
        is_username_unchanged = is_upsert() & col("username").eqNullSafe(
            col("before.username")
        )
        deletes = new_changes.where(~is_username_unchanged).selectExpr(
            "seq", "'d' AS op", "id", "before.username"
        )
        holder_changes = upserts.unionByName(
            deletes.where("username <> ''"), allowMissingColumns=True
        )
        affected_keys = sized(holder_changes.select("username").distinct())
        unchanged = holders.read_keys(affected_keys, ["username"]).join(
            holder_changes, holders.keys, "left_anti"
        )
        user_updates = affected_keys.rows.join(
            key_by_username(unchanged.unionByName(upserts)), "username", "left"
        )
        return [
            holders.upserting(holder_changes.withColumn(DELETED, ~is_upsert())),
            users.upserting(user_updates.withColumn(DELETED, isnull("f"))),
        ]

    return _start_cdc_sync(snapshot, changes, checkpoint, pace, on_snapshot, on_changes)


def _open_member_mirror(spark: SparkSession, checkpoint: str) -> MemberMirror:
    return MemberMirror(spark, f"{checkpoint}/members")


def _start_cdc_sync(
    snapshot: TableSource | None,
    changes: DataFrame,
    checkpoint: str,
    pace: TriggerConfig,
    on_snapshot: Callable[[DataFrame], list[TableWrite]],
    on_changes: Callable[[DataFrame], list[TableWrite]],
) -> StreamingQuery:
    """Mirror the member table in the checkpoint directory, and update derived tables along with the mirror.

    The snapshot is loaded once, on the first run. Duplicate changes and changes older than the
    mirrored row are never applied to the derived tables.
    """
    spark = changes.sparkSession
    mirror = _open_member_mirror(spark, checkpoint)

    def load_snapshot(_: JobState) -> list[TableWrite]:
        members = sized(
            snapshot_to_log_entries(read_table(spark, snapshot, schemas.MEMBER))
        ).rows
        return [mirror.replacing(members), *on_snapshot(members)]

    def process_batch(batch: DataFrame, _: JobState) -> list[TableWrite]:
        new_changes = sized(mirror.news(changes_to_log_entries(batch)))
        return (
            [mirror.upserting(new_changes.rows), *on_changes(new_changes.rows)]
            if new_changes.count
            else []
        )

    if snapshot:
        CommitLog(spark, checkpoint).commit_once("snapshot", load_snapshot)
    return start_batch_handler(changes, process_batch, checkpoint, pace)


def member_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the member snapshot and the full CDC stream, and return the resulting user dimension."""
    inputs = Inputs(spark, data_dir)
    work_dir = new_work_dir(spark, "member-sync")
    sources = inputs.path("members"), inputs.path("member_changes")
    start_member_sync(
        spark, *sources, f"{work_dir}/users", f"{work_dir}/checkpoint", DRAIN
    ).awaitTermination()
    return USER.table(spark, f"{work_dir}/users").read().select("username", "f.*")


def member_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member counts by province, status and source after applying the full CDC stream."""
    inputs = Inputs(spark, data_dir)
    work_dir = new_work_dir(spark, "member-counts")
    sources = inputs.path("members"), inputs.path("member_changes")
    start_member_counts(
        spark, *sources, f"{work_dir}/counts", f"{work_dir}/checkpoint", DRAIN
    ).awaitTermination()
    return member_counts_table(spark, f"{work_dir}/counts").read()
