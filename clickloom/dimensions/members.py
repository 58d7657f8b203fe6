"""Derive current members, the user dimension and their history from the member snapshot and its change log.

The *log* is the snapshot followed by the changes. A snapshot row is an entry with a null ``seq``, which
sorts before every change. Entries are ordered by ``seq`` alone, so duplicates and row order never matter.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last, isnotnull, struct, when

from clickloom.functions.clock import cut_to_millis
from clickloom.operators.ordered import (
    NextValue,
    MinAfter,
    PreviousValue,
    SumBefore,
    prepare_ordered_scan,
)
from clickloom.operators.ranking import first_per_key
from clickloom.operators.sizing import sized
from clickloom.operators.timeline import build_priority_timeline
from clickloom.schemas import MEMBER, USER_FIELDS
from clickloom.sources.tables import Inputs

# When members share a username, the last write wins. Within the snapshot, the highest id wins.
PRECEDENCE_COLUMNS = ["seq", "id"]

# A change to any of these columns creates a new member version.
TRACKED_COLUMNS = [name for name in MEMBER if name != "id"]


def is_upsert() -> Column:
    """Return true for entries that insert or update a member, and false for deletes."""
    return col("op") != "d"


def member_state() -> Column:
    """Return a struct of the member's tracked columns after an entry is applied, or null for a delete."""
    return when(is_upsert(), struct(*TRACKED_COLUMNS))


def changes_to_log_entries(changes: DataFrame) -> DataFrame:
    """Convert changes to log entries. The warehouse stores registration times at millisecond precision."""
    return changes.withColumn("create_time", cut_to_millis("create_time"))


def snapshot_to_log_entries(members: DataFrame) -> DataFrame:
    """Convert snapshot rows to log entries."""
    return changes_to_log_entries(
        members.selectExpr(
            "bigint(NULL) AS seq",
            "'r' AS op",
            "CAST(NULL AS timestamp_ntz) AS changed_at",
            *MEMBER
        )
    )


def build_member_log(inputs: Inputs) -> DataFrame:
    """Union the member snapshot and its changes into the full log."""
    return snapshot_to_log_entries(inputs.members()).unionByName(
        changes_to_log_entries(inputs.member_changes())
    )


def get_latest_entries(log: DataFrame) -> DataFrame:
    """Return the latest entry for each id, which may be a delete."""
    return first_per_key(log, ["id"], [desc_nulls_last("seq")])


def get_current_members(log: DataFrame) -> DataFrame:
    """Return the latest entry for each member, excluding deleted members."""
    return get_latest_entries(log).where(is_upsert())


def key_by_username(members: DataFrame) -> DataFrame:
    """Re-key current members as the user dimension, with one ``f`` struct per non-empty username."""
    precedence_order = [desc_nulls_last(name) for name in PRECEDENCE_COLUMNS]
    deduplicated = first_per_key(
        members.where("username <> ''"), ["username"], precedence_order
    )
    return deduplicated.select("username", struct(*USER_FIELDS).alias("f"))


def build_user_dimension(log: DataFrame) -> DataFrame:
    """Build the user dimension as of the end of the log."""
    return key_by_username(get_current_members(log))


def build_user_timeline(
    log: DataFrame, moment: Column, fields: Iterable[str] = USER_FIELDS
) -> DataFrame:
    """Build the user dimension's history as a timeline of ``fields`` per username.

    ``moment`` is an entry's effective time, null for the snapshot. It need not be monotonic in ``seq``:
    an entry is valid from its effective time until the earliest effective time of the member's later entries.
    """
    entries = log.select(
        "id",
        "seq",
        "op",
        "username",
        moment.alias("since"),
        struct(*fields).alias("value"),
    )
    validity_intervals = (
        prepare_ordered_scan(sized(entries.distinct()), ["id"], ["seq"])
        .scan(until=MinAfter("since"))
        .rows.where(is_upsert())
        .where("username <> '' AND (since < until) IS NOT FALSE")
        .select(
            "username",
            "since",
            "until",
            struct(*PRECEDENCE_COLUMNS).alias("strength"),
            "value",
        )
    )
    return build_priority_timeline(validity_intervals, "username")


def build_member_versions(log: DataFrame) -> DataFrame:
    """Build the SCD Type 2 member history, with one row per version and its validity interval.

    A version starts when a tracked column changes or a deleted member is re-inserted, and ends at the
    next version or at a delete.
    """
    states = log.select(
        "id", "seq", "changed_at", member_state().alias("state")
    ).distinct()
    return (
        prepare_ordered_scan(states, ["id"], ["seq"], sample_from=log)
        .scan(before=PreviousValue(struct("state")))
        .where("NOT state <=> before.state")
        .scan(
            earlier_versions=SumBefore(isnotnull("state").cast("int")),
            valid_to=NextValue("changed_at"),
        )
        .rows.where("state IS NOT NULL")
        .selectExpr(
            "id",
            "int(earlier_versions + 1) AS version",
            "changed_at AS valid_from",
            "valid_to",
            "state.*",
        )
    )
