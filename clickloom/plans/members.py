"""The user dimension, and data quality checks on its source, the member change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    equal_null,
    first,
    isnull,
    max_by,
    struct,
    when,
)

from clickloom.dimensions.members import (
    PRECEDENCE_COLUMNS,
    TRACKED_COLUMNS,
    is_upsert,
    get_current_members,
    build_member_log,
    member_state,
    build_user_dimension,
    build_user_timeline,
)
from clickloom.operators.components import with_components
from clickloom.operators.lookup import lookup
from clickloom.operators.ordered import PreviousValue, prepare_ordered_scan
from clickloom.operators.sizing import sized
from clickloom.sources.tables import Inputs


def dim_user_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the username-keyed user dimension in one batch from the snapshot and change log."""
    return build_user_dimension(build_member_log(Inputs(spark, data_dir))).select(
        "username", "f.*"
    )


def user_dim_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each member change into puts and deletes for a store keyed by username.

    A rename emits a delete and a put, removing the owner of a shared username emits a put for the next
    owner, and a change with no effect on the dimension emits no row.
    """
    timeline = sized(
        build_user_timeline(
            build_member_log(Inputs(spark, data_dir)), moment=col("seq")
        )
    )
    action = when(isnull("value"), "delete").otherwise("put")
    return (
        prepare_ordered_scan(timeline, ["username"], ["moment"])
        .scan(before=PreviousValue(struct("value")))
        .rows.where("moment IS NOT NULL AND NOT value <=> before.value")
        .select(
            col("moment").alias("seq"), "username", action.alias("action"), "value.*"
        )
    )


def member_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimal set of inserts, updates and deletes that brings the member snapshot up to date."""
    old_new_states = (
        build_member_log(Inputs(spark, data_dir))
        .withColumn("state", member_state())
        .groupBy("id")
        .agg(
            first(when(isnull("seq"), col("state")), ignorenulls=True).alias("old"),
            max_by("state", struct("seq")).alias("new"),
        )
    )
    changed_columns = (
        when(~equal_null(f"old.{name}", f"new.{name}"), name)
        for name in TRACKED_COLUMNS
    )
    return (
        old_new_states.where("NOT old <=> new")
        .withColumn(
            "action",
            when(isnull("old"), "insert")
            .when(isnull("new"), "delete")
            .otherwise("update"),
        )
        .withColumn(
            "changed_columns",
            when(col("action") == "update", concat_ws(",", *changed_columns)),
        )
        .selectExpr(
            "id",
            "action",
            "changed_columns",
            "old.username AS old_username",
            "new.username AS new_username",
        )
    )


def changelog_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that were replayed, have an unknown operation or are inconsistent with the member's prior state."""
    changes = (
        build_member_log(Inputs(spark, data_dir))
        .groupBy("seq", "id", "op")
        .agg(count("*").alias("copies"))
    )
    op = col("op")
    was_live = col("was_live").eqNullSafe(True)
    anomaly = (
        when(~op.isin("c", "u", "d"), "unknown_op")
        .when((op == "c") & was_live, "create_of_live")
        .when((op == "u") & ~was_live, "update_of_absent")
        .when((op == "d") & ~was_live, "delete_of_absent")
        .when(col("copies") > 1, "replayed")
    )
    return (
        prepare_ordered_scan(sized(changes), ["id"], ["seq"])
        .scan(was_live=PreviousValue(is_upsert()))
        .rows.select("seq", "id", "op", anomaly.alias("anomaly"), "copies")
        .where("seq IS NOT NULL AND anomaly IS NOT NULL")
    )


def username_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current members with duplicate usernames, flag the one in the dimension and count the affected events."""
    inputs = Inputs(spark, data_dir)
    members = get_current_members(build_member_log(inputs)).where("username <> ''")
    duplicate_usernames = (
        members.groupBy("username")
        .agg(
            count("*").alias("holders"),
            max_by("id", struct(*PRECEDENCE_COLUMNS)).alias("shown_id"),
        )
        .where("holders > 1")
        .join(inputs.events().groupBy("username").count(), "username", "left")
    )
    return (
        lookup(members, sized(duplicate_usernames), "username", spread_by="id")
        .where("holders IS NOT NULL")
        .selectExpr(
            "id",
            "username",
            "holders",
            "id = shown_id AS visible",
            "coalesce(count, 0) AS events",
        )
    )


def member_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components, linked transitively by a shared username or phone number."""
    member_log = build_member_log(Inputs(spark, data_dir))
    identifiers = sized(
        member_log.unpivot("id", ["username", "phone"], "kind", "handle")
        .where("handle <> ''")
        .distinct()
    ).rows
    # Link each account to the smallest id with the same identifier, which connects them without pairwise edges.
    hubs = (
        identifiers.groupBy("kind", "handle")
        .agg(F.min("id").alias("hub"), F.max("id").alias("other"))
        .where("hub < other")
        .drop("other")
    )
    edges = lookup(
        identifiers, sized(hubs), ["kind", "handle"], spread_by="id"
    ).selectExpr("id AS a", "hub AS b")
    accounts = sized(
        with_components(member_log.select("id").distinct(), "id", edges.distinct())
    ).rows
    groups = accounts.groupBy("component").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup(
        accounts, sized(groups.where("group_size > 1")), "component", spread_by="id"
    ).selectExpr(
        "id",
        "coalesce(group_id, id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
