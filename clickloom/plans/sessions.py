"""Session-level reports.

A session consists of the events that share a non-empty ``session_id`` and have a valid device timestamp,
ordered by event time and then by message ID. Clients also send placeholder IDs, so these queries
never assume that a session fits in a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    nullif,
    struct,
    when,
    zeroifnull,
)

from clickloom.dimensions.widening import PAGE, USER, enrich_events
from clickloom.functions.clock import MINUTE_MS, event_day, is_valid_epoch_millis
from clickloom.functions.events import count_events, is_event_type
from clickloom.operators.lookup import lookup
from clickloom.operators.ordered import (
    NextValue,
    Ordered,
    PreviousValue,
    prepare_ordered_scan,
)
from clickloom.operators.pagerank import pagerank
from clickloom.operators.quantiles import median, ranked_histogram
from clickloom.operators.sizing import sized
from clickloom.sources.tables import Inputs

SESSION_ORDER = ["event_time", "msg_id"]

# Inactivity timeout: a longer gap between events means the visitor has left.
SESSION_TIMEOUT_MS = 30 * MINUTE_MS


def is_session_event() -> Column:
    """Return true for events with a non-empty session ID and a valid event time."""
    return (col("session_id") != "") & is_valid_epoch_millis("event_time")


def order_session_events(inputs: Inputs, events: DataFrame, *columns: str) -> Ordered:
    """Filter to session events, select ``columns`` and prepare them for ordered scans within each session.

    Skewed sessions are detected from the unenriched event log, so the sampling pass needs no lookups.
    """
    df = events.where(is_session_event()).select("session_id", *SESSION_ORDER, *columns)
    return prepare_ordered_scan(
        df,
        ["session_id"],
        SESSION_ORDER,
        sample_from=inputs.events().where(is_session_event()),
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its user, location, time range, entry and exit page types, and order flag."""

    def position_if_not_null(column: str) -> Column:
        return when(isnotnull(column), struct(*SESSION_ORDER))

    def first_non_null(column: str) -> Column:
        return min_by(column, position_if_not_null(column))

    return (
        enrich_events(Inputs(spark, data_dir), "user_id", "gps_province", "page_type")
        .where(is_session_event())
        .groupBy("session_id")
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            count("*").alias("events"),
            count_events("page_load").alias("page_loads"),
            bool_or(is_event_type("order")).alias("ordered"),
            *(
                first_non_null(name).alias(name)
                for name in ("user_id", "release_channel", "gps_province")
            ),
            first_non_null("page_type").alias("entry_page_type"),
            max_by("page_type", position_if_not_null("page_type")).alias(
                "exit_page_type"
            ),
        )
    )


def session_user_stitch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each anonymous event to the next signed-in user in its session, falling back to the previous one."""
    inputs = Inputs(spark, data_dir)
    events = inputs.events().withColumn("username", nullif("username", lit("")))
    stitched = (
        order_session_events(inputs, events, "username")
        .scan(later=NextValue("username"), earlier=PreviousValue("username"))
        .rows.where("username IS NULL")
        .select("msg_id", "session_id", coalesce("later", "earlier").alias("username"))
    )
    sessionless = events.where(
        isnull("username") & ~is_session_event().eqNullSafe(True)
    ).select("msg_id", "session_id")
    return (
        lookup(
            stitched,
            USER.prepare(USER.build(inputs), ["user_id"]),
            "username",
            spread_by="msg_id",
        )
        .selectExpr("msg_id", "session_id", "username AS stitched_username", "user_id")
        .unionByName(sessionless, allowMissingColumns=True)
    )


def page_dwell_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time per day, page type and service from the gaps between consecutive session events."""
    inputs = Inputs(spark, data_dir)
    group_columns = ["dt", *PAGE.columns]
    gap_ms = col("next_time") - col("event_time")
    dwell_times = (
        order_session_events(
            inputs, enrich_events(inputs, *PAGE.columns), *PAGE.columns
        )
        .scan(next_time=NextValue("event_time"))
        .rows.withColumns(
            {
                "dt": event_day("event_time"),
                "dwell": when(gap_ms <= SESSION_TIMEOUT_MS, gap_ms),
            }
        )
    )
    return (
        ranked_histogram(dwell_times, group_columns, "dwell")
        .groupBy(*group_columns)
        .agg(
            F.sum("count").alias("events"),
            F.max("ranked").alias("measured"),
            F.sum(zeroifnull("dwell") * col("count")).alias("total_ms"),
            median("dwell").alias("median_ms"),
        )
    )


def page_type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between page types within sessions. A null type marks a session entry or exit."""
    inputs = Inputs(spark, data_dir)
    page_events = enrich_events(inputs, "page_type").where("page_type IS NOT NULL")
    outgoing = struct(
        col("page_type").alias("from_type"), col("next_type").alias("to_type")
    )
    entry = struct(lit(None).alias("from_type"), col("page_type").alias("to_type"))
    transitions = when(isnull("last_type"), array(entry, outgoing)).otherwise(
        array(outgoing)
    )
    return (
        order_session_events(inputs, page_events, "page_type")
        .scan(last_type=PreviousValue("page_type"), next_type=NextValue("page_type"))
        .rows.select("session_id", inline(transitions))
        .groupBy("from_type", "to_type")
        .agg(count("*").alias("moves"), count_distinct("session_id").alias("sessions"))
        .withColumn(
            "share", col("moves") / F.sum("moves").over(Window.partitionBy("from_type"))
        )
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per day and channel that reach each funnel step in sequence: view, add to cart, order, pay.

    Uses min/max aggregates instead of scanning each session in order. The funnel is complete if the first
    add-to-cart after the first view precedes the last order before the last payment.
    """

    def position_of(event_type: str) -> Column:
        return when(is_event_type(event_type), col("position"))

    events = (
        Inputs(spark, data_dir)
        .events()
        .where(is_session_event())
        .withColumn("position", struct(*SESSION_ORDER))
    )
    sessions = sized(
        events.groupBy("session_id").agg(
            F.min("event_time").alias("start_time"),
            min_by("release_channel", "position").alias("release_channel"),
            F.min(position_of("item_view")).alias("first_view"),
            F.max(position_of("add_cart")).alias("last_cart"),
            F.max(position_of("order")).alias("last_order"),
            F.max(position_of("pay")).alias("last_pay"),
        )
    )
    eligible_sessions = sessions.rows.where(
        "first_view < last_cart AND first_view < last_order"
    )
    candidates = sessions.with_rows(eligible_sessions).select(
        "session_id", "first_view", "last_pay"
    )
    intermediate_steps = (
        lookup(
            events.where("event_id IN ('add_cart', 'order')"),
            candidates,
            "session_id",
            spread_by="msg_id",
        )
        .where("position > first_view")
        .groupBy("session_id")
        .agg(
            F.min(position_of("add_cart")).alias("cart"),
            F.max(when(expr("position < last_pay"), position_of("order"))).alias(
                "paid_order"
            ),
        )
    )
    return (
        sessions.rows.join(intermediate_steps, "session_id", "left")
        .groupBy(event_day("start_time").alias("dt"), "release_channel")
        .agg(
            count("*").alias("sessions"),
            count("first_view").alias("viewed"),
            count_if(expr("first_view < last_cart")).alias("carted"),
            count_if(expr("cart < last_order")).alias("ordered"),
            count_if(expr("cart < paid_order")).alias("paid"),
        )
    )


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score URL prefixes by running PageRank on the visitor navigation graph."""
    inputs = Inputs(spark, data_dir)
    visits = (
        inputs.events()
        .withColumn("target", PAGE.event_key())
        .where("target IS NOT NULL")
    )
    # Session entries and self-transitions have a null source. They add no edge, but their prefix is still a node.
    transitions = sized(
        order_session_events(inputs, visits, "target")
        .scan(source=PreviousValue("target"))
        .rows.withColumn("source", nullif("source", "target"))
        .groupBy("source", "target")
        .agg(count("source").alias("weight"))
    ).rows
    nodes = transitions.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    scores = pagerank(nodes, transitions.where("source IS NOT NULL"))
    return nodes.join(scores, "node").withColumnRenamed("node", "url_prefix")
