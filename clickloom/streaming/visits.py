"""Sessionize each user's events into visits by inactivity gap, ignoring client-reported session ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_interval,
    session_window,
    timestamp_millis,
)
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.clock import MINUTE_MS, SECOND_MS, floor_to
from clickloom.functions.events import count_events
from clickloom.operators.sizing import sized
from clickloom.runtime import checkpointed
from clickloom.sources.tables import Inputs
from clickloom.storage.pruning import build_time_range_filter
from clickloom.storage.tables import DELETED, KeyedTable, TableWrite
from clickloom.streaming.batches import (
    CONTINUOUS,
    JobState,
    TriggerConfig,
    start_batch_handler,
)
from clickloom.streaming.event_log import drain_event_log, timed_events

VISIT = {
    "username": "string",
    **dict.fromkeys(["visit_start", "visit_end", "events", "page_loads"], "bigint"),
}


def visits_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, path, VISIT, ["username", "visit_start"], time_column="visit_start"
    )


def start_visits(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: TriggerConfig = CONTINUOUS,
    gap_ms: int = 30 * MINUTE_MS,
) -> StreamingQuery:
    """Maintain each user's visits, which end after an inactivity gap longer than ``gap_ms``.

    A batch is merged only with stored visits near its time range. Late events always count and may merge two visits.
    """
    visits = visits_table(spark, target)

    def process_batch(events: DataFrame, _: JobState) -> list[TableWrite]:
        if not visits.version:
            return [
                visits.upserting(
                    _merge_partial_visits(_build_partial_visits(events, gap_ms), gap_ms)
                )
            ]
        partial_visits = sized(_build_partial_visits(events, gap_ms))
        time_filter = build_time_range_filter(
            partial_visits.rows, "visit_start", "visit_end", margin=gap_ms
        )
        existing = checkpointed(
            visits.read_keys(partial_visits, ["username"]).where(time_filter)
        )
        merged = checkpointed(
            _merge_partial_visits(partial_visits.rows.unionByName(existing), gap_ms)
        )
        upserts = merged.join(existing, list(VISIT), "left_anti").withColumn(
            DELETED, lit(False)
        )
        deletes = existing.join(merged, visits.keys, "left_anti").withColumn(
            DELETED, lit(True)
        )
        return [visits.upserting(upserts.unionByName(deletes))]

    events = (
        timed_events(spark, source, pace)
        .where("username <> ''")
        .select("username", "event_time", "event_id")
    )
    return start_batch_handler(events, process_batch, checkpoint, pace)


def _build_partial_visits(events: DataFrame, gap_ms: int) -> DataFrame:
    """Pre-aggregate events per user and ``gap_ms`` time bucket, since events in one bucket always share a visit.

    This reduces even a shared account to a few dozen rows per day.
    """
    partial_visits = events.groupBy("username", floor_to("event_time", gap_ms)).agg(
        F.min("event_time").alias("visit_start"),
        F.max("event_time").alias("visit_end"),
        count("*").alias("events"),
        count_events("page_load").alias("page_loads"),
    )
    return partial_visits.select(*VISIT)


def _merge_partial_visits(partial_visits: DataFrame, gap_ms: int) -> DataFrame:
    """Merge each user's partial visits that are at most ``gap_ms`` apart."""
    window_ms = (col("visit_end") - col("visit_start") + gap_ms).cast("decimal(18, 0)")
    visit_window = session_window(
        timestamp_millis("visit_start"), make_interval(secs=window_ms / SECOND_MS)
    )
    merged = partial_visits.groupBy("username", visit_window).agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("events").alias("events"),
        F.sum("page_loads").alias("page_loads"),
    )
    return merged.select(*VISIT)


def user_visit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's visits using a thirty-minute inactivity gap, ignoring client-reported session ids."""
    return visits_table(
        spark, drain_event_log(start_visits, Inputs(spark, data_dir))
    ).read()
