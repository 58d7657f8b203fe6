"""Live traffic in event-time windows. Every event with a valid timestamp is counted, however late it arrives."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, isnotnull, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from clickloom.dimensions.stored import StoredDimension, store_dimension
from clickloom.dimensions.widening import GEO, PAGE, widen
from clickloom.functions.clock import HOUR_MS, MINUTE_MS, floor_to
from clickloom.functions.events import count_events
from clickloom.operators.lookup import null_safe_join
from clickloom.operators.sizing import sized
from clickloom.runtime import new_work_dir
from clickloom.sources.tables import Inputs
from clickloom.storage.tables import KeyedTable, TableWrite
from clickloom.streaming.batches import (
    CONTINUOUS,
    JobState,
    TriggerConfig,
    start_batch_handler,
)
from clickloom.streaming.counters import increment_counts, read_matching_rows
from clickloom.streaming.event_log import drain_event_log, timed_events

_PAGE_WINDOW = {
    "window_start": "bigint",
    "page_type": "string",
    "page_service": "string",
}
_PAGE_VISITOR = {**_PAGE_WINDOW, "username": "string"}
_PROVINCE_WINDOW = {"window_start": "bigint", "gps_province": "string"}

PAGE_TRAFFIC = {
    **_PAGE_WINDOW,
    "events": "bigint",
    "page_loads": "bigint",
    "users": "bigint",
}
PROVINCE_TRAFFIC = {**_PROVINCE_WINDOW, "events": "bigint", "orders": "bigint"}


def page_traffic_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, path, PAGE_TRAFFIC, list(_PAGE_WINDOW), time_column="window_start"
    )


def province_traffic_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        PROVINCE_TRAFFIC,
        list(_PROVINCE_WINDOW),
        time_column="window_start",
    )


def start_page_traffic(
    spark: SparkSession,
    source: str,
    pages: str,
    target: str,
    checkpoint: str,
    pace: TriggerConfig = CONTINUOUS,
    window_ms: int = 5 * MINUTE_MS,
) -> StreamingQuery:
    """Count events, page loads and distinct users per page type and service in tumbling windows.

    A state table tracks the users already counted in each window. A batch reads state only for the days it covers.
    """
    dimension = StoredDimension(spark, PAGE, pages)
    traffic = page_traffic_table(spark, target)
    visitor_state = KeyedTable(
        spark,
        f"{checkpoint}/visitors",
        _PAGE_VISITOR,
        list(_PAGE_VISITOR),
        "window_start",
    )

    def process_batch(events: DataFrame, _: JobState) -> list[TableWrite]:
        visitors = sized(
            widen(events, {PAGE: dimension.rows_for(events)})
            .withColumn("window_start", floor_to("event_time", window_ms))
            .groupBy(*_PAGE_VISITOR)
            .agg(
                count("*").alias("events"),
                count_events("page_load").alias("page_loads"),
            )
        )
        existing_visitors = visitors.with_rows(
            read_matching_rows(visitor_state, visitors).withColumn("counted", lit(True))
        )
        is_new = isnotnull("username") & isnull("counted")
        deltas = null_safe_join(
            visitors.rows, existing_visitors.for_join, visitor_state.keys, "left"
        )
        return [
            increment_counts(
                traffic, deltas.withColumn("users", is_new.cast("bigint"))
            ),
            visitor_state.upserting(visitors.rows.where("username IS NOT NULL")),
        ]

    events = timed_events(spark, source, pace).select(
        "msg_id", "event_time", "event_id", "username", "properties"
    )
    return start_batch_handler(events, process_batch, checkpoint, pace)


def start_province_traffic(
    spark: SparkSession,
    source: str,
    areas: str,
    target: str,
    checkpoint: str,
    pace: TriggerConfig = CONTINUOUS,
    window_ms: int = HOUR_MS,
    slide_ms: int = 15 * MINUTE_MS,
) -> StreamingQuery:
    """Count events and orders per GPS province in sliding windows, using the geo dimension as of each batch.

    Events are pre-aggregated into panes that never span a window boundary, so only panes are exploded into windows.
    """
    dimension = StoredDimension(spark, GEO, areas)
    traffic = province_traffic_table(spark, target)
    window_starts = array(
        *(
            floor_to("pane", slide_ms) - offset_ms
            for offset_ms in range(0, window_ms, slide_ms)
        )
    )

    def process_batch(events: DataFrame, _: JobState) -> list[TableWrite]:
        deltas = (
            widen(events, {GEO: dimension.rows_for(events)})
            .groupBy(
                floor_to("event_time", math.gcd(window_ms, slide_ms)).alias("pane"),
                "gps_province",
            )
            .agg(count("*").alias("events"), count_events("order").alias("orders"))
            .withColumn("window_start", explode(window_starts))
            .where(col("pane") < col("window_start") + window_ms)
        )
        return [increment_counts(traffic, deltas)]

    events = timed_events(spark, source, pace).select(
        "msg_id", "event_time", "event_id", "lat", "lng"
    )
    return start_batch_handler(events, process_batch, checkpoint, pace)


def page_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page views and visitors per page type and service in five-minute event-time windows."""
    inputs = Inputs(spark, data_dir)
    return page_traffic_table(
        spark,
        drain_event_log(start_page_traffic, inputs, pages=inputs.path("page_info")),
    ).read()


def province_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event and order counts per GPS province in one-hour windows that slide every fifteen minutes."""
    inputs = Inputs(spark, data_dir)
    areas = store_dimension(inputs, GEO, new_work_dir(spark, "dimensions"))
    return province_traffic_table(
        spark, drain_event_log(start_province_traffic, inputs, areas=areas)
    ).read()
