"""Streaming jobs that depend on arrival order: flagging late events and deduplicating resent ones.

Both require source files to be written in arrival order. Rows within a micro-batch are sorted by the jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnull,
    least,
    lit,
    map_entries,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from clickloom import schemas
from clickloom.functions.clock import (
    HOUR_MS,
    SECOND_MS,
    epoch_micros,
    epoch_millis,
    is_valid_epoch_millis,
)
from clickloom.operators.ordered import MaxBefore, PreviousValue, prepare_ordered_scan
from clickloom.operators.sizing import sized
from clickloom.runtime import materialize_with_metrics
from clickloom.sources.tables import Inputs, normalize_event_columns
from clickloom.sources.topics import read_event_stream
from clickloom.storage.tables import AppendTable, KeyedTable, TableWrite
from clickloom.streaming.batches import (
    CONTINUOUS,
    JobState,
    TriggerConfig,
    start_batch_handler,
)
from clickloom.streaming.event_log import drain_event_log

MARKED_EVENT = {
    "msg_id": "bigint",
    "event_time": "bigint",
    "watermark": "bigint",
    "is_late": "boolean",
}

_FINGERPRINT = ["high_bits", "low_bits"]
_FINGERPRINT_SCHEMA = dict.fromkeys([*_FINGERPRINT, "arrived"], "bigint")


def start_lateness_marking(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: TriggerConfig = CONTINUOUS,
    delay_ms: int = 5 * SECOND_MS,
) -> StreamingQuery:
    """Write each event with the watermark at its arrival and a flag indicating whether it was late.

    The watermark is the maximum event time seen so far minus ``delay_ms``. Unlike Spark's watermark, it
    advances per event, so it is independent of batch boundaries. Each event's contribution is capped at its
    arrival time, so a fast device clock can't advance it prematurely. No events are dropped.
    """
    output_table = AppendTable(spark, target, MARKED_EVENT)

    def process_batch(events_df: DataFrame, state: JobState) -> list[TableWrite]:
        previous_progress = lit(state.get("progress")).cast("bigint")
        [(state["progress"],)] = events_df.agg(
            greatest(F.max("progress"), previous_progress)
        ).collect()
        marked_df = (
            prepare_ordered_scan(events_df, [], ["received_at", "msg_id"])
            .scan(reached=MaxBefore("progress"))
            .rows.withColumn(
                "watermark", greatest("reached", previous_progress) - delay_ms
            )
            .withColumn("is_late", expr("(event_time < watermark) IS TRUE"))
        )
        return [output_table.appending(marked_df)]

    has_valid_time = is_valid_epoch_millis("event_time")
    events_df = read_event_stream(spark, source, pace.batch_bytes).select(
        *schemas.ARRIVAL,
        when(has_valid_time, least("event_time", epoch_millis("received_at"))).alias(
            "progress"
        ),
        when(has_valid_time, col("event_time")).alias("event_time"),
    )
    return start_batch_handler(events_df, process_batch, checkpoint, pace)


def start_deduplication(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: TriggerConfig = CONTINUOUS,
    window_ms: int = HOUR_MS,
) -> StreamingQuery:
    """Deduplicate the event log, dropping events whose content already arrived within the previous ``window_ms``.

    Unlike with ``dropDuplicatesWithinWatermark``, a dropped duplicate also resets the window. Only
    fingerprints are sorted and kept as state. ``target`` is an event log that other jobs can stream.
    """
    fingerprint_table = KeyedTable(
        spark, f"{checkpoint}/recent", _FINGERPRINT_SCHEMA, _FINGERPRINT
    )
    output_table = AppendTable(spark, target, schemas.EVENT_LOG)
    window_micros = window_ms * 1000
    arrival_time = col("arrived")

    def process_batch(events_df: DataFrame, _: JobState) -> list[TableWrite]:
        fingerprints_df, arrival_range = materialize_with_metrics(
            _fingerprint_events(events_df),
            first=F.min(arrival_time),
            last=F.max(arrival_time),
        )
        if arrival_range["last"] is None:
            return []
        combined_df = fingerprints_df
        if fingerprint_table.version:
            lookup_keys_df = fingerprints_df.where(
                arrival_time <= arrival_range["first"] + window_micros
            ).select(*_FINGERPRINT)
            combined_df = fingerprints_df.unionByName(
                fingerprint_table.read_keys(sized(lookup_keys_df.distinct())),
                allowMissingColumns=True,
            )
        duplicates_df = (
            prepare_ordered_scan(
                combined_df,
                _FINGERPRINT,
                ["arrived", "msg_id"],
                sample_from=fingerprints_df,
            )
            .scan(last_copy=PreviousValue(arrival_time))
            .rows.where(arrival_time - col("last_copy") <= window_micros)
        )
        deduplicated_df = events_df.join(
            sized(duplicates_df.select("msg_id")).for_join, "msg_id", "left_anti"
        )
        is_within_window = arrival_time >= arrival_range["last"] - window_micros
        latest_df = (
            fingerprints_df.where(is_within_window)
            .groupBy(*_FINGERPRINT)
            .agg(F.max(arrival_time).alias("arrived"))
        )
        return [
            output_table.appending(
                deduplicated_df.withColumnsRenamed(schemas.EVENT_LOG_NAMES)
            ),
            fingerprint_table.upserting(latest_df, retain=is_within_window),
        ]

    return start_batch_handler(
        read_event_stream(spark, source, pace.batch_bytes),
        process_batch,
        checkpoint,
        pace,
    )


def _fingerprint_events(events_df: DataFrame) -> DataFrame:
    """Return each event's ``msg_id``, arrival time in epoch microseconds (``arrived``) and 128-bit content hash."""
    # Spark's hash functions skip nulls, so hash an is-null flag alongside each value.
    property_entries = transform(
        sort_array(map_entries("properties")),
        lambda entry: struct(entry, entry["value"].isNull()),
    )
    hash_inputs = [
        column for name in schemas.EVENT_FIELDS for column in (isnull(name), col(name))
    ]
    hash_columns = (
        xxhash64(lit(name), *hash_inputs).alias(name) for name in _FINGERPRINT
    )
    arrival_time = epoch_micros("received_at").alias("arrived")
    return events_df.withColumn("properties", property_entries).select(
        "msg_id", arrival_time, *hash_columns
    )


def event_watermark_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the watermark at its arrival (five-second delay) and whether it was late."""
    return AppendTable(
        spark,
        drain_event_log(start_lateness_marking, Inputs(spark, data_dir)),
        MARKED_EVENT,
    ).read()


def event_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log without duplicates that a client resent within an hour."""
    deduplicated_df = AppendTable(
        spark,
        drain_event_log(start_deduplication, Inputs(spark, data_dir)),
        schemas.EVENT_LOG,
    ).read()
    return normalize_event_columns(deduplicated_df).select(
        *schemas.ARRIVAL, "username", "session_id", "event_id", "event_time"
    )
