"""Consume the wide topic as a stream, processing each event exactly once."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickloom.operators.sizing import sized
from clickloom.schemas import WIDE_FIELDS
from clickloom.sinks.topic import WideTopicOutput
from clickloom.sources.topics import Topic
from clickloom.storage.tables import KeyedTable, TableWrite
from clickloom.streaming.batches import (
    CONTINUOUS,
    JobState,
    TriggerConfig,
    BatchHandler,
    start_batch_handler,
)
from clickloom.streaming.counters import read_matching_rows


def start_consumer(
    spark: SparkSession,
    topic: Topic,
    handler: BatchHandler,
    checkpoint: str,
    pace: TriggerConfig = CONTINUOUS,
    fields: Iterable[str] = WIDE_FIELDS,
) -> StreamingQuery:
    """Call ``handler`` with each batch of unprocessed wide events, starting from the topic's earliest message.

    Processed message IDs are committed together with the handler's writes. IDs increase over time, so each
    batch reads only the stored ID ranges that it overlaps.
    """
    processed_ids_table = KeyedTable(
        spark,
        f"{checkpoint}/taken",
        {"msg_id": "bigint"},
        ["msg_id"],
        time_column="msg_id",
    )

    def process_batch(events_df: DataFrame, state: JobState) -> list[TableWrite]:
        new_events = sized(events_df.dropDuplicates(["msg_id"]))
        if processed_ids_table.version:
            new_events = sized(
                new_events.rows.join(
                    new_events.with_rows(
                        read_matching_rows(processed_ids_table, new_events)
                    ).for_join,
                    "msg_id",
                    "left_anti",
                )
            )
        return (
            [
                processed_ids_table.upserting(new_events.rows),
                *handler(new_events.rows, state),
            ]
            if new_events.count
            else []
        )

    return start_batch_handler(
        WideTopicOutput(topic).stream(spark, fields, pace.batch_bytes),
        process_batch,
        checkpoint,
        pace,
    )
