"""Quarantine archived messages that fail to decode, and replay those that can be repaired."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, get_json_object, lit, when

from clickloom import schemas
from clickloom.functions.json_values import SENTINEL
from clickloom.operators.sizing import sized
from clickloom.operators.skew import repartition_if_underparallelized
from clickloom.runtime import new_work_dir
from clickloom.sources.messages import (
    select_valid_events,
    decode,
    select_malformed_messages,
)
from clickloom.sources.tables import Inputs, TableSource, read_table
from clickloom.storage.tables import AppendTable, KeyedTable, commit

# Transforms a malformed payload into one that may decode successfully.
Repair = Callable[[Column], Column]


def quarantine_messages(
    spark: SparkSession, source: TableSource, target: str, strict: bool = False
) -> KeyedTable:
    """Upsert malformed messages by ``msg_id`` into the table at ``target``. If ``strict``, fail on any instead."""
    table = KeyedTable(spark, target, schemas.QUARANTINE, ["msg_id"])
    messages = repartition_if_underparallelized(
        read_table(spark, source, schemas.MESSAGE), "msg_id"
    )
    commit(table.upserting(select_malformed_messages(decode(messages, strict))))
    return table


def standardised(payload: Column) -> Column:
    """Rewrite an object with single quotes or unescaped control characters as standard JSON.

    Returns null for truncated input or trailing content, detected when an appended sentinel is not the second item.
    """
    second_item = get_json_object(
        concat(lit("["), payload, lit(f',"{SENTINEL}"]')), "$[1]"
    )
    return when(
        second_item == SENTINEL,
        get_json_object(concat(lit("["), payload, lit("]")), "$[*]"),
    )


def replay_quarantined(
    quarantined_df: DataFrame, topic: str, repair: Repair = standardised
) -> AppendTable:
    """Idempotently append the quarantined messages that decode after ``repair`` to a file-based topic.

    They keep their ``msg_id`` and arrival time, so an enrichment job on that topic backfills the missing events.
    """
    table = AppendTable(quarantined_df.sparkSession, topic, schemas.MESSAGE)
    repaired_messages = sized(
        quarantined_df.join(table.read(), "msg_id", "left_anti")
        .select(*schemas.MESSAGE)
        .withColumn("payload", repair(col("payload")))
    )
    valid_ids = repaired_messages.with_rows(
        select_valid_events(decode(repaired_messages.rows)).select("msg_id")
    )
    commit(
        table.appending(
            repaired_messages.rows.join(valid_ids.for_join, "msg_id", "left_semi")
        )
    )
    return table


def events_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed messages and return each with its failure reason, offending field and raw payload."""
    source = Inputs(spark, data_dir).path("event_messages")
    return quarantine_messages(spark, source, new_work_dir(spark, "quarantine")).read()


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the repairable quarantined messages and return the contents of the replay topic."""
    return replay_quarantined(
        events_quarantine(spark, data_dir), new_work_dir(spark, "replay-topic")
    ).read()
