"""Test that streams deliver every message regardless of file age and apply dimension updates and CDC envelopes.

All members and messages are synthetic test data.
"""

import json
import os
import time
from dataclasses import replace

import pytest

from clickloom import schemas
from clickloom.dimensions.widening import GEO
from clickloom.sources.topics import KafkaTopic
from clickloom.storage.tables import AppendTable, commit
from clickloom.streaming.batches import DRAIN, TriggerConfig, running
from clickloom.streaming.member_sync import start_envelope_sync, users_with_positions
from clickloom.streaming.raw_topic import (
    start_archiving,
    start_topic_health,
    topic_health_table,
)
from clickloom.streaming.traffic import province_traffic_table, start_province_traffic
from tests.support import (
    NOON,
    timestamp_at,
    make_event,
    make_df,
    message,
    to_epoch_millis,
    send,
    collect_tuples,
    write_rows,
)

DAY_SECONDS = 24 * 3600


def drain_and_collect_ids(spark, base_dir, start):
    """Drain the topic under `base_dir` and return the IDs of all messages archived so far."""
    paths = (f"{base_dir}/{name}" for name in ("topic", "archive", "checkpoint"))
    start_archiving(spark, *paths, start, DRAIN).awaitTermination()
    archived_df = spark.read.schema(schemas.to_ddl(schemas.MESSAGE)).parquet(
        f"{base_dir}/archive"
    )
    return [msg_id for (msg_id,) in collect_tuples(archived_df, "msg_id")]


def test_file_with_eight_day_old_mtime_is_delivered(spark, tmp_path):
    for msg_id, age_seconds in ((1, 0), (2, 8 * DAY_SECONDS), (3, 0)):
        path = write_rows(
            f"{tmp_path}/topic/{msg_id}.parquet", schemas.MESSAGE, [message(msg_id)]
        )
        os.utime(path, (time.time() - age_seconds,) * 2)
        delivered_ids = drain_and_collect_ids(spark, tmp_path, "earliest")
    assert delivered_ids == [1, 2, 3]


@pytest.mark.parametrize("old_files", [1, 70], ids=["listed", "joined"])
def test_latest_delivers_file_staged_before_first_start_and_published_after(
    cramped, tmp_path, old_files
):
    topic = AppendTable(cramped, f"{tmp_path}/topic", schemas.MESSAGE)
    [staged] = topic.appending(make_df(cramped, schemas.MESSAGE, [message(2)])).stage()
    for _ in range(old_files):
        send(topic.path, schemas.MESSAGE, [message(1)])
    assert drain_and_collect_ids(cramped, tmp_path, "latest") == []
    staged.publish(topic)
    send(topic.path, schemas.MESSAGE, [message(3)])
    assert drain_and_collect_ids(cramped, tmp_path, "latest") == [2, 3]


def test_topic_health_counts_late_messages_in_bounded_batches(spark, tmp_path):
    for msg_id, age_days in enumerate([0, 0, 3, 3]):
        source = send(
            tmp_path / "topic",
            schemas.MESSAGE,
            [(msg_id, timestamp_at(-age_days * DAY_SECONDS), "{}" if msg_id else "")],
        )
    single_file_trigger = replace(DRAIN, batch_bytes=1)
    query = start_topic_health(
        spark,
        source,
        f"{tmp_path}/health",
        f"{tmp_path}/checkpoint",
        "earliest",
        single_file_trigger,
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 3
    health_df = topic_health_table(spark, f"{tmp_path}/health").read()
    assert collect_tuples(health_df) == [
        (to_epoch_millis(timestamp_at(-3 * DAY_SECONDS)), 2, 0, 0, 0),
        (to_epoch_millis(NOON), 2, 1, 0, 0),
    ]


def test_kafka_max_offsets_per_trigger_is_derived_unless_topic_overrides_it():
    default_topic = KafkaTopic("one:9092", "clicks")
    override_topic = KafkaTopic("one:9092", "clicks", {"maxOffsetsPerTrigger": "7"})
    assert [
        topic.read_options("latest", 2**20)["maxOffsetsPerTrigger"]
        for topic in (default_topic, override_topic)
    ] == ["1024", "7"]


def test_running_province_traffic_picks_up_geo_dimension_updates(spark, tmp_path):
    areas = GEO.table(spark, f"{tmp_path}/areas")
    source = send(tmp_path / "events", schemas.EVENT_LOG, [])
    commit(areas.replacing(areas.no_rows()))
    paths = source, areas.path, f"{tmp_path}/traffic", f"{tmp_path}/checkpoint"
    with running(lambda: start_province_traffic(spark, *paths, TriggerConfig(0.1))) as [
        query
    ]:
        for msg_id, province in enumerate(["Old", "New"]):
            commit(
                areas.upserting(
                    make_df(
                        spark,
                        schemas.GEO_DIMENSION,
                        [("24sze", {"province": province})],
                    )
                )
            )
            send(source, schemas.EVENT_LOG, [make_event(msg_id, lat=42.6, lng=-5.6)])
            query.processAllAvailable()
    traffic_df = province_traffic_table(spark, f"{tmp_path}/traffic").read()
    assert (
        collect_tuples(traffic_df, "gps_province", "events")
        == [("New", 1)] * 4 + [("Old", 1)] * 4
    )


def test_source_position_resolves_username_conflicts_across_partitions(spark, tmp_path):
    def make_envelope(op, member_id, position):
        row_image = {
            "before" if op == "d" else "after": {"id": member_id, "username": "shared"}
        }
        return {"op": op, **row_image, "source": {"pos": position}}

    def sync_and_collect_users(*records):
        rows = [
            (partition << 48 | offset, NOON, payload and json.dumps(payload))
            for partition, offset, payload in records
        ]
        paths = f"{tmp_path}/users", f"{tmp_path}/checkpoint"
        start_envelope_sync(
            spark, send(tmp_path / "topic", schemas.MESSAGE, rows), *paths, DRAIN
        ).awaitTermination()
        return collect_tuples(
            users_with_positions(spark, *paths), "username", "id", "source_pos"
        )

    wrapped = {"schema": {"type": "struct"}, "payload": make_envelope("c", 1, 20)}
    assert sync_and_collect_users(
        (0, 0, wrapped), (3, 0, make_envelope("c", 2, 10))
    ) == [("shared", 1, 20)]
    late_snapshot = 0, 3, make_envelope("r", 1, None)
    assert sync_and_collect_users(
        (0, 1, make_envelope("d", 1, 30)), (0, 2, None), late_snapshot
    ) == [("shared", 2, 10)]
