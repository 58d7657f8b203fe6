"""Tests for warehouse consumers, SQL queries, maintenance, repairs and member erasure.

All members and messages are synthetic test data.
"""

import shutil
from dataclasses import replace
from datetime import date
from itertools import groupby, islice
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickloom import schemas
from clickloom.dimensions.arrival import NO_RETRY, QUICK_RETRY
from clickloom.jobs.repairs import erase_members, repair_analytic
from clickloom.jobs.upkeep import (
    run_maintenance,
    run_live_with_maintenance,
    warehouse_upkeep_job,
)
from clickloom.operators.sizing import BROADCAST_BYTES_SETTING
from clickloom.sinks.analytic import AnalyticTableOutput, analytic_table
from clickloom.sinks.statements import StreamingSqlOutput
from clickloom.sinks.topic import WideTopicOutput
from clickloom.sources.tables import Inputs
from clickloom.storage.tables import KeyedTable, StagedVersion, TableWrite, commit
from clickloom.streaming.batches import DRAIN, TriggerConfig
from clickloom.streaming.publishing import start_analytic_load
from clickloom.streaming.sales import run_live_sales, sales_table, start_sales
from clickloom.streaming.traffic import page_traffic_table, start_page_traffic
from clickloom.streaming.warehouse import Sources, WarehouseStorage, Warehouse
from tests.support import (
    NOON,
    timestamp_at,
    make_change,
    make_event,
    run_reference_sql,
    make_df,
    lose_last_commit,
    message,
    to_epoch_millis,
    get_executed_plan,
    send,
    session_with,
    collect_tuples,
)

SECONDS_PER_DAY = 24 * 3600
MARCH_SECOND = date(2024, 3, 2)
GEO_CELL = {"lat": 42.6, "lng": -5.6}


def create_wide_events(spark, *rows):
    """Build a DataFrame of wide events, with each event time offset from March 1 by the row's ``days``."""
    timestamped_rows = [
        {
            "received_at": NOON,
            "event_time": to_epoch_millis(
                timestamp_at(row.get("days", 0) * SECONDS_PER_DAY)
            ),
            **row,
        }
        for row in rows
    ]
    return make_df(spark, {**schemas.WIDE_EVENT, **schemas.ARRIVAL}, timestamped_rows)


def test_raw_messages_reach_event_log_and_wide_topic_consumers(
    spark, dimensions, tmp_path
):
    paths = {
        name: f"{tmp_path}/{name}"
        for name in ("log", "quarantine", "topic", "target", "checkpoint")
    }

    def make_payment(msg_id, seconds, channel, order_id, amount):
        fields = {
            "eventId": "pay",
            "eventTime": to_epoch_millis(timestamp_at(seconds)),
            "release_channel": channel,
        }
        return message(
            msg_id, **fields, properties={"order_id": order_id, "amount": amount}
        )

    def run_sales_job(*messages):
        source = send(tmp_path / "raw", schemas.MESSAGE, messages)
        run_live_sales(
            spark,
            source,
            dimensions,
            **paths,
            start="earliest",
            retry=NO_RETRY,
            pace=DRAIN,
        )
        for stream in ("producer", "consumer"):
            lose_last_commit(tmp_path / "checkpoint" / stream)
        return collect_tuples(
            sales_table(spark, paths["target"])
            .read()
            .drop("dt", "gps_province", "members")
        )

    first_batch = (
        make_payment(1, 9, "app", "a", "1.5"),
        make_payment(2, 9, "app", "a", "7"),
        make_payment(3, 9, "app", "b", "1.234"),
    )
    assert run_sales_job(*first_batch) == [("app", 3, 2, 150)]
    assert run_sales_job(make_payment(4, 0, "web", "a", "20"), (5, NOON, "{")) == [
        ("app", 3, 1, 0),
        ("web", 1, 1, 2000),
    ]

    traffic_paths = f"{tmp_path}/pages", f"{tmp_path}/pages-checkpoint"
    start_page_traffic(
        spark, paths["log"], dimensions.pages, *traffic_paths, DRAIN
    ).awaitTermination()
    assert collect_tuples(
        page_traffic_table(spark, traffic_paths[0]).read(), "window_start", "events"
    ) == [(to_epoch_millis(NOON), 4)]


def test_lagging_consumer_reads_each_event_exactly_once_after_topic_compaction(
    spark, tmp_path
):
    warehouse = WarehouseStorage(spark, str(tmp_path))

    def run_consumer():
        start_sales(
            spark,
            warehouse.topic.topic,
            f"{tmp_path}/sales",
            f"{tmp_path}/consumer",
            DRAIN,
        ).awaitTermination()
        return collect_tuples(
            sales_table(spark, f"{tmp_path}/sales").read(), "events", "members"
        )

    commit(
        *warehouse.topic.writes(create_wide_events(spark, {"msg_id": 1, "user_id": 7}))
    )
    assert run_consumer() == [(1, 1)]
    commit(
        *warehouse.topic.writes(
            create_wide_events(
                spark,
                {"msg_id": 2, "user_id": 7},
                {"msg_id": 3, "received_at": timestamp_at(SECONDS_PER_DAY)},
            )
        )
    )
    [already_compact_file] = tmp_path.glob(
        f"topic/*/received_day={MARCH_SECOND}/*.parquet"
    )
    report = run_maintenance(warehouse)
    assert (report.files["topic"], report.left_to_remove) == ((3, 2), [])
    assert (
        len(list(tmp_path.glob("topic/**/*.parquet"))) == 2
        and already_compact_file.exists()
    )
    assert run_consumer() == [(3, 1)]


def test_maintenance_lists_files_from_another_run_without_deleting_them(
    spark, tmp_path
):
    for msg_id in (1, 2):
        commit(
            *WideTopicOutput(f"{tmp_path}/first/topic").writes(
                create_wide_events(spark, {"msg_id": msg_id})
            )
        )
    copied_warehouse = WarehouseStorage(
        spark, str(shutil.copytree(tmp_path / "first", tmp_path / "second"))
    )
    obsolete_paths = [
        Path(path.removeprefix("file:"))
        for path in run_maintenance(copied_warehouse).left_to_remove
    ]
    assert len(obsolete_paths) == 2 and all(map(Path.exists, obsolete_paths))
    assert collect_tuples(copied_warehouse.topic.read(spark), "msg_id") == [(1,), (2,)]


def test_live_warehouse_resumes_after_each_maintenance_run(
    spark, awkward_dir, tmp_path
):
    raw_path = send(tmp_path / "raw", schemas.MESSAGE, [message(0)])
    warehouse = Warehouse(
        spark,
        replace(Sources.of(Inputs(spark, awkward_dir)), messages=raw_path),
        str(tmp_path),
    )
    sent_count = 1
    for report in islice(
        run_live_with_maintenance(
            warehouse, 20, "earliest", NO_RETRY, TriggerConfig(1)
        ),
        15,
    ):
        if report.files["topic"] == (2, 1):
            break
        if report.files["topic"] == (1, 1) and sent_count == 1:
            send(raw_path, schemas.MESSAGE, [message(sent_count)])
            sent_count += 1
    assert collect_tuples(warehouse.topic.read(spark), "msg_id") == [(0,), (1,)]
    assert len(list(tmp_path.glob("topic/version=*/*/*.parquet"))) == 1


def test_restarts_and_retries_pick_up_changes_with_one_full_read_per_dimension(
    spark, awkward_dir, tmp_path, monkeypatch
):
    changes_path = send(tmp_path / "changes", schemas.MEMBER_CHANGE, [])
    sources = replace(
        Sources.of(Inputs(spark, awkward_dir)),
        messages=f"{tmp_path}/raw",
        member_changes=changes_path,
    )
    warehouse = Warehouse(spark, sources, str(tmp_path))
    original_read = KeyedTable.read
    read_paths = []

    def record_read(table, version=None):
        read_paths.append(table.path)
        return original_read(table, version)

    monkeypatch.setattr(KeyedTable, "read", record_read)
    for msg_id in (1, 2):
        send(sources.messages, schemas.MESSAGE, [message(msg_id, username="newcomer")])
        warehouse.run_once(retry=QUICK_RETRY)
        send(
            changes_path,
            schemas.MEMBER_CHANGE,
            [make_change(1, "c", 10**9, "newcomer")],
        )
    assert collect_tuples(warehouse.topic.read(spark), "msg_id", "user_id") == [
        (1, None),
        (2, 10**9),
    ]
    assert (
        read_paths.count(warehouse.users.path),
        read_paths.count(warehouse.areas.path),
    ) == (1, 1)


def test_maintenance_preserves_message_counts(spark, awkward_dir):
    stats_by_table = {
        row.stored_in: row for row in warehouse_upkeep_job(spark, awkward_dir).collect()
    }
    reference_query = "SELECT sum(quarantined), sum(published), sum(loaded), sum(rejected) FROM {days}"
    counts = tuple(
        stats_by_table[name].messages
        for name in ("quarantine", "topic", "analytic", "rejects")
    )
    assert [counts] == run_reference_sql(
        awkward_dir, reference_query, days="warehouse_end_to_end"
    )
    assert all(row.files_after <= row.files_before for row in stats_by_table.values())


def test_warehouse_output_is_queryable_with_sql_and_reconciled_per_day(
    spark, awkward_dir, tmp_path
):
    messages = [
        message(1, **GEO_CELL),
        message(2, eventId="x" * 11),
        (3, timestamp_at(SECONDS_PER_DAY), ""),
    ]
    raw_path = send(tmp_path / "raw", schemas.MESSAGE, messages)
    sources = replace(Sources.of(Inputs(spark, awkward_dir)), messages=raw_path)
    statements = {
        "cells": "SELECT msg_id, geohash5(lat, lng) || '{}' AS cell FROM wide_view WHERE lat > 0;"
    }
    Warehouse(spark, sources, str(tmp_path), statements=statements).run_once(
        retry=NO_RETRY
    )

    storage = WarehouseStorage(
        spark, str(tmp_path), pages=sources.pages, statements=statements
    )
    id_sum_subqueries = ", ".join(
        f"(SELECT sum(msg_id) FROM {name})"
        for name in ("analytic", "rejects", "quarantine", "topic")
    )
    non_empty_condition = " AND ".join(
        f"EXISTS (SELECT * FROM {name})" for name in ("users", "areas", "pages")
    )
    assert storage.sql(
        f"SELECT cell, {id_sum_subqueries} FROM cells WHERE {non_empty_condition}"
    ).collect() == [("ezs42{}", 1, 2, 3, 3)]
    second_day_df = storage.reconcile(
        make_df(spark, schemas.MESSAGE, messages), days=(MARCH_SECOND, MARCH_SECOND)
    )
    assert collect_tuples(
        second_day_df, "received_day", "messages", "quarantined", "published"
    ) == [(MARCH_SECOND, 1, 1, 0)]


def test_streaming_sql_rejects_statements_that_depend_on_batch_boundaries(
    spark, tmp_path
):
    with pytest.raises(ValueError, match="row by row"):
        StreamingSqlOutput("SELECT count(*) FROM wide_view", str(tmp_path)).read(spark)


class WarehouseHarness:
    """Test harness that appends wide events to the analytic and rejects tables as the streaming job does."""

    def __init__(self, spark, folder, *rows):
        self.spark = spark
        self.paths = (f"{folder}/analytic", f"{folder}/rejects")
        self.append(*rows)

    def append(self, *rows):
        commit(
            *AnalyticTableOutput(*self.paths).writes(
                create_wide_events(self.spark, *rows)
            )
        )

    def rows(self, *columns):
        return [
            collect_tuples(analytic_table(self.spark, path).read(), "msg_id", *columns)
            for path in self.paths
        ]


def test_repair_interrupted_between_table_commits_moves_each_row_exactly_once(
    spark, tmp_path, monkeypatch
):
    tables = WarehouseHarness(
        spark,
        tmp_path,
        {"msg_id": 1, "username": "ann"},
        {"msg_id": 2, "days": 1, "gps_province": "A name that is too long", **GEO_CELL},
        {"msg_id": 3, "days": 2, "username": "ann", "user_id": 9},
    )
    users_path = send(
        tmp_path / "users",
        schemas.USER_DIMENSION,
        [("ann", {"id": 1, "job": "x" * 21})],
    )
    areas_path = send(
        tmp_path / "areas", schemas.GEO_DIMENSION, [("24sze", {"province": "Short"})]
    )
    original_publish = StagedVersion.publish

    def fail_on_rejects_publish(staged, table):
        if table.path == tables.paths[1]:
            raise InterruptedError
        original_publish(staged, table)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StagedVersion, "publish", fail_on_rejects_publish)
        repair_analytic(spark, *tables.paths, users_path, areas_path)
    tables.append({"msg_id": 4, "days": 1, "event_id": "x" * 11})
    repair_analytic(spark, *tables.paths, users_path, areas_path)
    valid_rows, rejected_rows = tables.rows("user_id", "gps_province")
    assert (valid_rows, rejected_rows) == (
        [(2, None, "Short"), (3, 9, None)],
        [(1, 1, None), (4, None, None)],
    )
    assert [path.parent.name for path in tmp_path.glob("analytic/*/dt=2024-03-03")] == [
        "version=1"
    ]


def test_repair_with_large_dimensions_writes_both_tables_in_one_pass_without_shuffle(
    spark, tmp_path, monkeypatch
):
    session = session_with(spark, {BROADCAST_BYTES_SETTING: "2000"})
    tables = WarehouseHarness(
        session, tmp_path, {"msg_id": 1, "username": "user7"}, {"msg_id": 2, **GEO_CELL}
    )
    users_path = send(
        tmp_path / "users",
        schemas.USER_DIMENSION,
        [(f"user{key}", {"id": key}) for key in range(100)],
    )
    geo_cells = [(f"{key:02}sze", {"province": "x" * 17}) for key in range(100)]
    original_stage, plans = TableWrite.stage, []

    def record_plan(write):
        if write.table.path in tables.paths:
            plans.append(get_executed_plan(write.rows))
        return original_stage(write)

    monkeypatch.setattr(TableWrite, "stage", record_plan)
    repair_analytic(
        session,
        *tables.paths,
        users_path,
        send(tmp_path / "areas", schemas.GEO_DIMENSION, geo_cells),
    )
    assert tables.rows("user_id", "gps_province") == [
        [(1, 7, None)],
        [(2, None, "x" * 17)],
    ]
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [0]


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_repair_handles_every_kind_of_row_and_is_idempotent(session, tmp_path):
    tables = WarehouseHarness(
        session,
        tmp_path,
        {"msg_id": 1, "username": "ann", "gps_city": "Old", **GEO_CELL},
        {
            "msg_id": 2,
            "days": 1,
            "username": "ann",
            "user_id": 9,
            "gps_city": "New",
            **GEO_CELL,
        },
        {
            "msg_id": 3,
            "days": 2,
            "username": "nobody",
            "gps_city": "Gone",
            "lat": 1.0,
            "lng": 1.0,
        },
        {
            "msg_id": 4,
            "event_time": None,
            "gps_city": "x" * 17,
            "lat": float("nan"),
            "lng": 1.0,
        },
    )
    users_path = send(tmp_path / "users", schemas.USER_DIMENSION, [("ann", {"id": 1})])
    areas_path = send(
        tmp_path / "areas", schemas.GEO_DIMENSION, [("24sze", {"city": "New"})]
    )
    for _ in range(2):
        repair_analytic(session, *tables.paths, users_path, areas_path)
    assert tables.rows("user_id", "gps_city") == [
        [(1, 1, "New"), (2, 9, "New"), (3, None, None), (4, None, None)],
        [],
    ]
    assert [analytic_table(session, path).version for path in tables.paths] == [2, 2]
    assert [
        path.parent.name for path in tmp_path.glob(f"analytic/*/dt={MARCH_SECOND}")
    ] == ["version=1"]


def test_analytic_load_clusters_events_by_session(spark, dimensions, tmp_path):
    num_files = spark.sparkContext.defaultParallelism
    for file_index in range(num_files):
        events = [
            make_event(6 * file_index + offset, session_id=f"{file_index}-{offset % 2}")
            for offset in range(6)
        ]
        log_path = send(tmp_path / "log", schemas.EVENT_LOG, events)
    paths = (f"{tmp_path}/{name}" for name in ("analytic", "rejects", "checkpoint"))
    start_analytic_load(
        spark, log_path, dimensions, *paths, pace=DRAIN
    ).awaitTermination()
    [output_file] = tmp_path.glob("analytic/version=*/*/*.parquet")
    session_ids = (
        pq.ParquetFile(output_file).read(["session_id"])["session_id"].to_pylist()
    )
    assert [len(list(group)) for _, group in groupby(session_ids)] == [
        3
    ] * 2 * num_files


def test_erasure_removes_member_data_from_all_files(spark, tmp_path):
    tables = WarehouseHarness(
        spark,
        tmp_path,
        {"msg_id": 1, "username": "ann", "user_id": 1, "register_phone": "1" * 21},
        {
            "msg_id": 2,
            "username": "ann",
            "user_id": 1,
            "register_phone": "1",
            "event_time": None,
        },
        {"msg_id": 3, "username": "ann"},
        {"msg_id": 4, "username": "bob", "user_id": 2},
    )
    snapshot_path = send(tmp_path / "members", schemas.MEMBER, [(1, "ann"), (2, "bob")])
    changes = [
        make_change(1, "d", 1, "ann"),
        make_change(3, "c", 2, "bob"),
        make_change(2, "d", 2, "bob"),
    ]
    for _ in range(2):
        assert not erase_members(
            spark,
            *tables.paths,
            snapshot_path,
            send(tmp_path / "log", schemas.MEMBER_CHANGE, changes),
        )
    assert tables.rows("username", "user_id") == [
        [(2, None, None), (3, "ann", None), (4, "bob", 2)],
        [(1, None, None)],
    ]
    parquet_files = [
        str(file) for path in tables.paths for file in Path(path).rglob("*.parquet")
    ]
    assert (
        spark.read.parquet(*parquet_files).where("register_phone IS NOT NULL").isEmpty()
    )
