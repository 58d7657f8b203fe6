"""Tests for the enrichment job and end-to-end warehouse: retries, dimension updates, starting offsets and failures.

All members and messages, including malformed ones, are synthetic.
"""

import json

import pytest
from pyspark.errors import StreamingQueryException

from clickloom import schemas
from clickloom.dimensions.arrival import NO_RETRY, QUICK_RETRY, RetryPolicy
from clickloom.dimensions.stored import DimensionPaths
from clickloom.dimensions.widening import USER
from clickloom.sinks.outputs import ConsoleOutput, WideParquetOutput
from clickloom.sinks.topic import RECORD_SCHEMA, decode_wide, encode_wide
from clickloom.sources.tables import Inputs
from clickloom.specs import sql_spec
from clickloom.storage.tables import StagedVersion, commit
from clickloom.streaming.batches import DRAIN, TriggerConfig
from clickloom.streaming.enrichment import quarantine_table, start_enrichment
from clickloom.streaming.warehouse import Sources, Warehouse, warehouse_live_run
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_by_key,
    make_change,
    run_reference_sql,
    make_df,
    message,
    send,
    collect_tuples,
    wait_until,
)


class EnrichmentHarness:
    """Runs an enrichment job batch by batch in an isolated directory, using a fake clock."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.output = WideParquetOutput(f"{folder}/wide")
        self.users = USER.table(spark, f"{folder}/users")
        areas_path = send(f"{folder}/areas", schemas.GEO_DIMENSION, [])
        self.dimensions = DimensionPaths(
            self.users.path,
            areas_path,
            send(f"{folder}/pages", schemas.PAGE_DIMENSION, []),
        )
        self.add_user("ann", 1)

    def add_user(self, username, user_id):
        commit(
            self.users.upserting(
                make_df(
                    self.spark, schemas.USER_DIMENSION, [(username, {"id": user_id})]
                )
            )
        )

    def send(self, *messages):
        send(f"{self.folder}/topic", schemas.MESSAGE, messages)

    def run(self, seconds=0, **options):
        """Drain the topic with the clock fixed at `seconds` and return {msg_id: user_id} for all output so far."""
        paths = {name: f"{self.folder}/{name}" for name in ("quarantine", "checkpoint")}
        options = {
            "outputs": [self.output],
            "start": "earliest",
            "pace": DRAIN,
            **paths,
            **options,
        }
        query = start_enrichment(
            self.spark,
            f"{self.folder}/topic",
            self.dimensions,
            clock=lambda: seconds,
            **options,
        )
        query.awaitTermination()
        return collect_by_key(self.output.read(self.spark), "msg_id", "user_id")


def test_user_lookup_miss_is_retried_for_15_seconds_across_restarts_without_blocking(
    spark, tmp_path
):
    job = EnrichmentHarness(spark, tmp_path)
    job.send(
        message(1, username="ann"),
        message(2),
        message(3, username="bob"),
        message(4, username="nobody"),
    )
    assert job.run(seconds=0) == {1: 1, 2: None}
    job.add_user("bob", 2)
    assert job.run(seconds=4.9) == {1: 1, 2: None}
    job.send(message(5, username="nobody"))
    assert job.run(seconds=5) == {1: 1, 2: None, 3: 2}
    assert job.run(seconds=15) == {1: 1, 2: None, 3: 2, 4: None}
    assert job.run(seconds=20) == {1: 1, 2: None, 3: 2, 4: None, 5: None}


def test_dimension_too_large_to_broadcast_reflects_upserts(cramped, tmp_path):
    job = EnrichmentHarness(cramped, tmp_path)
    job.add_user("bob", 2)
    job.add_user("ann", 3)
    job.send(
        message(1, username="ann"),
        message(2, username="bob"),
        message(3, username="nobody"),
    )
    assert job.run(retry=NO_RETRY) == {1: 3, 2: 2, 3: None}


def test_backlog_is_drained_in_bounded_batches(spark, tmp_path):
    job = EnrichmentHarness(spark, tmp_path)
    for msg_id in range(3):
        job.send(message(msg_id))
    assert job.run(pace=TriggerConfig(drain=True, batch_bytes=1)).keys() == {0, 1, 2}
    assert len(list(tmp_path.glob("wide/version=*"))) == 3


def test_latest_offset_skips_existing_messages_only_on_first_start(spark, tmp_path):
    job = EnrichmentHarness(spark, tmp_path)
    job.send(message(1))
    assert job.run(start="latest") == {}
    job.send(message(2))
    assert job.run(start="latest").keys() == {2}
    job.send(message(3))
    assert job.run(start="earliest").keys() == {2, 3}


def test_malformed_message_fails_in_strict_mode_and_is_quarantined_otherwise(
    spark, tmp_path
):
    job = EnrichmentHarness(spark, tmp_path)
    job.send(message(1, username="ann"), (2, timestamp_at(0), '{"username":'))
    with pytest.raises(
        StreamingQueryException, match="Message 2 is malformed: not_object"
    ):
        job.run(strict=True)
    assert job.run() == {1: 1}
    quarantined = quarantine_table(job.spark, f"{job.folder}/quarantine").read()
    assert collect_tuples(quarantined) == [
        (2, timestamp_at(0), "not_object", None, '{"username":', timestamp_at(0).date())
    ]


def test_duplicate_dimension_key_fails_the_job(spark, tmp_path):
    job = EnrichmentHarness(spark, tmp_path)
    send(
        job.dimensions.pages,
        schemas.PAGE_DIMENSION,
        [("/a/", {"pt": "one"}), ("/a/", {"pt": "two"})],
    )
    job.send(message(1))
    with pytest.raises(
        StreamingQueryException, match="page dimension has several rows for the key /a/"
    ):
        job.run()


def test_console_output_prints_wide_events(spark, tmp_path, capsys):
    job = EnrichmentHarness(spark, tmp_path)
    job.send(message(1, username="ann"))
    job.run(outputs=[ConsoleOutput()], retry=NO_RETRY)
    assert "|ann" in capsys.readouterr().out


def test_wide_event_encodes_to_wire_format_and_missing_fields_decode_as_null(spark):
    wide_event = {
        "msg_id": 7,
        "register_time": timestamp_at(0.25),
        "register_birthday": timestamp_at(0).date(),
        "properties": {"a": "b"},
    }
    [(key, value)] = encode_wide(
        make_df(spark, schemas.WIDE_EVENT, [wide_event])
    ).collect()
    assert (key, json.loads(value)) == (
        "7",
        {
            "register_time": "2024-03-01 12:00:00.250",
            "register_birthday": "2024-03-01",
            "properties": {"a": "b"},
        },
    )
    assert collect_tuples(
        decode_wide(make_df(spark, RECORD_SCHEMA, [("8", "{}")]))
    ) == [(8, *[None] * 24)]


def test_warehouse_recovers_from_failure_between_sinks_without_loss_or_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch
):
    inputs = Inputs(spark, awkward_dir)
    original_publish = StagedVersion.publish
    warehouse = Warehouse(spark, Sources.of(inputs), str(tmp_path))

    def fail_on_analytic_publish(staged, table):
        if table.path == warehouse.analytic.path:
            raise InterruptedError
        original_publish(staged, table)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(StagedVersion, "publish", fail_on_analytic_publish)
        warehouse.run_once(retry=QUICK_RETRY)
    assert (
        warehouse.topic.read(spark).count()
        and not warehouse.analytic.read(spark).count()
    )
    warehouse.run_once(retry=QUICK_RETRY)
    assert_same_rows(
        warehouse.reconcile(inputs.messages()).toArrow(),
        sql_spec("warehouse_end_to_end"),
        awkward_dir,
    )


def test_live_warehouse_retries_event_until_late_member_change_arrives(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    changes_path = send(tmp_path / "changes", schemas.MEMBER_CHANGE, [])
    messages_path = send(
        tmp_path / "messages",
        schemas.MESSAGE,
        [message(1), message(2, username="newcomer")],
    )
    sources = Sources(
        inputs.path("areas"),
        inputs.path("members"),
        changes_path,
        messages_path,
        inputs.path("page_info"),
    )
    warehouse = Warehouse(spark, sources, f"{tmp_path}/warehouse")

    def read_published_user_ids():
        return collect_by_key(warehouse.topic.read(spark), "msg_id", "user_id")

    with warehouse.live(
        "earliest", RetryPolicy(times=1000, delay_seconds=1), TriggerConfig(0.2)
    ):
        wait_until(lambda: read_published_user_ids() == {1: None})
        send(
            changes_path, schemas.MEMBER_CHANGE, [make_change(1, "c", 500, "newcomer")]
        )
        wait_until(lambda: read_published_user_ids() == {1: None, 2: 500})


def test_live_run_message_counts_reconcile(spark, awkward_dir):
    daily_counts = warehouse_live_run(spark, awkward_dir, beat_seconds=0.2).selectExpr(
        "received_day",
        "messages",
        "quarantined",
        "published",
        "loaded + rejected",
        "geo_hits",
        "page_hits",
    )
    reference_sql = "SELECT received_day, messages, quarantined, published, published, geo_hits, page_hits FROM {days}"
    assert sorted(daily_counts.collect()) == sorted(
        run_reference_sql(awkward_dir, reference_sql, days="warehouse_end_to_end")
    )
