"""Tests for batch job entry points, mostly invoked through the CLI, and their data sources."""

import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from clickloom import cli, schemas
from clickloom.dimensions.widening import GEO
from clickloom.jobs.daily_traffic import load_arrival_days
from clickloom.jobs.geo import load_areas, restate_areas
from clickloom.jobs.members import mirror_members, backfill_missing_users
from clickloom.jobs.quarantine import quarantine_messages, replay_quarantined
from clickloom.sinks.analytic import (
    AnalyticDatabaseOutput,
    AnalyticDataSourceOutput,
    analytic_table,
    find_length_violations,
)
from clickloom.sinks.outputs import WideParquetOutput
from clickloom.sources.tables import DatabaseTable, Inputs
from clickloom.sources.topics import (
    KafkaTopic,
    read_event_stream,
    decode_kafka_records,
    with_event_time,
)
from clickloom.specs import sql_spec
from clickloom.storage.tables import overwrite_table, overwrite_day_partitions
from clickloom.streaming.user_lookup import LookupResults
from tests.support import (
    NOON,
    assert_same_rows,
    collect_by_key,
    make_event,
    make_df,
    message,
    to_epoch_millis,
    send,
    collect_tuples,
    write_inputs,
)

DAY_SECONDS = 24 * 3600


@pytest.fixture
def command(spark, monkeypatch):
    """Return a function that runs a CLI command in a new session on the shared SparkContext."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark.newSession())
    return lambda command_line, *extra_args: cli.main(
        [*command_line.split(), *extra_args]
    )


@pytest.fixture
def dimension_options(dimensions):
    return f"--users {dimensions.users} --areas {dimensions.areas} --pages {dimensions.pages}"


@pytest.fixture
def in_memory_database():
    """Return the JDBC URL of an in-memory Derby database embedded in Spark's JVM, so no server is needed."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_load_areas_reads_from_jdbc_and_is_idempotent(
    spark, command, awkward, awkward_dir, in_memory_database, tmp_path
):
    # Derby cannot store NaN or infinity, and neither maps to a geohash cell anyway.
    finite_coords = {
        name: when(F.abs(name) < 999, col(name)) for name in ("bd09_lat", "bd09_lng")
    }
    areas = (
        make_df(spark, schemas.AREA, awkward["areas"])
        .withColumns(finite_coords)
        .withColumn("unused", lit(1))
    )
    areas.toDF(*map(str.upper, areas.columns)).coalesce(1).write.jdbc(
        in_memory_database, "areas"
    )
    assert (
        DatabaseTable(in_memory_database, "areas", partitions=4)
        .read(spark)
        .rdd.getNumPartitions()
        == 4
    )

    for source in (f"{in_memory_database}#areas", f"{awkward_dir}/areas.parquet"):
        command(
            f"load-areas --source {source} --target {tmp_path} --initial {awkward_dir}/geo_store.parquet"
        )
        stored = GEO.table(spark, str(tmp_path)).read().select("geohash", "f.*")
        assert_same_rows(stored.toArrow(), sql_spec("geo_area_load_job"), awkward_dir)


def test_load_areas_rejects_source_missing_required_columns(spark, tmp_path):
    source = send(
        tmp_path / "source",
        schemas.select_fields(schemas.AREA, ["id", "parentid", "level", "areaname"]),
        [],
    )
    with pytest.raises(ValueError, match="lacks the columns bd09_lat, bd09_lng"):
        load_areas(spark, source, f"{tmp_path}/target")


def test_backfill_overwrites_only_selected_partitions_and_compaction_preserves_rows(
    spark, command, dimension_options, tmp_path
):
    old_source = send(
        tmp_path / "old",
        schemas.EVENT_LOG,
        [
            make_event(1),
            make_event(2, DAY_SECONDS),
            make_event(3, DAY_SECONDS, eventtime=-1),
        ],
    )
    new_source = send(
        tmp_path / "new",
        schemas.EVENT_LOG,
        [make_event(4), make_event(5, DAY_SECONDS), make_event(6, 2 * DAY_SECONDS)],
    )
    backfill_cmd = f"backfill {dimension_options} --target {tmp_path}/analytic"
    command(f"{backfill_cmd} --source {old_source}")
    for _ in range(2):
        command(f"{backfill_cmd} --source {new_source} --days 2024-03-02 2024-03-02")
    command(f"compact --target {tmp_path}/analytic --days 2024-03-01 2024-03-01")
    stored = analytic_table(spark, f"{tmp_path}/analytic").read()
    assert collect_by_key(stored, "msg_id", "dt") == {
        1: date(2024, 3, 1),
        5: date(2024, 3, 2),
        3: None,
    }


def test_daily_traffic_loads_days_in_any_order_without_double_counting(
    spark, awkward, awkward_dir, tmp_path
):
    days = sorted({row["received_at"].date() for row in awkward["mall_events"]})
    for batch_days in (days[2::2], days[:1], days[1::2], days[:1]):
        summary = load_arrival_days(
            spark, f"{awkward_dir}/mall_events.parquet", str(tmp_path), batch_days
        )
    assert_same_rows(
        summary.read().toArrow(), sql_spec("daily_traffic_incremental"), awkward_dir
    )


def test_replaying_old_changes_leaves_member_mirror_unchanged(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    expected = collect_tuples(
        mirror_members(inputs.members(), inputs.member_changes(), str(tmp_path)).live()
    )
    older_changes = inputs.member_changes().where("seq < 1000")
    assert (
        collect_tuples(
            mirror_members(inputs.members(), older_changes, str(tmp_path)).live()
        )
        == expected
    )


def test_user_backfill_and_area_restatement_update_only_affected_rows_and_are_idempotent(
    spark, tmp_path
):
    schema = {
        **schemas.select_fields(
            schemas.WIDE_EVENT, ["msg_id", "username", "user_id", *GEO.columns]
        ),
        "geo_key": "string",
    }
    rows = [
        (1, "ann", None, "Old", "C", "", "k"),
        (2, "ann", 9, "P", "C", "", "same"),
        (3, "bob"),
    ]
    extra_columns = {
        "repaired": lit(False),
        "restated": lit(False),
        "day": expr("make_date(2024, 3, msg_id)"),
    }
    events = overwrite_day_partitions(
        make_df(spark, schema, rows).withColumns(extra_columns), str(tmp_path), "day"
    )
    old_areas, new_areas = (
        make_df(
            spark,
            schemas.GEO_DIMENSION,
            [("k", (province, "C", "")), ("same", ("P", "C", ""))],
        )
        for province in ("Old", "New")
    )
    for _ in range(2):
        backfill_missing_users(
            events, make_df(spark, schemas.USER_DIMENSION, [("ann", {"id": 1})])
        )
        restate_areas(events, old_areas, new_areas)
    assert collect_tuples(
        events.read(), "msg_id", "user_id", "repaired", "gps_province", "restated"
    ) == [
        (1, 1, True, "New", True),
        (2, 9, False, "P", False),
        (3, None, False, None, False),
    ]
    assert events.versions("version=*/day=2024-03-03") == [1]


def test_replay_publishes_only_repairable_messages_and_is_idempotent(spark, tmp_path):
    # The malformed payloads are synthetic.
    repairs = {
        "{'username': 'a\"b', 'lat': 1.5}": '{"username":"a\\"b","lat":1.5}',
        '{"a":"\t"}': '{"a":"\\t"}',
    }
    unrepairable = [
        None,
        "",
        '{"username":',
        "{'lat': 'north'}",
        "{} {}",
        "{},{}",
        "{} x",
        "[{},{}]",
        "1",
    ]
    unrepairable += [
        '{"username":"a"}] {"username":"b"}',
        '{"username":"a"}],"items":[{"username":"b"}',
    ]
    rows = [
        (msg_id, NOON, payload)
        for msg_id, payload in enumerate([*repairs, *unrepairable, "{}"])
    ]
    quarantined = quarantine_messages(
        spark, send(tmp_path / "raw", schemas.MESSAGE, rows), f"{tmp_path}/quarantine"
    )
    for _ in range(2):
        topic = replay_quarantined(quarantined.read(), f"{tmp_path}/replay")
    assert collect_by_key(topic.read(), "msg_id", "payload") == dict(
        enumerate(repairs.values())
    )


def test_jdbc_output_loads_only_events_within_length_limits(
    spark, command, dimension_options, in_memory_database, tmp_path
):
    source = send(
        tmp_path / "topic",
        schemas.MESSAGE,
        [message(1, eventId="x" * 10), message(2, eventId="é" * 6)],
    )
    path_options = " ".join(
        f"--{name} {tmp_path}/{name}" for name in ("quarantine", "checkpoint")
    )
    output_options = f"--analytic {in_memory_database}#wide {tmp_path}/rejects"
    command(
        f"enrich --source {source} {dimension_options} {path_options} {output_options} --start earliest --drain"
    )
    assert collect_tuples(spark.read.jdbc(in_memory_database, "wide"), "msg_id") == [
        (1,)
    ]
    rejected = find_length_violations(
        analytic_table(spark, f"{tmp_path}/rejects").read()
    )
    assert collect_tuples(rejected, "msg_id", "over_limit", "excess_bytes") == [
        (2, "event_id", 2)
    ]


def test_jdbc_output_inserts_only_missing_rows_on_batch_redelivery(
    spark, in_memory_database, tmp_path
):
    output = AnalyticDatabaseOutput(
        DatabaseTable(in_memory_database, "wide"), f"{tmp_path}/rejects"
    )
    batch = make_df(
        spark,
        {**schemas.WIDE_EVENT, **schemas.ARRIVAL},
        [{"msg_id": msg_id} for msg_id in (1, 2, 2**50)],
    )
    for delivered_batch in (batch.where("msg_id > 1"), batch, batch):
        output.writes(delivered_batch)
    assert sorted(collect_tuples(output.read(spark), "msg_id")) == [
        (1,),
        (2,),
        (2**50,),
    ]


def test_data_source_output_writes_only_events_within_length_limits(spark, tmp_path):
    batch = make_df(
        spark,
        {**schemas.WIDE_EVENT, **schemas.ARRIVAL},
        [{"msg_id": 1}, {"event_id": "x" * 11}],
    )
    [rejected] = AnalyticDataSourceOutput(
        "orc", {"path": f"{tmp_path}/store"}, f"{tmp_path}/rejects"
    ).writes(batch)
    assert (
        collect_tuples(spark.read.orc(f"{tmp_path}/store"), "msg_id") == [(1,)]
        and rejected.rows.count() == 1
    )


def test_user_lookup_in_drain_mode_writes_every_event(spark, command, tmp_path):
    events = send(
        tmp_path / "events",
        schemas.EVENT_LOG,
        [make_event(1, username="ann"), make_event(2, username="nobody")],
    )
    snapshot = send(tmp_path / "members", schemas.MEMBER, [(7, "ann")])
    changes = send(tmp_path / "changes", schemas.MEMBER_CHANGE, [])
    path_options = f"--target {tmp_path}/answers --checkpoint {tmp_path}/checkpoint"
    command(
        f"look-up-users --events {events} --snapshot {snapshot} --changes {changes} {path_options} --drain"
    )
    assert collect_by_key(
        LookupResults(spark, f"{tmp_path}/answers").read(), "msg_id", "user_id"
    ) == {1: 7, 2: None}


def test_warehouse_cli_drains_from_latest_offset_then_replays_repairs_and_queries(
    command, tmp_path, capsys
):
    input_dir = write_inputs(tmp_path / "in")
    warehouse_dir = f"{tmp_path}/warehouse"
    tables = {
        "areas": "areas",
        "members": "members",
        "member-changes": "member_changes",
        "pages": "page_info",
    }
    source_options = " ".join(
        f"--{option} {input_dir}/{name}.parquet" for option, name in tables.items()
    )
    drain_cmd = f"warehouse {source_options} --messages {tmp_path}/raw --folder {warehouse_dir} --drain --start latest --batch-bytes 9999"
    # The single-quoted payload is synthetic.
    for messages in ([message(1)], [message(20), (300, NOON, "{'username': 'a'}")]):
        send(tmp_path / "raw", schemas.MESSAGE, messages)
        command(drain_cmd)
    command(
        f"replay --quarantine {warehouse_dir}/quarantine --topic {tmp_path}/raw/replayed"
    )
    command(f"{drain_cmd} --upkeep 60")
    table_options = " ".join(
        f"--{name} {warehouse_dir}/{name}" for name in ("rejects", "users", "areas")
    )
    command(f"repair --target {warehouse_dir}/analytic {table_options}")
    command(
        f"warehouse-sql --folder {warehouse_dir}", "SELECT sum(msg_id) FROM analytic"
    )
    assert " 320|" in capsys.readouterr().out


def test_jdbc_url_accepts_partition_count():
    assert cli.table("jdbc:derby:x#areas?partitions=3") == DatabaseTable(
        "jdbc:derby:x", "areas", partitions=3
    )


def test_watch_command_prints_decoded_messages(command, tmp_path, capsys):
    source = send(tmp_path / "topic", schemas.MESSAGE, [message(1, eventId="watched")])
    command(
        f"watch --source {source} --checkpoint {tmp_path}/checkpoint --start earliest --drain"
    )
    assert "|watched" in capsys.readouterr().out


def test_export_areas_encodes_cells_as_bytes_and_skips_nulls(spark, command, tmp_path):
    overwrite_table(
        make_df(spark, schemas.GEO_DIMENSION, [("k", ("山", None, ""))]),
        f"{tmp_path}/areas",
        ["geohash"],
    )
    command(f"export-areas --areas {tmp_path}/areas --target {tmp_path}/cells")
    cells = spark.read.parquet(f"{tmp_path}/cells").select(
        "row_key", "family", "qualifier", "value"
    )
    assert collect_tuples(cells) == [
        (b"k", b"f", b"province", "山".encode()),
        (b"k", b"f", b"region", b""),
    ]


def test_enrichment_in_drain_mode_finishes_pending_retries_before_exiting(
    spark, command, dimension_options, tmp_path
):
    source = send(tmp_path / "topic", schemas.MESSAGE, [message(1, username="nobody")])
    path_options = " ".join(
        f"--{name} {tmp_path}/{name}" for name in ("wide", "quarantine", "checkpoint")
    )
    command(
        f"enrich --source {source} {dimension_options} {path_options} --start earliest --drain --retry-delay 0.1"
    )
    assert collect_by_key(
        WideParquetOutput(f"{tmp_path}/wide").read(spark), "msg_id", "user_id"
    ) == {1: None}


def test_cli_runs_named_queries_and_sql_statements(
    spark, command, awkward_dir, tmp_path, capsys
):
    command(f"query dim_user_info --inputs {awkward_dir} --output {tmp_path}/users")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/users").toArrow(),
        sql_spec("dim_user_info"),
        awkward_dir,
    )
    command(
        f"sql --inputs {awkward_dir}", "SELECT max(geohash5(lat, lng)) FROM wide_view"
    )
    assert "zzzzz" in capsys.readouterr().out


def test_kafka_url_is_parsed_into_connector_options():
    assert cli.topic("kafka://one:9092,two:9092/clicks") == KafkaTopic(
        "one:9092,two:9092", "clicks"
    )
    assert cli.topic("kafka://one:9092/clicks?kafka.group.id=mall").read_options(
        "latest"
    ) == {
        "kafka.bootstrap.servers": "one:9092",
        "subscribe": "clicks",
        "startingOffsets": "latest",
        "kafka.group.id": "mall",
    }


def test_message_ids_are_unique_across_kafka_partitions(spark):
    metadata_exprs = [
        "int(id) AS partition",
        "5L AS offset",
        f"timestamp_millis({to_epoch_millis(NOON)}) AS timestamp",
    ]
    messages = decode_kafka_records(
        spark.range(2).selectExpr(*metadata_exprs, "binary('é') AS value")
    )
    assert sorted(messages.collect()) == [(5, NOON, "é"), (2**48 + 5, NOON, "é")]


def test_event_time_watermark_lags_by_5_seconds_and_drops_no_events(spark, tmp_path):
    source = send(
        tmp_path / "events",
        schemas.EVENT_LOG,
        [make_event(1, 60), make_event(2, eventtime=2**62)],
    )
    for late_events in ([], [make_event(3, -DAY_SECONDS)]):
        send(source, schemas.EVENT_LOG, late_events)
        writer = with_event_time(read_event_stream(spark, source)).writeStream.trigger(
            availableNow=True
        )
        query = writer.start(
            f"{tmp_path}/timed", checkpointLocation=f"{tmp_path}/checkpoint"
        )
        query.awaitTermination()
    assert query.lastProgress.eventTime["watermark"] == "2024-03-01T12:00:55.000Z"
    assert spark.read.parquet(f"{tmp_path}/timed").count() == 3
