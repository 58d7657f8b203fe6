"""Test the SQLite-backed analytic table.

All messages and rows are synthetic test data.
"""

import sqlite3
import subprocess
import sys
from contextlib import closing
from datetime import date, datetime

import pytest

from clickloom.dimensions.arrival import NO_RETRY
from clickloom.sources.tables import Inputs
from clickloom.storage.sqlite import SqliteTable
from clickloom.streaming.warehouse import (
    Sources,
    Warehouse,
    serverless_table,
    warehouse_database_job,
)
from tests.support import (
    NOON,
    make_df,
    message,
    session_with,
    collect_tuples,
    write_inputs,
)

NOTE_SCHEMA = {"id": "bigint", "text": "string"}


def execute(table, statement):
    with closing(sqlite3.connect(table.path, timeout=60)) as connection:
        connection.execute(statement)


def test_default_database_rows_are_visible_to_another_process(spark, tmp_path):
    shared_dir = tmp_path / "shared folder"
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": f"file://{shared_dir}",
    }
    messages = [
        message(1),
        message(2, eventId="x" * 11),
        (3, NOON, "{"),
        message(4, username="nobody"),
    ]
    result_df = warehouse_database_job(
        session_with(spark, settings),
        write_inputs(tmp_path / "in", event_messages=messages),
    )
    assert collect_tuples(result_df, "msg_id") == [(1,), (4,)]

    [db_path] = shared_dir.glob("warehouse-*/analytic.db")
    script = "import sqlite3, sys; print(sqlite3.connect(sys.argv[1]).execute(sys.argv[2]).fetchall())"
    command = [
        sys.executable,
        "-c",
        script,
        db_path,
        "SELECT msg_id FROM analytic ORDER BY msg_id",
    ]
    assert subprocess.check_output(command, text=True) == "[(1,), (4,)]\n"


def test_local_mode_creates_database_when_directory_is_not_mounted(spark, tmp_path):
    session = session_with(
        spark, {"fs.viewfs.mounttable.unmounted.link./shared": tmp_path.as_uri()}
    )
    table = serverless_table(session, "viewfs://unmounted/shared", "notes")
    table.insert(make_df(session, NOTE_SCHEMA, [(1, "a")]))
    assert collect_tuples(table.read(session)) == [(1, "a")]


def test_round_trip_preserves_values_and_types(spark, tmp_path):
    schema = {
        **NOTE_SCHEMA,
        "count": "int",
        "lat": "double",
        "day": "date",
        "moment": "timestamp_ntz",
    }
    rows = [
        (-(2**63), "", -(2**31), 5e-324, date.min, datetime(1582, 10, 10)),
        (2**63 - 1, "a  ", 2**31 - 1, 0.1 + 0.2, date.max, datetime.max),
        (
            2**53 + 1,
            "007",
            0,
            2.0**70,
            date(2024, 2, 29),
            datetime(2024, 3, 10, 2, 30, 0, 1000),
        ),
        (1, "京é😀\0'\n"),
        (None,),
    ]
    table = SqliteTable(f"{tmp_path}/new/notes.db", "order")
    input_df = make_df(spark, schema, rows)
    assert collect_tuples(table.read(spark, schema)) == []
    table.insert_missing(input_df, "id")
    result_df = table.read(spark, schema)
    assert result_df.dtypes == input_df.dtypes and collect_tuples(
        result_df
    ) == collect_tuples(input_df)


def test_parallel_tasks_insert_only_missing_keys_and_read_each_row_once(
    many_tasks, tmp_path
):
    table = SqliteTable(f"{tmp_path}/notes.db", "notes", rows_per_read=7)
    batch_df = make_df(
        many_tasks, NOTE_SCHEMA, [*((i**5, "a") for i in range(68)), (1, "a"), (1, "b")]
    )
    table.insert_missing(batch_df.where("id % 2 = 0"), "id")
    snapshot_df = table.read(many_tasks, NOTE_SCHEMA)
    for _ in range(2):
        table.insert_missing(batch_df, "id")
    result_df = table.read(many_tasks, NOTE_SCHEMA)
    assert (
        collect_tuples(result_df) == collect_tuples(batch_df)
        and result_df.rdd.glom().map(len).collect() == [7] * 10
    )
    assert collect_tuples(snapshot_df) == collect_tuples(batch_df.where("id % 2 = 0"))


def test_restart_after_partial_insert_leaves_no_missing_or_duplicate_rows(
    many_tasks, tmp_path
):
    messages = [
        *map(message, range(40)),
        message(40, eventId="x" * 11),
        (41, NOON, "{"),
    ]
    inputs = Inputs(many_tasks, write_inputs(tmp_path / "in", event_messages=messages))
    table = SqliteTable(f"{tmp_path}/analytic.db", "analytic")
    warehouse = Warehouse(
        many_tasks, Sources.of(inputs), f"{tmp_path}/warehouse", analytic=table
    )
    assert warehouse.analytic.read(many_tasks).isEmpty()

    failure_clause = (
        "WHEN new.rowid > 20 BEGIN SELECT raise(FAIL, 'stopped midway'); END"
    )
    execute(table, f"CREATE TRIGGER stop AFTER INSERT ON analytic {failure_clause}")
    with pytest.raises(Exception, match="stopped midway"):
        warehouse.run_once(retry=NO_RETRY)
    assert 0 < warehouse.analytic.read(many_tasks).count() <= 20

    execute(table, "DROP TRIGGER stop")
    warehouse.enrich_waiting_messages("earliest", NO_RETRY)
    assert sorted(collect_tuples(warehouse.sql("SELECT msg_id FROM analytic"))) == [
        (msg_id,) for msg_id in range(40)
    ]
    count_columns = "messages", "quarantined", "published", "loaded", "rejected"
    assert collect_tuples(warehouse.reconcile(inputs.messages()), *count_columns) == [
        (42, 1, 41, 40, 1)
    ]
