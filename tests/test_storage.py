"""Versioned tables, commits across several of them, and the shared folder."""

import random
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, isnull

from clickloom.operators.sizing import sized
from clickloom.runtime import run_in_parallel, get_shared_dir, written
from clickloom.storage.tables import (
    DELETED,
    MAX_LAYERS,
    AppendTable,
    KeyedTable,
    StagedVersion,
    commit,
    stage,
)
from clickloom.streaming.batches import CommitLog
from tests.support import collect_by_key, make_df, collect_tuples

KEY_VALUE_SCHEMA = {"key": "bigint", "value": "bigint"}


def test_upserts_and_deletes_match_reference_dict_across_compactions(spark, tmp_path):
    rng = random.Random(19)
    table, expected = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]), {
        key: key % 5 for key in range(20_000)
    }
    commit(table.replacing(make_df(spark, KEY_VALUE_SCHEMA, expected.items())))
    for _ in range(2 * MAX_LAYERS + 1):
        changes = {
            key: rng.choice([None, 7, 8, 9])
            for key in rng.sample([None, *range(12)], 5)
        }
        commit(
            table.upserting(
                make_df(spark, KEY_VALUE_SCHEMA, changes.items())
                .coalesce(1)
                .withColumn(DELETED, isnull("value"))
            )
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert len(table.layers(table.version)) <= MAX_LAYERS

    assert collect_by_key(table.read(), "key", "value") == expected
    assert (
        table.layers(table.version)[0] == 1
    ), "small upserts must not rewrite the large first layer"
    assert table.read(version=1).count() == 20_000

    lookup_keys = sized(
        make_df(spark, KEY_VALUE_SCHEMA, [(None, 7), (1, 7), (2, 8), (99, 8)])
    )
    value_matches, key_matches = (
        collect_by_key(table.read_keys(lookup_keys, [column]), "key", "value")
        for column in ("value", "key")
    )
    assert value_matches == {
        key: value for key, value in expected.items() if value in (7, 8)
    }
    assert key_matches == {
        key: value for key, value in expected.items() if key in (None, 1, 2, 99)
    }


def test_conflicting_upsert_fails_without_losing_first_update(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    first, second = (
        table.upserting(make_df(spark, KEY_VALUE_SCHEMA, [(key, 0)])) for key in (1, 2)
    )
    commit(first)
    with pytest.raises(FileExistsError):
        commit(second)
    assert collect_tuples(table.read()) == [(1, 0)]


def test_concurrent_appends_all_commit_with_distinct_versions(spark, tmp_path):
    tables = [AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA) for _ in range(6)]
    staged = stage(
        spark,
        [
            table.appending(make_df(spark, KEY_VALUE_SCHEMA, [(key, 0)]))
            for key, table in enumerate(tables)
        ],
    )
    run_in_parallel(spark, lambda i: staged[i].publish(tables[i]), range(6))
    assert tables[0].versions() == [1, 2, 3, 4, 5, 6]
    assert collect_tuples(tables[0].read()) == [(key, 0) for key in range(6)]


def test_partition_overwrite_preserves_other_partitions_and_later_appends(
    spark, tmp_path
):
    schema = {"dt": "date", "value": "bigint"}
    monday = date(2024, 3, 4)
    tuesday = date(2024, 3, 5)
    table = AppendTable(spark, str(tmp_path), schema, day_column="dt")
    commit(
        table.appending(make_df(spark, schema, [(monday, 1), (tuesday, 2), (None, 3)]))
    )
    commit(table.replacing_days(make_df(spark, schema, [(monday, 4), (None, 5)])))
    commit(table.appending(make_df(spark, schema, [(monday, 6)])))
    table.appending(make_df(spark, schema, [(monday, 7)])).stage()
    assert collect_by_key(table.read(), "value", "dt") == {
        2: tuesday,
        4: monday,
        5: None,
        6: monday,
    }


def test_compaction_writes_one_file_per_partition_and_preserves_concurrent_appends(
    spark, tmp_path
):
    schema = {"dt": "date", "value": "bigint"}
    monday = date(2024, 3, 4)
    tuesday = date(2024, 3, 5)
    table = AppendTable(spark, str(tmp_path), schema, day_column="dt")
    commit(table.appending(make_df(spark, schema, [(monday, 1), (tuesday, 2)])))
    commit(table.appending(make_df(spark, schema, [(monday, 3)])))
    compaction = table.compacting(col("dt") == monday)
    commit(table.appending(make_df(spark, schema, [(monday, 4)])))
    commit(compaction)
    assert len(list(tmp_path.glob("version=4/*/*.parquet"))) == 1
    assert collect_by_key(table.read(), "value", "dt") == {
        1: monday,
        2: tuesday,
        3: monday,
        4: monday,
    }
    assert table.superseded() == [
        f"file:{tmp_path}/version={version}/dt={monday}" for version in (1, 2)
    ]


def test_interrupted_multi_table_commit_recovers_with_rows_from_first_attempt(
    spark, tmp_path, monkeypatch
):
    tables = [
        AppendTable(spark, f"{tmp_path}/{name}", KEY_VALUE_SCHEMA)
        for name in ("first", "second")
    ]
    original_publish = StagedVersion.publish

    def attempt_commit(attempt):
        def build_writes(memo):
            memo["attempt"] = attempt
            return [
                table.appending(make_df(spark, KEY_VALUE_SCHEMA, [(0, attempt)]))
                for table in tables
            ]

        CommitLog(spark, f"{tmp_path}/checkpoint").commit_once(0, build_writes)

    def fail_on_second_table(staged, table):
        if table.path.endswith("second"):
            raise InterruptedError
        original_publish(staged, table)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StagedVersion, "publish", fail_on_second_table)
        attempt_commit(1)
    attempt_commit(2)
    assert [collect_tuples(table.read()) for table in tables] == [[(0, 1)], [(0, 1)]]
    assert CommitLog(spark, f"{tmp_path}/checkpoint").memo == {"attempt": 1}


def test_stale_writer_appends_after_latest_version_following_vacuum(spark, tmp_path):
    schema = {"dt": "date", "value": "bigint"}
    monday = date(2024, 3, 4)
    tuesday = date(2024, 3, 5)
    stale_writer, table = (
        AppendTable(spark, str(tmp_path), schema, day_column="dt") for _ in range(2)
    )
    commit(stale_writer.appending(make_df(spark, schema, [(monday, 1)])))
    assert stale_writer.version == 1
    for value in (2, 3):
        commit(table.replacing_days(make_df(spark, schema, [(tuesday, value)])))
    assert table.clear() == [] and table.versions() == [1, 3]
    commit(stale_writer.appending(make_df(spark, schema, [(tuesday, 4)])))
    assert collect_tuples(table.read(), "value") == [(1,), (3,), (4,)]


def test_vacuum_retains_only_active_layers(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for write in (table.upserting, table.replacing, table.upserting):
        commit(write(make_df(spark, KEY_VALUE_SCHEMA, [(table.version, 0)])))
    assert table.clear() == [] and table.versions() == [2, 3]
    assert collect_tuples(table.read(), "key") == [(1,), (2,)]


def test_commit_log_retains_only_recent_entries(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    for batch_id in range(30):
        commit_log.commit_once(
            batch_id, lambda memo: memo.update(batches=memo.get("batches", 0) + 1) or []
        )
    assert len(list(tmp_path.glob("batches/*.json"))) == 10
    assert CommitLog(spark, str(tmp_path)).memo == {"batches": 30}


def test_intermediate_tables_are_written_to_shared_dir(spark):
    assert all(
        get_shared_dir(spark) in path for path in written(spark.range(3)).inputFiles()
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
