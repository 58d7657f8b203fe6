"""Test the physical plan properties that determine performance at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, input_file_name

from clickloom import schemas
from clickloom.dimensions.stored import StoredDimension
from clickloom.dimensions.widening import (
    USER,
    build_dimensions,
    flatten_wide_events,
    widen,
)
from clickloom.functions.clock import DAY_MS
from clickloom.operators.sizing import sized
from clickloom.operators.skew import MIN_SLICE_ROWS_SETTING
from clickloom.plans.areas import dim_geo_area
from clickloom.plans.members import dim_user_info
from clickloom.plans.traffic import geo_traffic_rollup
from clickloom.sources.replay import replay
from clickloom.sources.tables import Inputs
from clickloom.storage.pruning import build_time_range_filter
from clickloom.storage.tables import AppendTable, commit, overwrite_table
from tests.support import (
    NOON,
    make_df,
    get_executed_plan,
    send,
    session_with,
    collect_tuples,
)


def test_small_dimension_joins_do_not_shuffle_events(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    plan = get_executed_plan(
        flatten_wide_events(widen(inputs.events(), build_dimensions(inputs)))
    )
    assert (
        plan.count("BroadcastHashJoin") == 3 and "Exchange hashpartitioning" not in plan
    )


@pytest.mark.parametrize("query", [dim_geo_area, dim_user_info])
def test_deduplication_uses_partial_window_group_limit(query, cramped, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .*, 1, Partial",
        get_executed_plan(query(cramped, awkward_dir)),
    )


def test_report_scan_prunes_columns_and_pushes_down_filters(spark, awkward_dir):
    [scan] = [
        line
        for line in get_executed_plan(
            geo_traffic_rollup(spark, awkward_dir)
        ).splitlines()
        if "FileScan" in line
    ]
    assert scan.endswith(
        "struct<username:string,session_id:string,eventtime:bigint,lat:double,lng:double>"
    )
    assert "GreaterThanOrEqual(eventtime,0)" in scan


def test_small_key_lookup_semi_joins_each_layer_before_merging(spark, tmp_path):
    table = overwrite_table(spark.range(100), str(tmp_path), ["id"])
    for _ in range(2):
        commit(table.upserting(spark.range(50)))
    plan = get_executed_plan(table.read_keys(sized(spark.range(3))))
    assert plan.count("LeftSemi") == plan.count("FileScan")


def rows_scanned(df):
    """Return the number of rows output by the Parquet scans of an already executed DataFrame."""
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    leaves = [scans.apply(i) for i in range(scans.size())]
    return sum(
        leaf.metrics().apply("numOutputRows").value()
        for leaf in leaves
        if "parquet" in leaf.nodeName()
    )


@pytest.mark.parametrize(
    "wanted",
    [range(0, 1_000_000, 10_000), range(500_000, 502_000)],
    ids=["few", "a range"],
)
def test_small_key_lookup_scans_a_fraction_of_a_large_table(
    many_tasks, tmp_path, wanted
):
    exprs = ["format_string('user%07d', id) AS name", "xxhash64(id) AS value"]
    table = overwrite_table(
        many_tasks.range(1_000_000).repartition(4).selectExpr(*exprs),
        str(tmp_path),
        ["name"],
    )
    result_df = table.read_keys(
        sized(
            many_tasks.range(wanted.start, wanted.stop, wanted.step).selectExpr(*exprs)
        )
    )
    assert len(result_df.collect()) == len(wanted)
    assert re.search(
        r"PushedFilters: \[.*(In|LessThanOrEqual)\(name", get_executed_plan(result_df)
    ), get_executed_plan(result_df)
    assert len(wanted) <= rows_scanned(result_df) <= 110_000


def test_append_file_count_depends_on_date_partitions_not_tasks(spark, tmp_path):
    table = AppendTable(
        spark, str(tmp_path), {"dt": "date", "id": "bigint"}, day_column="dt"
    )
    commit(
        table.appending(
            spark.range(900, numPartitions=30).selectExpr(
                "make_date(2024, 3, 1 + id % 3) AS dt", "id"
            )
        )
    )
    assert table.data_files().count() == 3


def test_replay_balances_a_batch_from_one_input_partition_across_files(spark, tmp_path):
    session = session_with(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    received_at = "make_timestamp_ntz(2024, 3, 1 + id DIV 800, 0, 0, 0) AS received_at"
    next(
        replay(
            session.range(3200, numPartitions=4).selectExpr(
                "id AS msg_id", received_at
            ),
            str(tmp_path),
            [NOON],
        )
    )
    replayed_df = session.read.parquet(f"{tmp_path}/version=1")
    assert sorted(collect_tuples(replayed_df, "msg_id")) == [
        (msg_id,) for msg_id in range(800)
    ]
    file_stats = (
        replayed_df.groupBy(input_file_name())
        .agg(count("*"), F.max("msg_id") - F.min("msg_id") + 1)
        .collect()
    )
    assert len(file_stats) == 8 and all(
        row_count == id_span <= 150 for _, row_count, id_span in file_stats
    )


def test_stored_dimension_is_pruned_only_when_batch_is_smaller(spark, tmp_path):
    session = session_with(spark, {MIN_SLICE_ROWS_SETTING: "8"})
    users_path = send(
        tmp_path / "source",
        schemas.USER_DIMENSION,
        [(f"user{key}", {"id": key}) for key in range(100)],
    )
    dimension = StoredDimension(
        session,
        USER,
        overwrite_table(
            session.read.parquet(users_path), f"{tmp_path}/users", ["username"]
        ).path,
    )
    for key in (7, 8):
        batch_df = make_df(
            session, {"username": "string"}, [(f"user{key}",), ("nobody",), (None,)]
        )
        assert collect_tuples(
            dimension.rows_for(batch_df, new_events=3).rows, "user_id"
        ) == [(key,)]
    assert (
        dimension.rows_for(
            make_df(session, {"username": "string"}, [("user7",)] * 100), new_events=100
        ).count
        == 100
    )


def test_dates_and_superseded_versions_use_partition_pruning(spark, tmp_path):
    schema = {"dt": "date", "value": "bigint"}
    day = date(2024, 3, 4)
    table = AppendTable(spark, str(tmp_path), schema, day_column="dt")
    for value in range(2):
        commit(table.replacing_days(make_df(spark, schema, [(day, value)])))
    assert "DataFilters: []" in get_executed_plan(table.read().where(col("dt") == day))


@pytest.mark.parametrize(
    ("rows", "files", "shuffles"), [(100, 8, 0), (100, 70, 1), (100_000, 8, 1)]
)
def test_group_by_skips_shuffle_only_for_few_rows_in_few_files(
    spark, rows, files, shuffles
):
    sized_input = sized(
        spark.range(rows, numPartitions=files).selectExpr("id % 7 AS key")
    )
    assert (
        get_executed_plan(sized_input.rows.groupBy("key").count()).count("Exchange")
        == shuffles
    )


@pytest.mark.parametrize(
    ("days", "kept"), [([2, 50], [1, 2, 3, 49, 50, 51]), (range(0, 400, 4), range(400))]
)
def test_time_range_filter_prunes_to_nearby_days_unless_batch_has_too_many_days(
    spark, days, kept
):
    batch_df = make_df(spark, {"time": "bigint"}, [(day * DAY_MS,) for day in days])
    stored_df = spark.range(400).withColumn("time", col("id") * DAY_MS)
    filtered_df = stored_df.where(
        build_time_range_filter(batch_df, "time", "time", margin=DAY_MS)
    )
    assert sorted(collect_tuples(filtered_df, "id")) == [(day,) for day in kept]
