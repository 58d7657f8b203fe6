"""Tests that approximate queries match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq
import pytest

from clickloom.operators.sizing import sized
from clickloom.plans import sketches
from clickloom.sources.tables import Inputs
from tests.support import (
    run_reference_sql,
    get_executed_plan,
    session_with,
    write_inputs,
)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_visitors_by_province(either_session, either_dir):
    expected = run_reference_sql(
        either_dir,
        """SELECT ['day_province', 'day', 'province', 'all'][grouping(dt, gps_province) + 1], dt, gps_province,
                  count(*), count(DISTINCT username)
           FROM {events} GROUP BY CUBE (dt, gps_province)""",
        events="timed_wide_events",
    )
    actual = sketches.approx_visitors_by_province(either_session, either_dir).collect()
    assert len(actual) == len(expected)
    assert {row[:4]: row[4] for row in actual} == {
        row[:4]: approx_count(row[4]) for row in expected
    }


def test_rolling_visitors(either_session, either_dir):
    expected = run_reference_sql(
        either_dir,
        """WITH seen AS (SELECT DISTINCT dt, release_channel, username FROM {events})
           SELECT day.dt, day.release_channel, count(DISTINCT username) FILTER (seen.dt = day.dt),
                  count(DISTINCT username)
           FROM (SELECT DISTINCT dt, release_channel FROM seen) day
           JOIN seen ON seen.release_channel IS NOT DISTINCT FROM day.release_channel
                    AND seen.dt BETWEEN day.dt - 6 AND day.dt
           GROUP BY ALL""",
        events="timed_events",
    )
    actual = sketches.approx_rolling_visitors(either_session, either_dir).collect()
    assert len(actual) == len(expected)
    assert {row[:2]: row[2:] for row in actual} == {
        row[:2]: approx_count(row[2:]) for row in expected
    }


def test_arrival_delay(either_session, either_dir):
    delay_expr = "epoch_us(received_at) // 1000 - eventtime"
    statement = f"SELECT release_channel, list_sort(list({delay_expr})) FROM {{events}} GROUP BY ALL"
    delays_by_channel = dict(
        run_reference_sql(either_dir, statement, events="timed_events")
    )
    actual = sketches.approx_arrival_delay(either_session, either_dir).collect()
    assert len(actual) == len(delays_by_channel)
    for channel, event_count, over_5s, *quantiles in actual:
        delays = delays_by_channel[channel]
        assert (event_count, over_5s) == (
            len(delays),
            sum(delay > 5000 for delay in delays),
        )
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            tolerance = 0.001 * event_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * event_count
                <= max_rank + tolerance
            )


def test_hot_lookup_keys(either_session, either_dir):
    key_counts = run_reference_sql(
        either_dir,
        """WITH keyed AS (SELECT username AS user, geo_key AS geo, url_prefix AS page
                          FROM {keys} JOIN mall_events USING (msg_id))
           SELECT lookup, key, count(*), sum(count(*)) OVER (PARTITION BY lookup)
           FROM (UNPIVOT keyed ON COLUMNS(*) INTO NAME lookup VALUE key) WHERE key <> '' GROUP BY lookup, key""",
        keys="event_lookup_keys",
    )
    expected = {row[:2]: row[2:] for row in key_counts}
    actual = {
        row[:2]: row[2:]
        for row in sketches.approx_hot_lookup_keys(either_session, either_dir).collect()
    }
    assert {
        key for key, (count, total) in expected.items() if count >= 0.01 * total
    } <= actual.keys()
    for key, (estimate, keyed_events) in actual.items():
        count, total = expected[key]
        assert (
            keyed_events == total
            and count >= 0.005 * total
            and abs(estimate - count) <= 0.002 * total
        )


@pytest.mark.parametrize(
    "check",
    [test_arrival_delay, test_hot_lookup_keys],
    ids=["quantiles", "frequent keys"],
)
def test_sketches_merged_across_partitions_stay_within_error_bounds(
    spark, large_dir, tmp_path, check
):
    session = session_with(spark, {"spark.sql.files.maxPartitionBytes": "256k"})
    input_dir = write_inputs(tmp_path)
    events = pq.read_table(f"{large_dir}/mall_events.parquet")
    pq.write_table(events, f"{input_dir}/mall_events.parquet", row_group_size=5000)
    assert Inputs(session, input_dir).events().rdd.getNumPartitions() > 16
    check(session, input_dir)


@pytest.mark.parametrize(
    "query", [sketches.approx_arrival_delay, sketches.approx_hot_lookup_keys]
)
def test_sketch_queries_do_not_coalesce_scan_partitions(spark, awkward_dir, query):
    plan = get_executed_plan(query(spark, awkward_dir))
    assert "Coalesce" not in plan and plan.count("Exchange hashpartitioning") == 2


def test_known_user_screen(either_session, either_dir):
    known_usernames = {
        name
        for (name,) in run_reference_sql(
            either_dir, "SELECT username FROM {users}", users="dim_user_info"
        )
    }
    event_counts = run_reference_sql(
        either_dir,
        "SELECT username, count(*) FROM mall_events WHERE username <> '' GROUP BY ALL",
    )
    actual = sketches.approx_known_user_screen(either_session, either_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(event_counts)
    assert all(row.maybe_known for row in actual if row.username in known_usernames)
    false_positive_flags = [
        row.maybe_known for row in actual if row.username not in known_usernames
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 3


def test_store_split_keys(either_session, either_dir):
    actual = sketches.approx_store_split_keys(either_session, either_dir).collect()
    for dimension, spec_name in {
        "user": "dim_user_info",
        "geo": "dim_geo_area",
    }.items():
        keys = sorted(
            row[0]
            for row in run_reference_sql(either_dir, "FROM {rows}", rows=spec_name)
        )
        splits = sorted(row[1:] for row in actual if row.dimension == dimension)
        assert [(index, total) for index, _, total in splits] == [
            (index, len(keys)) for index in range(1, 16)
        ]
        assert all(
            abs(keys.index(key) + 1 - index * total / 16) <= 0.005 * total + 1
            for index, key, total in splits
        )


def test_split_keys_are_exact_when_sort_spans_multiple_partitions(spark):
    keys = sized(spark.range(1_000_000).toDF("key"))
    splits = dict(sketches.compute_split_keys(keys, ranges=4).collect())
    assert splits == {1: 249_999, 2: 499_999, 3: 749_999}
