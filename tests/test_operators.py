"""Test generic operators against brute-force references and check partition balance under key skew."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from clickloom.operators.bloom import WORDS_PER_BLOCK, build_filter, probe_filter
from clickloom.operators.components import with_components
from clickloom.operators.hierarchy import resolve_root_paths
from clickloom.operators.lookup import lookup, null_safe_semi_join
from clickloom.operators.nearest import find_nearest_sites
from clickloom.operators.ordered import (
    CountBefore,
    NextValue,
    MaxBefore,
    MinAfter,
    PreviousValue,
    SumBefore,
    prepare_ordered_scan,
)
from clickloom.operators.pagerank import pagerank
from clickloom.operators.sizing import BROADCAST_BYTES_SETTING, sized
from clickloom.operators.timeline import build_priority_timeline, values_as_of
from tests import brute_force
from tests.support import collect_by_key, make_df, get_executed_plan, collect_tuples


def bigint_schema(*names):
    return dict.fromkeys(names, "bigint")


def make_skewed_df(session, num_rows=60_000):
    """Build a DataFrame where a third of the rows have key 0, a third a null key, and the rest unique keys."""
    return session.range(num_rows).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    )


def largest_task_share(df):
    rows_per_task = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def test_lookup_balances_hot_and_null_keys_and_preserves_all_rows(many_tasks):
    dimension = sized(
        many_tasks.range(0, 60_000, 2).selectExpr("id AS key", "id + 1 AS value")
    )
    result_df = lookup(make_skewed_df(many_tasks), dimension, "key", spread_by="id")
    assert collect_tuples(result_df) == collect_tuples(
        make_skewed_df(many_tasks).join(dimension.rows, "key", "left")
    )
    assert largest_task_share(result_df) < 0.08


def test_semi_join_balances_hot_keys_and_matches_nulls(many_tasks):
    lookup_keys = sized(
        make_df(many_tasks, bigint_schema("key"), [(None,), (0,), (0,), (2,), (3,)])
    )
    result_df = null_safe_semi_join(
        make_skewed_df(many_tasks), lookup_keys, ["key"], unique_by=["id"]
    )
    assert collect_by_key(result_df.groupBy("key").count(), "key", "count") == {
        None: 20_000,
        0: 20_000,
        2: 1,
    }
    assert largest_task_share(result_df) < 0.12


def test_ordered_scan_balances_hot_keys_across_tasks(many_tasks):
    counts_df = (
        prepare_ordered_scan(make_skewed_df(many_tasks), ["key"], ["id"])
        .scan(before=CountBefore())
        .rows
    )
    assert counts_df.where("before <> if(id % 3 = 2, 0, id DIV 3)").count() == 0
    assert largest_task_share(counts_df) < 0.08


def test_dimension_is_broadcast_only_when_measured_size_is_below_threshold(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "100000")

    def get_lookup_plan(text_length):
        dimension = sized(
            session.range(100).selectExpr(
                "id AS key", f"array(repeat('x', {text_length})) AS texts"
            )
        )
        return get_executed_plan(
            lookup(make_skewed_df(session, 100), dimension, "key", spread_by="id")
        )

    assert "BroadcastHashJoin" in get_lookup_plan(10)
    assert "BroadcastHashJoin" not in get_lookup_plan(1000)


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_scans_match_brute_force(either_session, keys):
    rng = random.Random(5)
    rows = [
        (
            rng.choice([None, 0, 0, position % 40]),
            position,
            rng.randrange(-9, 9) if rng.random() < 0.05 else None,
        )
        for position in range(1500)
    ]
    scans = [
        PreviousValue("value"),
        NextValue("value"),
        SumBefore("value"),
        MaxBefore("value"),
        MinAfter("value"),
    ]
    ordered = prepare_ordered_scan(
        make_df(either_session, bigint_schema("key", "place", "value"), rows),
        keys,
        ["place"],
    )
    result_df = ordered.scan(**{f"scan_{i}": scan for i, scan in enumerate(scans)}).rows

    def compute_expected_row(key, position, value):
        values = [
            (pos, v) for k, pos, v in rows if v is not None and (k == key or not keys)
        ]
        before = [v for pos, v in values if pos < position]
        after = [v for pos, v in values if pos > position]
        neighbours = before[-1] if before else None, after[0] if after else None
        return (
            key,
            position,
            value,
            *neighbours,
            sum(before),
            max(before, default=None),
            min(after, default=None),
        )

    assert collect_tuples(result_df) == sorted(
        (compute_expected_row(*row) for row in rows), key=repr
    )


def test_as_of_lookup_selects_highest_priority_overlapping_interval(either_session):
    rng = random.Random(11)
    intervals = []
    for priority in range(300):
        start = rng.randrange(400)
        period = (
            (start, start + rng.choice([1, 2, 5, 30]))
            if priority > 3
            else rng.choice([(None, 50), (350, None)])
        )
        intervals.append((rng.choice([0, 0, 1, 2]), *period, priority, -priority))
    facts = [
        (key * 1000 + timestamp, key, timestamp)
        for key in range(4)
        for timestamp in range(-3, 440)
    ]

    def value_at(key, timestamp):
        active_intervals = (
            (priority, value)
            for interval_key, start, end, priority, value in intervals
            if interval_key == key
            and (start is None or start <= timestamp)
            and (end is None or timestamp < end)
        )
        return max(active_intervals, default=(None, None))[1]

    intervals_df = make_df(
        either_session,
        bigint_schema("key", "since", "until", "strength", "value"),
        intervals,
    )
    facts_df = make_df(either_session, bigint_schema("id", "key", "moment"), facts)
    result_df = values_as_of(
        facts_df,
        build_priority_timeline(intervals_df, "key"),
        "key",
        "id",
        delays=[0, 7],
    )
    expected = {
        fact_id: [value_at(key, timestamp), value_at(key, timestamp + 7)]
        for fact_id, key, timestamp in facts
    }
    assert collect_by_key(result_df, "id", "values") == expected


def test_connected_components_handle_long_chain_and_star(spark):
    edges = (
        [(node, node + 1) for node in range(499)]
        + [(500, node) for node in range(500, 800)]
        + [(801, 800)] * 2
    )
    components_df = with_components(
        spark.range(804), "id", make_df(spark, bigint_schema("a", "b"), edges)
    )
    summary_df = (
        components_df.groupBy("component")
        .agg(F.min("id"), F.max("id"), count("*"))
        .drop("component")
    )
    assert collect_tuples(summary_df) == [
        (0, 499, 500),
        (500, 799, 300),
        (800, 801, 2),
        (802, 802, 1),
        (803, 803, 1),
    ]


def test_root_paths_resolve_at_any_depth_and_are_null_for_cycles(spark):
    parents = {
        0: None,
        **{node: node - 1 for node in range(1, 70)},
        80: 999,
        90: 90,
        91: 92,
        92: 93,
        93: 91,
        94: 93,
    }
    schema = {"id": "bigint", "parent": "bigint", "name": "string", "info": "bigint"}
    paths = resolve_root_paths(
        make_df(
            spark,
            schema,
            [(node, parent, str(node), node) for node, parent in parents.items()],
        )
    )
    expected = [
        (node, 0, node + 1, "/".join(map(str, range(node + 1)))) for node in range(70)
    ]
    expected += [
        (80, 80, 1, "80"),
        *((node, None, None, None) for node in range(90, 95)),
    ]
    assert collect_tuples(paths, "id", "top", "depth", "path") == sorted(
        expected, key=repr
    )


def test_nearest_sites_match_brute_force_in_dense_areas_at_poles_and_across_antimeridian(
    either_session,
):
    rng = random.Random(13)

    def sample_point():
        lat, lng, spread = rng.choice(
            [
                (45, 45, 1e-5),
                (45, 45, 0.01),
                (45, 45, 0.3),
                (89.9, 0, 0.1),
                (0, 180, 0.5),
            ]
        )
        lng_offset = (
            rng.uniform(-180, 180) if lat > 89 else rng.uniform(-spread, spread)
        )
        return lat + rng.uniform(-spread, spread), (lng + lng_offset + 180) % 360 - 180

    sites = list(enumerate([sample_point() for _ in range(900)] + [(45.0, 45.0)] * 100))
    points = [sample_point() for _ in range(300)] + [(10.0, 10.0)]
    result_df = find_nearest_sites(
        make_df(either_session, {"lat": "double", "lng": "double"}, points),
        make_df(
            either_session,
            {"site": "bigint", "lat": "double", "lng": "double"},
            [(site, *coords) for site, coords in sites],
        ),
        radius_m=5000,
    )
    nearest = {
        point: min(
            (brute_force.haversine_metres(point, coords), site)
            for site, coords in sites
        )
        for point in points
    }
    expected = [(*point, *best) for point, best in nearest.items() if best[0] <= 5000]
    assert 0 < len(expected) < len(points)
    assert collect_tuples(result_df, "lat", "lng", "metres", "site") == sorted(
        expected, key=repr
    )


def test_pagerank_matches_brute_force_with_hub_cycle_and_dangling_nodes(spark):
    rng = random.Random(17)
    weights = Counter(
        (rng.randrange(60), rng.choice([0, rng.randrange(80)])) for _ in range(300)
    )
    cycle = [(90 + i, 90 + (i + 1) % 7, 1) for i in range(7)]
    edges = (
        [(*endpoints, weight) for endpoints, weight in weights.items()]
        + cycle
        + [(0, 90, 5)]
    )
    scores = pagerank(
        spark.range(100).toDF("node"),
        make_df(spark, bigint_schema("source", "target", "weight"), edges),
    )
    assert collect_by_key(scores, "node", "score") == pytest.approx(
        brute_force.pagerank(range(100), edges), rel=1e-7
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives_at_two_bytes_per_key(
    spark,
):
    keys = spark.range(60_000).selectExpr("id", "concat('user', id) AS key")
    bloom_filter = sized(build_filter(sized(keys.where("id < 20000")), "key"))
    positives_df = probe_filter(keys, "key", bloom_filter, answer="passes").where(
        "passes"
    )
    assert positives_df.where("id < 20000").count() == 20_000
    assert positives_df.where("id >= 20000").count() < 0.005 * 40_000
    assert bloom_filter.count * 8 * (WORDS_PER_BLOCK + 1) < 2 * 20_000
