"""Test model quality on held-out data and model behaviour on edge-case rows."""

from collections import Counter, defaultdict
from datetime import date
from functools import partial
from itertools import islice

import numpy as np
import pytest

from clickloom.models.automation import automated_session_scores
from clickloom.models.labels import member_gender_model, page_label_model
from clickloom.models.locations import location_clusters
from clickloom.models.naive_bayes import class_probabilities
from clickloom.models.orders import session_order_model
from clickloom.models.recommendations import sku_recommendations
from tests.brute_force import area_under_curve
from tests.support import collect_by_key, make_event, run_reference_sql, write_inputs


@pytest.mark.parametrize(
    ("model", "score"),
    [
        # All edge-case sessions start before the default training cutoff, some of them in 1970.
        (partial(session_order_model, learn_before=date(2024, 1, 1)), "score"),
        (member_gender_model, "score"),
        (page_label_model, "confidence"),
        (automated_session_scores, "score"),
    ],
)
def test_edge_case_scores_are_between_zero_and_one(model, score, cramped, awkward_dir):
    rows = model(cramped, awkward_dir).collect()
    assert rows and all(0 <= row[score] <= 1 for row in rows)


def test_first_session_events_predict_later_orders(spark, large_dir):
    sessions = run_reference_sql(
        large_dir,
        """SELECT session_id, coalesce(list_contains(kinds, 'order'), false)
           FROM (SELECT session_id, min(dt) AS first_day,
                        list(coalesce(eventid, '') ORDER BY eventtime, msg_id) AS kinds
                 FROM {events} WHERE session_id <> '' GROUP BY ALL)
           WHERE first_day >= '2024-03-03' AND len(kinds) >= 3 AND NOT list_contains(kinds[:3], 'order')""",
        events="timed_events",
    )
    rows = session_order_model(spark, large_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(sessions)
    assert area_under_curve([row[1:] for row in rows]) >= 0.6
    assert np.mean([row.score - row.ordered for row in rows]) == pytest.approx(
        0, abs=0.02
    )


def test_services_predict_gender(spark, large_dir):
    query = "SELECT DISTINCT user_id FROM {wide} WHERE user_id IS NOT NULL AND page_service IS NOT NULL"
    rows = member_gender_model(spark, large_dir).collect()
    assert sorted(row[:1] for row in rows) == sorted(
        run_reference_sql(large_dir, query, wide="wide_events")
    )
    assert (
        area_under_curve(
            [(row.stated_gender == 2, row.score) for row in rows if row.stated_gender]
        )
        >= 0.7
    )


def test_url_paths_predict_page_types(spark, small_dir):
    page_labels = run_reference_sql(
        small_dir,
        "SELECT DISTINCT url_prefix, f.pt FROM {keys} LEFT JOIN page_info USING (url_prefix) WHERE url_prefix NOTNULL",
        keys="event_lookup_keys",
    )
    rows = page_label_model(spark, small_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(page_labels)
    assert (
        np.mean(
            [
                row.predicted_type == row.listed_type
                for row in rows
                if row.listed_type is not None
            ]
        )
        >= 0.85
    )


def test_own_label_does_not_leak_into_prediction(spark):
    def predict_first_example(label):
        features = (
            "array(named_struct('feature', string(id % 3), 'weight', 1.5D)) AS features"
        )
        examples = spark.range(10).selectExpr(
            "id", f"if(id = 0, {label}, id % 2) AS label", features
        )
        return collect_by_key(
            class_probabilities(examples).where("id = 0"), "candidate", "probability"
        )

    assert predict_first_example(1) == pytest.approx(predict_first_example("NULL"))


def test_recommendations_exclude_seen_skus_and_beat_popularity_baseline(
    spark, large_dir
):
    train_skus = defaultdict(set)
    holdout_skus = defaultdict(set)
    recommended = defaultdict(list)
    for user_id, sku, is_train in run_reference_sql(
        large_dir,
        """SELECT id, properties['sku'] AS sku, received_at < '2024-03-03'
           FROM mall_events JOIN {users} USING (username)
           WHERE eventid IN ('item_view', 'add_cart') AND sku IS NOT NULL""",
        users="dim_user_info",
    ):
        (train_skus if is_train else holdout_skus)[user_id].add(sku)
    popularity = Counter(sku for seen in train_skus.values() for sku in seen)
    popular_skus = sorted(popularity, key=lambda sku: (-popularity[sku], sku))
    for row in sorted(sku_recommendations(spark, large_dir).collect()):
        recommended[row.user_id].append(row[1:])

    assert recommended.keys() == train_skus.keys()
    hits = baseline_hits = 0
    for user_id, rows in recommended.items():
        ranks, skus, scores = zip(*rows)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert (
            len({sku for sku in skus if sku in popularity} - train_skus[user_id]) == 10
        )
        baseline_skus = islice(
            (sku for sku in popular_skus if sku not in train_skus[user_id]), 10
        )
        hits += not holdout_skus[user_id].isdisjoint(skus)
        baseline_hits += not holdout_skus[user_id].isdisjoint(baseline_skus)
    assert hits >= 1.1 * baseline_hits


def to_unit_vectors(coordinates):
    lat, lng = np.radians(coordinates).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
    )


@pytest.mark.parametrize(
    ("either_dir", "clusters"),
    [("small_dir", 20), ("awkward_dir", 5)],
    indirect=["either_dir"],
)
def test_location_clusters_converge_and_report_correct_costs(
    spark, either_dir, clusters
):
    points = to_unit_vectors(
        run_reference_sql(
            either_dir,
            "SELECT lat, lng FROM mall_events WHERE abs(lat) <= 90 AND abs(lng) <= 180",
        )
    )
    rows = sorted(location_clusters(spark, either_dir, clusters).collect())
    distances = (
        (points[:, None] - to_unit_vectors([(row.lat, row.lng) for row in rows])) ** 2
    ).sum(axis=2)
    assignments = distances.argmin(axis=1)
    cost = distances.min(axis=1).sum()

    def min_cluster_cost(cluster_points):
        return 2 * (len(cluster_points) - np.linalg.norm(cluster_points.sum(axis=0)))

    assert [(row.cluster_id, row.events) for row in rows] == list(
        enumerate(np.bincount(assignments, minlength=clusters))
    )
    assert sum(row.cost for row in rows) == pytest.approx(cost)
    assert (
        sum(
            min_cluster_cost(points[assignments == cluster])
            for cluster in range(clusters)
        )
        > 0.99 * cost
    )
    assert cost <= min_cluster_cost(points) / 10


def test_each_location_is_a_centroid_when_clusters_outnumber_locations(spark, tmp_path):
    coordinates = [
        (90.0, 0.0),
        (90.0, 50.0),
        (0.0, 180.0),
        (0.0, -180.0),
        (1.0, 2.0),
        (None, 2.0),
    ]
    events = [
        make_event(msg_id, lat=lat, lng=lng)
        for msg_id, (lat, lng) in enumerate(coordinates)
    ]
    rows = location_clusters(
        spark, write_inputs(tmp_path, mall_events=events)
    ).collect()
    assert sorted((row.events, row.cost) for row in rows) == [(1, 0), (2, 0), (2, 0)]


def test_flags_bursts_and_shared_accounts_but_not_normal_activity(spark, tmp_path):
    activity = [
        (f"user{user}", f"visit{user}", "pad", 90 * step)
        for user in range(100)
        for step in range(2 + user % 6)
    ]
    activity += [(None, "burst", "pad", step / 10) for step in range(300)]
    activity += [
        ("shared", f"guest{guest}", f"device{guest}", 3600 * guest)
        for guest in range(60)
    ]
    events = [
        make_event(
            msg_id, seconds, username=username, session_id=session, device_type=device
        )
        for msg_id, (username, session, device, seconds) in enumerate(activity)
    ]
    flagged_df = automated_session_scores(
        spark, write_inputs(tmp_path, mall_events=events)
    ).where("flagged")
    assert collect_by_key(flagged_df, "subject", "subject_type") == {
        "burst": "session",
        "shared": "account",
    }
