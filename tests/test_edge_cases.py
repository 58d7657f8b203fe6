"""Tests for ties, time boundaries and duplicate usernames in reports, checked against hand-computed rows."""

from datetime import date

from clickloom.queries import QUERIES
from tests.support import (
    NOON,
    timestamp_at,
    make_change,
    make_event,
    to_epoch_millis,
    collect_tuples,
    write_inputs,
)

START = to_epoch_millis(NOON)
HALF_HOUR = 1_800_000
DAY = date(2024, 3, 1)


def events(*rows):
    """Build events with sequential message IDs from (milliseconds after noon, column values) pairs."""
    return [
        make_event(msg_id, eventtime=START + offset, **columns)
        for msg_id, (offset, columns) in enumerate(rows)
    ]


def result(spark, folder, query, *columns, **tables):
    return collect_tuples(
        QUERIES[query](spark, write_inputs(folder, **tables)), *columns
    )


def test_funnel_breaks_ties_by_message_id_and_uses_first_event_channel(spark, tmp_path):
    sessions = {
        "in order at one time": ["item_view", "add_cart", "order", "pay"],
        "cart first": ["add_cart", "item_view", "order", "pay"],
        "second try": ["order", "item_view", "pay", "add_cart", "order"],
        "": ["item_view"],
    }
    rows = [
        (
            0,
            {
                "session_id": session_id,
                "eventid": event_type,
                "release_channel": None if step else "app",
            },
        )
        for session_id, event_types in sessions.items()
        for step, event_type in enumerate(event_types)
    ]
    assert result(spark, tmp_path, "purchase_funnel", mall_events=events(*rows)) == [
        (DAY, "app", 3, 3, 2, 2, 1)
    ]


def test_dwell_time_includes_zero_and_exactly_30_minutes(spark, tmp_path):
    rows = events(
        *(
            (offset, {"session_id": "s"})
            for offset in (0, 0, HALF_HOUR, 2 * HALF_HOUR + 1)
        )
    )
    actual = result(spark, tmp_path, "page_dwell_daily", mall_events=rows)
    assert actual == [(DAY, None, None, 4, 2, HALF_HOUR, 900_000)]


def test_inactivity_gap_of_exactly_30_minutes_does_not_end_visit(spark, tmp_path):
    offsets = 0, 0, HALF_HOUR, 2 * HALF_HOUR + 1
    rows = events(
        *((offset, {"username": "ann", "eventid": "page_load"}) for offset in offsets),
        (5, {"username": ""}),
    )
    assert result(spark, tmp_path, "user_visit_stream", mall_events=rows) == [
        ("ann", START, START + HALF_HOUR, 3, 3),
        ("ann", START + offsets[3], START + offsets[3], 1, 1),
    ]


def test_payment_window_bounds_are_inclusive(spark, tmp_path):
    def make_row(offset, event_type, order_id, username="ann"):
        return offset, {
            "eventid": event_type,
            "username": username,
            "properties": {"order_id": order_id},
        }

    payment_offsets = {
        "at once": 0,
        "early": -1,
        "just in time": HALF_HOUR,
        "late": HALF_HOUR + 1,
    }
    orders = [
        make_row(0, "order", order_id, username)
        for username in ("first", "second")
        for order_id in payment_offsets
    ]
    rows = events(
        *(
            make_row(offset, "pay", order_id)
            for order_id, offset in payment_offsets.items()
        ),
        make_row(0, "pay", "unordered"),
        *orders,
    )
    assert result(spark, tmp_path, "order_payment_stream", mall_events=rows) == [
        ("at once", "first", START, START, True),
        ("early", "first", START, None, False),
        ("just in time", "first", START, START + HALF_HOUR, True),
        ("late", "first", START, None, False),
    ]


def test_member_history_keeps_zero_duration_versions_and_skips_noop_changes(
    spark, tmp_path
):
    changes = [
        make_change(1, "u", 1, "ann", 5),
        *[make_change(2, "u", 1, "anna", 10)] * 2,
        make_change(3, "d", 1, "anna", 10),
    ]
    tables = {
        "members": [(1, "ann")],
        "member_changes": [make_change(4, "c", 1, "anna", 20), *changes],
    }
    assert result(
        spark,
        tmp_path,
        "member_history",
        "version",
        "valid_from",
        "valid_to",
        "username",
        **tables,
    ) == [
        (1, None, timestamp_at(10), "ann"),
        (2, timestamp_at(10), timestamp_at(10), "anna"),
        (3, timestamp_at(20), None, "anna"),
    ]


def test_removing_owner_of_duplicate_username_upserts_next_member(spark, tmp_path):
    steps = [
        ("u", 3, "shared"),
        ("d", 1, "shared"),
        ("u", 3, "own"),
        ("d", 2, "shared"),
    ]
    changes = [make_change(seq, *step) for seq, step in enumerate(steps, 1)]
    tables = {
        "members": [(member_id, "shared") for member_id in (1, 2, 3)],
        "member_changes": changes,
    }
    assert result(
        spark,
        tmp_path,
        "user_dim_mutations",
        "seq",
        "username",
        "action",
        "id",
        **tables,
    ) == [
        (3, "own", "put", 3),
        (3, "shared", "put", 2),
        (4, "shared", "delete", None),
    ]
