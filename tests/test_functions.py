"""Tests for scalar functions, both as Column expressions and as registered SQL functions."""

import json
import math
import random
from datetime import date, datetime

import pytest

from clickloom.functions import clock
from clickloom.functions.catalog import register_functions
from clickloom.functions.geohash import geo_key, geohash
from clickloom.functions.text import loose_spelling, map_json, url_prefix
from clickloom.plans.wide import WIDE_VIEW, wide_events
from tests import brute_force
from tests.support import make_df

POINT_SCHEMA = {"lat": "double", "lng": "double"}


def evaluate_by_value(spark, function, data_type, values):
    """Apply a Column function to each value and return a mapping from input to result."""
    rows = (
        make_df(spark, {"value": data_type}, [(value,) for value in values])
        .select(function("value"))
        .collect()
    )
    return dict(zip(values, (result for (result,) in rows)))


def test_geohash_matches_bisection_at_and_near_cell_boundaries(spark):
    rng = random.Random(3)

    def sample_near_boundary(limit):
        boundary = rng.randint(-limit * 1024 // 45, limit * 1024 // 45) * 45 / 1024
        return rng.choice(
            [
                boundary,
                math.nextafter(boundary, -999),
                math.nextafter(boundary, 999),
                rng.uniform(-limit, limit),
            ]
        )

    extremes = [
        None,
        math.nan,
        math.inf,
        -0.0,
        5e-324,
        -5e-324,
        90.0,
        -90.0,
        180.0,
        -180.0,
        180.00001,
        1e300,
    ]
    points = [
        (sample_near_boundary(90), sample_near_boundary(180)) for _ in range(5000)
    ]
    points += [(lat, lng) for lat in extremes for lng in extremes]
    actual = (
        make_df(spark, POINT_SCHEMA, points).select(geohash("lat", "lng")).collect()
    )
    assert [code for (code,) in actual] == [
        brute_force.geohash(*point) for point in points
    ]


def test_geohash_matches_known_values_and_geo_key_is_reversed(spark):
    points = make_df(spark, POINT_SCHEMA, [(57.64911, 10.40744), (42.6, -5.6)])
    actual = points.select(geohash("lat", "lng"), geo_key("lat", "lng")).collect()
    assert actual == [("u4pru", "urp4u"), ("ezs42", "24sze")]


def test_strict_geohash_fails_on_invalid_coordinates(spark):
    with pytest.raises(Exception, match="is no point on the globe"):
        make_df(spark, POINT_SCHEMA, [(91.0, 0.0)]).select(
            geohash("lat", "lng", strict=True)
        ).collect()


def test_url_prefix_ends_at_the_last_slash_of_the_first_line(spark):
    expected = {
        "/a/b": "/a/",
        "/a/": "/a/",
        " /Ä/b ": " /Ä/",
        "https://host": "https://",
        "/a?next=/x/y": "/a?next=/x/",
        "/a\x0b/b": "/a\x0b/",
        **{f"/a/b{line_end}/c/": "/a/" for line_end in "\n\r\x85\u2028\u2029"},
        **dict.fromkeys([None, "", "plain", "a\n/b"]),
    }
    assert evaluate_by_value(spark, url_prefix, "string", expected) == expected


def test_loose_spelling_lowercases_only_ascii_letters(spark):
    expected = {"  Ann ": "ann", "ÉMILE": "Émile", "\tA B": "\ta b"}
    assert evaluate_by_value(spark, loose_spelling, "string", expected) == expected


def test_map_json_sorts_by_code_point_drops_nulls_and_uses_minimal_escaping(spark):
    maps = [
        None,
        {},
        {"a": None},
        {"😀": "/", "ｚ": "", "b": None, "B": "\u2028"},
        {'"\\': "\b\t\n\f\r\x1f\x7f"},
    ]
    json_df = make_df(
        spark, {"map": "map<string,string>"}, [(entries,) for entries in maps]
    ).select(map_json("map"))
    actual = [text for (text,) in json_df.collect()]
    assert actual == [
        "null",
        "{}",
        "{}",
        '{"B":"\u2028","ｚ":"","😀":"/"}',
        '{"\\"\\\\":"\\b\\t\\n\\f\\r\\u001F\x7f"}',
    ]
    assert json.loads(actual[-1]) == maps[-1]


@pytest.mark.parametrize(
    ("zone", "day"), [("UTC", date(2022, 12, 31)), ("Asia/Shanghai", date(2023, 1, 1))]
)
def test_event_day_respects_time_zone_and_is_null_for_out_of_range_timestamps(
    spark, zone, day
):
    invalid_millis = [None, -1, clock.LAST_MS_OF_9999 + 1, 2**63 - 1]
    expected = {
        1672502400000: day,
        0: date(1970, 1, 1),
        **dict.fromkeys(invalid_millis),
    }
    assert (
        evaluate_by_value(
            spark, lambda millis: clock.event_day(millis, zone), "bigint", expected
        )
        == expected
    )


def test_timestamps_floor_to_millis_before_epoch_and_in_dst_gap(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    in_dst_gap = datetime(2024, 3, 10, 2, 30, 0, 1_999)
    timestamps = [before_epoch, in_dst_gap]
    assert evaluate_by_value(
        spark, clock.epoch_millis, "timestamp_ntz", timestamps
    ) == {before_epoch: -1, in_dst_gap: 1710037800001}
    assert evaluate_by_value(
        spark, clock.cut_to_millis, "timestamp_ntz", timestamps
    ) == {
        before_epoch: before_epoch.replace(microsecond=999_000),
        in_dst_gap: in_dst_gap.replace(microsecond=1_000),
    }


def test_age_for_leap_day_birthday_increments_on_march_1_in_non_leap_years(spark):
    days = [
        date(2004, 2, 28),
        date(2004, 2, 29),
        date(2023, 2, 28),
        date(2023, 3, 1),
        date(2024, 2, 29),
    ]
    df = make_df(
        spark,
        {"born": "date", "day": "date"},
        [(date(2004, 2, 29), day) for day in days],
    )
    assert [
        age for (age,) in df.select(clock.age_in_years("born", "day")).collect()
    ] == [None, 0, 18, 19, 20]


def test_registered_functions_are_callable_from_sql(spark):
    session = spark.newSession()
    register_functions(session)
    statement = "SELECT geohash5(42.6, -5.6), url_prefix('/a/b'), map_json(map('b', '1', 'a', '2', 'c', NULL))"
    assert session.sql(statement).collect() == [("ezs42", "/a/", '{"a":"2","b":"1"}')]


def test_wide_view_is_queryable_from_sql(spark, awkward, awkward_dir):
    session = spark.newSession()
    wide_events(session, awkward_dir)
    assert session.sql(f"SELECT count(DISTINCT msg_id) FROM {WIDE_VIEW}").first() == (
        len(awkward["mall_events"]),
    )
