"""Tests for decoding raw messages and CDC envelopes. All payloads, including malformed ones, are synthetic."""

import json
import random
from collections import Counter
from datetime import date, datetime

import pytest

from clickloom import schemas
from clickloom.plans.events import message_field_profile
from clickloom.sources.changes import decode_member_changes
from clickloom.sources.messages import (
    select_valid_events,
    decode,
    select_malformed_messages,
)
from tests import brute_force
from tests.support import NOON, make_df, get_executed_plan, collect_tuples, write_inputs

# Raw JSON fragments, each tested as the value of every field.
FIELD_VALUES = r"""null true false 0 -0 12 -12 1.5 -1.5 0.5 1e2 1E+2 1e-400 9223372036854775807 9223372036854775808
-9223372036854775808 -9223372036854775809 9007199254740993.5 9223372036854775807.9 1e19 1e999 012 +1 .5 1. 0x1 NaN
Infinity "" "12" "+12" "-12" "1.5" "1e2" ".5" "1." "1d" "0x1" "NaN" "Infinity" "-INF" "１２" "\t12" "12\n" "null" "~"
"9223372036854775808" "{}" "{\"a\":1}" "\u007b}" "\u0031" "\x" 'a' [] [1,"a"] [{}] {} {"a":null} {"a":{"b":[1]},"c":2}
{"seal":"1"}""".split() + [
    '" 12 "',
    '" "',
    '"a\tb"',
    '{ "a" : [ 1 , true ] }',
]

EDGE_CASE_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "\x0b",
    "\ufeff{}",
    "{}",
    " {} ",
    "{}{}",
    "{},{}",
    "{}]",
    "{} x",
]
EDGE_CASE_PAYLOADS += ["[{}]", "null", "1", '"{}"']
EDGE_CASE_PAYLOADS += [
    "{",
    '{"a":1,}',
    "{a:1}",
    "{1:1}",
    '{"a":1}/**/',
    '{},{"seal":"0"}]}',
    '{"seal":{}}',
    '{"unreadable":1}',
]
EDGE_CASE_PAYLOADS += [
    '{"Username":"a"}',
    '{"\\u0075sername":"a"}',
    '{"lat":"x","lat":1}',
    '{"lat":1,"lat":"x"}',
]
EDGE_CASE_PAYLOADS += [
    '{"lat":1,"lat":null}',
    '{"properties":[],"lng":[],"lat":[]}',
    '{"lat":[1,{"a":2}],"username":"a"}',
]
EDGE_CASE_PAYLOADS += [
    '{"properties":{"a":"1","b":"","a":"2"}}',
    '{"lat":"1","properties":{"a":"1","a":null}}',
]
EDGE_CASE_PAYLOADS += [
    '{"username":"a"}],"items":[{"username":"b"}',
    '{"username":"a"}] {"username":"b"}',
]

# Valid JSON that exceeds the default limits of Spark's parser.
HUGE_VALUES = ["[" * 1100 + "]" * 1100, "7" * 1200]


def make_messages_df(spark, payloads):
    rows = (
        {"msg_id": msg_id, "received_at": NOON, "payload": payload}
        for msg_id, payload in enumerate(payloads)
    )
    return make_df(spark, schemas.MESSAGE, rows)


def assert_decoded_like_python(spark, payloads):
    rows = decode(make_messages_df(spark, payloads)).collect()
    assert sorted(row.msg_id for row in rows) == list(range(len(payloads)))
    for row in rows:
        payload = payloads[row.msg_id]
        event = (
            None if row.reason else tuple(row[name] for name in schemas.EVENT_FIELDS)
        )
        assert (row.reason, row.field, event) == brute_force.decode(payload), payload
        assert row.payload == (payload if row.reason else None)


def test_numeric_fields_and_properties_accept_exactly_the_convertible_values(spark):
    fields = ("eventTime", "lat", "lng", "properties", "unknown")
    assert_decoded_like_python(
        spark,
        [
            f'{{"{name}":{value},"eventId":"e"}}'
            for name in fields
            for value in FIELD_VALUES
        ],
    )


def test_string_fields_accept_any_value_with_or_without_a_quoted_numeric_field(spark):
    unambiguous_values = [
        value
        for value in FIELD_VALUES
        if value[0] == '"' or not ({".", "e", "E", "-"} & set(value))
    ]
    templates = (
        '{"username":%s}',
        '{"properties":{"a":%s}}',
        '{"device_type":%s,"lat":"1"}',
    )
    assert_decoded_like_python(
        spark,
        [
            template % value
            for template in templates
            for value in [*unambiguous_values, "true", "1.5"]
        ],
    )


def test_payload_must_be_a_single_valid_json_object(spark):
    assert_decoded_like_python(spark, EDGE_CASE_PAYLOADS)


def test_unknown_fields_allow_deep_nesting_and_long_numbers(spark):
    payloads = [
        f'{{"unknown":{value},"lat":{lat}}}'
        for value in HUGE_VALUES
        for lat in ("1", '"1"')
    ]
    assert (
        collect_tuples(decode(make_messages_df(spark, payloads)), "reason", "lat")
        == [(None, 1)] * 4
    )


def test_field_profile_accepts_long_numbers_and_rejects_json_injection(spark, tmp_path):
    payloads = [
        f'{{"long":{HUGE_VALUES[1]}}}',
        *EDGE_CASE_PAYLOADS[-2:],
        '{"a":1}],"~items":[{"b":1}',
    ]
    rows = [(msg_id, NOON, payload) for msg_id, payload in enumerate(payloads)]
    profile = message_field_profile(spark, write_inputs(tmp_path, event_messages=rows))
    assert collect_tuples(profile, "field", "json_type") == [("long", "number")]


def test_long_escaped_strings_are_decoded_without_truncation(spark):
    url = "\\/x" * 200_000
    assert_decoded_like_python(
        spark,
        [f'{{"lat":{lat},"properties":{{"url":"{url}"}}}}' for lat in ("1", '"1"')],
    )


def test_decoding_matches_strict_parser_on_fuzzed_payloads(spark):
    rng = random.Random(7)
    event = {
        "username": 'a"\\é',
        "eventTime": 17,
        "lat": -1.5,
        "lng": "2.5",
        "properties": {"url": "/a/", "x": None},
    }
    payloads = [
        json.dumps(event),
        json.dumps({**event, "lng": 2.5, "extra": [True, {}]}, ensure_ascii=False),
    ]

    def corrupt(payload):
        pos = rng.randrange(len(payload))
        return (
            payload[:pos]
            + rng.choice(["", *"\"\\{}[],: 0.e-\n'"])
            + payload[pos + rng.choice([0, 1, 1, 3, 200]) :]
        )

    assert_decoded_like_python(
        spark, [corrupt(rng.choice(payloads)) for _ in range(4000)]
    )


def test_strict_decoding_error_identifies_malformed_message(spark):
    assert (
        select_valid_events(
            decode(make_messages_df(spark, ["{}"]), strict=True)
        ).count()
        == 1
    )
    with pytest.raises(Exception, match="Message 1 is malformed: bad_field lat"):
        select_valid_events(
            decode(make_messages_df(spark, ["{}", '{"lat":"north"}']), strict=True)
        ).count()


def test_filtering_decoded_messages_does_not_reparse_json(spark):
    decoded = decode(make_messages_df(spark, ["{}"]))
    parse_counts = {
        get_executed_plan(df).count("from_json(")
        for df in (
            decoded,
            select_valid_events(decoded),
            select_malformed_messages(decoded),
        )
    }
    assert len(parse_counts) == 1


def test_field_profile_distinguishes_json_types_and_keeps_last_duplicate_key(
    spark, tmp_path
):
    payloads = [
        '{"a":"1","b":"true","c":"{}"}',
        '{"a":1,"b":false,"c":{"d":1}}',
        '{"\\u0061":1,"a":null,"":[]}',
        "{",
    ]
    rows = [
        {"msg_id": msg_id, "received_at": NOON, "payload": payload}
        for msg_id, payload in enumerate(payloads)
    ]
    profile = message_field_profile(spark, write_inputs(tmp_path, event_messages=rows))
    assert Counter(collect_tuples(profile, "field", "json_type")) == Counter(
        [(name, "string") for name in "abc"]
        + [
            ("a", "number"),
            ("b", "boolean"),
            ("c", "object"),
            ("a", "null"),
            ("", "array"),
        ]
    )


def test_cdc_envelope_uses_after_image_for_updates_and_before_image_for_deletes(spark):
    before = {"id": 1, "username": "old"}
    after = {"id": 1, "username": "new", "create_time": 1500, "birthday": -1}
    payloads = [
        json.dumps({"op": "u", "before": before, "after": after}),
        json.dumps({"op": "d", "before": before}),
        None,
    ]
    changes = decode_member_changes(make_messages_df(spark, payloads))
    assert dict(changes.dtypes) == schemas.MEMBER_CHANGE
    assert collect_tuples(
        changes, "seq", "op", "username", "create_time", "birthday"
    ) == [
        (0, "u", "new", datetime(1970, 1, 1, 0, 0, 1, 500_000), date(1969, 12, 31)),
        (1, "d", "old", None, None),
    ]


def test_cdc_sequence_orders_by_log_file_before_position(spark):
    sources = [{"file": "log.000010", "pos": 4}, {"file": "log.000009", "pos": 999_999}]
    payloads = [
        json.dumps({"op": "u", "after": {"id": 1}, "source": source})
        for source in sources
    ]
    later_seq, earlier_seq = (
        row.seq
        for row in decode_member_changes(make_messages_df(spark, payloads)).collect()
    )
    assert later_seq > earlier_seq


@pytest.mark.parametrize(
    "payload",
    ['{"op":"u","after":{"username":"a"}}', '{"after":{"id":1}}', '{"op":"u"'],
)
def test_invalid_cdc_envelope_fails_the_job(spark, payload):
    with pytest.raises(
        Exception, match="lacks its operation or member id|MALFORMED_RECORD"
    ):
        decode_member_changes(make_messages_df(spark, [payload])).collect()
