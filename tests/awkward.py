"""Small, schema-valid edge-case datasets. All names, numbers and malformed records are synthetic.

Values are sampled from short lists so that ties, duplicate keys and boundary cases are common. The data is
skewed: one hot username, session, location and member ID each account for about a third of the rows.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

from clickloom.functions.clock import LAST_MS_OF_9999
from tests.brute_force import geohash
from tests.support import to_epoch_millis

USERNAMES = [
    None,
    "",
    " ann",
    "Ann",
    "ann",
    "bob",
    "cyd",
    "dee",
    "Émile",
    "émile",
    "李",
    "😀",
    "ｚ",
]
AREA_NAMES = [
    None,
    "",
    " ",
    " North",
    "North",
    "South",
    "a/b",
    "山",
    "山岚山岚山岚",
    "😀",
    "ｚ",
    "\t",
]
EVENT_TYPES = [
    None,
    "page_load",
    "page_load",
    "item_view",
    "add_cart",
    "order",
    "pay",
    "Order",
    "coupon_claim",
]
PAGES = [
    "/",
    "/a/",
    "/a/b/",
    "/item/",
    "https://",
    "https://host/a/",
    "/a",
    "/%/",
    "/_/",
    "",
]
URLS = [
    *PAGES,
    "/a/b/c/d",
    "/A/x",
    "/x/y",
    "https://host",
    "nope",
    "/a?r=/x/y",
    "/a/\n/b/",
    " /a/",
    None,
]
COORDINATES = [
    (0.0, 0.0),
    (-0.0, -1e-300),
    (0.03, 0.05),
    (90.0, 180.0),
    (89.99, -20.0),
    (-90.0, 0.0),
    (10.0, 179.99),
]
COORDINATES += [
    (10.0, -180.0),
    (10.02, -179.95),
    (45.0, 45.0),
    (44.96, 45.05),
    (45.09, 45.1),
]
INVALID_COORDINATES = [
    (None, 1.0),
    (1.0, None),
    (math.nan, 0.0),
    (91.0, 0.0),
    (0.0, -math.inf),
]
PEAK_TIMES = [
    datetime(2024, 2, 28, 23, 50),
    datetime(2024, 2, 29, 23, 59, 50),
    datetime(2024, 3, 3, 23, 59, 40),
]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    events = _random_events(rng)
    changes = [_random_change(rng, seq) for seq in rng.sample(range(-50, 2000), 240)]
    return {
        "mall_events": events,
        "event_messages": [_random_message(rng, row) for row in events[:300]],
        "members": [_random_member(rng, member_id) for member_id in range(-2, 28)],
        "member_changes": changes + rng.choices(changes, k=20),
        "areas": _random_areas(rng),
        "geo_store": [
            _stored(rng, "geohash", key, ("province", "city", "region"))
            for key in _stored_geohashes()
        ],
        "page_info": [_stored(rng, "url_prefix", key, ("pt", "sv")) for key in PAGES],
    }


def _skewed_choice(rng, hot_value, other_values):
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _random_timestamp(rng):
    offset_seconds = rng.choice([0, 0, 0, 1800, 3600]) + rng.randrange(40)
    return rng.choice(PEAK_TIMES) + timedelta(
        seconds=offset_seconds, microseconds=rng.choice([0, 0, 0, 1, 999_999])
    )


def _random_member(rng, member_id):
    field_values = {
        "phone": [None, "", "ann", f"000{member_id // 2}", "0" * 21],
        "status": [None, 0, 1],
        "create_time": [
            None,
            datetime(1969, 12, 31, 23, 59, 59, 999_999),
            datetime(2024, 2, 29, 1, 2, 3, 4_567),
        ],
        "gender": [None, 0, 1, 2],
        "birthday": [
            None,
            date(2004, 2, 29),
            date(1994, 3, 1),
            date(1500, 1, 1),
            date(2030, 1, 1),
        ],
        "province": [None, "", "North"],
        "city": [None, "Line\nbreak"],
        "job": [None, 'quote"d'],
        "source_type": [None, 3],
    }
    # Seed by member ID half the time so that attributes repeat and many updates are no-ops.
    field_rng = rng if rng.random() < 0.5 else random.Random(member_id)
    username = (
        _skewed_choice(rng, "kiosk", USERNAMES)
        if member_id < 20
        else f"solo{member_id}"
    )
    return {
        "id": member_id,
        "username": username,
        **{name: field_rng.choice(values) for name, values in field_values.items()},
    }


def _random_change(rng, seq):
    member = _random_member(rng, _skewed_choice(rng, 7, range(-5, 40)))
    return {
        "seq": seq,
        "op": rng.choice("cuuuuuddD"),
        "changed_at": _random_timestamp(rng),
        **member,
    }


def _random_areas(rng):
    def make_area(area_id, parent_id, level):
        lat, lng = _skewed_choice(rng, (45.0, 45.0), COORDINATES + INVALID_COORDINATES)
        if lat is not None and rng.random() < 0.5:
            lat -= rng.choice([0.02, 0.05, 0.09, 0.3])
        name = rng.choice(AREA_NAMES + ["West"] * 9)
        return {
            "id": area_id,
            "parentid": parent_id,
            "level": level,
            "areaname": name,
            "bd09_lat": lat,
            "bd09_lng": lng,
        }

    return [
        *(
            make_area(area_id, rng.choice([0, None]), rng.choice([1, 1, 1, None]))
            for area_id in range(1, 7)
        ),
        *(make_area(area_id, rng.randrange(1, 8), 2) for area_id in range(10, 20)),
        *(make_area(area_id, rng.randrange(10, 20), 3) for area_id in range(20, 40)),
        *(
            make_area(area_id, parent_id, 4)
            for area_id, parent_id in [(40, 40), (41, 42), (42, 43), (43, 41)]
        ),
        *(
            make_area(area_id, _skewed_choice(rng, 20, [None, *range(15, 46)]), 4)
            for area_id in range(100, 220)
        ),
        *(make_area(area_id, area_id - 1, 5) for area_id in range(220, 240)),
    ]


def _stored_geohashes():
    return sorted(
        {geohash(*point)[::-1] for point in COORDINATES[::2]} | {"", "no cell"}
    )


def _stored(rng, key_column, key, fields):
    attributes = {
        field: rng.choice([None, "", "West", "West", "West", "x" * 21])
        for field in fields
    }
    return {key_column: key, "f": attributes if rng.random() < 0.85 else None}


def _random_events(rng):
    originals = [_random_event(rng) for _ in range(600)]
    duplicates = [
        dict(_skewed_choice(rng, originals[0], originals)) for _ in range(200)
    ]
    for row in duplicates:
        row["received_at"] += timedelta(
            seconds=rng.choice([0, 5, 3600, 3600.000001, 7200, 20_000])
        )
        row["properties"] = row["properties"] and dict(
            reversed(row["properties"].items())
        )
    rows = originals + duplicates
    return [
        {**row, "msg_id": msg_id}
        for row, msg_id in zip(rows, rng.sample(range(-100, 10_000), len(rows)))
    ]


def _random_event(rng):
    received_at = _random_timestamp(rng)
    lat, lng = _skewed_choice(rng, (45.0, 45.0), COORDINATES + INVALID_COORDINATES)
    event_times = [
        to_epoch_millis(received_at) - rng.choice([0, 1, 5000, 5001, -9000]),
        to_epoch_millis(_random_timestamp(rng)),
    ]
    edge_case_times = [
        None,
        -1,
        0,
        LAST_MS_OF_9999,
        LAST_MS_OF_9999 + 1,
        -(2**63),
        2**63 - 1,
    ]
    properties = {
        "url": _skewed_choice(rng, "/a/x", URLS),
        "order_id": _skewed_choice(rng, "0", [None, "", *"123456789"]),
    }
    properties |= rng.choice(
        [{}, {}, {"sku": rng.choice("abcdefgh")}, {"URL": '\x1f"\\', "": "", "é": None}]
    )
    return {
        "received_at": received_at,
        "username": _skewed_choice(
            rng, "kiosk", [*USERNAMES, "BOB ", "nobody", "solo21", "solo33", "solo35"]
        ),
        "session_id": _skewed_choice(
            rng, "placeholder", [None, "", *map(str, range(60))]
        ),
        "eventid": rng.choice(EVENT_TYPES),
        "eventtime": rng.choice(edge_case_times if rng.random() < 0.1 else event_times),
        "lat": lat,
        "lng": lng,
        "release_channel": rng.choice([None, "", "web", "Web"]),
        "device_type": rng.choice([None, "pad", "pad", "砚" * 7]),
        "properties": rng.choice([None, {}]) if rng.random() < 0.1 else properties,
    }


def _random_message(rng, row):
    json_keys = {"eventid": "eventId", "eventtime": "eventTime"}
    event = {
        json_keys.get(name, name): value
        for name, value in row.items()
        if name not in ("msg_id", "received_at")
    }
    overrides = [
        {"eventTime": "12"},
        {"eventTime": 1.5},
        {"lat": ""},
        {"properties": []},
    ]
    overrides += [
        {"eventId": "search", "properties": {"keyword": keyword}}
        for keyword in ("tea", "Tea ", "", None)
    ]
    overrides += [
        {"eventId": "pay", "properties": {"order_id": text, "amount": text}}
        for text in ("1.5", "2\n", "-3")
    ]
    overrides += [{"Extra": True, "username": 5}]
    text = json.dumps(
        event | rng.choice([{}] * 12 + overrides), indent=rng.choice([None, 1])
    )
    payload = rng.choice(
        [text] * 30 + [None, " \n", text[:-1], text + "x", f"[{text}]", "{}"]
    )
    return {
        "msg_id": row["msg_id"],
        "received_at": row["received_at"],
        "payload": payload,
    }
