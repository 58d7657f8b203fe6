"""Schema definitions for the inputs, stored dimensions and wide events.

A schema is an ordered mapping from column name to Spark SQL type, so schemas can be merged
and projected with plain dictionary operations, without a Spark session.
"""

from collections.abc import Iterable, Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def to_struct_ddl(schema: Schema) -> str:
    """Return the DDL type of a struct with the schema's columns as fields."""
    return f"struct<{to_ddl(schema)}>"


def select_fields(schema: Schema, names: Iterable[str]) -> dict[str, str]:
    """Select the named columns from a schema, in the given order."""
    return {name: schema[name] for name in names}


ARRIVAL = {"msg_id": "bigint", "received_at": "timestamp_ntz"}

# Outputs store each row's arrival date to support daily reconciliation.
ARRIVAL_DAY = {"received_day": "date"}

MESSAGE = {**ARRIVAL, "payload": "string"}

EVENT_FIELDS = {
    "username": "string",
    "session_id": "string",
    "event_id": "string",
    "event_time": "bigint",
    "lat": "double",
    "lng": "double",
    "release_channel": "string",
    "device_type": "string",
    "properties": "map<string,string>",
}

EVENT = {**ARRIVAL, **EVENT_FIELDS}

# The typed event log omits the underscore from these two column names.
EVENT_LOG_NAMES = {"event_id": "eventid", "event_time": "eventtime"}

EVENT_LOG = {EVENT_LOG_NAMES.get(name, name): dtype for name, dtype in EVENT.items()}

QUARANTINE = {**ARRIVAL, "reason": "string", "field": "string", "payload": "string"}

MEMBER_DETAILS = {
    "phone": "string",
    "status": "int",
    "create_time": "timestamp_ntz",
    "gender": "int",
    "birthday": "date",
    "province": "string",
    "city": "string",
    "job": "string",
    "source_type": "int",
}

MEMBER = {"id": "bigint", "username": "string", **MEMBER_DETAILS}

MEMBER_CHANGE = {
    "seq": "bigint",
    "op": "string",
    "changed_at": "timestamp_ntz",
    **MEMBER,
}

AREA = {
    "id": "bigint",
    "parentid": "bigint",
    "level": "int",
    "areaname": "string",
    "bd09_lat": "double",
    "bd09_lng": "double",
}

# A stored dimension has a key column and one struct column, f, mirroring a row key and a column family.
USER_FIELDS = {"id": "bigint", **MEMBER_DETAILS}
GEO_FIELDS = {"province": "string", "city": "string", "region": "string"}
PAGE_FIELDS = {"pt": "string", "sv": "string"}

USER_DIMENSION = {"username": "string", "f": to_struct_ddl(USER_FIELDS)}
GEO_DIMENSION = {"geohash": "string", "f": to_struct_ddl(GEO_FIELDS)}
PAGE_DIMENSION = {"url_prefix": "string", "f": to_struct_ddl(PAGE_FIELDS)}

WIDE_FIELDS = {
    "user_id": "bigint",
    **EVENT_FIELDS,
    "register_phone": "string",
    "user_status": "int",
    "register_time": "timestamp_ntz",
    "register_gender": "int",
    "register_birthday": "date",
    "register_province": "string",
    "register_city": "string",
    "register_job": "string",
    "register_source_type": "int",
    "gps_province": "string",
    "gps_city": "string",
    "gps_region": "string",
    "page_type": "string",
    "page_service": "string",
}

WIDE_EVENT = {"msg_id": "bigint", **WIDE_FIELDS}

# Name of the SQL view that exposes the wide events.
WIDE_VIEW = "wide_view"

# Wide event schema for stores without a map type: properties is a JSON string.
FLAT_WIDE_EVENT = {**WIDE_EVENT, "properties": "string"}
