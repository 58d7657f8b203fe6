"""Decode raw client JSON messages into typed events, and flag malformed messages with a reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    from_json,
    isnotnull,
    isnull,
    lit,
    raise_error,
    when,
)

from clickloom import schemas
from clickloom.functions import json_values as json
from clickloom.operators.columns import with_pushdown_barrier_column

# Maps the nine client message fields to their event columns.
MESSAGE_FIELDS = {
    "username": "username",
    "session_id": "session_id",
    "eventId": "event_id",
    "eventTime": "event_time",
    "lat": "lat",
    "lng": "lng",
    "release_channel": "release_channel",
    "device_type": "device_type",
    "properties": "properties",
}

_FIELD_TYPES = {
    name: schemas.EVENT_FIELDS[column] for name, column in MESSAGE_FIELDS.items()
}
_NON_STRING_FIELDS = [name for name, dtype in _FIELD_TYPES.items() if dtype != "string"]


def decode(messages_df: DataFrame, strict: bool = False) -> DataFrame:
    """Decode messages into event columns, with ``reason``, ``field`` and ``payload`` describing malformed ones.

    Missing and null fields become null, unknown fields are ignored, numbers may be quoted, and string
    fields accept any value. ``reason`` is ``empty``, ``not_object`` or ``bad_field``; for ``bad_field``,
    ``field`` is the first field that fails conversion. If ``strict``, a malformed message fails the
    job with an error that includes its ID. Supports both batch and streaming DataFrames.

    Messages that match the declared types are parsed once. Only the rest fall back to lenient parsing.
    """
    payload = col("payload")
    error_code = (
        when(isnotnull("field"), "bad_field")
        .when(btrim(payload, lit(" \t\r\n")) != "", "not_object")
        .otherwise("empty")
    )
    if strict:
        error_message = concat_ws(
            " ", lit("Message"), "msg_id", lit("is malformed:"), error_code, "field"
        )
        error_code = raise_error(error_message).cast("string")
    reason = when((isnull("typed") & isnull("texts")) | isnotnull("field"), error_code)
    return with_pushdown_barrier_column(
        _with_event_fields(_with_parsed_payload(messages_df)), "reason", reason
    ).select(
        *(
            (
                json.deduplicate_map_keys(name).alias(name)
                if name == "properties"
                else name
            )
            for name in schemas.EVENT
        ),
        "reason",
        "field",
        when(isnotnull("reason"), payload).alias("payload"),
    )


def select_valid_events(decoded_df: DataFrame) -> DataFrame:
    """Return the successfully decoded events."""
    return decoded_df.where("reason IS NULL").select(*schemas.EVENT)


def select_malformed_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the malformed messages with their failure reason and raw payload."""
    return decoded_df.where("reason IS NOT NULL").select(*schemas.QUARANTINE)


def _with_parsed_payload(messages_df: DataFrame) -> DataFrame:
    """Parse the payload into ``typed`` if it matches the declared types, otherwise into ``texts`` and ``marked``."""
    typed_payload = json.extract_single_object("typed")
    fallback_payload = when(typed_payload.isNull(), col("payload"))
    lenient_cols = {
        "texts": json.parse_document(
            fallback_payload, dict.fromkeys(_FIELD_TYPES, "string")
        ),
        "marked": json.parse_document(
            json.mark_json_scalars(fallback_payload),
            {json.STRING_MARKER + name: "string" for name in _NON_STRING_FIELDS},
        ),
    }
    return (
        messages_df.withColumn(
            "typed", json.parse_document(col("payload"), _FIELD_TYPES)
        )
        .withColumns({"typed": typed_payload, **lenient_cols})
        .withColumns({name: json.extract_single_object(name) for name in lenient_cols})
    )


def _with_event_fields(parsed_df: DataFrame) -> DataFrame:
    """Add the event columns, plus ``field``: the first field that is present but fails conversion."""
    event_cols = {
        column: coalesce(f"typed.{name}", _coerce_field(name))
        for name, column in MESSAGE_FIELDS.items()
    }
    invalid_fields = (
        when(isnotnull(f"texts.{name}") & isnull(MESSAGE_FIELDS[name]), name)
        for name in _NON_STRING_FIELDS
    )
    return parsed_df.withColumns(event_cols).withColumn(
        "field", coalesce(*invalid_fields)
    )


def _coerce_field(name: str) -> Column:
    """Coerce a leniently parsed field to its declared type.

    This needs both its text and its JSON type: the number 1.5 is a valid time but the string "1.5" is not,
    and a string containing a serialized object is not accepted as an object.
    """
    dtype = _FIELD_TYPES[name]
    text = col(f"texts.{name}")
    marked_value = col(f"marked.{json.STRING_MARKER}{name}")
    if dtype == "string":
        return text
    if dtype == json.TEXT_MAP:
        return from_json(when(marked_value.startswith("{"), text), dtype)
    return coalesce(
        json.text_as_number(text, dtype), json.marked_as_number(marked_value, dtype)
    )
