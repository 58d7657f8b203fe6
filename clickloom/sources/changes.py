"""Decode change data capture (CDC) JSON envelopes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    format_string,
    from_json,
    inline,
    isnull,
    lit,
    raise_error,
    regexp_substr,
    shiftleft,
    when,
    zeroifnull,
)

from clickloom import schemas
from clickloom.functions.clock import from_epoch_millis
from clickloom.operators.columns import with_pushdown_barrier_column

# Envelopes encode timestamps as epoch milliseconds and dates as epoch days.
_ROW_IMAGE = schemas.to_struct_ddl(
    {**schemas.MEMBER, "create_time": "bigint", "birthday": "int"}
)
_ENVELOPE = {
    "op": "string",
    "before": _ROW_IMAGE,
    "after": _ROW_IMAGE,
    "source": "struct<file string, pos bigint>",
}
_WRAPPABLE_ENVELOPE = {**_ENVELOPE, "payload": schemas.to_struct_ddl(_ENVELOPE)}

# Maximum bit width of a position within one source log file.
_POSITION_BITS = 40


def decode_member_changes(messages_df: DataFrame) -> DataFrame:
    """Decode member changes from ``{"op", "before", "after", "source"}`` envelopes, optionally nested in ``payload``.

    ``seq`` is the source log position: the numeric suffix of ``source.file``, if any, followed by
    ``source.pos``. This preserves change order regardless of topic partitioning. Without a position, snapshot
    rows (``op`` r) sort before all changes, and other rows fall back to their ``msg_id``.
    Tombstones that follow deletes are skipped. A malformed envelope fails the job, since skipping it
    would leave the dimension incorrect.
    """
    parsed_payload = from_json(
        "payload", schemas.to_ddl(_WRAPPABLE_ENVELOPE), {"mode": "FAILFAST"}
    )
    envelope = coalesce("sent.payload", col("sent").dropFields("payload"))
    log_file_number = zeroifnull(
        regexp_substr("source.file", lit(r"\d+$")).cast("bigint")
    )
    log_position = shiftleft(log_file_number, _POSITION_BITS) + col("source.pos")
    error_message = format_string(
        "Change message %d lacks its operation or member id", "msg_id"
    )
    converted_cols = {
        "seq": coalesce(log_position, when(col("op") != "r", col("msg_id"))),
        "id": when(isnull("id") | isnull("op"), raise_error(error_message)).otherwise(
            col("id")
        ),
        "create_time": from_epoch_millis(col("create_time")),
        "birthday": date_from_unix_date("birthday"),
    }
    return (
        with_pushdown_barrier_column(
            messages_df.where("payload IS NOT NULL"), "sent", parsed_payload
        )
        .select(
            "msg_id", col("received_at").alias("changed_at"), inline(array(envelope))
        )
        .withColumn(
            "image", when(col("op") == "d", col("before")).otherwise(col("after"))
        )
        .select("*", "image.*")
        .withColumns(converted_cols)
        .select(*schemas.MEMBER_CHANGE)
    )
