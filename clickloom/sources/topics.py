"""Streaming sources: Kafka topics, and directories of Parquet files used as topics."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    shiftleft,
    timestamp_millis,
    unix_millis,
    when,
)

from clickloom import schemas
from clickloom.functions.clock import from_epoch_millis, is_valid_epoch_millis
from clickloom.operators.sizing import sized
from clickloom.schemas import Schema, to_ddl
from clickloom.sources.changes import decode_member_changes
from clickloom.sources.tables import normalize_event_columns
from clickloom.storage.files import Files

StartPosition = Literal["latest", "earliest"]

_OFFSET_BITS = 48

# Estimated message size, needed because the Kafka source limits batches by message count.
_MESSAGE_BYTES = 1024

# Spark ignores files this much older than the newest file it has seen. The default is one week.
_MAX_FILE_AGE = "3650000d"

_HASHED_PATH = "xxhash64(_metadata.file_path)"


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(
        self, start: StartPosition, batch_bytes: int | None = None
    ) -> dict[str, str]:
        subscription = {"subscribe": self.name, "startingOffsets": start}
        if batch_bytes:
            subscription["maxOffsetsPerTrigger"] = str(
                max(1, batch_bytes // _MESSAGE_BYTES)
            )
        return {"kafka.bootstrap.servers": self.servers, **subscription, **self.options}

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }


# A directory that producers add Parquet files to, or a Kafka topic.
Topic = str | KafkaTopic


def decode_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, deriving a unique ``msg_id`` from the partition and offset."""
    return records_df.select(
        (
            shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col("offset")
        ).alias("msg_id"),
        from_epoch_millis(unix_millis("timestamp")).alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


def read_kafka_stream(
    spark: SparkSession,
    topic: KafkaTopic,
    start: StartPosition,
    batch_bytes: int | None,
) -> DataFrame:
    return (
        spark.readStream.format("kafka")
        .options(**topic.read_options(start, batch_bytes))
        .load()
    )


def read_file_stream(
    spark: SparkSession,
    directory: str,
    schema: Schema,
    batch_bytes: int | None = None,
    **options: bool,
) -> DataFrame:
    """Stream all existing and new files under a directory, oldest first and regardless of age."""
    reader = spark.readStream.schema(to_ddl(schema)).options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE, **options
    )
    return (
        reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
    ).parquet(directory)


def read_message_stream(
    spark: SparkSession,
    topic: Topic,
    checkpoint: str,
    start: StartPosition = "latest",
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream raw messages from a topic.

    ``start`` applies only to the first run, where ``latest`` skips existing messages. Later runs
    resume from the position saved in ``checkpoint``.
    """
    if start not in ("latest", "earliest"):
        raise ValueError(
            f"The start position must be 'latest' or 'earliest', not {start!r}."
        )
    if isinstance(topic, KafkaTopic):
        return decode_kafka_records(read_kafka_stream(spark, topic, start, batch_bytes))
    messages_df = read_file_stream(spark, topic, schemas.MESSAGE, batch_bytes)
    skipped_files_df = _files_before_start(spark, topic, checkpoint, start)
    return (
        messages_df
        if skipped_files_df is None
        else _exclude_files(messages_df, skipped_files_df)
    )


def read_event_stream(
    spark: SparkSession, directory: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the typed event log from the beginning."""
    return normalize_event_columns(
        read_file_stream(spark, directory, schemas.EVENT_LOG, batch_bytes)
    )


def with_event_time(events_df: DataFrame, delay: str = "5 seconds") -> DataFrame:
    """Add a watermarked ``event_at`` timestamp for consumers that use Spark's event-time operators.

    Those operators drop late events. The warehouse's own tables retain late events, so they don't use this.
    """
    event_at = when(is_valid_epoch_millis("event_time"), timestamp_millis("event_time"))
    return events_df.withColumn("event_at", event_at).withWatermark("event_at", delay)


def read_member_change_stream(
    spark: SparkSession, topic: Topic, batch_bytes: int | None = None
) -> DataFrame:
    """Stream member changes from the beginning, reading typed rows from a directory or CDC envelopes from Kafka."""
    if isinstance(topic, KafkaTopic):
        return read_envelope_stream(spark, topic, batch_bytes)
    return read_file_stream(spark, topic, schemas.MEMBER_CHANGE, batch_bytes)


def read_envelope_stream(
    spark: SparkSession, topic: Topic, batch_bytes: int | None = None
) -> DataFrame:
    """Stream member changes from the beginning of a topic of CDC envelopes."""
    if isinstance(topic, KafkaTopic):
        return decode_member_changes(
            decode_kafka_records(
                read_kafka_stream(spark, topic, "earliest", batch_bytes)
            )
        )
    return decode_member_changes(
        read_file_stream(spark, topic, schemas.MESSAGE, batch_bytes)
    )


def _files_before_start(
    spark: SparkSession, directory: str, checkpoint: str, start: StartPosition
) -> DataFrame | None:
    """Return the hashed ``path`` of each file that already existed when a ``latest`` reader first started."""
    files = Files(spark, checkpoint)
    position_path = f"{checkpoint}/start_position.json"
    if not files.exists(position_path):
        table_name = f"skipped-{uuid.uuid4().hex}" if start == "latest" else None
        if table_name:
            listing_df = (
                spark.read.format("binaryFile")
                .option("recursiveFileLookup", True)
                .load(directory)
            )
            listing_df.selectExpr(f"{_HASHED_PATH} AS path").write.parquet(
                f"{checkpoint}/{table_name}"
            )
        files.create_json(position_path, table_name)
    table_name = files.read_json(position_path)
    return table_name and spark.read.schema("path bigint").parquet(
        f"{checkpoint}/{table_name}"
    )


def _exclude_files(df: DataFrame, path_hashes_df: DataFrame) -> DataFrame:
    """Filter out rows from the given files. If the list is small enough to inline, the files are never opened."""
    excluded_files = sized(path_hashes_df)
    if not excluded_files.is_few:
        return df.join(
            excluded_files.for_join, expr(f"{_HASHED_PATH} = path"), "left_anti"
        )
    in_list = ", ".join(
        f"{path_hash}L" for (path_hash,) in excluded_files.rows.collect()
    )
    return df.where(f"{_HASHED_PATH} NOT IN ({in_list})") if in_list else df
