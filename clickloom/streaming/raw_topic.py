"""Jobs that preview, archive and monitor the raw topic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from clickloom import schemas
from clickloom.functions.clock import MINUTE_MS, epoch_millis, floor_to
from clickloom.operators.skew import repartition_if_underparallelized
from clickloom.runtime import new_work_dir
from clickloom.sources.messages import decode
from clickloom.sources.replay import replay
from clickloom.sources.tables import Inputs
from clickloom.sources.topics import StartPosition, Topic, read_message_stream
from clickloom.storage.tables import KeyedTable, TableWrite
from clickloom.streaming.batches import (
    CONTINUOUS,
    DRAIN,
    JobState,
    TriggerConfig,
    start_batch_handler,
)
from clickloom.streaming.counters import increment_counts

_REASONS = ("empty", "not_object", "bad_field")

TOPIC_HEALTH = dict.fromkeys(["window_start", "messages", *_REASONS], "bigint")


def topic_health_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, path, TOPIC_HEALTH, ["window_start"], time_column="window_start"
    )


def start_watching(
    spark: SparkSession,
    source: Topic,
    checkpoint: str,
    start: StartPosition = "latest",
    pace: TriggerConfig = CONTINUOUS,
) -> StreamingQuery:
    """Print the first decoded messages of every batch, to see what clients are sending."""
    decoded = decode(
        read_message_stream(spark, source, checkpoint, start, pace.batch_bytes)
    )
    return (
        pace.writer(decoded, checkpoint)
        .foreachBatch(lambda batch, _: batch.show(truncate=False))
        .start()
    )


def start_archiving(
    spark: SparkSession,
    source: Topic,
    target: str,
    checkpoint: str,
    start: StartPosition = "latest",
    pace: TriggerConfig = CONTINUOUS,
) -> StreamingQuery:
    """Archive a topic's raw messages to a Parquet directory with exactly-once semantics."""
    messages = read_message_stream(spark, source, checkpoint, start, pace.batch_bytes)
    return pace.writer(messages, checkpoint).format("parquet").start(target)


def start_topic_health(
    spark: SparkSession,
    source: Topic,
    target: str,
    checkpoint: str,
    start: StartPosition = "latest",
    pace: TriggerConfig = CONTINUOUS,
    window_ms: int = 5 * MINUTE_MS,
) -> StreamingQuery:
    """Maintain counts of all messages, and of malformed messages by reason, per arrival-time window.

    There is no watermark, so replayed messages with old arrival times are still counted.
    """
    health = topic_health_table(spark, target)
    delta_columns = {
        "window_start": floor_to("arrived", window_ms),
        "messages": lit(1),
        **{reason: col("reason").eqNullSafe(reason).cast("int") for reason in _REASONS},
    }

    def process_batch(messages: DataFrame, _: JobState) -> list[TableWrite]:
        decoded = decode(
            repartition_if_underparallelized(messages, "msg_id")
        ).withColumn("arrived", epoch_millis("received_at"))
        return [increment_counts(health, decoded.withColumns(delta_columns))]

    return start_batch_handler(
        read_message_stream(spark, source, checkpoint, start, pace.batch_bytes),
        process_batch,
        checkpoint,
        pace,
    )


def topic_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and malformed messages per five-minute arrival window, to detect broken client releases quickly."""
    source = Inputs(spark, data_dir).path("event_messages")
    work_dir = new_work_dir(spark, "topic-health")
    start_topic_health(
        spark, source, f"{work_dir}/health", f"{work_dir}/checkpoint", "earliest", DRAIN
    ).awaitTermination()
    return topic_health_table(spark, f"{work_dir}/health").read()


def stream_start_position(
    spark: SparkSession,
    data_dir: str,
    first_start: datetime = datetime(2024, 3, 1),
    first_stop: datetime = datetime(2024, 3, 4),
) -> DataFrame:
    """Replay the raw topic and summarize the messages an ``earliest`` and a ``latest`` consumer read, per day.

    Both start at ``first_start``, stop at ``first_stop``, and restart once all messages have arrived.
    """
    work_dir = new_work_dir(spark, "start-position")
    modes = ("earliest", "latest")
    for _ in replay(
        Inputs(spark, data_dir).messages(),
        f"{work_dir}/topic",
        [first_start, first_stop],
    ):
        queries = [
            start_archiving(
                spark,
                f"{work_dir}/topic",
                f"{work_dir}/{mode}",
                f"{work_dir}/checkpoint-{mode}",
                mode,
                DRAIN,
            )
            for mode in modes
        ]
        for query in queries:
            query.awaitTermination()
    archive_reader = spark.read.schema(schemas.to_ddl(schemas.MESSAGE))
    earliest, latest = (
        archive_reader.parquet(f"{work_dir}/{mode}").withColumn("start_mode", lit(mode))
        for mode in modes
    )
    return (
        earliest.union(latest)
        .groupBy("start_mode", col("received_at").cast("date").alias("received_day"))
        .agg(
            count("*").alias("messages"),
            F.min("msg_id").alias("first_msg_id"),
            F.max("msg_id").alias("last_msg_id"),
        )
    )
