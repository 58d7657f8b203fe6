"""Enrich the typed event log incrementally, and publish it as JSON messages or load it into the analytic table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickloom.dimensions.stored import (
    DimensionPaths,
    StoredDimensions,
    store_dimensions,
)
from clickloom.dimensions.widening import flatten_wide_events
from clickloom.operators.skew import repartition_if_underparallelized
from clickloom.runtime import new_work_dir
from clickloom.sinks.analytic import AnalyticTableOutput, analytic_table
from clickloom.sinks.outputs import Output, build_output_writes
from clickloom.sinks.topic import WideTopicOutput
from clickloom.sources.tables import Inputs
from clickloom.sources.topics import Topic, read_event_stream
from clickloom.storage.tables import TableWrite
from clickloom.streaming.batches import (
    CONTINUOUS,
    DRAIN,
    JobState,
    TriggerConfig,
    start_batch_handler,
)


def start_wide_publisher(
    spark: SparkSession,
    source: str,
    dimensions: DimensionPaths,
    outputs: Sequence[Output],
    checkpoint: str,
    pace: TriggerConfig = CONTINUOUS,
    by_session: bool = False,
) -> StreamingQuery:
    """Enrich the typed events in the ``source`` directory and write them to the outputs, without lookup retries.

    ``by_session`` reorders the events for better compression. Use it for outputs where row order doesn't matter.
    """
    stored_dims = StoredDimensions(spark, dimensions)

    def process_batch(events: DataFrame, _: JobState) -> list[TableWrite]:
        events = repartition_if_underparallelized(events, "msg_id")
        return build_output_writes(
            stored_dims.widen(
                events, for_reuse=len(outputs) > 1, by_session=by_session
            ),
            outputs,
        )

    return start_batch_handler(
        read_event_stream(spark, source, pace.batch_bytes),
        process_batch,
        checkpoint,
        pace,
    )


def start_wide_topic(
    spark: SparkSession,
    source: str,
    dimensions: DimensionPaths,
    topic: Topic,
    checkpoint: str,
    pace: TriggerConfig = CONTINUOUS,
) -> StreamingQuery:
    """Publish one JSON message per wide event to ``topic``."""
    return start_wide_publisher(
        spark, source, dimensions, [WideTopicOutput(topic)], checkpoint, pace
    )


def start_analytic_load(
    spark: SparkSession,
    source: str,
    dimensions: DimensionPaths,
    target: str,
    rejects: str,
    checkpoint: str,
    zone: str = "UTC",
    pace: TriggerConfig = CONTINUOUS,
) -> StreamingQuery:
    """Append wide events to the analytic table, partitioned by day in ``zone``, and route invalid rows to ``rejects``."""
    output = AnalyticTableOutput(target, rejects, zone)
    return start_wide_publisher(
        spark, source, dimensions, [output], checkpoint, pace, by_session=True
    )


def wide_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the event log, publish it as JSON messages, and read it back as a consumer would."""
    inputs = Inputs(spark, data_dir)
    work_dir = new_work_dir(spark, "wide-topic")
    source = inputs.path("mall_events")
    dimensions = store_dimensions(inputs, work_dir)
    topic = f"{work_dir}/topic"
    start_wide_topic(
        spark, source, dimensions, topic, f"{work_dir}/checkpoint", DRAIN
    ).awaitTermination()
    return flatten_wide_events(WideTopicOutput(topic).read(spark))


def wide_olap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log into the day-partitioned analytic table and return the accepted rows."""
    inputs = Inputs(spark, data_dir)
    work_dir = new_work_dir(spark, "analytic")
    source = inputs.path("mall_events")
    dimensions = store_dimensions(inputs, work_dir)
    target = f"{work_dir}/analytic"
    start_analytic_load(
        spark,
        source,
        dimensions,
        target,
        f"{work_dir}/rejects",
        f"{work_dir}/checkpoint",
        pace=DRAIN,
    ).awaitTermination()
    return analytic_table(spark, target).read().drop("received_day")
