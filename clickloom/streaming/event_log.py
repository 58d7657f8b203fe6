"""Shared helpers for jobs that stream the typed event log."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.clock import is_valid_epoch_millis
from clickloom.runtime import new_work_dir
from clickloom.sources.tables import Inputs
from clickloom.sources.topics import read_event_stream
from clickloom.streaming.batches import DRAIN, TriggerConfig


def timed_events(spark: SparkSession, source: str, pace: TriggerConfig) -> DataFrame:
    """Read the event stream, keeping only events whose device-reported ``event_time`` is in the valid range."""
    return read_event_stream(spark, source, pace.batch_bytes).where(
        is_valid_epoch_millis("event_time")
    )


def drain_event_log(
    start_job: Callable[..., StreamingQuery], inputs: Inputs, **dimension_paths: str
) -> str:
    """Stream the whole event log through a job, into the shared folder. Returns the job's target."""
    work_dir = new_work_dir(inputs.spark, "stream")
    paths = {
        "source": inputs.path("mall_events"),
        "target": f"{work_dir}/output",
        "checkpoint": f"{work_dir}/checkpoint",
    }
    start_job(inputs.spark, **paths, **dimension_paths, pace=DRAIN).awaitTermination()
    return paths["target"]
