"""Streaming area lookups that pick up reloads of the geo dimension without a restart."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from clickloom import schemas
from clickloom.dimensions.stored import StoredDimension
from clickloom.dimensions.widening import GEO, widen
from clickloom.jobs.geo import load_areas
from clickloom.runtime import new_work_dir
from clickloom.sources.replay import replay
from clickloom.sources.tables import Inputs
from clickloom.sources.topics import read_event_stream
from clickloom.storage.tables import AppendTable, TableWrite, commit
from clickloom.streaming.batches import (
    CONTINUOUS,
    JobState,
    TriggerConfig,
    start_batch_handler,
)

LOCATED_EVENT = {
    "msg_id": "bigint",
    "geo_key": "string",
    "geo_version": "bigint",
    **schemas.select_fields(schemas.WIDE_EVENT, GEO.columns),
}


def start_geo_lookup(
    spark: SparkSession,
    source: str,
    areas: str,
    target: str,
    checkpoint: str,
    pace: TriggerConfig = CONTINUOUS,
) -> StreamingQuery:
    """Write each event's area to ``target``, along with the geo dimension version used for the lookup."""
    dimension = StoredDimension(spark, GEO, areas)
    output_table = AppendTable(spark, target, LOCATED_EVENT)

    def process_batch(events_df: DataFrame, _: JobState) -> list[TableWrite]:
        enriched_df = widen(events_df, {GEO: dimension.rows_for(events_df)})
        return [
            output_table.appending(
                enriched_df.withColumn(
                    "geo_version", lit(dimension.version_read).cast("bigint")
                )
            )
        ]

    coordinates_df = read_event_stream(spark, source, pace.batch_bytes).select(
        "msg_id", "lat", "lng"
    )
    return start_batch_handler(coordinates_df, process_batch, checkpoint, pace)


def geo_lookup_reload_stream(
    spark: SparkSession, data_dir: str, reload_at: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Replay the event log through a single running query, reloading the geo dimension at ``reload_at``.

    ``dim_version`` indicates whether an event was joined to the old dimension or the new one.
    """
    inputs = Inputs(spark, data_dir)
    work_dir = new_work_dir(spark, "geo-reload")
    topic = f"{work_dir}/events"
    areas_table = GEO.table(spark, f"{work_dir}/areas")
    target = f"{work_dir}/located"
    commit(areas_table.replacing(inputs.geo_store()))
    version_label = when(col("geo_version") == areas_table.version, "old").otherwise(
        "new"
    )
    replay_batches = replay(
        inputs.events().select(*schemas.ARRIVAL, "lat", "lng"), topic, [reload_at]
    )

    next(replay_batches)
    query = start_geo_lookup(
        spark,
        topic,
        areas_table.path,
        target,
        f"{work_dir}/checkpoint",
        TriggerConfig(interval_seconds=0.1),
    )
    try:
        query.processAllAvailable()
        load_areas(spark, inputs.path("areas"), areas_table.path)
        next(replay_batches)
        query.processAllAvailable()
    finally:
        query.stop()
    enriched_df = AppendTable(spark, target, LOCATED_EVENT).read()
    return enriched_df.select(
        "msg_id", "geo_key", version_label.alias("dim_version"), *GEO.columns
    )
