"""Batch query for the wide event view."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.dimensions.widening import build_dimensions, flatten_wide_events, widen
from clickloom.operators.skew import repartition_if_underparallelized
from clickloom.schemas import WIDE_VIEW
from clickloom.sources.tables import Inputs


def build_wide_events(inputs: Inputs) -> DataFrame:
    """Enrich the event log with all columns from the user, geo and page dimensions."""
    return widen(
        repartition_if_underparallelized(inputs.events(), "msg_id"),
        build_dimensions(inputs),
    )


def wide_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events with member, area and page attributes, and register them as the ``wide_view`` temp view."""
    flattened_events = flatten_wide_events(build_wide_events(Inputs(spark, data_dir)))
    flattened_events.createOrReplaceTempView(WIDE_VIEW)
    return flattened_events
