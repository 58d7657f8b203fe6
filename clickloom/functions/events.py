"""Predicates and aggregates on event type."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if


def is_event_type(event_type: str) -> Column:
    """Return true for events of exactly this type and false otherwise, including when the type is null."""
    return col("event_id").eqNullSafe(event_type)


def count_events(event_type: str) -> Column:
    """Count the events of the given type in a group."""
    return count_if(is_event_type(event_type))
