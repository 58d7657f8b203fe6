"""Daily traffic per channel, aggregated incrementally by arrival day."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from clickloom import schemas
from clickloom.functions.clock import arrival_day, utc_timestamp_literal
from clickloom.operators.sizing import sized
from clickloom.plans.traffic import with_event_date
from clickloom.runtime import new_work_dir
from clickloom.sources.tables import (
    Inputs,
    TableSource,
    normalize_event_columns,
    read_table,
)
from clickloom.storage.pruning import collect_distinct_dates
from clickloom.storage.tables import AppendTable, KeyedTable, commit

_GROUP_COLUMNS = {"dt": "date", "release_channel": "string"}
_COUNT_COLUMNS = {"events": "bigint", "late_events": "bigint"}

INCREMENT_SCHEMA = {
    "received_day": "date",
    **_GROUP_COLUMNS,
    "username": "string",
    **_COUNT_COLUMNS,
}
SUMMARY_SCHEMA = {**_GROUP_COLUMNS, **_COUNT_COLUMNS, "users": "bigint"}


def get_summary_table(spark: SparkSession, target: str) -> KeyedTable:
    return KeyedTable(spark, f"{target}/summary", SUMMARY_SCHEMA, list(_GROUP_COLUMNS))


def load_arrival_days(
    spark: SparkSession, source: TableSource, target: str, days: Sequence[date]
) -> KeyedTable:
    """Merge the events that arrived on the given days into the summary table under ``target``.

    Each arrival day is one increment, and reloading it replaces the previous load. Distinct user counts are not
    additive, so an increment stores one row per event day, channel and user. Increments are partitioned by
    event day, so only the affected partitions are read and re-aggregated. Both writes overwrite existing
    values, so a repeated or interrupted load never double-counts.
    """
    increments = AppendTable(
        spark, f"{target}/increments", INCREMENT_SCHEMA, day_column="dt"
    )
    summary = get_summary_table(spark, target)
    if not days:
        return summary

    in_current_load = col("received_day").isin(*days)
    new_increments = sized(
        with_event_date(
            normalize_event_columns(read_table(spark, source, schemas.EVENT_LOG))
        )
        .where(
            col("received_at").between(
                utc_timestamp_literal(min(days)),
                utc_timestamp_literal(datetime.combine(max(days), time.max)),
            )
        )
        .withColumn("received_day", arrival_day())
        .where(in_current_load)
        .groupBy("received_day", *_GROUP_COLUMNS, "username")
        .agg(
            count("*").alias("events"),
            count_if(expr("received_day > dt")).alias("late_events"),
        )
    ).rows
    affected_increments = (
        increments.read()
        .where(
            increments.on_days(collect_distinct_dates(new_increments, "dt"))
            & ~in_current_load
        )
        .unionByName(new_increments)
    )
    totals = affected_increments.groupBy(*_GROUP_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        count_distinct("username").alias("users"),
    )
    commit(increments.replacing_days(affected_increments), summary.upserting(totals))
    return summary


def daily_traffic_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each arrival day in order and return the traffic summary."""
    inputs = Inputs(spark, data_dir)
    target = new_work_dir(spark, "daily-traffic")
    for day in sorted(
        collect_distinct_dates(
            inputs.events().select(arrival_day().alias("day")), "day"
        )
    ):
        load_arrival_days(spark, inputs.path("mall_events"), target, [day])
    return get_summary_table(spark, target).read()
