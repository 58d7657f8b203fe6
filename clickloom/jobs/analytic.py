"""Batch jobs for the analytic table: backfill, compaction and column width profiling."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, octet_length, posexplode, zeroifnull

from clickloom import schemas
from clickloom.dimensions.stored import (
    DimensionPaths,
    StoredDimensions,
    store_dimensions,
)
from clickloom.functions.clock import DAY_MS, event_day
from clickloom.operators.quantiles import percentile, ranked_histogram
from clickloom.operators.skew import repartition_if_underparallelized
from clickloom.plans.wide import build_wide_events
from clickloom.runtime import new_work_dir
from clickloom.sinks.analytic import (
    TEXT_LIMITS,
    to_analytic_rows,
    analytic_table,
    find_length_violations,
)
from clickloom.sources.tables import (
    Inputs,
    TableSource,
    normalize_event_columns,
    read_table,
)
from clickloom.storage.tables import AppendTable, commit


def backfill(
    spark: SparkSession,
    source: TableSource,
    dimensions: DimensionPaths,
    target: str,
    days: tuple[date, date] | None = None,
    zone: str = "UTC",
) -> AppendTable:
    """Backfill day partitions of the analytic table from the event archive, without enforcing length limits.

    ``days`` is an inclusive date range. If omitted, every day in the archive is loaded, including
    the partition for events without a plausible timestamp. The loaded partitions are overwritten
    atomically and all others are left unchanged.
    """
    events = normalize_event_columns(read_table(spark, source, schemas.EVENT_LOG))
    if days:
        # Filter on the raw column to enable file skipping, padded by a day to cover any time zone.
        first_epoch_day, last_epoch_day = (
            (day - date(1970, 1, 1)).days for day in days
        )
        events = events.where(
            col("event_time").between(
                (first_epoch_day - 1) * DAY_MS, (last_epoch_day + 2) * DAY_MS
            )
        )
        events = events.where(event_day("event_time", zone).between(*days))
    wide_events = StoredDimensions(spark, dimensions).widen(
        repartition_if_underparallelized(events, "msg_id")
    )
    table = analytic_table(spark, target)
    commit(table.replacing_days(to_analytic_rows(wide_events, zone)))
    return table


def compact(spark: SparkSession, target: str, days: tuple[date, date]) -> AppendTable:
    """Compact the small files that streaming writes leave in the analytic table.

    ``days`` is an inclusive date range. The rows are unchanged, and the stream can keep running.
    """
    table = analytic_table(spark, target)
    commit(table.compacting(col("dt").between(*days)))
    return table


def wide_olap_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the entire event archive and return the analytic table."""
    inputs = Inputs(spark, data_dir)
    work_dir = new_work_dir(spark, "backfill")
    dimensions = store_dimensions(inputs, work_dir)
    return (
        backfill(spark, inputs.path("mall_events"), dimensions, f"{work_dir}/analytic")
        .read()
        .drop("received_day")
    )


def wide_olap_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide events that exceed the analytic table's length limits, with the offending columns."""
    return find_length_violations(
        to_analytic_rows(build_wide_events(Inputs(spark, data_dir)))
    )


def olap_column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column's byte lengths against its limit, to help choose widths that reject no rows."""
    analytic_df = to_analytic_rows(build_wide_events(Inputs(spark, data_dir)))
    lengths = analytic_df.select(
        posexplode(array(*map(octet_length, TEXT_LIMITS))).alias("place", "bytes")
    )
    values_sql = ", ".join(
        f"({position}, '{name}', {limit})"
        for position, (name, limit) in enumerate(TEXT_LIMITS.items())
    )
    column_limits = spark.sql(
        f"VALUES {values_sql} AS columns(place, column_name, limit_bytes)"
    )
    return (
        column_limits.join(
            ranked_histogram(lengths, ["place"], "bytes"), "place", "left"
        )
        .groupBy("column_name", "limit_bytes")
        .agg(
            F.max(zeroifnull("ranked")).alias("filled"),
            F.sum(expr("if(bytes > limit_bytes, count, 0)")).alias("over_limit"),
            F.max("bytes").alias("max_bytes"),
            percentile("bytes", 99).alias("p99_bytes"),
        )
    )
