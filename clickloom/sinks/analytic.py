"""Sinks for the analytic table: wide events partitioned by day, with length-limited string columns."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, greatest, lit, when

from clickloom.dimensions.widening import GEO
from clickloom.functions.clock import arrival_day, event_day
from clickloom.functions.text import map_json
from clickloom.operators.columns import with_pushdown_barrier_column
from clickloom.operators.sizing import Sized, sized
from clickloom.runtime import checkpointed
from clickloom.schemas import ARRIVAL_DAY, FLAT_WIDE_EVENT, select_fields
from clickloom.sources.tables import DatabaseTable, TableSource, read_table
from clickloom.storage.pruning import build_time_range_filter
from clickloom.storage.sqlite import SqliteTable
from clickloom.storage.tables import AppendTable, TableWrite

ANALYTIC_ROW = {
    **select_fields(FLAT_WIDE_EVENT, ["msg_id", *GEO.columns]),
    "dt": "date",
    **FLAT_WIDE_EVENT,
}

# Maximum lengths of the analytic table's string columns, in UTF-8 bytes.
DEFAULT_WIDTH = 20
WIDTH_OVERRIDES = {
    "gps_province": 16,
    "gps_city": 16,
    "gps_region": 16,
    "event_id": 10,
    "properties": 40,
}

TEXT_LIMITS = {
    name: WIDTH_OVERRIDES.get(name, DEFAULT_WIDTH)
    for name, dtype in ANALYTIC_ROW.items()
    if dtype == "string"
}


def analytic_table(spark: SparkSession, path: str) -> AppendTable:
    """Return an analytic or rejects table. The shared schema lets rejects be loaded as is once columns are widened."""
    return AppendTable(spark, path, {**ANALYTIC_ROW, **ARRIVAL_DAY}, day_column="dt")


def to_analytic_rows(wide_events: DataFrame, zone: str = "UTC") -> DataFrame:
    """Convert wide events to the analytic schema. ``dt`` is the event date, or null for an invalid timestamp."""
    derived = {
        "properties": map_json("properties"),
        "dt": event_day("event_time", zone),
        "received_day": arrival_day(),
    }
    return wide_events.withColumns(derived).selectExpr(*ANALYTIC_ROW, *ARRIVAL_DAY)


def is_too_long() -> Column:
    """Return true if any string column in an analytic row exceeds its length limit, and false otherwise."""
    return greatest(lit(0), *_excess_bytes().values()) > 0


def find_length_violations(df: DataFrame) -> DataFrame:
    """Report each oversized row's total excess bytes and its offending column names, sorted, as ``over_limit``."""
    excess_by_column = _excess_bytes()
    total_excess = sum(
        (greatest(excess, lit(0)) for excess in excess_by_column.values()),
        lit(0).cast("bigint"),
    )
    over_limit = concat_ws(
        ",", *(when(excess > 0, name) for name, excess in excess_by_column.items())
    )
    violations = with_pushdown_barrier_column(df, "excess_bytes", total_excess).where(
        "excess_bytes > 0"
    )
    return violations.select(
        "msg_id", "dt", over_limit.alias("over_limit"), "excess_bytes"
    )


def _excess_bytes() -> dict[str, Column]:
    return {
        name: expr(f"octet_length({name}) - {limit}")
        for name, limit in sorted(TEXT_LIMITS.items())
    }


@dataclass(frozen=True)
class AnalyticTableOutput:
    """Appends valid events to the analytic table and routes oversized ones to the rejects table without truncation."""

    path: str
    rejects_path: str
    zone: str = "UTC"

    def table(self, spark: SparkSession) -> AppendTable:
        return analytic_table(spark, self.path)

    def writes(self, wide_events: DataFrame) -> list[TableWrite]:
        table, rejects = (
            analytic_table(wide_events.sparkSession, path)
            for path in (self.path, self.rejects_path)
        )
        return [
            table.appending_unless(
                to_analytic_rows(wide_events, self.zone), is_too_long(), aside=rejects
            )
        ]

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table(spark).read()


@dataclass(frozen=True)
class AnalyticDatabaseOutput:
    """Loads valid events into a database table idempotently: a replayed batch inserts only missing rows.

    The table should have ``msg_id`` as its primary key, which also prevents duplicates from task retries.
    Few databases support infinite values, so rows with infinite coordinates are rejected along with oversized rows.
    """

    database_table: DatabaseTable
    rejects_path: str
    zone: str = "UTC"

    def table(self, spark: SparkSession) -> None:
        """Return None, since the rows are stored in a database rather than a file-based table."""

    def writes(self, wide_events: DataFrame) -> list[TableWrite]:
        spark = wide_events.sparkSession
        batch = sized(to_analytic_rows(wide_events, self.zone))
        is_rejected = is_too_long() | (
            greatest(F.abs("lat"), F.abs("lng"), lit(0)) >= math.inf
        )
        self._insert_missing(batch, ~is_rejected)
        return [
            analytic_table(spark, self.rejects_path).appending(
                batch.rows.where(is_rejected)
            )
        ]

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(
            spark, replace(self._created(spark), split_column="msg_id"), ANALYTIC_ROW
        )

    def _insert_missing(self, batch: Sized, is_valid: Column) -> None:
        spark = batch.rows.sparkSession
        rows_in_range = (
            self._created(spark)
            .read_unsplit(spark)
            .where(build_time_range_filter(batch.rows, "msg_id", "msg_id"))
        )
        existing_ids = rows_in_range.select("msg_id").join(
            batch.select("msg_id").for_join, "msg_id", "left_semi"
        )
        new_rows = batch.rows.where(is_valid).join(
            sized(existing_ids).for_join, "msg_id", "left_anti"
        )
        self.database_table.insert(new_rows.select(*ANALYTIC_ROW))

    def _created(self, spark: SparkSession) -> DatabaseTable:
        self.database_table.insert(
            analytic_table(spark, self.rejects_path).no_rows(ANALYTIC_ROW)
        )
        return self.database_table


@dataclass(frozen=True)
class AnalyticSqliteOutput(AnalyticDatabaseOutput):
    """Loads valid events into an SQLite file idempotently. Each task checks for missing rows in its own transaction."""

    database_table: SqliteTable

    def read(self, spark: SparkSession) -> DataFrame:
        return self.database_table.read(spark, ANALYTIC_ROW)

    def _insert_missing(self, batch: Sized, is_valid: Column) -> None:
        self.database_table.insert_missing(
            batch.rows.where(is_valid).select(*ANALYTIC_ROW), "msg_id"
        )


@dataclass(frozen=True)
class AnalyticDataSourceOutput:
    """Writes events within the length limits to an external store through any Spark data source.

    A batch may be replayed after a restart, so the store should deduplicate on ``msg_id``.
    """

    data_source: str
    options: Mapping[str, str] = field(repr=False)
    rejects_path: str
    zone: str = "UTC"

    def writes(self, wide_events: DataFrame) -> list[TableWrite]:
        rows = checkpointed(to_analytic_rows(wide_events, self.zone))
        valid_rows = rows.where(~is_too_long()).select(*ANALYTIC_ROW)
        valid_rows.write.format(self.data_source).options(**self.options).mode(
            "append"
        ).save()
        return [
            analytic_table(wide_events.sparkSession, self.rejects_path).appending(
                rows.where(is_too_long())
            )
        ]


def create_analytic_output(
    target: TableSource | SqliteTable, rejects_path: str, zone: str = "UTC"
) -> AnalyticTableOutput | AnalyticDatabaseOutput:
    """Create the analytic output for a directory or database target."""
    if isinstance(target, SqliteTable):
        return AnalyticSqliteOutput(target, rejects_path, zone)
    return (
        AnalyticDatabaseOutput
        if isinstance(target, DatabaseTable)
        else AnalyticTableOutput
    )(target, rejects_path, zone)
