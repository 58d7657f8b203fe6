"""End-to-end warehouse pipeline: area load, member sync, event enrichment and SQL queries over their outputs."""

import uuid
from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial, reduce
from typing import Any
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from clickloom.dimensions.arrival import DEFAULT_RETRY, QUICK_RETRY, RetryPolicy
from clickloom.dimensions.stored import (
    DimensionPaths,
    StoredDimension,
    StoredDimensions,
)
from clickloom.dimensions.widening import GEO, PAGE, USER
from clickloom.functions.clock import arrival_day
from clickloom.jobs.geo import load_areas
from clickloom.runtime import checkpointed, new_work_dir
from clickloom.sinks.analytic import create_analytic_output, analytic_table
from clickloom.sinks.statements import StreamingSqlOutput, run_statement
from clickloom.sinks.topic import WideTopicOutput
from clickloom.sources.replay import replay
from clickloom.sources.tables import DatabaseTable, Inputs, TableSource
from clickloom.sources.topics import StartPosition, Topic
from clickloom.storage.files import Files
from clickloom.storage.sqlite import SqliteTable
from clickloom.streaming.batches import (
    CONTINUOUS,
    DRAIN,
    TriggerConfig,
    await_any,
    running,
)
from clickloom.streaming.enrichment import (
    drain_enrichment,
    is_idle,
    quarantine_table,
    start_enrichment,
)
from clickloom.streaming.member_sync import start_member_sync

_HIT_COLUMNS = {
    "user_hits": "user_id",
    "geo_hits": "gps_province",
    "page_hits": "page_type",
}

SEARCHES_SQL = """
SELECT msg_id, user_id, gps_province, properties['keyword'] AS keyword
FROM wide_view
WHERE event_id = 'search' AND properties['keyword'] IS NOT NULL
"""

SEARCH_TOTALS_SQL = """
SELECT gps_province, keyword, count(*) AS searches, count(DISTINCT user_id) AS members
FROM search_events
GROUP BY gps_province, keyword
"""


@dataclass(frozen=True)
class Sources:
    """Locations of the warehouse's raw inputs."""

    areas: TableSource
    members: TableSource
    member_changes: Topic
    messages: Topic
    pages: str
    initial_areas: str | None = None

    @classmethod
    def of(cls, inputs: Inputs) -> "Sources":
        table_names = (
            "areas",
            "members",
            "member_changes",
            "event_messages",
            "page_info",
            "geo_store",
        )
        return cls(*map(inputs.path, table_names))


class WarehouseStorage:
    """Tables and checkpoints under a warehouse directory, readable by any process even while the jobs are running.

    The wide ``topic`` can be stored in Kafka instead, and the ``analytic`` table in a database. ``statements``
    maps output table names to SQL queries over the stream's ``wide_view``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        zone: str = "UTC",
        pages: str | None = None,
        topic: Topic | None = None,
        analytic: TableSource | SqliteTable | None = None,
        statements: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.users = USER.table(spark, f"{folder}/users")
        self.areas = GEO.table(spark, f"{folder}/areas")
        self.pages = pages
        self.topic = WideTopicOutput(topic or f"{folder}/topic")
        self.rejects = analytic_table(spark, f"{folder}/rejects")
        self.analytic = create_analytic_output(
            analytic or f"{folder}/analytic", self.rejects.path, zone
        )
        self.quarantine = quarantine_table(spark, f"{folder}/quarantine")
        self.statements = {
            name: StreamingSqlOutput(statement, f"{folder}/statements/{name}")
            for name, statement in (statements or {}).items()
        }
        self.sync_checkpoint = f"{folder}/checkpoints/member-sync"
        self.enrichment_checkpoint = f"{folder}/checkpoints/enrichment"

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL query against the data written so far.

        Available tables are users, areas, pages, topic, analytic, rejects, quarantine and the statement outputs.
        """
        outputs = {"topic": self.topic, "analytic": self.analytic, **self.statements}
        tables = {
            "users": self.users,
            "areas": self.areas,
            "rejects": self.rejects,
            "quarantine": self.quarantine,
        }
        if self.pages:
            tables["pages"] = StoredDimension(self.spark, PAGE, self.pages)
        readers = {name: table.read for name, table in tables.items()}
        readers |= {
            name: partial(output.read, self.spark) for name, output in outputs.items()
        }
        return run_statement(self.spark, statement, readers)

    def reconcile(
        self, messages_df: DataFrame, days: tuple[date, date] | None = None
    ) -> DataFrame:
        """Return input and output row counts per arrival day, optionally within the inclusive range ``days``.

        When nothing is in flight, messages = quarantined + published and published = loaded + rejected.
        Outputs are counted independently. Only Kafka and database sinks need a join, as they don't store the day.
        """
        arrivals_df = messages_df.select("msg_id", arrival_day().alias("received_day"))

        def count_by_day(df: DataFrame, **metrics: str) -> DataFrame:
            df = (
                df
                if "received_day" in df.columns
                else df.join(arrivals_df, "msg_id", "left")
            )
            df = df.where(col("received_day").between(*days)) if days else df
            return df.groupBy("received_day").agg(
                *(count(column).alias(name) for name, column in metrics.items())
            )

        daily_counts = [
            count_by_day(arrivals_df, messages="*"),
            count_by_day(self.quarantine.read(), quarantined="*"),
            count_by_day(
                self.topic.read(self.spark, _HIT_COLUMNS.values()),
                published="*",
                **_HIT_COLUMNS,
            ),
            count_by_day(self.analytic.read(self.spark), loaded="*"),
            count_by_day(self.rejects.read(), rejected="*"),
        ]
        count_columns = [
            "messages",
            "quarantined",
            "published",
            "loaded",
            "rejected",
            *_HIT_COLUMNS,
        ]
        return (
            reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), daily_counts
            )
            .groupBy("received_day")
            .agg(*(F.sum(zeroifnull(name)).alias(name) for name in count_columns))
        )


class Warehouse(WarehouseStorage):
    """Orchestrates the three warehouse jobs. Rerunning on the same directory resumes from the checkpoints."""

    def __init__(
        self,
        spark: SparkSession,
        sources: Sources,
        folder: str,
        zone: str = "UTC",
        **outputs: Any,
    ):
        super().__init__(spark, folder, zone, sources.pages, **outputs)
        self.sources = sources
        self._dimensions = StoredDimensions(
            spark, DimensionPaths(self.users.path, self.areas.path, sources.pages)
        )

    def run_once(
        self,
        start: StartPosition = "earliest",
        retry: RetryPolicy = DEFAULT_RETRY,
        pace: TriggerConfig = DRAIN,
    ) -> None:
        """Run the jobs sequentially on all available input."""
        self.update_dimensions(pace)
        self.enrich_waiting_messages(start, retry, pace)

    def update_dimensions(self, pace: TriggerConfig = DRAIN) -> None:
        """Load the areas and apply all available member changes."""
        self._load_areas()
        self._start_sync(pace).awaitTermination()

    def enrich_waiting_messages(
        self, start: StartPosition, retry: RetryPolicy, pace: TriggerConfig = DRAIN
    ) -> None:
        """Drain the raw topic until no events are pending retry."""
        drain_enrichment(
            self.spark,
            partial(self._start_enrichment, start, retry, pace),
            self.enrichment_checkpoint,
        )

    def run_live(
        self,
        start: StartPosition = "latest",
        retry: RetryPolicy = DEFAULT_RETRY,
        pace: TriggerConfig = CONTINUOUS,
        until_idle: bool = False,
    ) -> None:
        """Run member sync and enrichment concurrently and indefinitely; if either fails, stop both.

        With ``until_idle``, stop once all input is processed and no events are pending retry.
        """
        with self.live(start, retry, pace) as (sync_query, enrichment_query):

            def is_done() -> bool:
                return (
                    until_idle
                    and bool(enrichment_query.lastProgress)
                    and is_idle(self.spark, self.enrichment_checkpoint)
                )

            if await_any([sync_query, enrichment_query], is_done):
                sync_query.processAllAvailable()

    def live(
        self, start: StartPosition, retry: RetryPolicy, pace: TriggerConfig
    ) -> AbstractContextManager[list[StreamingQuery]]:
        """Load the areas, then return a context manager that runs the member sync and enrichment queries."""
        self._load_areas()
        return running(
            partial(self._start_sync, pace),
            partial(self._start_enrichment, start, retry, pace),
        )

    def _load_areas(self) -> None:
        load_areas(
            self.spark, self.sources.areas, self.areas.path, self.sources.initial_areas
        )

    def _start_sync(self, pace: TriggerConfig) -> StreamingQuery:
        members = self.sources.members
        changes = self.sources.member_changes
        return start_member_sync(
            self.spark, members, changes, self.users.path, self.sync_checkpoint, pace
        )

    def _start_enrichment(
        self, start: StartPosition, retry: RetryPolicy, pace: TriggerConfig
    ) -> StreamingQuery:
        return start_enrichment(
            self.spark,
            self.sources.messages,
            self._dimensions,
            [self.topic, self.analytic, *self.statements.values()],
            self.quarantine.path,
            self.enrichment_checkpoint,
            start=start,
            retry=retry,
            pace=pace,
        )


def warehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three jobs sequentially, from raw inputs to all outputs, and return the daily reconciliation."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, Sources.of(inputs), new_work_dir(spark, "warehouse"))
    warehouse.run_once(retry=QUICK_RETRY)
    return warehouse.reconcile(inputs.messages())


def warehouse_live_run(
    spark: SparkSession, data_dir: str, beat_seconds: float = 1
) -> DataFrame:
    """Run member sync and enrichment concurrently until both are idle, and return the daily reconciliation.

    Micro-batches and retries trigger every ``beat_seconds`` of processing time. Every message is accounted for,
    but the member record an event joins to depends on the sync's progress at that point.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, Sources.of(inputs), new_work_dir(spark, "warehouse"))
    warehouse.run_live(
        "earliest",
        RetryPolicy(delay_seconds=beat_seconds),
        TriggerConfig(beat_seconds),
        until_idle=True,
    )
    return warehouse.reconcile(inputs.messages())


def serverless_table(
    spark: SparkSession, folder: str, name: str
) -> DatabaseTable | SqliteTable:
    """A table that all executors see without a database server: an SQLite file in a mounted, shared folder.

    Other folders, as in HDFS or S3, can't hold one. A session in a single process then gets a Derby in its memory.
    """
    uri = urlsplit(Files(spark, folder).uri(folder))
    if uri.scheme == "file":
        return SqliteTable(f"{unquote(uri.path)}/{name}.db", name)
    if spark.sparkContext.master.partition("[")[0] == "local":
        return DatabaseTable(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", name)
    raise ValueError(
        f"{folder} is no mounted folder, which SQLite needs. Give a table that all executors can reach."
    )


def warehouse_database_job(
    spark: SparkSession, data_dir: str, table: DatabaseTable | SqliteTable | None = None
) -> DataFrame:
    """Run the warehouse on all input and read the analytic table back from the database.

    ``table`` defaults to a ``serverless_table`` in the warehouse directory.
    """
    folder = new_work_dir(spark, "warehouse")
    table = table or serverless_table(spark, folder, "analytic")
    warehouse = Warehouse(
        spark, Sources.of(Inputs(spark, data_dir)), folder, analytic=table
    )
    warehouse.run_once(retry=QUICK_RETRY)
    return warehouse.analytic.read(spark)


def warehouse_sql_job(
    spark: SparkSession, data_dir: str, midway: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Count searches per province and keyword from a streaming SQL output, midway through a replay and at its end."""
    inputs = Inputs(spark, data_dir)
    folder = new_work_dir(spark, "warehouse")
    sources = replace(Sources.of(inputs), messages=f"{folder}/raw")
    warehouse = Warehouse(
        spark, sources, folder, statements={"search_events": SEARCHES_SQL}
    )
    snapshots = []
    warehouse.update_dimensions()
    for _, stage in zip(
        replay(inputs.messages(), sources.messages, [midway]), ("midway", "final")
    ):
        warehouse.enrich_waiting_messages("earliest", QUICK_RETRY)
        snapshots.append(
            checkpointed(
                warehouse.sql(SEARCH_TOTALS_SQL).select(lit(stage).alias("stage"), "*")
            )
        )
    return reduce(DataFrame.union, snapshots)
