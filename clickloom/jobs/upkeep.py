"""Warehouse maintenance: compact small files from streaming writes and clean up superseded data."""

import logging
import time
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from clickloom.dimensions.arrival import DEFAULT_RETRY, QUICK_RETRY, RetryPolicy
from clickloom.runtime import run_in_parallel, new_work_dir
from clickloom.sources.replay import replay
from clickloom.sources.tables import Inputs
from clickloom.sources.topics import StartPosition
from clickloom.storage.pruning import collect_distinct_dates
from clickloom.storage.tables import AppendTable, commit, list_keyed_tables
from clickloom.streaming.batches import CONTINUOUS, CommitLog, TriggerConfig, await_any
from clickloom.streaming.warehouse import Sources, WarehouseStorage, Warehouse

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MaintenanceResult:
    """File counts per output before and after compaction, and the superseded paths written by earlier runs."""

    files: dict[str, tuple[int, int]]
    left_to_remove: list[str]


def get_stored_outputs(warehouse: WarehouseStorage) -> dict[str, AppendTable]:
    """Return the file-based output tables, keyed by name."""
    outputs = {
        "quarantine": warehouse.quarantine,
        "topic": warehouse.topic.table(warehouse.spark),
        "analytic": warehouse.analytic.table(warehouse.spark),
        "rejects": warehouse.rejects,
    }
    return {name: table for name, table in outputs.items() if table}


def merge_small_files(
    table: AppendTable, small_bytes: int = 4 * 1024 * 1024
) -> tuple[int, int]:
    """Compact partitions with multiple files averaging under ``small_bytes``. Return file counts before and after."""
    files_before = table.data_files()
    partition_stats = files_before.groupBy(table.day_column).agg(
        count("*").alias("files"), avg("bytes").alias("bytes")
    )
    if days := collect_distinct_dates(
        partition_stats.where((col("files") > 1) & (col("bytes") < small_bytes)),
        table.day_column,
    ):
        commit(table.compacting(table.on_days(days)))
    return files_before.count(), table.data_files().count()


def run_maintenance(warehouse: WarehouseStorage) -> MaintenanceResult:
    """Compact the output tables, then clean up superseded partitions, layers and commit log entries.

    Rows are unchanged, and tables stay consistent if interrupted. Only paths written by this application run are
    deleted; the rest are logged and returned for a retention tool. A stream that is reading a layer when it is
    deleted must be restarted, which ``run_live_with_maintenance`` avoids.
    """
    spark = warehouse.spark
    outputs = get_stored_outputs(warehouse)
    file_counts = dict(
        zip(outputs, run_in_parallel(spark, merge_small_files, outputs.values()))
    )
    checkpoints = warehouse.sync_checkpoint, warehouse.enrichment_checkpoint
    state_tables = [
        table
        for checkpoint in checkpoints
        for table in list_keyed_tables(spark, checkpoint)
    ]
    stale_paths = [
        path
        for table in (
            *outputs.values(),
            warehouse.users,
            warehouse.areas,
            *state_tables,
        )
        for path in table.clear()
    ]
    stale_paths += [
        path
        for checkpoint in checkpoints
        for path in CommitLog(spark, checkpoint).superseded()
    ]
    for path in stale_paths:
        _log.info("No longer needed: %s", path)
    return MaintenanceResult(file_counts, stale_paths)


def run_live_with_maintenance(
    warehouse: Warehouse,
    interval_seconds: float,
    start: StartPosition = "latest",
    retry: RetryPolicy = DEFAULT_RETRY,
    pace: TriggerConfig = CONTINUOUS,
) -> Iterator[MaintenanceResult]:
    """Run the warehouse's streaming queries, pausing them periodically for maintenance and yielding each result."""
    while True:
        with warehouse.live(start, retry, pace) as queries:
            deadline = time.monotonic() + interval_seconds
            if not await_any(queries, lambda: time.monotonic() >= deadline):
                return
        yield run_maintenance(warehouse)


def warehouse_upkeep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw topic in two phases, run maintenance after each, and return row and file counts per output."""
    inputs = Inputs(spark, data_dir)
    work_dir = new_work_dir(spark, "warehouse")
    warehouse = Warehouse(
        spark, replace(Sources.of(inputs), messages=f"{work_dir}/raw"), work_dir
    )
    warehouse.update_dimensions()
    cutoffs = [datetime(2024, 2, 26), datetime(2024, 3, 1), datetime(2024, 3, 4)]
    for _, is_phase_end in zip(
        replay(inputs.messages(), f"{work_dir}/raw", cutoffs),
        [False, True, False, True],
    ):
        warehouse.enrich_waiting_messages("earliest", QUICK_RETRY)
        if is_phase_end:
            maintenance_result = run_maintenance(warehouse)

    summary_queries = (
        f"""SELECT '{name}' AS stored_in, count(*) AS messages, min(msg_id) AS first_msg_id, max(msg_id) AS last_msg_id,
                   {files_before}L AS files_before, {files_after}L AS files_after
            FROM {name}"""
        for name, (files_before, files_after) in maintenance_result.files.items()
    )
    return warehouse.sql(" UNION ALL ".join(summary_queries))
