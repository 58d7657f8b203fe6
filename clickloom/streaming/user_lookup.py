"""Point-in-time user lookups against the member CDC stream.

The enrichment job looks up users at processing time, so its results depend on timing. This job instead treats
``changed_at`` and ``received_at`` as a single timeline, and converges to the same results regardless of input
order, batch boundaries or delays. Timestamps on that timeline are epoch microseconds.
"""

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from clickloom import schemas
from clickloom.dimensions.arrival import (
    MEMBER_COLUMNS,
    NO_RETRY,
    RetryPolicy,
    lookup_members_at_arrival,
)
from clickloom.dimensions.history import MemberHistory
from clickloom.dimensions.members import snapshot_to_log_entries
from clickloom.functions.clock import arrival_day, epoch_micros, utc_timestamp_literal
from clickloom.operators.lookup import null_safe_semi_join
from clickloom.operators.sizing import sized
from clickloom.runtime import materialize_with_metrics, new_work_dir
from clickloom.sources.tables import Inputs, TableSource, read_table
from clickloom.sources.topics import Topic, read_event_stream, read_member_change_stream
from clickloom.storage.tables import AppendTable, KeyedTable, TableWrite
from clickloom.streaming.batches import (
    CONTINUOUS,
    DRAIN,
    CommitLog,
    JobState,
    TriggerConfig,
    start_batch_handler,
    with_heartbeat,
)

LOOKUP_REQUEST = {**schemas.ARRIVAL, "username": "string"}
LOOKUP_RESULT = {
    **LOOKUP_REQUEST,
    **schemas.select_fields(schemas.WIDE_EVENT, MEMBER_COLUMNS),
    "retries": "int",
}

_BEGINNING, _END = -(2**62), 2**62

# Approximate on-disk size of one member log entry.
_ENTRY_BYTES = 64


class LookupResults:
    """An append-only table of initial lookup results, plus a small table of corrections caused by late changes."""

    def __init__(self, spark: SparkSession, path: str):
        self.first = AppendTable(
            spark,
            f"{path}/first",
            {**LOOKUP_RESULT, **schemas.ARRIVAL_DAY},
            "received_day",
        )
        self.corrected = KeyedTable(
            spark,
            f"{path}/corrected",
            LOOKUP_RESULT,
            list(schemas.ARRIVAL),
            "received_at",
        )

    def read(self, since: datetime | None = None) -> DataFrame:
        """Return the current result per event, optionally only for events received at or after ``since``."""
        initial = self.first.read()
        corrected = self.corrected.read()
        if since:
            is_recent = col("received_at") >= utc_timestamp_literal(since)
            initial = initial.where(is_recent & (col("received_day") >= since.date()))
            corrected = corrected.where(is_recent)
        return (
            initial.select(*LOOKUP_RESULT)
            .join(corrected, "msg_id", "left_anti")
            .union(corrected)
        )


def start_user_lookup(
    spark: SparkSession,
    events: str,
    snapshot: TableSource,
    changes: Topic,
    target: str,
    checkpoint: str,
    *,
    retry: RetryPolicy = NO_RETRY,
    quiet_seconds: float = 30,
    pace: TriggerConfig = CONTINUOUS,
    clock: Callable[[], float] = time.time,
) -> StreamingQuery:
    """Write each event's member, as of its arrival or its first successful retry, to ``target``.

    An event is buffered in the checkpoint directory until the CDC stream has passed its final lookup time, or has
    been idle for ``quiet_seconds``. This only controls when the result is emitted: if an earlier change arrives
    late, the affected results are corrected. Events and changes may therefore arrive in any order.
    """
    history = MemberHistory(spark, f"{checkpoint}/members")

    def load_snapshot(_: JobState) -> list[TableWrite]:
        return history.recording(
            sized(
                snapshot_to_log_entries(read_table(spark, snapshot, schemas.MEMBER))
            ).rows
        )

    CommitLog(spark, checkpoint).commit_once("snapshot", load_snapshot)
    handler = _UserLookupHandler(
        history=history,
        waiting=KeyedTable(spark, f"{checkpoint}/waiting", LOOKUP_RESULT, ["msg_id"]),
        answers=LookupResults(spark, target),
        retry=retry,
        quiet_seconds=quiet_seconds,
        clock=clock,
    )
    stream = read_event_stream(spark, events, pace.batch_bytes).select(*LOOKUP_REQUEST)
    stream = stream.unionByName(
        read_member_change_stream(spark, changes, pace.batch_bytes),
        allowMissingColumns=True,
    )
    return start_batch_handler(with_heartbeat(stream), handler, checkpoint, pace)


def drain_user_lookup(
    spark: SparkSession, start_drain: Callable[..., StreamingQuery], checkpoint: str
) -> None:
    """Run the lookup job in drain mode, then flush the buffered events since no more changes are expected."""
    start_drain().awaitTermination()
    while CommitLog(spark, checkpoint).memo.get("next_due") is not None:
        start_drain(quiet_seconds=0).awaitTermination()


class _BatchStats(NamedTuple):
    """A batch's event count and the timestamps of its earliest and latest changes."""

    events: int
    first_change: int | None
    last_change: int | None


@dataclass(frozen=True)
class _UserLookupHandler:
    """Process a micro-batch in which rows with an ``op`` are member changes and all other rows are events.

    The job state holds ``next_due`` (earliest pending lookup time) and ``last_look`` (latest emitted lookup time).
    """

    history: MemberHistory
    waiting: KeyedTable
    answers: LookupResults
    retry: RetryPolicy
    quiet_seconds: float
    clock: Callable[[], float]

    def __call__(self, batch: DataFrame, memo: JobState) -> list[TableWrite]:
        changes, stats = _extract_changes_with_stats(batch)
        watermark = self._changes_passed(stats, memo)
        next_due = memo.get("next_due")
        writes = []
        if stats.first_change is not None:
            writes += self.history.recording(changes)
            if stats.first_change <= memo.get("last_look", _BEGINNING):
                writes += self._correct(changes, stats.first_change, memo)

        if stats.events or (next_due is not None and stats.first_change is not None):
            requests = (
                batch.where("op IS NULL")
                .select(*LOOKUP_REQUEST)
                .union(self.waiting.read().select(*LOOKUP_REQUEST))
            )
            writes += self._release(
                self._answer(requests, stats.events, changes), watermark, memo
            )
        elif next_due is not None and next_due < watermark:
            writes += self._release(self.waiting.read(), watermark, memo)
        return writes

    def _changes_passed(self, stats: _BatchStats, memo: JobState) -> int:
        """Advance and return the CDC watermark, the timestamp before which no more changes are expected."""
        memo.setdefault("change_seen_at", self.clock())
        if stats.last_change is not None:
            memo.update(
                passed=max(stats.last_change, memo.get("passed", _BEGINNING)),
                change_seen_at=self.clock(),
            )
        elif self.clock() - memo["change_seen_at"] >= self.quiet_seconds:
            return _END
        return memo.get("passed", _BEGINNING)

    def _answer(
        self, requests: DataFrame, request_count: int, changes: DataFrame
    ) -> DataFrame:
        """Look up members, pruning the log by username when there are fewer requests than estimated log entries."""
        if request_count * _ENTRY_BYTES < self.history.size_bytes:
            member_log = self.history.of_usernames(
                sized(requests.select("username").distinct()), changes
            )
        else:
            member_log = self.history.read(changes)
        return lookup_members_at_arrival(requests, member_log, self.retry)

    def _release(
        self, results: DataFrame, watermark: int, memo: JobState
    ) -> list[TableWrite]:
        """Emit the results whose final lookup time is before the watermark, and buffer the rest."""
        lookup_time = self._deciding_look()
        is_due = lookup_time < watermark
        results, metrics = materialize_with_metrics(
            results,
            next_due=F.min(when(~is_due, lookup_time)),
            last=F.max(when(is_due, lookup_time)),
        )
        writes = []
        if metrics["next_due"] is not None or memo.get("next_due") is not None:
            writes.append(self.waiting.replacing(results.where(~is_due)))
        memo["next_due"] = metrics["next_due"]
        if metrics["last"] is not None:
            memo["last_look"] = max(metrics["last"], memo.get("last_look", _BEGINNING))
            writes.append(
                self.answers.first.appending(
                    results.where(is_due).withColumn("received_day", arrival_day())
                )
            )
        return writes

    def _correct(
        self, changes: DataFrame, first_change: int, memo: JobState
    ) -> list[TableWrite]:
        """Recompute emitted results that looked up a changed member's usernames at or after the earliest change."""
        entries = self.history.of_members(changes, changes)
        usernames = sized(entries.where("username <> ''").select("username").distinct())
        earliest_arrival = datetime(1970, 1, 1) + timedelta(
            microseconds=first_change - self.retry.patience_micros
        )
        candidates = self.answers.read(earliest_arrival).where(
            self._deciding_look() >= first_change
        )
        affected = sized(
            null_safe_semi_join(
                candidates, usernames, ["username"], unique_by=["msg_id"]
            )
        )
        if not affected.count:
            return []
        recomputed = self._answer(affected.rows, affected.count, changes).select(
            *LOOKUP_RESULT
        )
        corrections = sized(
            recomputed.subtract(affected.rows), last=F.max(self._deciding_look())
        )
        if not corrections.count:
            return []
        memo["last_look"] = max(corrections.measures["last"], memo["last_look"])
        return [self.answers.corrected.upserting(corrections.rows)]

    def _deciding_look(self) -> Column:
        return (
            epoch_micros("received_at")
            + col("retries").cast("bigint") * self.retry.delay_micros
        )


def _extract_changes_with_stats(batch: DataFrame) -> tuple[DataFrame, _BatchStats]:
    """Extract the batch's member changes and collect batch statistics in the same pass."""
    observation = Observation()
    change_time = epoch_micros("changed_at")
    time_bounds = F.min(change_time).alias("first_change"), F.max(change_time).alias(
        "last_change"
    )
    observed_batch = batch.observe(
        observation, count("msg_id").alias("events"), *time_bounds
    )
    changes = sized(
        observed_batch.where("op IS NOT NULL").select(*schemas.MEMBER_CHANGE)
    )
    return changes.rows, _BatchStats(**observation.get)


def user_lookup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the member who held its username at arrival time."""
    return user_lookup_retry_stream(spark, data_dir, retries=0).drop("retries")


def user_lookup_retry_stream(
    spark: SparkSession, data_dir: str, retries: int = 3, delay_seconds: float = 5
) -> DataFrame:
    """Return each event with the member matched on arrival or on a retry, and the retry count."""
    inputs = Inputs(spark, data_dir)
    work_dir = new_work_dir(spark, "user-lookup")
    target = f"{work_dir}/answers"
    checkpoint = f"{work_dir}/checkpoint"
    retry = RetryPolicy(retries, delay_seconds)
    sources = map(inputs.path, ("mall_events", "members", "member_changes"))
    start_drain = partial(
        start_user_lookup, spark, *sources, target, checkpoint, retry=retry, pace=DRAIN
    )
    drain_user_lookup(spark, start_drain, checkpoint)
    return LookupResults(spark, target).read().drop("received_at")
