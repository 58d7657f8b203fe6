"""Decode the raw topic, enrich its events with the stored dimensions and write them to any number of outputs.

Each batch joins against the dimensions as of processing time. Rows already written are never updated.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from clickloom import schemas
from clickloom.dimensions.arrival import DEFAULT_RETRY, QUICK_RETRY, RetryPolicy
from clickloom.dimensions.stored import (
    DimensionPaths,
    StoredDimensions,
    store_dimensions,
)
from clickloom.functions.clock import arrival_day
from clickloom.operators.skew import repartition_if_underparallelized
from clickloom.runtime import checkpointed, materialize_with_metrics, new_work_dir
from clickloom.sinks.outputs import Output, WideParquetOutput, build_output_writes
from clickloom.sources.messages import (
    select_valid_events,
    decode,
    select_malformed_messages,
)
from clickloom.sources.tables import Inputs
from clickloom.sources.topics import StartPosition, Topic, read_message_stream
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

# An event awaiting a user lookup retry, with the times of its first and next attempts in epoch microseconds.
PENDING_EVENT = {**schemas.EVENT, "first_look": "bigint", "next_look": "bigint"}


def quarantine_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(
        spark,
        path,
        {**schemas.QUARANTINE, **schemas.ARRIVAL_DAY},
        day_column="received_day",
    )


def start_enrichment(
    spark: SparkSession,
    source: Topic,
    dimensions: DimensionPaths | StoredDimensions,
    outputs: Sequence[Output],
    quarantine: str,
    checkpoint: str,
    *,
    log: str | None = None,
    start: StartPosition = "latest",
    strict: bool = False,
    retry: RetryPolicy = DEFAULT_RETRY,
    pace: TriggerConfig = CONTINUOUS,
    clock: Callable[[], float] = time.time,
) -> StreamingQuery:
    """Decode the raw JSON messages from ``source``, enrich them and write them to the outputs.

    Malformed messages go to the ``quarantine`` table, or fail the job in ``strict`` mode. An event whose
    username is missing from the dimension is buffered without blocking other events, and retried on the wall
    ``clock`` according to ``retry``. Once retries are exhausted, it is written without member attributes.

    If ``log`` is set, decoded events are also appended on arrival to a typed event log for downstream jobs.
    Runs that share a ``StoredDimensions`` instance avoid a full reload of unchanged dimensions.
    """
    handler = _EnrichmentHandler(
        dimensions=(
            dimensions
            if isinstance(dimensions, StoredDimensions)
            else StoredDimensions(spark, dimensions)
        ),
        outputs=outputs,
        quarantine=quarantine_table(spark, quarantine),
        log=AppendTable(spark, log, schemas.EVENT_LOG) if log else None,
        waiting=KeyedTable(spark, f"{checkpoint}/waiting", PENDING_EVENT, ["msg_id"]),
        strict=strict,
        retry=retry,
        clock=clock,
    )
    messages_df = read_message_stream(
        spark, source, checkpoint, start, pace.batch_bytes
    )
    return start_batch_handler(with_heartbeat(messages_df), handler, checkpoint, pace)


def drain_enrichment(
    spark: SparkSession, start_query: Callable[[], StreamingQuery], checkpoint: str
) -> None:
    """Run the enrichment job in drain mode, rerunning it whenever a retry is due until no events are pending."""
    while True:
        start_query().awaitTermination()
        next_retry_at = CommitLog(spark, checkpoint).memo.get("next_look")
        if next_retry_at is None:
            return
        time.sleep(max(0.0, next_retry_at / 1_000_000 - time.time()))


def is_idle(spark: SparkSession, checkpoint: str) -> bool:
    """Return True if the enrichment job's last batch was empty and no events are pending."""
    state = CommitLog(spark, checkpoint).memo
    return state.get("caught_up", False) and state.get("next_look") is None


@dataclass(frozen=True)
class _EnrichmentHandler:
    """Micro-batch handler for the enrichment job. The job state (``memo``) tracks when the next retry is due."""

    dimensions: StoredDimensions
    outputs: Sequence[Output]
    quarantine: AppendTable
    log: AppendTable | None
    waiting: KeyedTable
    strict: bool
    retry: RetryPolicy
    clock: Callable[[], float]

    def __call__(self, messages: DataFrame, memo: JobState) -> list[TableWrite]:
        memo["caught_up"] = messages.isEmpty()
        next_retry_at = memo.get("next_look")
        if memo["caught_up"]:
            is_retry_due = next_retry_at is not None and next_retry_at <= self._now()
            return (
                self._look_up(self.waiting.read(), memo, new_events=0)
                if is_retry_due
                else []
            )

        metrics = {"malformed": count("reason"), "events": count_if(isnull("reason"))}
        decoded_df, counts = materialize_with_metrics(
            decode(repartition_if_underparallelized(messages, "msg_id"), self.strict),
            **metrics,
        )
        malformed_df = select_malformed_messages(decoded_df).withColumn(
            "received_day", arrival_day()
        )
        writes = (
            [self.quarantine.appending(malformed_df)] if counts["malformed"] else []
        )
        events_df = select_valid_events(decoded_df)
        if self.log:
            writes.append(
                self.log.appending(
                    events_df.withColumnsRenamed(schemas.EVENT_LOG_NAMES).hint(
                        "rebalance"
                    )
                )
            )
        if not self.retry.times and next_retry_at is None:
            enriched_df = self.dimensions.widen(
                events_df, for_reuse=len(self.outputs) > 1, new_events=counts["events"]
            )
            return writes + build_output_writes(enriched_df, self.outputs)
        combined_df = events_df.unionByName(
            self.waiting.read(), allowMissingColumns=True
        )
        return writes + self._look_up(combined_df, memo, counts["events"])

    def _look_up(
        self, events_df: DataFrame, memo: JobState, new_events: int
    ) -> list[TableWrite]:
        """Enrich the events and build writes that emit the completed ones and buffer the rest for retry."""
        now = lit(self._now()).cast("bigint")
        enriched_df = (
            self.dimensions.widen(events_df, for_reuse=True, new_events=new_events)
            .withColumn("first_look", coalesce("first_look", now))
            .withColumn("next_look", self._next_look(now))
        )
        # Checkpoint only the few pending events. The outputs re-evaluate the lookups, which are cheap or materialized.
        observation = Observation()
        metrics = count_if(isnull("next_look")).alias("finished"), F.min(
            "next_look"
        ).alias("next_look")
        pending_df = checkpointed(
            enriched_df.select(*PENDING_EVENT)
            .observe(observation, *metrics)
            .where("next_look IS NOT NULL")
        )
        writes = (
            build_output_writes(enriched_df.where("next_look IS NULL"), self.outputs)
            if observation.get["finished"]
            else []
        )
        if (
            observation.get["next_look"] is not None
            or memo.get("next_look") is not None
        ):
            writes.append(self.waiting.replacing(pending_df))
        memo["next_look"] = observation.get["next_look"]
        return writes

    def _next_look(self, now: Column) -> Column:
        """Return each event's next retry time, or null if it is ready to be emitted.

        Retries are scheduled at fixed intervals from the first attempt, so a slow batch doesn't extend the total wait.
        """
        elapsed = now - col("first_look")
        delay = self.retry.delay_micros
        should_retry = (
            isnull("user_id")
            & (col("username") != "")
            & (elapsed < self.retry.patience_micros)
        )
        return when(col("next_look") > now, col("next_look")).when(
            should_retry, now + delay - elapsed % delay
        )

    def _now(self) -> int:
        return round(self.clock() * 1_000_000)


def event_enrich_job(
    spark: SparkSession, data_dir: str, retry: RetryPolicy = QUICK_RETRY
) -> DataFrame:
    """Run the enrichment job over the raw topic until no events are pending, and return the wide events."""
    inputs = Inputs(spark, data_dir)
    work_dir = new_work_dir(spark, "enrichment")
    output = WideParquetOutput(f"{work_dir}/wide")
    checkpoint = f"{work_dir}/checkpoint"
    dimensions = StoredDimensions(spark, store_dimensions(inputs, work_dir))
    job_args = (
        inputs.path("event_messages"),
        dimensions,
        [output],
        f"{work_dir}/quarantine",
        checkpoint,
    )
    start_query = partial(
        start_enrichment, spark, *job_args, start="earliest", retry=retry, pace=DRAIN
    )
    drain_enrichment(spark, start_query, checkpoint)
    return output.read(spark)
