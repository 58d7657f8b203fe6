"""Run a handler on every micro-batch and commit its writes to multiple tables exactly once.

Writes are first staged in hidden directories. Creating the batch's record in the checkpoint directory is
the commit point; only then are the writes published. A batch replayed after a restart either has no
commit record, so nothing was published, or has one and only needs to finish publishing. This keeps the
outputs consistent even if a dimension or the clock has changed between the two attempts.
"""

import logging
import time
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickloom.storage.files import Files
from clickloom.storage.tables import StagedVersion, Table, TableWrite, stage

_log = logging.getLogger(__name__)

# Small JSON-serializable state carried between batches and committed together with each batch's writes.
JobState = dict[str, Any]

BatchHandler = Callable[[DataFrame, JobState], list[TableWrite]]

# A restart replays only the last batch. A few extra commit records are retained for concurrent readers.
_RETAINED_COMMITS = 10

_POLL_SECONDS = 0.2


@dataclass(frozen=True)
class TriggerConfig:
    """A streaming job's trigger settings and approximate input size limit per micro-batch.

    With ``drain``, the job processes all available input and then stops.
    """

    interval_seconds: float = 5
    drain: bool = False
    batch_bytes: int | None = 256 * 1024**3

    def writer(self, stream_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{checkpoint}/stream"
        )
        if self.drain:
            return writer.trigger(availableNow=True)
        return writer.trigger(
            processingTime=f"{round(self.interval_seconds * 1000)} milliseconds"
        )


CONTINUOUS = TriggerConfig()
DRAIN = TriggerConfig(drain=True)


class CommitLog:
    """A log of committed batches, stored in the checkpoint directory. ``memo`` holds the latest job state."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._spark = spark
        self._folder = f"{checkpoint}/batches"
        self._files = Files(spark, checkpoint)
        self._tables: dict[str, Table] = {}
        record_paths = self._files.glob(self._folder, "[0-9]*.json")
        self._numbers = deque(
            sorted(
                int(path.rsplit("/", 1)[1].removesuffix(".json"))
                for path in record_paths
            )
        )
        self.memo: JobState = (
            self._files.read_json(self._path(self._numbers[-1]))["memo"]
            if record_paths
            else {}
        )

    def commit_once(
        self, commit_id: int | str, build_writes: Callable[[JobState], list[TableWrite]]
    ) -> None:
        """Build and commit writes idempotently under ``commit_id``. No record is written if nothing changes."""
        path = self._path(commit_id)
        start_time = time.monotonic()
        if not self._files.exists(path):
            state = dict(self.memo)
            writes = build_writes(state)
            if not writes and state == self.memo:
                return
            self._files.create_json(
                path, {"staged": stage(self._spark, writes), "memo": state}
            )
        record = self._files.read_json(path)
        for staged in map(StagedVersion._make, record["staged"]):
            if staged.table not in self._tables:
                self._tables[staged.table] = Table(self._spark, staged.table, schema={})
            staged.publish(self._tables[staged.table])
        self.memo = record["memo"]
        _log.info(
            "Committed %s to %d tables in %.1f s",
            path,
            len(record["staged"]),
            time.monotonic() - start_time,
        )
        if isinstance(commit_id, int) and commit_id not in self._numbers:
            self._numbers.append(commit_id)
            while len(self._numbers) > _RETAINED_COMMITS:
                self._files.discard(self._path(self._numbers.popleft()))

    def commit_next(self, build_writes: Callable[[JobState], list[TableWrite]]) -> None:
        """Finish publishing the last commit in case it was interrupted, then commit new writes under the next ID."""
        if self._numbers:
            self.commit_once(self._numbers[-1], build_writes)
        self.commit_once(self._numbers[-1] + 1 if self._numbers else 0, build_writes)

    def superseded(self) -> list[str]:
        """Return the paths of expired commit records left by earlier runs. Each run deletes its own as it goes."""
        return [
            self._path(commit_id)
            for commit_id in list(self._numbers)[:-_RETAINED_COMMITS]
        ]

    def _path(self, commit_id: int | str) -> str:
        return f"{self._folder}/{commit_id}.json"


def start_batch_handler(
    stream_df: DataFrame, handler: BatchHandler, checkpoint: str, pace: TriggerConfig
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and the job state, and commits the returned writes."""
    commit_log = CommitLog(stream_df.sparkSession, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_log.commit_once(batch_id, lambda state: handler(batch_df, state))

    return pace.writer(stream_df, checkpoint).foreachBatch(process_batch).start()


def with_heartbeat(stream_df: DataFrame) -> DataFrame:
    """Force a micro-batch on every trigger, adding no rows, so pending events are processed without new input."""
    heartbeat_df = (
        stream_df.sparkSession.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return stream_df.unionByName(
        heartbeat_df.where("value < 0").select(), allowMissingColumns=True
    )


@contextmanager
def running(*starts: Callable[[], StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Start the queries in order and stop them when the context exits."""
    with ExitStack() as stack:
        queries = []
        for start_query in starts:
            queries.append(start_query())
            stack.callback(stop_between_batches, queries[-1])
        yield queries


def await_any(
    queries: Sequence[StreamingQuery], is_done: Callable[[], bool] = lambda: False
) -> bool:
    """Block until ``is_done`` holds (returns True) or any query terminates (returns False). Query failures propagate."""
    while not any(query.awaitTermination(_POLL_SECONDS) for query in queries):
        if is_done():
            return True
    return False


def stop_between_batches(query: StreamingQuery, patience_seconds: float = 30) -> None:
    """Stop a query gracefully, waiting up to ``patience_seconds`` for the active batch to avoid a replay on restart."""
    deadline = time.monotonic() + patience_seconds
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and time.monotonic() < deadline
    ):
        time.sleep(0.01)
    query.stop()
