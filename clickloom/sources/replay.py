"""Replay an archive into a directory topic in its original arrival order."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickloom.functions.clock import utc_timestamp_literal
from clickloom.storage.tables import AppendTable, commit


def replay(
    archive_df: DataFrame, topic: str, cutoffs: Sequence[datetime]
) -> Iterator[None]:
    """Publish the rows received before each cutoff, then the remainder, yielding after each batch.

    Each row is published once, unchanged, and each batch is committed atomically. Batches are range-partitioned
    into evenly sized files regardless of the archive's layout, since files determine a reader's task distribution.
    """
    table = AppendTable(archive_df.sparkSession, topic, dict(archive_df.dtypes))
    for start_time, end_time in pairwise([None, *cutoffs, None]):
        batch_df = archive_df
        if start_time:
            batch_df = batch_df.where(
                col("received_at") >= utc_timestamp_literal(start_time)
            )
        if end_time:
            batch_df = batch_df.where(
                col("received_at") < utc_timestamp_literal(end_time)
            )
        commit(table.appending(batch_df.repartitionByRange("received_at", "msg_id")))
        yield
