"""The output interface for wide events, with basic Parquet and console implementations."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from clickloom.dimensions.widening import flatten_wide_events
from clickloom.schemas import FLAT_WIDE_EVENT
from clickloom.storage.tables import AppendTable, TableWrite


class Output(Protocol):
    def writes(self, wide_df: DataFrame) -> list[TableWrite]:
        """Return the table writes for a batch of wide events. The job commits them exactly once.

        Non-table outputs deliver the batch immediately, and deliver it again if the batch is retried.
        """


@dataclass(frozen=True)
class WideParquetOutput:
    """A Parquet table of wide events, with properties stored as a JSON string."""

    path: str

    def writes(self, wide_df: DataFrame) -> list[TableWrite]:
        return [
            AppendTable(wide_df.sparkSession, self.path, FLAT_WIDE_EVENT).appending(
                flatten_wide_events(wide_df)
            )
        ]

    def read(self, spark: SparkSession) -> DataFrame:
        return AppendTable(spark, self.path, FLAT_WIDE_EVENT).read()


@dataclass(frozen=True)
class ConsoleOutput:
    """Prints the first rows of each batch, for monitoring a running job."""

    rows: int = 20

    def writes(self, wide_df: DataFrame) -> list[TableWrite]:
        flatten_wide_events(wide_df).show(self.rows, truncate=False)
        return []


def build_output_writes(
    wide_df: DataFrame, outputs: Iterable[Output]
) -> list[TableWrite]:
    """Return the table writes from all outputs for a batch of wide events."""
    return [write for output in outputs for write in output.writes(wide_df)]
