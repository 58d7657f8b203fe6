"""Measure DataFrames before broadcasting them, since Spark's size estimates for joins and aggregates are unreliable."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import cache
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from clickloom.operators.skew import min_slice_rows
from clickloom.runtime import checkpointed, materialize_with_metrics

# Session config: the maximum uncompressed size to broadcast.
BROADCAST_BYTES_SETTING = "spark.clickloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024

# A single task can process this many minimum-size slices in the time it takes to schedule a shuffle.
_MAX_COALESCED_PARTITIONS = 8

# Above this many files, the overhead of opening them would dominate a single task.
_FILE_COUNT_THRESHOLD = 64


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, or a negative value if broadcasts are disabled for the session."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(
        spark.conf.get(
            BROADCAST_BYTES_SETTING, str(_default_broadcast_bytes(spark.sparkContext))
        )
    )


@cache
def _default_broadcast_bytes(context: SparkContext) -> int:
    """Cap the default by heap size: the driver builds broadcasts concurrently, each using a multiple of its size."""
    return min(
        DEFAULT_BROADCAST_BYTES,
        context._jvm.java.lang.Runtime.getRuntime().maxMemory() // 16,
    )


@dataclass(frozen=True)
class Sized:
    """A DataFrame with upper bounds on its row count and uncompressed size, plus any extra metrics in ``measures``."""

    rows: DataFrame
    count: int
    size_bytes: int
    measures: Mapping[str, Any]

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= broadcast_limit(self.rows.sparkSession)

    @property
    def is_few(self) -> bool:
        """True if the row count is too low to be worth splitting across tasks."""
        return self.count <= _MAX_COALESCED_PARTITIONS * min_slice_rows(
            self.rows.sparkSession
        )

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame with a hint for the cheapest join strategy its size allows.

        Uses a broadcast join if all of it fits, a shuffle hash join if each partition fits, else a sort-merge join.
        """
        spark = self.rows.sparkSession
        if self.is_small:
            return broadcast(self.rows)
        partition_bytes = self.size_bytes / int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        return self.rows.hint(
            "shuffle_hash" if partition_bytes <= broadcast_limit(spark) else "merge"
        )

    def select(self, *columns: Column | str) -> "Sized":
        """Select or rename columns, keeping the size bounds."""
        return self.with_rows(self.rows.select(*columns))

    def with_rows(self, rows: DataFrame) -> "Sized":
        """Reuse these size bounds for a derived DataFrame, which must be no larger than this one."""
        return replace(self, rows=rows)


def sized(
    rows: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = checkpointed,
    **measures: Column,
) -> Sized:
    """Compute ``rows`` into the shared folder and measure them in the same pass.

    Rows that prove to be few and small are read as one partition, which needs no shuffle to be grouped or sorted.
    """
    row_size_sql = " + ".join(
        [
            "16L",
            *(
                _byte_size_sql(f"`{field.name}`", field.dataType)
                for field in rows.schema
            ),
        ]
    )
    df, metrics = materialize_with_metrics(
        rows,
        keep,
        row_count=F.count("*"),
        size_bytes=F.sum(expr(row_size_sql)),
        **measures,
    )
    result = Sized(
        df, metrics.pop("row_count"), metrics.pop("size_bytes") or 0, metrics
    )
    fits_one_task = (
        result.is_few
        and result.is_small
        and df.rdd.getNumPartitions() <= _FILE_COUNT_THRESHOLD
    )
    return result.with_rows(df.coalesce(1)) if fits_one_task else result


def _byte_size_sql(column: str, data_type: DataType) -> str:
    """Build a SQL expression for the size in bytes of a value in a Spark row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({column}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _byte_size_sql(f"{column}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        merge_sql = (
            f"(total, item) -> total + {_byte_size_sql('item', data_type.elementType)}"
        )
        return f"24 + coalesce(aggregate({column}, 0L, {merge_sql}), 0)"
    if isinstance(data_type, MapType):
        keys_size_sql = _byte_size_sql(
            f"map_keys({column})", ArrayType(data_type.keyType)
        )
        return f"{keys_size_sql} + {_byte_size_sql(f'map_values({column})', ArrayType(data_type.valueType))}"
    return "8"
