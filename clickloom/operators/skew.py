"""Data skew handling: detect hot keys that are too large for one task and compute their split points."""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

# Session config: the minimum number of rows for a slice to justify its own task.
MIN_SLICE_ROWS_SETTING = "spark.clickloom.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 8192

MAX_SLICES = 32_768
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 8


def min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def task_count(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns. Colliding keys are just split together, which does not affect results."""
    return xxhash64(*keys) if keys else lit(0).cast("bigint")


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of ``rows``, detected lazily in one pass over the key and ``order`` columns."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    def position(self) -> Column:
        """Return the sort key that compares a row with the split points: key hash, then order columns."""
        return struct(key_hash(self.keys).alias("key_hash"), *self.order)

    @cached_property
    def cuts(self) -> list[dict[str, Any]]:
        """Ascending split points that divide every hot key into slices, each a fraction of one task's workload.

        A key is split wherever it spans two adjacent slices of a sorted sample. Other keys are not split,
        and there are at most ``MAX_SLICES`` split points regardless of data size.
        """
        min_rows = min_slice_rows(self.rows.sparkSession)
        stride = expr(
            f"int(greatest({SAMPLES_PER_SLICE}, ceil({min_rows}L * size(sample) / total)))"
        )
        split_points = expr(
            """filter(sample, (position, place) -> place % stride = 0
                      AND get(sample, place - stride).key_hash = get(sample, place + stride).key_hash)"""
        )
        [(splits_json,)] = (
            self._sample(min_rows)
            .withColumn("stride", stride)
            .select(to_json(split_points))
            .collect()
        )
        return json.loads(splits_json)

    @property
    def pieces(self) -> dict[int, int]:
        """The number of slices per hot key, indexed by key hash."""
        return {
            hash_value: count + 1
            for hash_value, count in Counter(
                split["key_hash"] for split in self.cuts
            ).items()
        }

    def _sample(self, min_rows: int) -> DataFrame:
        """Return one row with a sorted uniform ``sample`` of positions and the estimated ``total`` row count.

        The sample size is fixed: rows are hashed into buckets, and each bucket keeps the row with the lowest hash.
        The sample only affects partitioning. Sampling uses a hash filter, which Spark can push down below joins.
        """
        num_buckets = (
            min(SLICES_PER_TASK * task_count(self.rows.sparkSession), MAX_SLICES)
            * SAMPLES_PER_SLICE
        )
        downsample_factor = max(1, min_rows // SAMPLES_PER_SLICE**2)
        position_hash = xxhash64("position")
        return (
            self.rows.where(F.hash(*self.keys, *self.order) % downsample_factor == 0)
            .select(self.position().alias("position"))
            .groupBy(pmod(position_hash, num_buckets))
            .agg(
                min_by("position", position_hash).alias("position"),
                F.count("*").alias("drawn"),
            )
            .agg(
                sort_array(collect_list("position")).alias("sample"),
                (F.sum("drawn") * downsample_factor).alias("total"),
            )
        )


def repartition_if_underparallelized(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition newly read input across all cores if its partitions would use at most half of them.

    Useful before expensive per-row work, since highly compressed input produces few file splits. Large
    inputs already have enough partitions and are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, partition_column)
        if 2 * df.rdd.getNumPartitions() <= num_cores
        else df
    )
