"""Skew-tolerant window functions.

A standard window sorts all rows of a key in one task, which fails for hot keys such as a placeholder
session or a shared account. Here a hot key is split into contiguous slices that are windowed separately.
One summary row per slice then supplies the aggregates of the preceding or following slices.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    struct,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from clickloom.operators.lookup import null_safe_join
from clickloom.operators.sizing import Sized
from clickloom.operators.skew import HotKeys, key_hash


class Scan(ABC):
    """A running aggregate over the preceding or following rows of a key, excluding the current row."""

    looks_ahead = False

    def __init__(self, value: Column | str):
        self.value = col(value) if isinstance(value, str) else value

    @abstractmethod
    def fold(self, values: Column) -> Column:
        """Aggregate values ordered from farthest to nearest relative to the current row."""

    @abstractmethod
    def merge(self, within_slice: Column, other_slices: Column) -> Column:
        """Combine the partial aggregates from the current slice and the other slices."""

    def summary(self, sort_key: Column) -> Column:
        """Aggregate an entire slice without assuming that its rows are sorted."""
        return self.fold(self.value)

    def over(
        self, values: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(
            *(map(desc, order_by) if self.looks_ahead else order_by)
        )
        return self.fold(values).over(window.rowsBetween(Window.unboundedPreceding, -1))


class PreviousValue(Scan):
    """The last non-null value before the current row."""

    def fold(self, values: Column) -> Column:
        return last(values, ignorenulls=True)

    def merge(self, within_slice: Column, other_slices: Column) -> Column:
        return coalesce(within_slice, other_slices)

    def summary(self, sort_key: Column) -> Column:
        agg_fn = min_by if self.looks_ahead else max_by
        return agg_fn(self.value, when(self.value.isNotNull(), sort_key))


class NextValue(PreviousValue):
    """The first non-null value after the current row."""

    looks_ahead = True


class SumBefore(Scan):
    """The sum over the preceding rows, or 0 if there are none."""

    def fold(self, values: Column) -> Column:
        return F.sum(values)

    def merge(self, within_slice: Column, other_slices: Column) -> Column:
        return zeroifnull(within_slice) + zeroifnull(other_slices)


class CountBefore(SumBefore):
    """The number of preceding rows."""

    def __init__(self) -> None:
        super().__init__(lit(1))


class MaxBefore(Scan):
    """The maximum value over the preceding rows."""

    def fold(self, values: Column) -> Column:
        return F.max(values)

    def merge(self, within_slice: Column, other_slices: Column) -> Column:
        return greatest(within_slice, other_slices)


class MinAfter(Scan):
    """The minimum value over the following rows."""

    looks_ahead = True

    def fold(self, values: Column) -> Column:
        return F.min(values)

    def merge(self, within_slice: Column, other_slices: Column) -> Column:
        return least(within_slice, other_slices)


@dataclass(frozen=True)
class Ordered:
    """A DataFrame set up for scans by ``prepare_ordered_scan``. Successive scans share one shuffle."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    split_hashes: Sequence[int] = ()

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def where(self, condition: Column | str) -> "Ordered":
        """Filter the rows. Subsequent scans see only those that match."""
        return replace(self, sliced=self.sliced.where(condition))

    def scan(self, **scans: Scan) -> "Ordered":
        """Add one column per scan, named after its keyword argument."""
        partition_by = [*self.keys, "_slice"] if self.split_hashes else self.keys
        within_slice = {
            name: scan.over(scan.value, partition_by, self.order)
            for name, scan in scans.items()
        }
        df = self.sliced.withColumns(within_slice)
        other_slices = dict.fromkeys(scans, lit(None))
        if self.split_hashes:
            # At most two rows per split point, so this broadcast doesn't grow with the data.
            df = null_safe_join(
                df, broadcast(self._from_other_slices(scans)), partition_by, "left"
            )
            other_slices = {name: col(f"_others.{name}") for name in scans}
        merged = {
            name: scan.merge(col(name), other_slices[name])
            for name, scan in scans.items()
        }
        return replace(self, sliced=df.withColumns(merged).drop("_others"))

    def _from_other_slices(self, scans: dict[str, Scan]) -> DataFrame:
        """For each hot-key slice, aggregate the preceding or following slices into ``_others``, one field per scan."""
        sort_key = struct(*self.order)
        cross_slice_aggs = [
            scan.over(col(name), self.keys, ["_slice"]).alias(name)
            for name, scan in scans.items()
        ]
        return (
            self.sliced.where(key_hash(self.keys).isin(*self.split_hashes))
            .groupBy(*self.keys, "_slice")
            .agg(*(scan.summary(sort_key).alias(name) for name, scan in scans.items()))
            .select(*self.keys, "_slice", struct(*cross_slice_aggs).alias("_others"))
        )


def prepare_ordered_scan(
    df: DataFrame | Sized,
    keys: Sequence[str],
    order_by: Sequence[str],
    sample_from: DataFrame | None = None,
) -> Ordered:
    """Prepare a DataFrame for scans partitioned by ``keys``, or for global scans if ``keys`` is empty.

    The ``order_by`` columns sort ascending with nulls first and must uniquely identify rows within a key.
    Detecting hot keys takes one pass over the key and sort columns, unless the input is known to be
    small. Pass ``sample_from`` to run detection on a cheaper DataFrame with a similar distribution.
    """
    if isinstance(df, Sized):
        if df.is_few:
            return Ordered(df.rows, keys, order_by)
        df = df.rows
    hot_keys = HotKeys(df if sample_from is None else sample_from, keys, order_by)
    return Ordered(
        _with_slice(df, hot_keys) if hot_keys.cuts else df,
        keys,
        order_by,
        list(hot_keys.pieces),
    )


def _with_slice(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add ``_slice``, the number of split points at or before the row.

    Uses a binary search unrolled into one projection per step, so it stays within whole-stage codegen.
    """
    df = df.withColumns({"_position": hot_keys.position(), "_slice": lit(0)})
    split_points = from_json(
        lit(json.dumps(hot_keys.cuts)), ArrayType(df.schema["_position"].dataType)
    )
    position = col("_position")
    index = col("_slice")
    for bit in reversed(range(len(hot_keys.cuts).bit_length())):
        probe = index + (1 << bit)
        df = df.withColumn(
            "_slice",
            when(try_element_at(split_points, probe) <= position, probe).otherwise(
                index
            ),
        )
    return df.drop("_position")
