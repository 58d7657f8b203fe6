"""Predicates for data skipping and partition pruning on sorted or partitioned Parquet tables."""

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, lit

from clickloom.functions.clock import DAY_MS, floor_to
from clickloom.operators.sizing import Sized

# Keep pages small, since a point lookup reads the entire page containing its key.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}

_MAX_VALUES = 500
_MAX_RANGES = 64

# Parquet checks IN lists up to this size value by value, and longer lists only by their min and max.
_MAX_IN_LIST_SIZE = 10


def build_pruning_filter(lookup_keys: Sized, column: str) -> Column:
    """Build a predicate matching at least the lookup keys: IN lists for small sets, a min/max range for large ones."""
    values_df, use_range = (
        lookup_keys.rows.select(column),
        lookup_keys.count > _MAX_VALUES,
    )
    if use_range:
        values_df = values_df.agg(explode(array(F.min(column), F.max(column))))
    values = sorted({value for (value,) in values_df.collect()} - {None})
    if not all(map(_is_exact_literal, values)):
        return lit(True)
    if use_range and values:
        return isnull(column) | col(column).between(values[0], values[-1])
    in_lists = (
        values[start : start + _MAX_IN_LIST_SIZE]
        for start in range(0, len(values), _MAX_IN_LIST_SIZE)
    )
    return reduce(operator.or_, map(col(column).isin, in_lists), isnull(column))


def build_time_range_filter(
    batch_df: DataFrame, start: str, end: str, margin: int = 0
) -> Column:
    """Build a predicate matching at least the stored rows within ``margin`` of any row in the batch.

    Each row spans ``start`` to ``end``, in epoch milliseconds. The predicate has one range per day in the
    batch, which lets Parquet skip the rest of the history. If the batch covers too many distinct days,
    it matches all rows. IDs that increase over time can be used in place of milliseconds.
    """
    daily_bounds = (
        batch_df.groupBy(floor_to(start, DAY_MS))
        .agg(F.min(start), F.max(end))
        .take(_MAX_RANGES + 1)
    )
    if len(daily_bounds) > _MAX_RANGES:
        return lit(True)
    predicates = (
        (col(end) >= low - margin) & (col(start) <= high + margin)
        for _, low, high in daily_bounds
    )
    return reduce(operator.or_, predicates, lit(False))


def collect_distinct_dates(df: DataFrame, column: str) -> list[date | None]:
    """Collect a column's distinct dates to the driver. Dates have low cardinality, so the result stays small."""
    return [day for (day,) in df.select(column).distinct().collect()]


def on_days(column: str, days: Sequence[date | None]) -> Column:
    """Build a predicate matching the given dates, including nulls if ``days`` contains None."""
    return col(column).isin([day for day in days if day]) | (
        isnull(column) & lit(None in days)
    )


def _is_exact_literal(value: object) -> bool:
    """Check whether a value round-trips through Python unchanged. Timestamps and invalid UTF-8 do not."""
    return (
        "\ufffd" not in value if isinstance(value, str) else type(value) in (int, date)
    )
