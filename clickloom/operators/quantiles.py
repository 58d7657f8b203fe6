"""Exact histogram-based quantiles for values with a bounded range."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when


def ranked_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and value, with its ``count``.

    ``last_rank`` is the cumulative count of non-null values up to and including this one, and ``ranked``
    is the group's total non-null count. Window size is bounded by the value range, not the row count.
    """
    group_window = Window.partitionBy(*group_cols)
    valid_count = F.sum(when(isnull(value_col), 0).otherwise(col("count")))
    cum_window = group_window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    histogram = df.groupBy(*group_cols, value_col).count()
    return histogram.withColumns(
        {
            "last_rank": valid_count.over(cum_window),
            "ranked": valid_count.over(group_window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile of a ranked histogram."""
    return F.min(
        when(col("last_rank") * 100 >= col("ranked") * percent, col(value_col))
    )


def median(value_col: str) -> Column:
    """Return an aggregate expression for a ranked histogram's median, averaging the middle two for even counts."""
    upper_median = F.min(when(col("last_rank") * 2 > col("ranked"), col(value_col)))
    return (percentile(value_col, 50) + upper_median) / 2
