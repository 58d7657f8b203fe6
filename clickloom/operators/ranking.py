"""Top-N rows per key.

Spark also applies a ``row_number`` limit before the shuffle (``WindowGroupLimit``), so even a skewed key
with a third of all rows shuffles at most N rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank: str,
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, with a 1-based row number in the column ``rank``."""
    ranked = df.withColumn(
        rank, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col(rank) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")
