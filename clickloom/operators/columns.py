"""Helpers to avoid re-evaluating expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_pushdown_barrier_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that downstream filters reuse instead of recomputing.

    Predicate pushdown inlines a projected column's expression into the filter. Spark can't push down
    a filter on generator output, so the expression is wrapped in a single-element ``explode``.
    """
    return df.withColumn(name, explode(array(expr)))
