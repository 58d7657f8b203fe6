"""Counter tables that are updated incrementally by micro-batches."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickloom.operators.sizing import Sized, sized
from clickloom.storage.pruning import build_time_range_filter
from clickloom.storage.tables import DELETED, KeyedTable, TableWrite


def read_matching_rows(table: KeyedTable, batch: Sized) -> DataFrame:
    """Read the stored rows whose keys appear in the batch."""
    stored_df = table.read_keys(batch)
    if table.time_column and table.version:
        return stored_df.where(
            build_time_range_filter(batch.rows, table.time_column, table.time_column)
        )
    return stored_df


def increment_counts(table: KeyedTable, deltas_df: DataFrame) -> TableWrite:
    """Build an upsert that adds deltas, possibly negative, to each key's counts. Keys with all-zero counts are deleted."""
    count_columns = [name for name in table.schema if name not in table.keys]

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*table.keys).agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )

    totals_df = sum_by_key(deltas_df)
    if table.version:
        batch = sized(totals_df)
        totals_df = sum_by_key(batch.rows.unionByName(read_matching_rows(table, batch)))
    return table.upserting(
        totals_df.withColumn(
            DELETED, reduce(operator.and_, (col(name) == 0 for name in count_columns))
        )
    )
