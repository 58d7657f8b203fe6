"""Load the area hierarchy into the stored geo dimension, export it, and restate events after a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct

from clickloom import schemas
from clickloom.dimensions.areas import compare_geo_dimensions, build_geo_dimension
from clickloom.dimensions.widening import GEO, widen
from clickloom.functions.clock import arrival_day
from clickloom.operators.lookup import lookup
from clickloom.operators.sizing import sized
from clickloom.runtime import new_work_dir
from clickloom.sinks.cells import CELL_KEY, dimension_to_cells
from clickloom.sources.tables import Inputs, TableSource, read_table
from clickloom.storage.tables import (
    AppendTable,
    KeyedTable,
    commit,
    overwrite_table,
    overwrite_day_partitions,
)


def load_areas(
    spark: SparkSession, source: TableSource, target: str, initial: str | None = None
) -> KeyedTable:
    """Upsert an area table's geohash cells into the geo dimension at ``target``. Keys are never deleted.

    If the dimension doesn't exist yet, it is seeded from the Parquet table ``initial``, when given.
    """
    cells = build_geo_dimension(read_table(spark, source, schemas.AREA))
    table = GEO.table(spark, target)
    if initial and not table.version:
        commit(table.replacing(read_table(spark, initial, GEO.schema)))
    commit(table.upserting(cells))
    return table


def export_cells(dimension: DataFrame, target: str) -> KeyedTable:
    """Write the geo dimension as binary cells, in sorted files that are range-partitioned by key."""
    return overwrite_table(dimension_to_cells(dimension, "geohash"), target, CELL_KEY)


def export_areas(spark: SparkSession, areas: str, target: str) -> KeyedTable:
    """Export the geo dimension stored at ``areas`` as binary cells for a wide-column store."""
    return export_cells(GEO.table(spark, areas).read(), target)


def restate_areas(
    events: AppendTable, old_dimension: DataFrame, new_dimension: DataFrame
) -> None:
    """Update the GPS area names of stored events whose geohash cell was added or changed by a load.

    ``events`` must have ``msg_id``, ``geo_key``, the GPS columns and ``restated``. Only day partitions with an
    affected row are rewritten.
    """
    new_names = struct(
        *(col(f"new_{field}").alias(column) for column, field in GEO.columns.items())
    )
    corrections = sized(
        compare_geo_dimensions(old_dimension, new_dimension)
        .where("outcome IN ('added', 'changed')")
        .select(col("geohash").alias("geo_key"), new_names.alias("new"))
    )
    corrected_columns = {
        column: expr(f"if(revised, new.{column}, {column})") for column in GEO.columns
    }

    def apply_corrections(df: DataFrame) -> DataFrame:
        return (
            lookup(df, corrections, "geo_key", spread_by="msg_id")
            .withColumn("revised", isnotnull("new"))
            .withColumns({**corrected_columns, "restated": expr("restated OR revised")})
        )

    events.revise(apply_corrections)


def geo_area_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the area table into the existing geo dimension and return the result."""
    inputs = Inputs(spark, data_dir)
    table = load_areas(
        spark,
        inputs.path("areas"),
        new_work_dir(spark, "areas"),
        initial=inputs.path("geo_store"),
    )
    return table.read().select("geohash", "f.*")


def geo_cell_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the geo dimension as binary cells and read them back with hex-encoded values."""
    table = export_cells(
        build_geo_dimension(Inputs(spark, data_dir).areas()),
        new_work_dir(spark, "cells"),
    )
    return table.read().select(
        *(col(key).cast("string") for key in CELL_KEY),
        F.hex("value").alias("value_hex"),
    )


def wide_geo_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store events enriched with the old geo dimension, restate them against the new one, and return them."""
    inputs = Inputs(spark, data_dir)
    enriched_df = widen(inputs.events(), {GEO: GEO.prepare(inputs.geo_store())})
    initial_df = enriched_df.select(
        "msg_id",
        "geo_key",
        *GEO.columns,
        lit(False).alias("restated"),
        arrival_day().alias("day"),
    )
    events = overwrite_day_partitions(
        initial_df, new_work_dir(spark, "located-events"), "day"
    )
    restate_areas(events, inputs.geo_store(), build_geo_dimension(inputs.areas()))
    return events.read().drop("day")
