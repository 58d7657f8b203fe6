"""Detection of high-traffic zones, independent of administrative boundaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, pmod

from clickloom.functions.geohash import (
    GRID_COLUMNS,
    cell_geohash,
    grid_column,
    grid_row,
    is_valid_coordinate,
)
from clickloom.operators.components import with_components
from clickloom.operators.lookup import lookup
from clickloom.operators.sizing import sized
from clickloom.sources.tables import Inputs

# East, north-west, north and north-east. Edges are undirected, so symmetry covers the other four directions.
_NEIGHBOUR_OFFSETS = [(1, 0), (-1, 1), (0, 1), (1, 1)]


def _cell_id(column_offset: int = 0, row_offset: int = 0) -> Column:
    """Return the cell ID at an offset. Columns wrap at longitude 180; rows beyond the pole match no real cell."""
    return (col("grid_row") + row_offset) * GRID_COLUMNS + pmod(
        col("grid_column") + column_offset, GRID_COLUMNS
    )


def busy_geo_zones(
    spark: SparkSession, data_dir: str, min_events: int = 10
) -> DataFrame:
    """Assign geohash cells with at least ``min_events`` events to zones (connected components of adjacent cells)."""
    cells = sized(
        Inputs(spark, data_dir)
        .events()
        .where(is_valid_coordinate("lat", "lng"))
        .groupBy(
            grid_column("lng").alias("grid_column"), grid_row("lat").alias("grid_row")
        )
        .agg(count("*").alias("events"))
        .where(col("events") >= min_events)
        .withColumns(
            {"cell": _cell_id(), "geohash": cell_geohash("grid_column", "grid_row")}
        )
    )
    neighbours = explode(array(*(_cell_id(*offset) for offset in _NEIGHBOUR_OFFSETS)))
    candidate_edges = cells.rows.select(col("cell").alias("a"), neighbours.alias("b"))
    edges = candidate_edges.join(
        cells.select(col("cell").alias("b")).for_join, "b", "left_semi"
    )

    labelled_cells = sized(with_components(cells.rows, "cell", edges)).rows
    zones = labelled_cells.groupBy("component").agg(
        F.min("geohash").alias("zone_id"),
        count("*").alias("zone_cells"),
        F.sum("events").alias("zone_events"),
    )
    return lookup(
        labelled_cells, cells.with_rows(zones), "component", spread_by="cell"
    ).select("geohash", "events", "zone_id", "zone_cells", "zone_events")
