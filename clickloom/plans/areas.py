"""The geo dimension, and audits of the records dropped when loading it from the area table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    struct,
    when,
    zeroifnull,
)

from clickloom.dimensions.areas import (
    PROVINCE_LEVEL,
    TOWN_ORDER,
    get_first_town_per_cell,
    compare_geo_dimensions,
    build_geo_dimension,
    has_geohash,
    has_valid_names,
    get_towns_with_ancestors,
)
from clickloom.functions.geohash import geo_key
from clickloom.functions.text import is_blank
from clickloom.operators.hierarchy import resolve_root_paths
from clickloom.operators.lookup import lookup
from clickloom.operators.ordered import CountBefore, prepare_ordered_scan
from clickloom.operators.sizing import sized
from clickloom.schemas import GEO_FIELDS
from clickloom.sources.tables import Inputs


def dim_geo_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the geo dimension: one province, city and region per reversed geohash."""
    return build_geo_dimension(Inputs(spark, data_dir).areas()).select("geohash", "f.*")


def area_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each town that has coordinates, with its ancestors' names and its rank within its geohash cell."""
    towns = get_towns_with_ancestors(Inputs(spark, data_dir).areas())
    geocoded = towns.where(
        "has_ancestors AND lat IS NOT NULL AND lng IS NOT NULL"
    ).drop("has_ancestors")
    ranked = (
        prepare_ordered_scan(sized(geocoded), ["geohash"], TOWN_ORDER)
        .scan(ahead=CountBefore())
        .rows
    )
    cell_rank = when(isnotnull("geohash"), col("ahead") + 1).cast("int")
    return ranked.select(*geocoded.columns, cell_rank.alias("cell_rank"))


def area_load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each town is loaded into the geo dimension, or its first rejection reason."""
    towns = get_towns_with_ancestors(Inputs(spark, data_dir).areas())
    cells = get_first_town_per_cell(towns).select(
        "geohash",
        col("area_id").alias("winner_id"),
        has_valid_names().alias("cell_loaded"),
    )
    outcome = (
        when(isnull("lat") | isnull("lng"), "no_point")
        .when(~col("has_ancestors"), "broken_chain")
        .when(isnull("geohash"), "bad_point")
        .when(col("area_id") != col("winner_id"), "outranked")
        .when(is_blank("province"), "blank_province")
        .when(is_blank("city"), "blank_city")
        .otherwise("loaded")
    )
    return (
        lookup(towns, sized(cells), "geohash", spread_by="area_id")
        .select(
            "area_id", outcome.alias("outcome"), "geohash", "winner_id", "cell_loaded"
        )
        .fillna(False, "cell_loaded")
    )


def geo_load_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an area load, reporting which stored cells would be added, changed, unchanged or stale."""
    inputs = Inputs(spark, data_dir)
    return compare_geo_dimensions(
        inputs.geo_store(), build_geo_dimension(inputs.areas())
    )


def geo_cell_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells whose towns conflict on province, city or region, and count the affected events."""
    inputs = Inputs(spark, data_dir)
    candidates = (
        get_towns_with_ancestors(inputs.areas())
        .where(has_geohash())
        .groupBy("geohash", *GEO_FIELDS)
        .count()
    )
    conflicting_cells = (
        candidates.groupBy("geohash")
        .agg(
            F.sum("count").alias("towns"),
            count("*").alias("claims"),
            F.min(struct(*GEO_FIELDS)).alias("first"),
            F.max(struct(*GEO_FIELDS)).alias("last"),
        )
        .where("claims > 1")
        .select("*", "first.*")
    )
    conflict_level = (
        when(~equal_null("first.province", "last.province"), "province")
        .when(~equal_null("first.city", "last.city"), "city")
        .otherwise("region")
    )
    event_counts = (
        inputs.events().groupBy(geo_key("lat", "lng").alias("geohash")).count()
    )
    return conflicting_cells.join(event_counts, "geohash", "left").select(
        "geohash",
        "towns",
        "claims",
        conflict_level.alias("conflict"),
        has_valid_names().alias("loaded"),
        zeroifnull("count").alias("events"),
    )


def area_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each area's full path at any depth, flagging orphans and cycles that the town load does not report."""
    areas = Inputs(spark, data_dir).areas()
    nodes = areas.selectExpr(
        "id",
        "parentid AS parent",
        "coalesce(areaname, '') AS name",
        "struct(id, level) AS info",
    )
    status = (
        when(isnull("top"), "cycle")
        .when(col("top.level") == PROVINCE_LEVEL, "rooted")
        .otherwise("orphaned")
    )
    return resolve_root_paths(nodes).select(
        col("id").alias("area_id"),
        status.alias("status"),
        col("top.id").alias("top_id"),
        "depth",
        "path",
    )
