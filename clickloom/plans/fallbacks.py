"""Fallback matching for area and page lookup misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    least,
    lit,
    max_by,
    sequence,
    struct,
)

from clickloom.dimensions.areas import (
    get_first_town_per_cell,
    has_geohash,
    has_valid_names,
    get_towns_with_ancestors,
)
from clickloom.dimensions.widening import GEO, PAGE
from clickloom.functions.geohash import is_valid_coordinate
from clickloom.functions.text import slash_count
from clickloom.operators.lookup import lookup
from clickloom.operators.nearest import find_nearest_sites
from clickloom.operators.sizing import sized
from clickloom.sources.tables import Inputs


def page_parent_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each visited URL prefix by its longest path prefix in the page dimension, including exact matches."""
    inputs = Inputs(spark, data_dir)
    pages = PAGE.prepare(inputs.page_info()).select(
        col("url_prefix").alias("matched_prefix"),
        slash_count("url_prefix").alias("listed_depth"),
        *PAGE.columns,
    )
    # Cap the depth at the dimension's deepest path: nothing deeper can match, however many slashes a URL has.
    [(max_depth,)] = pages.rows.agg(F.max("listed_depth")).collect()
    depths = sequence(lit(1), least("slashes", lit(max_depth or 1)))
    parent_paths = (
        PAGE.keyed(inputs.events())
        .groupBy("url_prefix")
        .agg(count("url_prefix").alias("events"))
        .where("events > 0")
        .withColumn("slashes", slash_count("url_prefix"))
        .withColumn("depth", explode(depths))
        .withColumn(
            "matched_prefix", expr("substring_index(url_prefix, '/', depth) || '/'")
        )
    )
    match = struct(
        "matched_prefix",
        (col("slashes") - col("depth")).alias("levels_up"),
        *PAGE.columns,
    )
    return (
        lookup(parent_paths, pages, "matched_prefix", spread_by="url_prefix")
        .groupBy("url_prefix", "events")
        .agg(max_by(match, "listed_depth").alias("closest"))
        .select("url_prefix", "events", "closest.*")
    )


def geo_nearest_fallback(
    spark: SparkSession, data_dir: str, radius_m: int = 10_000
) -> DataFrame:
    """Match events whose cell is missing from the geo dimension to the nearest town's area within ``radius_m``."""
    inputs = Inputs(spark, data_dir)
    towns = sized(get_towns_with_ancestors(inputs.areas()).where(has_geohash()))
    loaded_cells = (
        get_first_town_per_cell(towns.rows)
        .where(has_valid_names())
        .selectExpr("geohash AS geo_key", "true AS loaded")
    )
    sites = towns.rows.where(has_valid_names()).withColumnRenamed("area_id", "site")
    area_names = (
        sites.fillna("", "region")
        .select("site", *GEO.columns.values())
        .toDF("site", *GEO.columns)
    )

    geotagged_events = GEO.keyed(
        inputs.events().where(is_valid_coordinate("lat", "lng"))
    )
    misses = lookup(
        geotagged_events, sized(loaded_cells), "geo_key", spread_by="msg_id"
    ).where("loaded IS NULL")
    nearest_sites = find_nearest_sites(misses.select("lat", "lng"), sites, radius_m)
    fallback_areas = sized(
        lookup(nearest_sites, towns.with_rows(area_names), "site", spread_by="lat")
    )
    return lookup(
        misses, fallback_areas, ["lat", "lng"], spread_by="msg_id"
    ).selectExpr("msg_id", "site AS area_id", *GEO.columns, "metres AS distance_m")
