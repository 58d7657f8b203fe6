"""Build the geo dimension from the parent-child area table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from clickloom.functions.geohash import geo_key, is_valid_coordinate
from clickloom.functions.text import is_blank
from clickloom.operators.lookup import lookup
from clickloom.operators.ranking import first_per_key
from clickloom.operators.sizing import sized
from clickloom.schemas import GEO_FIELDS

PROVINCE_LEVEL = 1
TOWN_LEVEL = 4

# Sort order (nulls first) used to pick one town per geohash cell.
TOWN_ORDER = ["province", "city", "region", "area_id"]


def get_towns_with_ancestors(areas: DataFrame) -> DataFrame:
    """Return every town with the names of its three nearest ancestors, regardless of their levels.

    ``has_ancestors`` is true if all three exist. The reversed ``geohash`` is only set for those towns.
    """
    nodes = sized(areas)
    parents = nodes if nodes.is_few else sized(_get_parent_areas(nodes.rows))
    regions = parents.rows.selectExpr(
        "id AS region_id", "areaname AS region", "parentid AS city_id"
    )
    cities = parents.rows.selectExpr(
        "id AS city_id", "areaname AS city", "parentid AS province_id"
    )
    provinces = parents.rows.selectExpr(
        "id AS province_id", "areaname AS province", "true AS reached"
    )

    towns = nodes.rows.where(col("level") == TOWN_LEVEL).selectExpr(
        "id AS area_id", "bd09_lat AS lat", "bd09_lng AS lng", "parentid AS region_id"
    )
    for join_key, ancestors in {
        "region_id": regions,
        "city_id": cities,
        "province_id": provinces,
    }.items():
        towns = lookup(
            towns, parents.with_rows(ancestors), join_key, spread_by="area_id"
        )
    return towns.select(
        "area_id",
        *GEO_FIELDS,
        "lat",
        "lng",
        when(col("reached"), geo_key("lat", "lng")).alias("geohash"),
        isnotnull("reached").alias("has_ancestors"),
    )


def _get_parent_areas(areas: DataFrame) -> DataFrame:
    """Return the areas that have at least one child, a small subset of the table."""
    parent_ids = areas.selectExpr("parentid AS id").distinct()
    return areas.join(parent_ids, "id", "left_semi").select(
        "id", "parentid", "areaname"
    )


def has_geohash() -> Column:
    """Return true for towns that have a geohash, without computing it."""
    return col("has_ancestors") & is_valid_coordinate("lat", "lng")


def has_valid_names() -> Column:
    """Return true for towns whose province and city are both non-blank."""
    return ~is_blank("province") & ~is_blank("city")


def get_first_town_per_cell(towns: DataFrame) -> DataFrame:
    """Deduplicate towns by geohash cell, keeping the first in ``TOWN_ORDER``."""
    return first_per_key(towns.where(has_geohash()), ["geohash"], TOWN_ORDER)


def build_geo_dimension(areas: DataFrame) -> DataFrame:
    """Build one ``f(province, city, region)`` struct per reversed geohash. No datum conversion is applied.

    Towns are deduplicated before their names are validated, so one town with a null or blank province
    drops its entire cell. ``area_load_outcomes`` shows where that happens.
    """
    valid_towns = get_first_town_per_cell(get_towns_with_ancestors(areas)).where(
        has_valid_names()
    )
    return valid_towns.fillna("", "region").select(
        "geohash", struct(*GEO_FIELDS).alias("f")
    )


def compare_geo_dimensions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each key in either dimension with its ``outcome`` (added, stale, same, changed) and old and new names."""

    def alias_struct(dimension: DataFrame, name: str) -> DataFrame:
        return dimension.select("geohash", struct("f.*").alias(name))

    outcome = (
        when(isnull("old"), "added")
        .when(isnull("new"), "stale")
        .when(col("old").eqNullSafe(col("new")), "same")
        .otherwise("changed")
    )
    name_columns = (
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in GEO_FIELDS
    )
    joined = alias_struct(old_df, "old").join(
        alias_struct(new_df, "new"), "geohash", "full"
    )
    return joined.select("geohash", outcome.alias("outcome"), *name_columns)
