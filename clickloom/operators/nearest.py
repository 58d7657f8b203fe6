"""Exact geospatial nearest-neighbour join, using branch and bound over an adaptive grid.

Points are converted to 3D Cartesian coordinates and indexed by cube. A sparse cube stores its sites. A
dense cube stores its sub-cubes instead, each with a bounding box and one representative site. The search
descends into a sub-cube only if its box could contain a better match than the best so far. This bounds
the number of entries compared per point and cube, regardless of site density.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from clickloom.functions.geohash import unit_vector
from clickloom.operators.lookup import lookup
from clickloom.operators.sizing import Sized, sized
from clickloom.runtime import written

EARTH_RADIUS_M = 6_371_000

_AXES = ("x", "y", "z")
_CUBE_COLUMNS = [f"cube_{axis}" for axis in _AXES]
_SPLITS_PER_AXIS = 4
_CUBE_CAPACITY = _SPLITS_PER_AXIS**3

# Sites that share a cube this small are indistinguishable at double precision.
_MIN_EDGE_M = 1e-8


def find_nearest_sites(points: DataFrame, sites: DataFrame, radius_m: int) -> DataFrame:
    """Return the nearest ``site`` within the radius and its distance in ``metres`` for each distinct ``(lat, lng)``.

    ``sites`` has columns ``(site, lat, lng)``. Great-circle distances are rounded to whole metres before
    comparison, and ties are broken by the smallest ``site``. Points with no site in range are omitted.
    """
    cartesian = {
        axis: EARTH_RADIUS_M * component
        for axis, component in unit_vector("lat", "lng").items()
    }
    limit_m = radius_m + 1
    edge_m = 2.0 * limit_m
    locations = (
        sites.groupBy("lat", "lng")
        .agg(F.min("site").alias("site"))
        .withColumns(cartesian)
    )
    locations = sized(locations.select("site", *_AXES)).rows
    searches = _initial_searches(
        points.distinct().withColumns(cartesian), limit_m, edge_m
    )

    matches = []
    while True:
        cubes, locations = _build_cube_index(locations, edge_m)
        visited = sized(
            _search_cubes(searches, cubes), written, promising=count_if("promising")
        )
        matches.append(
            visited.rows.where("best.site IS NOT NULL").select("lat", "lng", "best")
        )
        if not visited.measures["promising"] or edge_m < _MIN_EDGE_M:
            break
        edge_m /= _SPLITS_PER_AXIS
        sub_cube = {
            f"cube_{axis}": _cube_index(f"place.{axis}", edge_m) for axis in _AXES
        }
        searches = (
            visited.rows.where("promising")
            .withColumns(sub_cube)
            .drop("place", "promising")
        )
    nearest = (
        reduce(DataFrame.union, matches)
        .groupBy("lat", "lng")
        .agg(F.min("best").alias("best"))
    )
    return nearest.select("lat", "lng", "best.*")


def _cube_index(coordinate: str, edge_m: float) -> Column:
    return expr(f"floor(({coordinate}) / {edge_m!r}D)")


def _initial_searches(points: DataFrame, limit_m: int, edge_m: float) -> DataFrame:
    """Return one row per point and cube in range, with ``best`` initialised to the exclusive distance limit."""
    sentinel = struct(
        lit(limit_m).alias("metres"), lit(None).cast("bigint").alias("site")
    )
    searches = points.withColumns({"point": xxhash64("lat", "lng"), "best": sentinel})
    for axis in _AXES:
        cube_range = sequence(
            _cube_index(f"{axis} - {limit_m}", edge_m),
            _cube_index(f"{axis} + {limit_m}", edge_m),
        )
        searches = searches.withColumn(f"cube_{axis}", explode(cube_range))
    return searches


def _build_cube_index(sites: DataFrame, edge_m: float) -> tuple[Sized, DataFrame]:
    """Return one index level, with at most ``_CUBE_CAPACITY`` entries per cube, and the sites in dense cubes."""
    binned = sites.select("site", *_AXES).withColumns(
        {f"cube_{axis}": _cube_index(axis, edge_m) for axis in _AXES}
    )
    dense_cubes = sized(
        binned.groupBy(*_CUBE_COLUMNS).count().where(col("count") > _CUBE_CAPACITY)
    )
    binned = lookup(binned, dense_cubes, _CUBE_COLUMNS, spread_by="site")
    sub_cube = array(*(_cube_index(axis, edge_m / _SPLITS_PER_AXIS) for axis in _AXES))
    entry = struct(
        F.min(struct("site", *_AXES)).alias("place"),
        *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
    )
    cubes = (
        binned.groupBy(
            *_CUBE_COLUMNS, when(isnull("count"), array("site")).otherwise(sub_cube)
        )
        .agg(entry.alias("entry"))
        .groupBy(*_CUBE_COLUMNS)
        .agg(collect_list("entry").alias("entries"))
    )
    return sized(cubes), binned.where("count IS NOT NULL")


def _search_cubes(searches: DataFrame, cubes: Sized) -> DataFrame:
    """Join each point to its cubes' entries, keeping the best match and any entries that could improve on it.

    An entry's representative has the smallest site ID in its bounding box. Pairing that ID with the
    distance to the box gives a lower bound for every site inside, including the tie-breaker.
    """
    candidate = _site_with_distance([f"{axis} - place.{axis}" for axis in _AXES])
    lower_bound = _site_with_distance(
        [f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0D)" for axis in _AXES]
    )
    return (
        lookup(searches, cubes, _CUBE_COLUMNS, spread_by="point")
        .select("lat", "lng", *_AXES, "point", "best", inline("entries"))
        .withColumns({"bound": lower_bound, "offer": candidate})
        .where("bound < best")
        .withColumn(
            "best", least("best", F.min("offer").over(Window.partitionBy("lat", "lng")))
        )
        .where("bound < best OR offer = best")
        .selectExpr(
            "lat", "lng", *_AXES, "point", "best", "place", "bound < best AS promising"
        )
    )


def _site_with_distance(deltas: list[str]) -> Column:
    """Return ``(metres, site)`` for an entry, converting a chord's per-axis deltas to rounded great-circle distance."""
    chord = f"sqrt({' + '.join(f'pow({delta}, 2)' for delta in deltas)})"
    metres = f"int(floor({2 * EARTH_RADIUS_M} * asin(least({chord} / {2 * EARTH_RADIUS_M}, 1D)) + 0.5D))"
    return expr(f"struct({metres} AS metres, place.site)")
