"""Cluster event locations with spherical k-means."""

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    expr,
    get,
    lit,
)

from clickloom.functions.geohash import is_valid_coordinate, unit_vector
from clickloom.operators.sizing import sized
from clickloom.sources.tables import Inputs

Centre = tuple[float, float, float]

# Refinement stops when updating the centres would reduce the cost by less than this fraction.
_MIN_GAIN = 0.002

# A squared distance this small is floating-point noise: a tenth of a micrometre on the Earth's surface.
_NOISE_FLOOR = 1e-28


def learn_centres(points: DataFrame, clusters: int, seed: int = 1) -> list[Centre]:
    """Fit centres to points ``(x, y, z)`` weighted by ``events``. Requires more than ``clusters`` distinct points.

    Spark's k-means returns centres inside the unit sphere, so they are normalised and then refined on
    its surface. Empty clusters are reinitialised at the points with the highest weighted cost.
    """
    if clusters > 1:
        vectors = points.select(
            array_to_vector(array("x", "y", "z")).alias("features"), "events"
        )
        model = KMeans(
            k=clusters, weightCol="events", seed=seed, maxIter=10, tol=1e-3
        ).fit(vectors)
        centres = [_normalize_vector(centre) for centre in model.clusterCenters()]
    else:
        centres = [_normalize_vector(np.zeros(3))]

    weighted_sums = [
        F.sum(col("events") * col(name)).alias(name)
        for name in ("x", "y", "z", "distance")
    ]
    while True:
        assigned = assign_clusters(points, centres)
        stats = (
            assigned.groupBy("cluster_id")
            .agg(F.sum("events").alias("events"), *weighted_sums)
            .collect()
        )
        non_empty = [centres[row.cluster_id] for row in stats]
        if len(stats) < clusters:
            costliest = assigned.orderBy(
                expr("-events * distance"), "x", "y", "z"
            ).take(clusters - len(stats))
            centres = non_empty + [
                (point.x, point.y, point.z) for point in costliest if point.distance > 0
            ]
            if centres == non_empty:
                return centres
            continue
        vector_sums = [np.array([row.x, row.y, row.z]) for row in stats]
        updated = [_normalize_vector(v) for v in vector_sums]
        gain = sum(
            np.linalg.norm(v) * math.dist(old, new) ** 2
            for v, old, new in zip(vector_sums, non_empty, updated)
        )
        if gain <= sum(
            _MIN_GAIN * row.distance + _NOISE_FLOOR * row.events for row in stats
        ):
            return centres
        centres = updated


def assign_clusters(points: DataFrame, centres: list[Centre]) -> DataFrame:
    """Add the ``cluster_id`` of each point's nearest centre, and the squared ``distance`` to it."""
    distances = (
        expr(f"pow(x - ({x!r}D), 2) + pow(y - ({y!r}D), 2) + pow(z - ({z!r}D), 2)")
        for x, y, z in centres
    )
    return (
        points.withColumn("distances", array(*distances))
        .withColumn("distance", array_min("distances"))
        .withColumn(
            "cluster_id", (array_position("distances", col("distance")) - 1).cast("int")
        )
        .drop("distances")
    )


def _normalize_vector(vector: np.ndarray) -> Centre:
    """Scale a vector to unit length. A zero vector has no direction, so it defaults to the north pole."""
    norm = np.linalg.norm(vector)
    return tuple((vector / norm).tolist()) if norm else (0.0, 0.0, 1.0)


def location_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 20
) -> DataFrame:
    """Cluster event coordinates and return each centre with its event count and sum of squared distances."""
    points = sized(
        Inputs(spark, data_dir)
        .events()
        .where(is_valid_coordinate("lat", "lng"))
        .groupBy(
            *(
                component.alias(axis)
                for axis, component in unit_vector("lat", "lng").items()
            )
        )
        .agg(count("*").alias("events"))
    )
    if points.count > clusters:
        centres = learn_centres(points.rows, clusters)
    else:
        centres = sorted((x, y, z) for x, y, z, _ in points.rows.take(clusters)) or [
            _normalize_vector(np.zeros(3))
        ]
    latitudes = lit(
        [math.degrees(math.atan2(z, math.hypot(x, y))) for x, y, z in centres]
    )
    longitudes = lit([math.degrees(math.atan2(y, x)) for x, y, _ in centres])
    return (
        assign_clusters(points.rows, centres)
        .groupBy("cluster_id")
        .agg(
            get(latitudes, "cluster_id").alias("lat"),
            get(longitudes, "cluster_id").alias("lng"),
            F.sum("events").alias("events"),
            F.sum(col("events") * col("distance")).alias("cost"),
        )
    )
