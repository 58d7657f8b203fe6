"""Register the scalar functions for use in Spark SQL."""

from pyspark.sql import SparkSession

from clickloom.functions.geohash import geohash_sql
from clickloom.functions.text import map_json_sql, url_prefix_sql

# Maps each function name to its parameters and body. All return STRING.
SQL_FUNCTIONS = {
    "geohash5": ("lat DOUBLE, lng DOUBLE", geohash_sql("lat", "lng")),
    "url_prefix": ("url STRING", url_prefix_sql("url")),
    "map_json": ("properties MAP<STRING, STRING>", map_json_sql("properties")),
}


def register_functions(spark: SparkSession, mentioned_in: str | None = None) -> None:
    """Register all functions, or only those named in ``mentioned_in``, for this session. Spark inlines their bodies."""
    for name, (parameters, body) in SQL_FUNCTIONS.items():
        if mentioned_in is None or name in mentioned_in.lower():
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS STRING RETURN {body}"
            )
