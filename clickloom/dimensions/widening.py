"""Build wide events by enriching each event with member registration, GPS area and page attributes."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from clickloom import schemas
from clickloom.dimensions.areas import build_geo_dimension
from clickloom.dimensions.members import build_member_log, build_user_dimension
from clickloom.functions.geohash import geo_key
from clickloom.functions.text import map_json, url_prefix
from clickloom.operators.lookup import lookup
from clickloom.operators.sizing import Sized, sized
from clickloom.operators.skew import HotKeys
from clickloom.runtime import run_in_parallel
from clickloom.schemas import Schema
from clickloom.sources.tables import Inputs
from clickloom.storage.tables import KeyedTable

EVENT_URL = "properties['url']"


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension definition: its storage schema, builder, join key and the wide event columns it populates."""

    name: str
    schema: Schema
    build: Callable[[Inputs], DataFrame]
    key: str
    event_key: Callable[[], Column]
    columns: Mapping[str, str]

    @property
    def stored_key(self) -> str:
        return next(iter(self.schema))

    def table(self, spark: SparkSession, path: str) -> KeyedTable:
        return KeyedTable(spark, path, self.schema, [self.stored_key])

    def keyed(self, events: DataFrame) -> DataFrame:
        """Add this dimension's join key to the events."""
        return events.withColumn(self.key, self.event_key())

    def prepare(
        self, stored: DataFrame, output_columns: Collection[str] = schemas.WIDE_FIELDS
    ) -> Sized:
        """Select the join key and ``output_columns`` under their wide event names, and measure the result's size."""
        projections = (
            f"f.{field} AS {column}"
            for column, field in self.columns.items()
            if column in output_columns
        )
        return sized(
            stored.selectExpr(f"{self.stored_key} AS {self.key}", *projections)
        )


USER = Dimension(
    name="user",
    schema=schemas.USER_DIMENSION,
    build=lambda inputs: build_user_dimension(build_member_log(inputs)),
    key="username",
    event_key=lambda: col("username"),
    columns={
        "user_id": "id",
        "register_phone": "phone",
        "user_status": "status",
        "register_time": "create_time",
        "register_gender": "gender",
        "register_birthday": "birthday",
        "register_province": "province",
        "register_city": "city",
        "register_job": "job",
        "register_source_type": "source_type",
    },
)

GEO = Dimension(
    name="geo",
    schema=schemas.GEO_DIMENSION,
    build=lambda inputs: build_geo_dimension(inputs.areas()),
    key="geo_key",
    event_key=lambda: geo_key("lat", "lng"),
    columns={"gps_province": "province", "gps_city": "city", "gps_region": "region"},
)

PAGE = Dimension(
    name="page",
    schema=schemas.PAGE_DIMENSION,
    build=Inputs.page_info,
    key="url_prefix",
    event_key=lambda: url_prefix(EVENT_URL),
    columns={"page_type": "pt", "page_service": "sv"},
)

DIMENSIONS = (USER, GEO, PAGE)


def build_dimensions(
    inputs: Inputs, columns: Collection[str] = schemas.WIDE_FIELDS
) -> dict[Dimension, Sized]:
    """Build the dimensions that provide the given wide event columns in parallel, pruned to those columns."""
    required = [
        dimension
        for dimension in DIMENSIONS
        if any(column in columns for column in dimension.columns)
    ]
    prepared = run_in_parallel(
        inputs.spark,
        lambda dimension: dimension.prepare(dimension.build(inputs), columns),
        required,
    )
    return dict(zip(required, prepared))


def widen(events: DataFrame, dimensions: Mapping[Dimension, Sized]) -> DataFrame:
    """Add each dimension's join key and columns. Unmatched events get nulls; none are dropped or duplicated."""
    enriched = keyed_events = events.withColumns(
        {dimension.key: dimension.event_key() for dimension in dimensions}
    )
    for dimension, rows in dimensions.items():
        hot_keys = HotKeys(keyed_events, [dimension.key], ["msg_id"])
        enriched = lookup(
            enriched, rows, dimension.key, spread_by="msg_id", hot_keys=hot_keys
        )
    return enriched


def enrich_events(inputs: Inputs, *columns: str) -> DataFrame:
    """Enrich the event log with the given columns, building and joining only the dimensions they require."""
    return widen(inputs.events(), build_dimensions(inputs, columns))


def explode_lookup_keys(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode each event into one row per dimension, with ``columns``, the ``lookup`` name and its ``lookup_key``."""
    lookup_structs = (
        struct(
            lit(dimension.name).alias("lookup"),
            dimension.event_key().alias("lookup_key"),
        )
        for dimension in DIMENSIONS
    )
    return events.select(*columns, inline(array(*lookup_structs)))


def flatten_wide_events(wide_events: DataFrame) -> DataFrame:
    """Select the wide event columns in schema order, serializing the properties map as JSON."""
    return wide_events.withColumn("properties", map_json("properties")).selectExpr(
        *schemas.WIDE_EVENT
    )
