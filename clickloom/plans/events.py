"""Queries that read only events and messages: decoding, derived columns and profiling of client payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    octet_length,
    reverse,
    struct,
    substr,
    when,
)

from clickloom.dimensions.widening import PAGE
from clickloom.functions.catalog import register_functions
from clickloom.functions.clock import DAY_MS, MINUTE_MS, epoch_millis, event_day
from clickloom.functions.geohash import geohash
from clickloom.functions.json_values import (
    STRING_MARKER,
    json_type,
    deduplicate_map_keys,
    mark_json_scalars,
    extract_single_object,
    parse_document,
)
from clickloom.functions.text import map_json
from clickloom.operators.lookup import lookup
from clickloom.operators.sizing import sized
from clickloom.operators.skew import repartition_if_underparallelized
from clickloom.sources.messages import MESSAGE_FIELDS, select_valid_events, decode
from clickloom.sources.tables import Inputs


def first_last_seen_aggs() -> list[Column]:
    """Return the ``first_seen`` and ``last_seen`` aggregate expressions."""
    return [
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    ]


def events_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw messages into typed events with properties as a JSON string, dropping invalid messages."""
    events = select_valid_events(
        decode(
            repartition_if_underparallelized(
                Inputs(spark, data_dir).messages(), "msg_id"
            )
        )
    )
    return events.drop("received_at").withColumn("properties", map_json("properties"))


def event_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each event's geohash, store key (the reversed geohash) and URL prefix.

    Also registers ``geohash5(lat, lng)`` and ``url_prefix(url)`` as SQL functions.
    """
    register_functions(spark)
    return (
        PAGE.keyed(Inputs(spark, data_dir).events())
        .withColumn("geohash", geohash("lat", "lng"))
        .select("msg_id", "geohash", reverse("geohash").alias("geo_key"), "url_prefix")
    )


def properties_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each event's property map to a deterministic JSON string.

    Also registers ``map_json(properties)`` as a SQL function.
    """
    register_functions(spark)
    serialized = (
        Inputs(spark, data_dir)
        .events()
        .select("msg_id", map_json("properties").alias("properties"))
    )
    return serialized.withColumn("json_bytes", octet_length("properties"))


def event_day_by_zone(
    spark: SparkSession, data_dir: str, zone: str = "Asia/Shanghai"
) -> DataFrame:
    """Count events per UTC day and local day, to show how the time zone shifts events between days."""
    return (
        Inputs(spark, data_dir)
        .events()
        .groupBy(
            event_day("event_time").alias("utc_day"),
            event_day("event_time", zone).alias("local_day"),
        )
        .agg(
            count("*").alias("events"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


def event_clock_faults(
    spark: SparkSession, data_dir: str, max_delay_days: int = 30
) -> DataFrame:
    """Find clients that send invalid event times, which would put their events in the wrong date partition.

    An event time is valid from ``max_delay_days`` before arrival to one minute after. Invalid times are classified
    as ``unset``, ``seconds`` or ``microseconds`` (valid apart from the unit), ``ahead`` or ``behind``.
    """
    event_time = col("event_time")
    arrival_time = col("arrived")

    def is_valid_time(millis: Column) -> Column:
        return millis.between(
            arrival_time - max_delay_days * DAY_MS, arrival_time + MINUTE_MS
        )

    fault = (
        when(event_time.isNull() | (event_time <= 0), "unset")
        .when(is_valid_time(event_time * 1000.0), "seconds")
        .when(is_valid_time(event_time / 1000.0), "microseconds")
        .when(event_time > arrival_time, "ahead")
        .otherwise("behind")
    )
    return (
        Inputs(spark, data_dir)
        .events()
        .withColumn("arrived", epoch_millis("received_at"))
        .where(event_time.isNull() | ~is_valid_time(event_time))
        .groupBy("release_channel", "device_type", fault.alias("fault"))
        .agg(count("*").alias("events"), *first_last_seen_aggs())
    )


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile top-level JSON fields by name and type, with first and last seen times, to detect schema drift."""
    messages = repartition_if_underparallelized(
        Inputs(spark, data_dir).messages(), "msg_id"
    )
    field_name = substr("key", lit(len(STRING_MARKER) + 1))
    return (
        messages.withColumn("sent", parse_document(mark_json_scalars(col("payload"))))
        .withColumn("sent", extract_single_object("sent"))
        .select("received_at", explode(deduplicate_map_keys("sent")))
        .groupBy(field_name.alias("field"), json_type(col("value")).alias("json_type"))
        .agg(count("*").alias("messages"), *first_last_seen_aggs())
        .withColumn("declared", col("field").isin(*MESSAGE_FIELDS))
        .select("field", "json_type", "declared", "messages", "first_seen", "last_seen")
    )


def property_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile property key frequency per event type, to identify keys worth promoting to columns."""
    events = Inputs(spark, data_dir).events()
    key_stats = (
        events.select("event_id", explode("properties").alias("property_key", "value"))
        .groupBy("event_id", "property_key")
        .agg(
            count("*").alias("entries"),
            count_if(isnull("value")).alias("null_values"),
            count_distinct("value").alias("distinct_values"),
            F.max(octet_length("value")).alias("max_bytes"),
        )
    )
    # Wrap event_id in a struct to make the join null-safe.
    join_key = struct("event_id").alias("kind")
    totals = sized(events.groupBy("event_id").count().select(join_key, "count"))
    with_totals = lookup(
        key_stats.select("*", join_key), totals, "kind", spread_by="property_key"
    )
    return with_totals.select(
        *key_stats.columns, (col("entries") / col("count")).alias("share")
    )
