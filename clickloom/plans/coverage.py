"""Reports on dimension lookup coverage and the causes of lookup misses."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from clickloom.dimensions.areas import (
    get_first_town_per_cell,
    has_valid_names,
    get_towns_with_ancestors,
)
from clickloom.dimensions.arrival import RetryPolicy, lookup_members_at_arrival
from clickloom.dimensions.members import (
    is_upsert,
    get_current_members,
    build_member_log,
)
from clickloom.dimensions.widening import (
    DIMENSIONS,
    EVENT_URL,
    PAGE,
    explode_lookup_keys,
)
from clickloom.functions.geohash import geo_key
from clickloom.functions.text import loose_spelling
from clickloom.operators.lookup import lookup
from clickloom.operators.sizing import sized
from clickloom.plans.events import first_last_seen_aggs
from clickloom.runtime import run_in_parallel
from clickloom.sources.tables import Inputs


def lookup_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits, misses and events without a key, per arrival day and lookup."""
    inputs = Inputs(spark, data_dir)
    stored_keys = (
        dimension.build(inputs).select(
            lit(dimension.name), dimension.stored_key, lit(True)
        )
        for dimension in DIMENSIONS
    )
    dimension_keys = reduce(DataFrame.union, stored_keys).toDF(
        "lookup", "lookup_key", "listed"
    )
    # Pre-aggregate so that each key is joined once per day, regardless of its event count.
    event_counts = (
        explode_lookup_keys(
            inputs.events(), col("received_at").cast("date").alias("received_day")
        )
        .groupBy("received_day", "lookup", "lookup_key")
        .count()
    )
    has_key = isnotnull("lookup_key") & (col("lookup_key") != "")
    is_matched = isnotnull("listed")

    def count_events_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        event_counts.join(dimension_keys, ["lookup", "lookup_key"], "left")
        .groupBy("received_day", "lookup")
        .agg(
            F.sum("count").alias("events"),
            count_events_if(~has_key).alias("no_key"),
            count_events_if(has_key & is_matched).alias("hits"),
            count_events_if(has_key & ~is_matched).alias("misses"),
            count_if(has_key & ~is_matched).alias("missed_keys"),
        )
        .withColumn("hit_rate", col("hits") / col("events"))
    )


def unmatched_url_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visited URL prefixes missing from the page dimension, with traffic statistics and an example URL."""
    inputs = Inputs(spark, data_dir)
    known_prefixes = sized(
        inputs.page_info().selectExpr("url_prefix", "true AS listed")
    )
    return (
        lookup(
            PAGE.keyed(inputs.events()),
            known_prefixes,
            "url_prefix",
            spread_by="msg_id",
        )
        .where("url_prefix IS NOT NULL AND listed IS NULL")
        .groupBy("url_prefix")
        .agg(
            count("*").alias("events"),
            count_distinct("username").alias("users"),
            *first_last_seen_aggs(),
            F.min(expr(EVENT_URL)).alias("example_url"),
        )
    )


def user_miss_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify user lookup misses at arrival time: sync lag, a released username, a misspelling or an unknown user."""
    inputs = Inputs(spark, data_dir)
    member_log = build_member_log(inputs)
    normalized_name = loose_spelling("username").alias("spelling")
    last_upserts = (
        member_log.where(is_upsert())
        .groupBy("username")
        .agg(F.max("changed_at").alias("last_sighting"))
    )
    current_names = (
        get_current_members(member_log)
        .where("username <> ''")
        .select(normalized_name)
        .distinct()
    )
    history_lookup, spelling_lookup = run_in_parallel(
        spark,
        sized,
        [
            last_upserts.withColumn("sighted", lit(True)),
            current_names.withColumn("alike", lit(True)),
        ],
    )

    misses = lookup_members_at_arrival(
        inputs.events(), member_log, columns=["user_id"]
    ).where("username <> '' AND user_id IS NULL")
    history_reason = when(expr("last_sighting > received_at"), "not_yet_synced").when(
        col("sighted"), "released"
    )
    misses_by_username = (
        lookup(misses, history_lookup, "username", spread_by="msg_id")
        .groupBy("username", history_reason.alias("reason"))
        .agg(count("*").alias("events"), *first_last_seen_aggs())
    )
    return (
        lookup(
            misses_by_username.select("*", normalized_name),
            spelling_lookup,
            "spelling",
            spread_by="username",
        )
        .withColumn(
            "reason",
            coalesce("reason", when(col("alike"), "spelling").otherwise("unknown")),
        )
        .select(*misses_by_username.columns)
    )


def geo_miss_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify area lookup misses per release channel, to separate client bugs from gaps in the area table.

    Client-side reasons are ``no_point``, ``zero_point`` (no GPS fix), ``swapped`` (matches with latitude and
    longitude exchanged) and ``bad_point``. Dimension-side reasons are ``dropped`` (the load rejected the cell
    for a blank name) and ``uncovered`` (the cell contains no town).
    """
    inputs = Inputs(spark, data_dir)
    cells = sized(
        get_first_town_per_cell(get_towns_with_ancestors(inputs.areas())).select(
            "geohash", has_valid_names().alias("loaded")
        )
    )
    unset_reason = when(isnull("lat") | isnull("lng"), "no_point").when(
        expr("lat = 0 AND lng = 0"), "zero_point"
    )
    join_keys = {"cell": geo_key("lat", "lng"), "mirror": geo_key("lng", "lat")}
    event_counts = (
        inputs.events()
        .withColumns({**join_keys, "unset": unset_reason})
        .groupBy("release_channel", *join_keys, "unset")
        .count()
    )
    joined = sized(
        event_counts.withColumn("spread", xxhash64("release_channel", *join_keys))
    ).rows
    for key in join_keys:
        cell_lookup = cells.select(
            col("geohash").alias(key), col("loaded").alias(f"{key}_loaded")
        )
        joined = lookup(joined, cell_lookup, key, spread_by="spread")
    reason = (
        when(isnotnull("unset"), col("unset"))
        .when(~col("cell_loaded"), "dropped")
        .when(col("mirror_loaded"), "swapped")
        .when(isnull("cell"), "bad_point")
        .otherwise("uncovered")
    )
    grouped_misses = joined.where("cell_loaded IS NOT TRUE").groupBy(
        "release_channel", reason.alias("reason")
    )
    return grouped_misses.agg(
        F.sum("count").alias("events"), count_distinct("cell").alias("cells")
    )


def lookup_retry_yield(
    spark: SparkSession, data_dir: str, retries: int = 6, delay_seconds: float = 5
) -> DataFrame:
    """Count the events that each additional user lookup retry would match, to help tune the retry policy.

    The row with null ``retries`` counts events that have a username but are still unmatched after the last retry.
    """
    inputs = Inputs(spark, data_dir)
    return (
        lookup_members_at_arrival(
            inputs.events(),
            build_member_log(inputs),
            RetryPolicy(retries, delay_seconds),
            columns=["user_id"],
        )
        .where("username <> ''")
        .groupBy(when(isnotnull("user_id"), col("retries")).alias("retries"))
        .agg(count("*").alias("events"), count_distinct("username").alias("usernames"))
        .withColumn("waited_seconds", col("retries") * float(delay_seconds))
    )
