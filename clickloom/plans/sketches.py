"""Approximate queries that use bounded-size sketches where exact results would need a large shuffle."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    date_add,
    explode,
    floor,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from clickloom.dimensions.widening import (
    GEO,
    USER,
    Dimension,
    enrich_events,
    explode_lookup_keys,
)
from clickloom.functions.clock import SECOND_MS, epoch_millis, is_valid_epoch_millis
from clickloom.operators.bloom import build_filter, probe_filter
from clickloom.operators.ordered import CountBefore, prepare_ordered_scan
from clickloom.operators.sizing import Sized, sized
from clickloom.operators.skew import task_count
from clickloom.plans.traffic import with_event_date
from clickloom.runtime import run_in_parallel, new_work_dir
from clickloom.sources.tables import Inputs
from clickloom.storage.tables import overwrite_table

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8 percent.
_LOG_REGISTERS = 14

# A KLL sketch of this size takes about 200 KB and has a rank error within 0.04 percent.
_QUANTILE_SKETCH_SIZE = 8192


def _user_sketch() -> Column:
    """Aggregate usernames into a HyperLogLog sketch, hashing them first so the empty string is not skipped."""
    return hll_sketch_agg(
        when(isnotnull("username"), xxhash64("username")), _LOG_REGISTERS
    ).alias("users")


def _group_by_salted_key(df: DataFrame, key: str) -> GroupedData:
    """Group by ``key`` and a fixed number of salt buckets, as the first stage of a two-stage sketch aggregation.

    Each scan task builds one sketch per key. Without salting, a single task would merge all of a key's sketches.
    """
    return df.withColumn(
        "part", spark_partition_id() % task_count(df.sparkSession)
    ).groupBy(key, "part")


def visitor_totals(summaries: DataFrame) -> DataFrame:
    """Compute event counts and visitor estimates at every grain using only the day and province summaries."""
    return (
        summaries.cube("dt", "gps_province")
        .agg(
            lit(["day_province", "day", "province", "all"])[grouping_id()].alias(
                "grain"
            ),
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("users")).alias("users_estimate"),
        )
        .select("grain", "dt", "gps_province", "events", "users_estimate")
    )


def compute_split_keys(keys: Sized, ranges: int) -> DataFrame:
    """Return the ``key`` values that split distinct keys into evenly sized ranges."""

    def splits_up_to(rank: Column) -> Column:
        return floor(rank * ranges / max(keys.count, 1)).cast("int")

    first = splits_up_to(col("below")) + 1
    last = least(splits_up_to(col("below") + 1), lit(ranges - 1))
    return (
        prepare_ordered_scan(keys, [], ["key"])
        .scan(below=CountBefore())
        .rows.where(first <= last)
        .select(
            explode(sequence(first, last)).alias("split_no"),
            col("key").alias("split_key"),
        )
    )


def approx_visitors_by_province(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct visitors per day and GPS province, with totals, and write the sketches to ``target``."""
    group_columns = ["dt", "gps_province"]
    enriched_events = with_event_date(
        enrich_events(Inputs(spark, data_dir), "gps_province")
    )
    summaries = enriched_events.groupBy(*group_columns).agg(
        count("*").alias("events"), _user_sketch()
    )
    return visitor_totals(
        overwrite_table(
            summaries, target or new_work_dir(spark, "visitor-sketches"), group_columns
        ).read()
    )


def approx_rolling_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active users per release channel."""
    return (
        with_event_date(Inputs(spark, data_dir).events())
        .groupBy("dt", "release_channel")
        .agg(_user_sketch())
        .withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("dt", "days_later").alias("dt"), "release_channel")
        .agg(
            F.max(when(col("days_later") == 0, hll_sketch_estimate("users"))).alias(
                "users_1d"
            ),
            hll_sketch_estimate(hll_union_agg("users")).alias("users_7d"),
        )
        .where("users_1d IS NOT NULL")
        .withColumn("users_7d", greatest("users_1d", "users_7d"))
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per channel to evaluate the five-second watermark."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    valid_events = (
        Inputs(spark, data_dir).events().where(is_valid_epoch_millis("event_time"))
    )
    delay_ms = epoch_millis("received_at") - col("event_time")
    return (
        _group_by_salted_key(valid_events, "release_channel")
        .agg(
            count("*").alias("events"),
            count_if(delay_ms > 5 * SECOND_MS).alias("over_5s"),
            kll_sketch_agg_bigint(delay_ms, _QUANTILE_SKETCH_SIZE).alias("delays"),
        )
        .groupBy("release_channel")
        .agg(
            F.sum("events").alias("events"),
            F.sum("over_5s").alias("over_5s"),
            kll_merge_agg_bigint("delays", _QUANTILE_SKETCH_SIZE).alias("delays"),
        )
        .withColumns(
            {
                name: kll_sketch_get_quantile_bigint("delays", lit(q))
                for name, q in quantiles.items()
            }
        )
        .drop("delays")
    )


def approx_hot_lookup_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot keys that account for at least ``share`` of a lookup's traffic and would overload a store.

    The frequent-items sketch has an error of at most ``share / 20``. A threshold of ``0.75 * share``
    therefore includes every hot key and excludes every key below ``share / 2``.
    """
    top_k = lit(round(2 / share))
    max_items_tracked = lit(round(70 / share))
    return (
        _group_by_salted_key(
            explode_lookup_keys(Inputs(spark, data_dir).events()).where(
                "lookup_key <> ''"
            ),
            "lookup",
        )
        .agg(
            call_function(
                "approx_top_k_accumulate", "lookup_key", max_items_tracked
            ).alias("sketch"),
            count("*").alias("keyed_events"),
        )
        .groupBy("lookup")
        .agg(
            call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
                "sketch"
            ),
            F.sum("keyed_events").alias("keyed_events"),
        )
        .withColumn("frequent", call_function("approx_top_k_estimate", "sketch", top_k))
        .select(
            "lookup",
            inline("frequent").alias("lookup_key", "events_estimate"),
            "keyed_events",
        )
        .where(col("events_estimate") >= 0.75 * share * col("keyed_events"))
    )


def approx_known_user_screen(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the user dimension to ``target`` and check event usernames against it."""
    inputs = Inputs(spark, data_dir)
    known_users = sized(USER.build(inputs).select("username"))
    bloom_table = overwrite_table(
        build_filter(known_users, "username"),
        target or new_work_dir(spark, "known-users"),
        ["block"],
    )
    usernames = (
        inputs.events()
        .where("username <> ''")
        .groupBy("username")
        .agg(count("*").alias("events"))
    )
    return probe_filter(
        usernames, "username", sized(bloom_table.read()), answer="maybe_known"
    )


def approx_store_split_keys(
    spark: SparkSession, data_dir: str, ranges: int = 16
) -> DataFrame:
    """Find keys that divide the user and geo dimensions into even ranges, to pre-split a key-ordered store."""
    inputs = Inputs(spark, data_dir)

    def compute_dimension_splits(dimension: Dimension) -> DataFrame:
        keys = sized(
            dimension.build(inputs).select(col(dimension.stored_key).alias("key"))
        )
        total = lit(keys.count).cast("bigint")
        return compute_split_keys(keys, ranges).select(
            lit(dimension.name).alias("dimension"), "*", total.alias("total_keys")
        )

    user_splits, geo_splits = run_in_parallel(
        spark, compute_dimension_splits, [USER, GEO]
    )
    return user_splits.union(geo_splits)
