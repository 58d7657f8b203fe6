"""Traffic reports by user, location and service.

Reports with subtotals pre-aggregate events to the finest grain they need. This greatly reduces the input
to distinct counts and avoids skew from high-traffic accounts or cities.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    floor,
    grouping_id,
    min_by,
    struct,
    unix_date,
    when,
)

from clickloom.dimensions.widening import GEO, USER, enrich_events
from clickloom.functions.clock import age_in_years, event_day, is_valid_epoch_millis
from clickloom.functions.events import count_events, is_event_type
from clickloom.operators.ranking import top_per_key
from clickloom.operators.sizing import sized
from clickloom.sources.tables import Inputs


def with_event_date(events: DataFrame) -> DataFrame:
    """Filter to events with a valid device timestamp and add the UTC event date as ``dt``."""
    return events.where(is_valid_epoch_millis("event_time")).withColumn(
        "dt", event_day("event_time")
    )


def activity_profiles(wide_events: DataFrame, users: DataFrame) -> DataFrame:
    """Compute recency, frequency, order count, and most frequent province and service for each dimension user.

    The four facets counted per user are unpivoted so that their aggregations share the same shuffles.
    """
    facets = ["dt", "order_id", "gps_province", "page_service"]
    facet = col("facet")
    latest_event_time = F.max("event_time").alias("event_time")

    def most_frequent_value(facet_name: str) -> Column:
        return min_by(
            "value", when(facet == facet_name, struct(-col("events"), "value"))
        )

    facet_counts = (
        with_event_date(wide_events.where("username <> ''"))
        .withColumn(
            "order_id", when(is_event_type("order"), col("properties")["order_id"])
        )
        .groupBy("username", *facets)
        .agg(count("*").alias("events"), latest_event_time)
        .withColumn("dt", unix_date("dt").cast("string"))
        .unpivot(["username", "events", "event_time"], facets, "facet", "value")
        .where("value IS NOT NULL")
        .groupBy("username", "facet", "value")
        .agg(F.sum("events").alias("events"), latest_event_time)
    )
    activity = facet_counts.groupBy("username").agg(
        F.sum(when(facet == "dt", col("events"))).alias("events"),
        count_if(facet == "dt").alias("active_days"),
        count_if(facet == "order_id").alias("orders"),
        F.max("event_time").alias("last_event_time"),
        most_frequent_value("gps_province").alias("usual_province"),
        most_frequent_value("page_service").alias("top_service"),
    )
    profiles = users.selectExpr("f.id AS user_id", "username").join(
        activity, "username", "left"
    )
    return profiles.fillna(0, ["events", "active_days", "orders"]).select(
        "user_id", *activity.columns
    )


def geo_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily events, visitors and sessions per GPS region, with subtotals per city, province and day."""
    geo_columns = list(GEO.columns)
    visits = (
        with_event_date(enrich_events(Inputs(spark, data_dir), *geo_columns))
        .groupBy("dt", *geo_columns, "username", "session_id")
        .count()
    )
    grouping_sets = [
        ["dt", *geo_columns[:depth]] for depth in range(len(geo_columns) + 1)
    ]
    return (
        visits.groupingSets(grouping_sets, "dt", *geo_columns)
        .agg(
            (len(geo_columns) - bit_count(grouping_id())).alias("depth"),
            F.sum("count").alias("events"),
            count_distinct("username").alias("users"),
            count_distinct(when(col("session_id") != "", col("session_id"))).alias(
                "sessions"
            ),
        )
        .select("dt", "depth", *geo_columns, "events", "users", "sessions")
    )


def channel_device_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, active members and buyers for every combination of channel, device and service.

    ``totalled`` is a bitmask of the rolled-up columns: 4 for channel, 2 for device and 1 for service.
    """
    cube_columns = ["release_channel", "device_type", "page_service"]
    member_activity = (
        enrich_events(Inputs(spark, data_dir), "user_id", "page_service")
        .groupBy(*cube_columns, "user_id")
        .agg(count("*").alias("events"), count_events("order").alias("orders"))
    )
    subsets = [
        [name for bit, name in enumerate(cube_columns) if mask >> bit & 1]
        for mask in range(2 ** len(cube_columns))
    ]
    return (
        member_activity.groupingSets(
            [["user_id", *subset] for subset in subsets], "user_id", *cube_columns
        )
        .agg(
            grouping_id().alias("totalled"),
            F.sum("events").alias("events"),
            F.sum("orders").alias("orders"),
        )
        .groupBy(col("totalled").cast("int"), *cube_columns)
        .agg(
            F.sum("events").alias("events"),
            count("user_id").alias("active_members"),
            count_if(expr("user_id IS NOT NULL AND orders > 0")).alias("buyers"),
        )
    )


def signup_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each daily signup cohort."""
    inputs = Inputs(spark, data_dir)
    members = USER.build(inputs).select(
        "username", col("f.create_time").cast("date").alias("cohort_day")
    )
    signups = sized(members.where("cohort_day IS NOT NULL"))
    cohorts = signups.rows.groupBy("cohort_day").agg(count("*").alias("cohort_size"))
    active_days = with_event_date(inputs.events()).select("username", "dt").distinct()
    return (
        active_days.join(signups.for_join, "username")
        .where("dt >= cohort_day")
        .groupBy("cohort_day", datediff("dt", "cohort_day").alias("day_number"))
        .agg(count("*").alias("active_members"))
        .join(cohorts, "cohort_day")
        .select("cohort_day", "day_number", "cohort_size", "active_members")
        .withColumn("retention", col("active_members") / col("cohort_size"))
    )


def member_segment_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate service usage by gender and ten-year age band, using each member's age on the event date."""
    enriched_events = enrich_events(
        Inputs(spark, data_dir),
        "user_id",
        "register_gender",
        "register_birthday",
        "page_service",
    )
    return (
        with_event_date(enriched_events.where("user_id IS NOT NULL"))
        .withColumn(
            "age_band",
            (floor(age_in_years("register_birthday", "dt") / 10) * 10).cast("int"),
        )
        .groupBy("register_gender", "age_band", "page_service")
        .agg(
            count("*").alias("events"),
            count_distinct("user_id").alias("active_members"),
            count_events("add_cart").alias("carts"),
        )
    )


def home_vs_gps_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare members' registration provinces with the GPS provinces of their events."""
    return (
        enrich_events(
            Inputs(spark, data_dir), "user_id", "register_province", "gps_province"
        )
        .where("register_province IS NOT NULL AND gps_province IS NOT NULL")
        .groupBy("register_province", "gps_province")
        .agg(
            (col("register_province") != col("gps_province")).alias("away"),
            count("*").alias("events"),
            count_distinct("user_id").alias("active_members"),
        )
        .withColumn(
            "share",
            col("events")
            / F.sum("events").over(Window.partitionBy("register_province")),
        )
    )


def top_pages_per_city(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the URL prefixes with the most distinct visitors in each GPS city."""
    city_columns = ["gps_province", "gps_city"]
    page_counts = (
        enrich_events(Inputs(spark, data_dir), *city_columns, "page_type")
        .where("gps_city IS NOT NULL")
        .groupBy(*city_columns, "url_prefix", "page_type")
        .agg(
            count_distinct("username").alias("users"),
            count("url_prefix").alias("events"),
        )
        .where("events > 0")
    )
    top_pages = top_per_key(
        page_counts,
        city_columns,
        [desc("users"), desc("events"), "url_prefix"],
        top,
        rank="page_rank",
    )
    return top_pages.select(
        *city_columns, "page_rank", "url_prefix", "page_type", "users", "events"
    )
