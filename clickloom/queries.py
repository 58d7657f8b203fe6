"""Registry of named queries. Each takes a SparkSession and an input table directory and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs.analytic import (
    olap_column_widths,
    wide_olap_backfill,
    wide_olap_rejects,
)
from clickloom.jobs.daily_traffic import daily_traffic_incremental
from clickloom.jobs.geo import geo_area_load_job, geo_cell_export, wide_geo_restatement
from clickloom.jobs.members import (
    member_activity_profile,
    member_current,
    member_history,
    wide_user_repair,
)
from clickloom.jobs.quarantine import events_quarantine, quarantine_replay
from clickloom.jobs.repairs import member_erasure_job, warehouse_repair_job
from clickloom.jobs.upkeep import warehouse_upkeep_job
from clickloom.models.automation import automated_session_scores
from clickloom.models.labels import member_gender_model, page_label_model
from clickloom.models.locations import location_clusters
from clickloom.models.orders import session_order_model
from clickloom.models.recommendations import sku_recommendations
from clickloom.plans.areas import (
    area_ancestry,
    area_flatten,
    area_load_outcomes,
    dim_geo_area,
    geo_cell_conflicts,
    geo_load_diff,
)
from clickloom.plans.coverage import (
    geo_miss_reasons,
    lookup_coverage_daily,
    lookup_retry_yield,
    unmatched_url_prefixes,
    user_miss_reasons,
)
from clickloom.plans.events import (
    event_clock_faults,
    event_day_by_zone,
    event_lookup_keys,
    events_decode,
    message_field_profile,
    properties_json,
    property_key_profile,
)
from clickloom.plans.fallbacks import geo_nearest_fallback, page_parent_fallback
from clickloom.plans.members import (
    changelog_anomalies,
    dim_user_info,
    member_identity_groups,
    member_net_changes,
    user_dim_mutations,
    username_conflicts,
)
from clickloom.plans.sessions import (
    page_dwell_daily,
    page_importance,
    page_type_transitions,
    purchase_funnel,
    session_summary,
    session_user_stitch,
)
from clickloom.plans.sketches import (
    approx_arrival_delay,
    approx_hot_lookup_keys,
    approx_known_user_screen,
    approx_rolling_visitors,
    approx_store_split_keys,
    approx_visitors_by_province,
)
from clickloom.plans.traffic import (
    channel_device_cube,
    geo_traffic_rollup,
    home_vs_gps_province,
    member_segment_activity,
    signup_retention,
    top_pages_per_city,
)
from clickloom.plans.wide import wide_events
from clickloom.plans.zones import busy_geo_zones
from clickloom.streaming.arrivals import event_dedup_stream, event_watermark_stream
from clickloom.streaming.enrichment import event_enrich_job
from clickloom.streaming.geo_lookup import geo_lookup_reload_stream
from clickloom.streaming.member_sync import member_count_stream, member_sync_job
from clickloom.streaming.orders import order_payment_stream
from clickloom.streaming.publishing import wide_olap_job, wide_topic_job
from clickloom.streaming.raw_topic import stream_start_position, topic_health_stream
from clickloom.streaming.sales import live_sales_job
from clickloom.streaming.traffic import page_traffic_stream, province_traffic_stream
from clickloom.streaming.user_lookup import user_lookup_retry_stream, user_lookup_stream
from clickloom.streaming.visits import user_visit_stream
from clickloom.streaming.warehouse import (
    warehouse_database_job,
    warehouse_end_to_end,
    warehouse_live_run,
    warehouse_sql_job,
)

Query = Callable[[SparkSession, str], DataFrame]

_ALL_QUERIES: list[Query] = [
    approx_arrival_delay,
    approx_hot_lookup_keys,
    approx_known_user_screen,
    approx_rolling_visitors,
    approx_store_split_keys,
    approx_visitors_by_province,
    area_ancestry,
    area_flatten,
    area_load_outcomes,
    automated_session_scores,
    busy_geo_zones,
    changelog_anomalies,
    channel_device_cube,
    daily_traffic_incremental,
    dim_geo_area,
    dim_user_info,
    event_clock_faults,
    event_day_by_zone,
    event_dedup_stream,
    event_enrich_job,
    event_lookup_keys,
    event_watermark_stream,
    events_decode,
    events_quarantine,
    geo_area_load_job,
    geo_cell_conflicts,
    geo_cell_export,
    geo_load_diff,
    geo_lookup_reload_stream,
    geo_miss_reasons,
    geo_nearest_fallback,
    geo_traffic_rollup,
    home_vs_gps_province,
    live_sales_job,
    location_clusters,
    lookup_coverage_daily,
    lookup_retry_yield,
    member_activity_profile,
    member_count_stream,
    member_current,
    member_erasure_job,
    member_gender_model,
    member_history,
    member_identity_groups,
    member_net_changes,
    member_segment_activity,
    member_sync_job,
    message_field_profile,
    olap_column_widths,
    order_payment_stream,
    page_dwell_daily,
    page_importance,
    page_label_model,
    page_parent_fallback,
    page_traffic_stream,
    page_type_transitions,
    properties_json,
    property_key_profile,
    province_traffic_stream,
    purchase_funnel,
    quarantine_replay,
    session_order_model,
    session_summary,
    session_user_stitch,
    signup_retention,
    sku_recommendations,
    stream_start_position,
    top_pages_per_city,
    topic_health_stream,
    unmatched_url_prefixes,
    user_dim_mutations,
    user_lookup_retry_stream,
    user_lookup_stream,
    user_miss_reasons,
    user_visit_stream,
    username_conflicts,
    warehouse_database_job,
    warehouse_end_to_end,
    warehouse_live_run,
    warehouse_repair_job,
    warehouse_sql_job,
    warehouse_upkeep_job,
    wide_events,
    wide_geo_restatement,
    wide_olap_backfill,
    wide_olap_job,
    wide_olap_rejects,
    wide_topic_job,
    wide_user_repair,
]

QUERIES = {query.__name__: query for query in _ALL_QUERIES}
