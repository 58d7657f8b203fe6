WITH versions AS (
    SELECT 'old' AS dim_version, geohash AS geo_key, f.province, f.city, f.region FROM geo_store
    UNION ALL
    SELECT 'new', * FROM {{geo_area_load_job}}
), events AS (
    SELECT msg_id, geo_key, CASE WHEN received_at < TIMESTAMP '2024-03-01' THEN 'old' ELSE 'new' END AS dim_version
    FROM mall_events JOIN {{event_lookup_keys}} USING (msg_id)
)
SELECT events.*, province AS gps_province, city AS gps_city, region AS gps_region
FROM events LEFT JOIN versions USING (dim_version, geo_key)
