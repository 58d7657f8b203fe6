SELECT msg_id, geo_key, g.province AS gps_province, g.city AS gps_city, g.region AS gps_region,
       coalesce(d.outcome IN ('added', 'changed'), false) AS restated
FROM {{event_lookup_keys}} k
LEFT JOIN {{geo_area_load_job}} g ON g.geohash = k.geo_key
LEFT JOIN {{geo_load_diff}} d ON d.geohash = k.geo_key
