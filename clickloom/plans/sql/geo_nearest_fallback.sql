WITH missed AS (
    SELECT msg_id, lat, lng FROM mall_events JOIN {{event_lookup_keys}} USING (msg_id)
    WHERE geo_key IS NOT NULL AND geo_key NOT IN (SELECT geohash FROM {{dim_geo_area}})
), distances AS (
    SELECT msg_id, area_id, province AS gps_province, city AS gps_city, coalesce(region, '') AS gps_region,
           round(2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(t.lat - e.lat) / 2), 2)
               + cos(radians(t.lat)) * cos(radians(e.lat)) * pow(sin(radians(t.lng - e.lng) / 2), 2)
           ))))::INTEGER AS distance_m
    FROM missed e JOIN {{area_flatten}} t ON t.lat BETWEEN e.lat - 0.1 AND e.lat + 0.1
    WHERE t.geohash IS NOT NULL AND trim(province, ' ') <> '' AND trim(city, ' ') <> ''
), nearest AS (
    SELECT * FROM distances WHERE distance_m <= 10000
    QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY distance_m, area_id) = 1
)
SELECT msg_id, nearest.* EXCLUDE (msg_id) FROM missed LEFT JOIN nearest USING (msg_id)
