WITH keyed AS (
    SELECT received_at::DATE AS received_day, * FROM mall_events JOIN {{event_lookup_keys}} USING (msg_id)
), looks AS (
    SELECT received_day, 'user' AS lookup, nullif(username, '') AS key,
           username IN (SELECT username FROM {{dim_user_info}}) AS hit FROM keyed
    UNION ALL
    SELECT received_day, 'geo', geo_key, geo_key IN (SELECT geohash FROM {{dim_geo_area}}) FROM keyed
    UNION ALL
    SELECT received_day, 'page', url_prefix, url_prefix IN (SELECT url_prefix FROM page_info) FROM keyed
)
SELECT received_day, lookup, count(*) AS events, count(*) - count(key) AS no_key, count(key) FILTER (hit) AS hits,
       count(key) FILTER (NOT hit) AS misses, count(DISTINCT key) FILTER (NOT hit) AS missed_keys,
       hits / count(*) AS hit_rate
FROM looks GROUP BY received_day, lookup
