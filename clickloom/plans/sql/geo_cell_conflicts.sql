SELECT geohash, count(*) AS towns, count(DISTINCT [province, city, region]) AS claims,
       CASE WHEN count(DISTINCT [province]) > 1 THEN 'province'
            WHEN count(DISTINCT [city]) > 1 THEN 'city' ELSE 'region' END AS conflict,
       geohash IN (SELECT geohash FROM {{dim_geo_area}}) AS loaded,
       (SELECT count(*) FROM {{event_lookup_keys}} k WHERE k.geo_key = f.geohash) AS events
FROM {{area_flatten}} f
WHERE geohash IS NOT NULL
GROUP BY geohash HAVING claims > 1
