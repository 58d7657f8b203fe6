SELECT coalesce(o.geohash, n.geohash) AS geohash,
       CASE WHEN o.geohash IS NULL THEN 'added'
            WHEN n.geohash IS NULL THEN 'stale'
            WHEN o.f.province = n.province AND o.f.city = n.city AND o.f.region = n.region THEN 'same'
            ELSE 'changed' END AS outcome,
       o.f.province AS old_province, o.f.city AS old_city, o.f.region AS old_region,
       n.province AS new_province, n.city AS new_city, n.region AS new_region
FROM geo_store o FULL JOIN {{dim_geo_area}} n ON o.geohash = n.geohash
