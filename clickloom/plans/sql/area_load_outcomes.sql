SELECT a.id AS area_id,
       CASE WHEN a.bd09_lat IS NULL OR a.bd09_lng IS NULL THEN 'no_point'
            WHEN f.area_id IS NULL THEN 'broken_chain'
            WHEN f.geohash IS NULL THEN 'bad_point'
            WHEN f.cell_rank > 1 THEN 'outranked'
            WHEN coalesce(trim(f.province, ' '), '') = '' THEN 'blank_province'
            WHEN coalesce(trim(f.city, ' '), '') = '' THEN 'blank_city'
            ELSE 'loaded' END AS outcome,
       f.geohash, winner.area_id AS winner_id, d.geohash IS NOT NULL AS cell_loaded
FROM areas a
LEFT JOIN {{area_flatten}} f ON f.area_id = a.id
LEFT JOIN {{area_flatten}} winner ON winner.geohash = f.geohash AND winner.cell_rank = 1
LEFT JOIN {{dim_geo_area}} d ON d.geohash = f.geohash
WHERE a.level = 4
