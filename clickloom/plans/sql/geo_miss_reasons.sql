SELECT release_channel,
       CASE WHEN e.lat IS NULL OR e.lng IS NULL THEN 'no_point'
            WHEN e.lat = 0 AND e.lng = 0 THEN 'zero_point'
            WHEN reverse(cell.geohash) IN (SELECT geohash FROM {{area_flatten}}) THEN 'dropped'
            WHEN reverse(mirror.geohash) IN (SELECT geohash FROM {{dim_geo_area}}) THEN 'swapped'
            WHEN cell.geohash IS NULL THEN 'bad_point' ELSE 'uncovered' END AS reason,
       count(*) AS events, count(DISTINCT cell.geohash) AS cells
FROM mall_events e
LEFT JOIN {{point_cells}} cell ON cell.lat = e.lat AND cell.lng = e.lng
LEFT JOIN {{point_cells}} mirror ON mirror.lat = e.lng AND mirror.lng = e.lat
ANTI JOIN {{dim_geo_area}} loaded ON loaded.geohash = reverse(cell.geohash)
GROUP BY 1, 2
