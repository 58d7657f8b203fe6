SELECT t.id AS area_id, p.areaname AS province, c.areaname AS city, r.areaname AS region,
       t.bd09_lat AS lat, t.bd09_lng AS lng, reverse(cell.geohash) AS geohash,
       CASE WHEN cell.geohash IS NOT NULL THEN row_number() OVER (
           PARTITION BY cell.geohash
           ORDER BY p.areaname NULLS FIRST, c.areaname NULLS FIRST, r.areaname NULLS FIRST, t.id
       )::INTEGER END AS cell_rank
FROM areas t
JOIN areas r ON r.id = t.parentid
JOIN areas c ON c.id = r.parentid
JOIN areas p ON p.id = c.parentid
LEFT JOIN {{point_cells}} cell ON cell.lat = t.bd09_lat AND cell.lng = t.bd09_lng
WHERE t.level = 4 AND t.bd09_lat IS NOT NULL AND t.bd09_lng IS NOT NULL
