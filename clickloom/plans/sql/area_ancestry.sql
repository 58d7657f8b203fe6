WITH RECURSIVE walk AS (
    SELECT id AS area_id, id AS top_id, parentid, level, [id] AS met, coalesce(areaname, '') AS path FROM areas
    UNION ALL
    SELECT area_id, a.id, a.parentid, a.level, list_append(met, a.id), coalesce(a.areaname, '') || '/' || path
    FROM walk JOIN areas a ON a.id = walk.parentid
    WHERE NOT list_contains(met, a.id)
), ended AS (
    SELECT * FROM walk ANTI JOIN areas ON areas.id = walk.parentid
)
SELECT a.id AS area_id,
       CASE WHEN top_id IS NULL THEN 'cycle' WHEN e.level = 1 THEN 'rooted' ELSE 'orphaned' END AS status,
       top_id, len(met)::INTEGER AS depth, path
FROM areas a LEFT JOIN ended e ON e.area_id = a.id
