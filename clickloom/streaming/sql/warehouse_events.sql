-- The warehouse's wide events in the analytic table's layout, and whether each is too long for it.
WITH wide AS (
    SELECT w.msg_id, g.province AS gps_province, g.city AS gps_city, g.region AS gps_region,
           CASE WHEN event_time BETWEEN 0 AND 253402300799999 THEN epoch_ms(event_time)::DATE END AS dt,
           w.* EXCLUDE (msg_id, gps_province, gps_city, gps_region)
    FROM {{event_enrich_job}} w
    LEFT JOIN {{point_cells}} cell ON cell.lat = w.lat AND cell.lng = w.lng
    LEFT JOIN {{geo_area_load_job}} g ON g.geohash = reverse(cell.geohash)
)
SELECT *, msg_id IN (
    SELECT msg_id
    FROM (SELECT msg_id, to_json(w) AS fields, unnest(json_keys(fields)) AS column_name FROM wide w)
    JOIN {{text_limits}} USING (column_name)
    WHERE strlen(fields ->> column_name) > limit_bytes
) AS too_long
FROM wide
