WITH users AS (
    FROM {{snapshot_users}} UNION ALL BY NAME FROM {{dim_user_info}} ANTI JOIN {{snapshot_users}} USING (username)
), wide AS (
    SELECT w.* REPLACE (
        g.province AS gps_province, g.city AS gps_city, g.region AS gps_region,
        u.id AS user_id, u.phone AS register_phone, u.status AS user_status, u.create_time AS register_time,
        u.gender AS register_gender, u.birthday AS register_birthday, u.province AS register_province,
        u.city AS register_city, u.job AS register_job, u.source_type AS register_source_type
    )
    FROM {{wide_olap_backfill}} w
    JOIN {{event_lookup_keys}} k ON k.msg_id = w.msg_id
    LEFT JOIN users u ON u.username = w.username
    LEFT JOIN {{geo_area_load_job}} g ON g.geohash = k.geo_key
), too_long AS (
    SELECT msg_id
    FROM (SELECT msg_id, to_json(w) AS fields, unnest(json_keys(fields)) AS column_name FROM wide w)
    JOIN {{text_limits}} USING (column_name)
    WHERE strlen(fields ->> column_name) > limit_bytes
)
SELECT msg_id, if(msg_id IN (FROM too_long), 'rejects', 'analytic') AS stored_in, * EXCLUDE (msg_id)
FROM wide
