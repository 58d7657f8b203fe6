-- Each event twice: as it was loaded, which decides its table, and with its member only if that one is still there.
WITH wide AS (
    SELECT is_erased, w.* REPLACE (
        if(s.id IS NOT DISTINCT FROM u.id, w.username, NULL) AS username,
        u.id AS user_id, u.phone AS register_phone, u.status AS user_status, u.create_time AS register_time,
        u.gender AS register_gender, u.birthday AS register_birthday, u.province AS register_province,
        u.city AS register_city, u.job AS register_job, u.source_type AS register_source_type
    )
    FROM {{wide_olap_backfill}} w
    CROSS JOIN (VALUES (false), (true)) AS states(is_erased)
    LEFT JOIN {{snapshot_users}} s ON s.username = w.username
    LEFT JOIN {{member_current}} c ON c.id = s.id
    LEFT JOIN {{snapshot_users}} u ON u.id = if(is_erased, c.id, s.id)
), too_long AS (
    SELECT msg_id
    FROM (SELECT msg_id, to_json(w) AS fields, unnest(json_keys(fields)) AS column_name FROM wide w WHERE NOT is_erased)
    JOIN {{text_limits}} USING (column_name)
    WHERE strlen(fields ->> column_name) > limit_bytes
)
SELECT msg_id, if(msg_id IN (FROM too_long), 'rejects', 'analytic') AS stored_in, * EXCLUDE (msg_id, is_erased)
FROM wide
WHERE is_erased
