WITH entries AS (
    SELECT m.msg_id, p.key, p.value ->> '$' AS text
    FROM {{decoded_messages}} m, json_each(m.properties) p
    QUALIFY row_number() OVER (PARTITION BY m.msg_id, p.key ORDER BY p.id DESC) = 1
), texts AS (
    SELECT msg_id, string_agg(to_json(key) || ':' || to_json(text), ',' ORDER BY key) AS listed
    FROM entries WHERE text IS NOT NULL GROUP BY msg_id
)
SELECT m.* EXCLUDE (properties, bad_field),
       CASE WHEN properties IS NULL THEN 'null' ELSE '{' || coalesce(listed, '') || '}' END AS properties
FROM {{decoded_messages}} m LEFT JOIN texts USING (msg_id)
WHERE bad_field IS NULL
