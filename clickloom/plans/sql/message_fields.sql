-- The top-level fields of each JSON object; of a repeated name the last.
SELECT m.msg_id, m.received_at, f.key AS field, f.value AS json, f.value ->> '$' AS text,
       CASE WHEN f.type = 'VARCHAR' THEN 'string'
            WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(f.type) END AS json_type
FROM {{message_objects}} m, json_each(m.payload) f
QUALIFY row_number() OVER (PARTITION BY m.msg_id, f.key ORDER BY f.id DESC) = 1
