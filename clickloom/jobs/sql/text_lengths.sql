-- One row per wide event and text column.
SELECT msg_id, column_name, limit_bytes, strlen(fields ->> column_name) AS bytes
FROM (SELECT msg_id, to_json(w) AS fields, unnest(json_keys(fields)) AS column_name FROM {{wide_events}} w)
JOIN {{text_limits}} USING (column_name)
