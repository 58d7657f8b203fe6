SELECT msg_id, dt, string_agg(column_name, ',' ORDER BY column_name) AS over_limit,
       sum(bytes - limit_bytes)::BIGINT AS excess_bytes
FROM {{text_lengths}} LEFT JOIN {{timed_events}} USING (msg_id)
WHERE bytes > limit_bytes
GROUP BY msg_id, dt
