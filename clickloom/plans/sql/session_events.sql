-- The wide events that belong to a session, numbered in its order.
SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_time, msg_id) AS step
FROM {{timed_wide_events}} WHERE session_id <> ''
