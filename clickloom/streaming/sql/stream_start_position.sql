SELECT start_mode, received_at::DATE AS received_day, count(*) AS messages,
       min(msg_id) AS first_msg_id, max(msg_id) AS last_msg_id
FROM (
    SELECT 'earliest' AS start_mode, * FROM event_messages
    UNION ALL
    SELECT 'latest', * FROM event_messages WHERE received_at >= TIMESTAMP '2024-03-01'
)
GROUP BY ALL
