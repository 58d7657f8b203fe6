WITH named AS (
    SELECT msg_id, coalesce(
        first_value(nullif(username, '') IGNORE NULLS) OVER (along ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
        last_value(nullif(username, '') IGNORE NULLS) OVER (along ROWS UNBOUNDED PRECEDING)) AS stitched_username
    FROM {{session_events}} WINDOW along AS (PARTITION BY session_id ORDER BY step)
)
SELECT msg_id, session_id, stitched_username, u.id AS user_id
FROM mall_events e LEFT JOIN named USING (msg_id) LEFT JOIN {{dim_user_info}} u ON u.username = stitched_username
WHERE coalesce(e.username, '') = ''
