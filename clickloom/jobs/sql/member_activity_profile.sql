WITH events AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, gps_province) AS in_province,
           count(*) OVER (PARTITION BY user_id, page_service) AS in_service
    FROM {{timed_wide_events}}
)
SELECT u.id AS user_id, u.username, count(msg_id) AS events, count(DISTINCT dt) AS active_days,
       count(DISTINCT order_id) FILTER (event_id = 'order') AS orders, max(event_time) AS last_event_time,
       any_value(gps_province ORDER BY in_province DESC, gps_province) AS usual_province,
       any_value(page_service ORDER BY in_service DESC, page_service) AS top_service
FROM {{dim_user_info}} u LEFT JOIN events ON events.user_id = u.id
GROUP BY u.id, u.username
