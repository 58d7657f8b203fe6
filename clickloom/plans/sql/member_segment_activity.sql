SELECT register_gender,
       CASE WHEN register_birthday <= dt THEN
           (strftime(dt, '%Y%m%d')::INTEGER - strftime(register_birthday, '%Y%m%d')::INTEGER) // 100000 * 10
       END AS age_band,
       page_service, count(*) AS events, count(DISTINCT user_id) AS active_members,
       count(*) FILTER (event_id = 'add_cart') AS carts
FROM {{timed_wide_events}} WHERE user_id IS NOT NULL GROUP BY ALL
