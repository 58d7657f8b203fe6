SELECT event_time // 300000 * 300000 AS window_start, page_type, page_service, count(*) AS events,
       count(*) FILTER (event_id = 'page_load') AS page_loads, count(DISTINCT username) AS users
FROM {{timed_wide_events}} GROUP BY ALL
