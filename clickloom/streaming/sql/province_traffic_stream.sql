SELECT (event_time // 900000 - slides_back) * 900000 AS window_start, gps_province, count(*) AS events,
       count(*) FILTER (event_id = 'order') AS orders
FROM (SELECT *, unnest([0, 1, 2, 3]) AS slides_back FROM {{timed_wide_events}}) GROUP BY ALL
