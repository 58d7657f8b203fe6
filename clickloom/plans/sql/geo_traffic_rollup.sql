SELECT dt, (3 - grouping(gps_province) - grouping(gps_city) - grouping(gps_region))::INTEGER AS depth,
       gps_province, gps_city, gps_region, count(*) AS events, count(DISTINCT username) AS users,
       count(DISTINCT nullif(session_id, '')) AS sessions
FROM {{timed_wide_events}} GROUP BY dt, ROLLUP (gps_province, gps_city, gps_region)
