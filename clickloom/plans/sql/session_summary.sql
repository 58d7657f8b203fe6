SELECT session_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS events,
       count(*) FILTER (event_id = 'page_load') AS page_loads, count(*) FILTER (event_id = 'order') > 0 AS ordered,
       any_value(user_id ORDER BY step) AS user_id,
       any_value(release_channel ORDER BY step) AS release_channel,
       any_value(gps_province ORDER BY step) AS gps_province,
       any_value(page_type ORDER BY step) AS entry_page_type,
       any_value(page_type ORDER BY step DESC) AS exit_page_type
FROM {{session_events}} GROUP BY session_id
