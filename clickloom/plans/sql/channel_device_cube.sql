SELECT grouping(release_channel, device_type, page_service)::INTEGER AS totalled,
       release_channel, device_type, page_service, count(*) AS events, count(DISTINCT user_id) AS active_members,
       count(DISTINCT user_id) FILTER (event_id = 'order') AS buyers
FROM {{wide_events}} GROUP BY CUBE (release_channel, device_type, page_service) HAVING count(*) > 0
