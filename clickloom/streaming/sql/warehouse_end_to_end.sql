SELECT received_at::DATE AS received_day, count(*) AS messages, count(*) - count(w.msg_id) AS quarantined,
       count(w.msg_id) AS published, count(*) FILTER (NOT too_long) AS loaded, count(*) FILTER (too_long) AS rejected,
       count(user_id) AS user_hits, count(gps_province) AS geo_hits, count(page_type) AS page_hits
FROM event_messages m LEFT JOIN {{warehouse_events}} w ON w.msg_id = m.msg_id
GROUP BY received_day
