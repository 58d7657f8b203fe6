SELECT dt, page_type, page_service, count(*) AS events, count(*) FILTER (dwell <= 1800000) AS measured,
       coalesce(sum(dwell) FILTER (dwell <= 1800000), 0)::BIGINT AS total_ms,
       median(dwell::DOUBLE) FILTER (dwell <= 1800000) AS median_ms
FROM (
    SELECT *, lead(event_time) OVER (PARTITION BY session_id ORDER BY step) - event_time AS dwell
    FROM {{session_events}}
)
GROUP BY dt, page_type, page_service
