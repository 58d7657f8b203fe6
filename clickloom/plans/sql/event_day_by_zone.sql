SELECT dt AS utc_day,
       timezone('Asia/Shanghai', timezone('UTC', epoch_ms(t.eventtime)))::DATE AS local_day,
       count(*) AS events, min(e.eventtime) AS first_time, max(e.eventtime) AS last_time
FROM mall_events e LEFT JOIN {{timed_events}} t USING (msg_id)
GROUP BY ALL
