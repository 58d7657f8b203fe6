WITH marked AS (
    SELECT msg_id, t.eventtime AS event_time,
           max(least(t.eventtime, epoch_us(t.received_at) // 1000)) OVER (
               ORDER BY e.received_at, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS watermark
    FROM mall_events e LEFT JOIN {{timed_events}} t USING (msg_id)
)
SELECT *, coalesce(event_time < watermark, false) AS is_late FROM marked
