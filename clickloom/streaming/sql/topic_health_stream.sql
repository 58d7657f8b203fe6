SELECT epoch_ms(time_bucket(INTERVAL 5 MINUTE, m.received_at)) AS window_start, count(*) AS messages,
       count(*) FILTER (reason = 'empty') AS empty,
       count(*) FILTER (reason = 'not_object') AS not_object,
       count(*) FILTER (reason = 'bad_field') AS bad_field
FROM event_messages m LEFT JOIN {{events_quarantine}} USING (msg_id)
GROUP BY window_start
