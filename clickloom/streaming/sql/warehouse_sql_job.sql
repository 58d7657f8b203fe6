SELECT stage, gps_province, properties ->> 'keyword' AS keyword, count(*) AS searches, count(DISTINCT user_id) AS members
FROM {{warehouse_events}} JOIN event_messages USING (msg_id), (VALUES ('midway'), ('final')) AS stages(stage)
WHERE event_id = 'search' AND keyword IS NOT NULL AND (stage = 'final' OR received_at < '2024-03-01')
GROUP BY ALL
