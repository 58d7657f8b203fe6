WITH bounded AS (
    SELECT *, epoch_us(date_trunc('millisecond', received_at)) // 1000 AS arrived,
           arrived - 30 * 86400000::BIGINT AS earliest, arrived + 60000 AS latest
    FROM mall_events
)
SELECT release_channel, device_type,
       CASE WHEN coalesce(eventtime, 0) <= 0 THEN 'unset'
            WHEN eventtime::HUGEINT * 1000 BETWEEN earliest AND latest THEN 'seconds'
            WHEN eventtime BETWEEN earliest * 1000 AND latest * 1000 THEN 'microseconds'
            WHEN eventtime > arrived THEN 'ahead' ELSE 'behind' END AS fault,
       count(*) AS events, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM bounded
WHERE (eventtime BETWEEN earliest AND latest) IS NOT TRUE
GROUP BY ALL
