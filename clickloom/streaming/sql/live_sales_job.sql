WITH marked AS (
    SELECT *, properties ->> 'amount' AS amount, properties ->> 'order_id' AS order_id,
           event_id = 'pay' AND order_id IS NOT NULL
               AND row_number() OVER (PARTITION BY event_id, order_id ORDER BY event_time NULLS LAST, msg_id) = 1 AS pays
    FROM {{event_enrich_job}}
)
SELECT CASE WHEN event_time BETWEEN 0 AND 253402300799999 THEN epoch_ms(event_time)::DATE END AS dt,
       gps_province, release_channel, count(*) AS events, count(DISTINCT user_id) AS members,
       count(*) FILTER (pays) AS payments,
       sum(CASE WHEN pays AND amount SIMILAR TO '[0-9]{1,9}(\.[0-9]{1,2})?'
                THEN amount::DECIMAL(11, 2) * 100 ELSE 0 END)::BIGINT AS revenue_cents
FROM marked
GROUP BY ALL
