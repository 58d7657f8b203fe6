WITH events AS (
    SELECT *, properties['order_id'] AS order_id FROM {{timed_events}} WHERE properties['order_id'] IS NOT NULL
), placed AS (
    SELECT order_id, username, eventtime AS order_time FROM events WHERE eventid = 'order'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY eventtime, msg_id) = 1
), matched AS (
    SELECT *, (SELECT min(eventtime) FROM events p
               WHERE p.order_id = o.order_id AND p.eventid = 'pay'
                 AND p.eventtime BETWEEN o.order_time AND o.order_time + 1800000) AS pay_time
    FROM placed o
)
SELECT *, pay_time IS NOT NULL AS paid FROM matched
