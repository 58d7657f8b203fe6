-- What each event would find on arrival and on six retries, five seconds apart. A miss gives no row.
WITH entries AS (
    SELECT *, min(changed_at) OVER (
        PARTITION BY id ORDER BY seq NULLS FIRST ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS outdated_at
    FROM {{member_log}}
), looks AS (
    SELECT *, received_at + to_seconds(5 * retries) AS moment
    FROM (SELECT msg_id, username, received_at, unnest(range(7))::INTEGER AS retries FROM mall_events WHERE username <> '')
)
SELECT msg_id, id AS user_id, phone AS register_phone, status AS user_status, city AS register_city,
       job AS register_job, retries
FROM looks JOIN entries USING (username)
WHERE op <> 'd' AND coalesce(changed_at <= moment, true) AND coalesce(outdated_at > moment, true)
QUALIFY row_number() OVER (PARTITION BY msg_id, retries ORDER BY seq DESC NULLS LAST, id DESC) = 1
