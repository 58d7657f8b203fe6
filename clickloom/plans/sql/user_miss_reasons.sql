WITH alphabet AS (
    SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals
), spellings AS (
    SELECT translate(trim(username, ' '), (FROM alphabet), lower((FROM alphabet))) FROM {{dim_user_info}}
), explained AS (
    SELECT e.username, e.received_at,
           CASE WHEN EXISTS (FROM {{member_log}} l
                             WHERE l.username = e.username AND l.op <> 'd' AND l.changed_at > e.received_at)
                    THEN 'not_yet_synced'
                WHEN EXISTS (FROM {{member_log}} l WHERE l.username = e.username AND l.op <> 'd') THEN 'released'
                WHEN translate(trim(e.username, ' '), (FROM alphabet), lower((FROM alphabet))) IN (FROM spellings)
                    THEN 'spelling'
                ELSE 'unknown' END AS reason
    FROM mall_events e JOIN {{user_lookup_stream}} s USING (msg_id)
    WHERE e.username <> '' AND s.user_id IS NULL
)
SELECT username, reason, count(*) AS events, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM explained GROUP BY username, reason
