SELECT id, username, count(*) OVER (PARTITION BY username) AS holders,
       id IN (SELECT id FROM {{dim_user_info}}) AS visible,
       (SELECT count(*) FROM mall_events e WHERE e.username = m.username) AS events
FROM {{member_current}} m
WHERE username <> ''
QUALIFY holders > 1
