SELECT retries, count(*) AS events, count(DISTINCT username) AS usernames, retries * 5::DOUBLE AS waited_seconds
FROM mall_events
LEFT JOIN (SELECT msg_id, min(retries) AS retries FROM {{user_looks}} GROUP BY msg_id) USING (msg_id)
WHERE username <> ''
GROUP BY retries
