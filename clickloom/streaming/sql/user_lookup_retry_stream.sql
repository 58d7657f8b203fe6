SELECT e.msg_id, e.username, hit.* EXCLUDE (msg_id, retries),
       coalesce(hit.retries, CASE WHEN e.username <> '' THEN 3 ELSE 0 END) AS retries
FROM mall_events e LEFT JOIN {{user_looks}} hit ON hit.msg_id = e.msg_id AND hit.retries <= 3
QUALIFY row_number() OVER (PARTITION BY e.msg_id ORDER BY hit.retries) = 1
