SELECT e.msg_id, e.username, hit.* EXCLUDE (msg_id, retries)
FROM mall_events e LEFT JOIN {{user_looks}} hit ON hit.msg_id = e.msg_id AND hit.retries = 0
