SELECT m.msg_id, received_at,
       CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN d.msg_id IS NULL THEN 'not_object' ELSE 'bad_field' END AS reason,
       bad_field AS field, payload
FROM event_messages m LEFT JOIN {{decoded_messages}} d ON m.msg_id = d.msg_id
WHERE d.msg_id IS NULL OR bad_field IS NOT NULL
