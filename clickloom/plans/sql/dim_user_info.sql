SELECT username, * EXCLUDE (username, last_seq)
FROM {{member_current}}
WHERE username <> ''
QUALIFY row_number() OVER (PARTITION BY username ORDER BY last_seq DESC NULLS LAST, id DESC) = 1
