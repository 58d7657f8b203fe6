-- The user dimension before the first change.
SELECT username, * EXCLUDE (username, seq, op, changed_at)
FROM {{member_log}}
WHERE seq IS NULL AND username <> ''
QUALIFY row_number() OVER (PARTITION BY username ORDER BY id DESC) = 1
