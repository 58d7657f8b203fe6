SELECT * EXCLUDE (seq, op, changed_at), seq AS last_seq
FROM {{member_log}}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST) = 1 AND op <> 'd'
