WITH states AS (
    SELECT id, seq, changed_at, CASE WHEN op <> 'd' THEN struct_pack(
               username, phone, status, create_time, gender, birthday, province, city, job, source_type) END AS state
    FROM {{member_log}}
), turns AS (
    SELECT * FROM states
    QUALIFY state IS NULL OR state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY seq NULLS FIRST)
), periods AS (
    SELECT id, count(state) OVER by_id::INTEGER AS version, changed_at AS valid_from,
           lead(changed_at) OVER by_id AS valid_to, state
    FROM turns WINDOW by_id AS (PARTITION BY id ORDER BY seq NULLS FIRST)
)
SELECT * EXCLUDE (state), unnest(state) FROM periods WHERE state IS NOT NULL
