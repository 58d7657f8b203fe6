WITH changes AS (
    SELECT seq, id, op, count(*) AS copies,
           coalesce(lag(op) OVER (PARTITION BY id ORDER BY seq) <> 'd', id IN (SELECT id FROM members)) AS live
    FROM member_changes GROUP BY seq, id, op
)
SELECT seq, id, op,
       CASE WHEN op NOT IN ('c', 'u', 'd') THEN 'unknown_op'
            WHEN op = 'c' AND live THEN 'create_of_live'
            WHEN op = 'u' AND NOT live THEN 'update_of_absent'
            WHEN op = 'd' AND NOT live THEN 'delete_of_absent'
            WHEN copies > 1 THEN 'replayed' END AS anomaly,
       copies
FROM changes WHERE anomaly IS NOT NULL
