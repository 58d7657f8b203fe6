WITH entries AS (
    SELECT *, lead(seq) OVER by_id AS next_seq, lag(username) OVER by_id AS last_username,
           struct_pack(id, phone, status, create_time, gender, birthday, province, city, job, source_type) AS member
    FROM {{member_log}} WINDOW by_id AS (PARTITION BY id ORDER BY seq NULLS FIRST)
), touched AS (
    SELECT DISTINCT seq, unnest([username, last_username]) AS username FROM entries WHERE seq IS NOT NULL
), compared AS (
    SELECT t.seq, t.username,
           first(member ORDER BY e.seq DESC NULLS LAST, e.id DESC)
               FILTER (coalesce(e.seq < t.seq, true) AND coalesce(e.next_seq >= t.seq, true)) AS old,
           first(member ORDER BY e.seq DESC NULLS LAST, e.id DESC)
               FILTER (coalesce(e.seq <= t.seq, true) AND coalesce(e.next_seq > t.seq, true)) AS new
    FROM touched t JOIN entries e ON e.username = t.username AND e.op <> 'd'
    WHERE t.username <> '' GROUP BY t.seq, t.username
)
SELECT seq, username, CASE WHEN new IS NULL THEN 'delete' ELSE 'put' END AS action, unnest(new)
FROM compared WHERE old IS DISTINCT FROM new
