WITH gaps AS (
    SELECT *, eventtime - lag(eventtime) OVER (PARTITION BY username ORDER BY eventtime, msg_id) AS gap
    FROM {{timed_events}} WHERE username <> ''
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY username ORDER BY eventtime, msg_id) AS visit
    FROM gaps
)
SELECT username, min(eventtime) AS visit_start, max(eventtime) AS visit_end, count(*) AS events,
       count(*) FILTER (eventid = 'page_load') AS page_loads
FROM numbered GROUP BY username, visit
