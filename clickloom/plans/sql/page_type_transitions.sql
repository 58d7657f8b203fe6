WITH trails AS (
    SELECT session_id, list(page_type ORDER BY step) AS types
    FROM {{session_events}} WHERE page_type IS NOT NULL GROUP BY session_id
), steps AS (
    SELECT session_id, unnest(list_prepend(NULL, types)) AS from_type, unnest(list_append(types, NULL)) AS to_type
    FROM trails
)
SELECT from_type, to_type, count(*) AS moves, count(DISTINCT session_id) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share
FROM steps GROUP BY from_type, to_type
