WITH trails AS (
    SELECT first(dt ORDER BY step) AS dt, first(release_channel ORDER BY step) AS release_channel,
           string_agg(CASE event_id WHEN 'item_view' THEN 'v' WHEN 'add_cart' THEN 'c'
                                    WHEN 'order' THEN 'o' WHEN 'pay' THEN 'p' END, '' ORDER BY step) AS trail
    FROM {{session_events}} GROUP BY session_id
)
SELECT dt, release_channel, count(*) AS sessions, count(*) FILTER (trail LIKE '%v%') AS viewed,
       count(*) FILTER (trail LIKE '%v%c%') AS carted, count(*) FILTER (trail LIKE '%v%c%o%') AS ordered,
       count(*) FILTER (trail LIKE '%v%c%o%p%') AS paid
FROM trails GROUP BY dt, release_channel
