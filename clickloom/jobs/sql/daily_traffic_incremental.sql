SELECT dt, release_channel, count(*) AS events, count(*) FILTER (received_at::DATE > dt) AS late_events,
       count(DISTINCT username) AS users
FROM {{timed_events}} GROUP BY dt, release_channel
