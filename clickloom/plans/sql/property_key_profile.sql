WITH entries AS (
    SELECT eventid, kind_events, unnest(map_keys(properties)) AS key, unnest(map_values(properties)) AS value
    FROM (SELECT *, count(*) OVER (PARTITION BY eventid) AS kind_events FROM mall_events)
)
SELECT eventid AS event_id, key AS property_key, count(*) AS entries, count(*) - count(value) AS null_values,
       count(DISTINCT value) AS distinct_values, max(strlen(value))::INTEGER AS max_bytes,
       count(*) / max(kind_events) AS share
FROM entries GROUP BY eventid, key
