-- Each JSON object with its converted fields and the first field that doesn't convert.
WITH converted AS (
    SELECT *,
           CASE WHEN json_type = 'number' AND NOT regexp_full_match(text, '-?\d+')
                    THEN TRY_CAST(trunc(TRY_CAST(text AS DOUBLE)) AS BIGINT)
                WHEN regexp_full_match(text, ' *[+-]?\d+ *') THEN TRY_CAST(text AS BIGINT) END AS whole,
           CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(text AS DOUBLE) END AS number
    FROM {{message_fields}} WHERE json_type <> 'null'
)
SELECT msg_id,
       max(text) FILTER (field = 'username') AS username,
       max(text) FILTER (field = 'session_id') AS session_id,
       max(text) FILTER (field = 'eventId') AS event_id,
       max(whole) FILTER (field = 'eventTime') AS event_time,
       max(number) FILTER (field = 'lat') AS lat,
       max(number) FILTER (field = 'lng') AS lng,
       max(text) FILTER (field = 'release_channel') AS release_channel,
       max(text) FILTER (field = 'device_type') AS device_type,
       max(text) FILTER (field = 'properties' AND json_type = 'object') AS properties,
       CASE WHEN bool_or(field = 'eventTime' AND whole IS NULL) THEN 'eventTime'
            WHEN bool_or(field = 'lat' AND number IS NULL) THEN 'lat'
            WHEN bool_or(field = 'lng' AND number IS NULL) THEN 'lng'
            WHEN bool_or(field = 'properties' AND json_type <> 'object') THEN 'properties' END AS bad_field
FROM {{message_objects}} LEFT JOIN converted USING (msg_id)
GROUP BY msg_id
