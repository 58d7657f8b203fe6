SELECT field, json_type,
       field IN ('username', 'session_id', 'eventId', 'eventTime', 'lat', 'lng',
                 'release_channel', 'device_type', 'properties') AS declared,
       count(*) AS messages, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM {{message_fields}} GROUP BY field, json_type
