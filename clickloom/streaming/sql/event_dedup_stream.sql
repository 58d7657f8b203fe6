SELECT msg_id, received_at, username, session_id, eventid AS event_id, eventtime AS event_time
FROM mall_events
QUALIFY coalesce(received_at > INTERVAL 1 HOUR + lag(received_at) OVER (
    PARTITION BY username, session_id, eventid, eventtime, lat, lng, release_channel, device_type,
                 list_sort(map_entries(properties))
    ORDER BY received_at, msg_id), true)
