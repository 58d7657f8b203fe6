SELECT msg_id, gps_province, gps_city, gps_region, dt, w.* EXCLUDE (msg_id, gps_province, gps_city, gps_region)
FROM {{wide_events}} w LEFT JOIN {{timed_events}} USING (msg_id)
