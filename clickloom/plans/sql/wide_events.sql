SELECT e.msg_id, u.id AS user_id, e.username, e.session_id, e.eventid AS event_id, e.eventtime AS event_time,
       e.lat, e.lng, e.release_channel, e.device_type, j.properties,
       u.phone AS register_phone, u.status AS user_status, u.create_time AS register_time,
       u.gender AS register_gender, u.birthday AS register_birthday, u.province AS register_province,
       u.city AS register_city, u.job AS register_job, u.source_type AS register_source_type,
       g.province AS gps_province, g.city AS gps_city, g.region AS gps_region,
       p.f.pt AS page_type, p.f.sv AS page_service
FROM mall_events e
JOIN {{properties_json}} j USING (msg_id)
JOIN {{event_lookup_keys}} k USING (msg_id)
LEFT JOIN {{dim_user_info}} u ON u.username = e.username
LEFT JOIN {{dim_geo_area}} g ON g.geohash = k.geo_key
LEFT JOIN page_info p ON p.url_prefix = k.url_prefix
