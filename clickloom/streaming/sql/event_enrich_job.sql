SELECT e.msg_id, u.id AS user_id, e.* EXCLUDE (msg_id),
       u.phone AS register_phone, u.status AS user_status, u.create_time AS register_time,
       u.gender AS register_gender, u.birthday AS register_birthday, u.province AS register_province,
       u.city AS register_city, u.job AS register_job, u.source_type AS register_source_type,
       g.province AS gps_province, g.city AS gps_city, g.region AS gps_region,
       p.f.pt AS page_type, p.f.sv AS page_service
FROM {{events_decode}} e
LEFT JOIN {{dim_user_info}} u ON u.username = e.username
LEFT JOIN {{point_cells}} cell ON cell.lat = e.lat AND cell.lng = e.lng
LEFT JOIN {{dim_geo_area}} g ON g.geohash = reverse(cell.geohash)
LEFT JOIN page_info p
    ON p.url_prefix = nullif(regexp_extract(e.properties ->> 'url', '^[^\n\r\x{85}\x{2028}\x{2029}]*/'), '')
