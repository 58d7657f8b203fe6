SELECT gps_province, gps_city,
       row_number() OVER (PARTITION BY gps_province, gps_city
                          ORDER BY count(DISTINCT username) DESC, count(*) DESC, url_prefix)::INTEGER AS page_rank,
       url_prefix, page_type, count(DISTINCT username) AS users, count(*) AS events
FROM {{wide_events}} JOIN {{event_lookup_keys}} USING (msg_id)
WHERE gps_city IS NOT NULL AND url_prefix IS NOT NULL
GROUP BY gps_province, gps_city, url_prefix, page_type
QUALIFY page_rank <= 10
