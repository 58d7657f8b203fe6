SELECT register_province, gps_province, register_province <> gps_province AS away, count(*) AS events,
       count(DISTINCT user_id) AS active_members,
       count(*) / sum(count(*)) OVER (PARTITION BY register_province) AS share
FROM {{wide_events}} WHERE register_province IS NOT NULL AND gps_province IS NOT NULL
GROUP BY register_province, gps_province
