SELECT s.msg_id, s.username, coalesce(u.id, s.user_id) AS user_id,
       coalesce(u.phone, s.register_phone) AS register_phone, coalesce(u.status, s.user_status) AS user_status,
       coalesce(u.city, s.register_city) AS register_city, coalesce(u.job, s.register_job) AS register_job,
       u.id IS NOT NULL AS repaired
FROM {{user_lookup_stream}} s
LEFT JOIN {{dim_user_info}} u ON u.username = CASE WHEN s.user_id IS NULL THEN s.username END
