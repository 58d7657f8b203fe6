SELECT url_prefix, count(*) AS events, count(DISTINCT username) AS users, min(received_at) AS first_seen,
       max(received_at) AS last_seen, min(properties['url']) AS example_url
FROM mall_events JOIN {{event_lookup_keys}} USING (msg_id) ANTI JOIN page_info USING (url_prefix)
WHERE url_prefix IS NOT NULL GROUP BY url_prefix
