SELECT v.url_prefix, events, p.url_prefix AS matched_prefix,
       (len(string_split(v.url_prefix, '/')) - len(string_split(p.url_prefix, '/')))::INTEGER AS levels_up,
       p.f.pt AS page_type, p.f.sv AS page_service
FROM (SELECT url_prefix, count(*) AS events FROM {{event_lookup_keys}} WHERE url_prefix IS NOT NULL GROUP BY ALL) v
LEFT JOIN page_info p ON ends_with(p.url_prefix, '/') AND starts_with(v.url_prefix, p.url_prefix)
QUALIFY row_number() OVER (PARTITION BY v.url_prefix ORDER BY strlen(p.url_prefix) DESC) = 1
