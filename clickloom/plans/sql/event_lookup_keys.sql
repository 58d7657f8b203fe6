SELECT msg_id, geohash, reverse(geohash) AS geo_key,
       nullif(regexp_extract(properties['url'], '^[^\n\r\x{85}\x{2028}\x{2029}]*/'), '') AS url_prefix
FROM mall_events LEFT JOIN {{point_cells}} USING (lat, lng)
