SELECT geohash, province, city, coalesce(region, '') AS region
FROM {{area_flatten}}
WHERE cell_rank = 1 AND trim(province, ' ') <> '' AND trim(city, ' ') <> ''
