SELECT * FROM {{dim_geo_area}}
UNION ALL
SELECT geohash, f.province, f.city, f.region FROM geo_store ANTI JOIN {{dim_geo_area}} USING (geohash)
