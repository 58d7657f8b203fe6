SELECT geohash AS row_key, 'f' AS family, qualifier, hex(encode(name)) AS value_hex
FROM {{dim_geo_area}} UNPIVOT (name FOR qualifier IN (province, city, region))
