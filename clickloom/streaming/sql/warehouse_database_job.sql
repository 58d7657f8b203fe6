SELECT * EXCLUDE (too_long)
FROM {{warehouse_events}}
WHERE NOT too_long AND (isinf(lat) OR isinf(lng)) IS NOT TRUE
