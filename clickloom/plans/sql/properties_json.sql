SELECT msg_id, text AS properties, strlen(text)::INTEGER AS json_bytes
FROM (
    SELECT msg_id, CASE WHEN properties IS NULL THEN 'null' ELSE to_json(map_from_entries(
               list_sort([entry FOR entry IN map_entries(properties) IF entry.value IS NOT NULL])))::VARCHAR END AS text
    FROM mall_events
)
