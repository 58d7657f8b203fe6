SELECT column_name, l.limit_bytes, count(bytes) AS filled, count(*) FILTER (bytes > l.limit_bytes) AS over_limit,
       max(bytes)::INTEGER AS max_bytes,
       list(bytes ORDER BY bytes NULLS LAST)[(count(bytes) * 99 + 99) // 100]::INTEGER AS p99_bytes
FROM {{text_limits}} l LEFT JOIN {{text_lengths}} USING (column_name)
GROUP BY column_name, l.limit_bytes
