-- The messages that are one standard JSON object. DuckDB alone would also accept NaN and trailing commas.
SELECT * FROM event_messages
WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
  AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
