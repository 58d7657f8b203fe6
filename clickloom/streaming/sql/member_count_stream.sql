SELECT province, status, source_type, count(*) AS member_count FROM {{member_current}} GROUP BY ALL
