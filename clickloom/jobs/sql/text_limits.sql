-- The analytic table's text columns and their widths in UTF-8 bytes.
SELECT unnest(names) AS column_name, limit_bytes
FROM (VALUES
    (['gps_province', 'gps_city', 'gps_region'], 16),
    (['event_id'], 10),
    (['properties'], 40),
    (['username', 'session_id', 'release_channel', 'device_type', 'register_phone',
      'register_province', 'register_city', 'register_job', 'page_type', 'page_service'], 20)
) AS widths(names, limit_bytes)
