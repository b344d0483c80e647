SELECT device_type, device_type IN ('mobile', 'desktop', 'tablet', 'tv', 'unknown') AS is_expected,
    count(*) AS row_count, count(DISTINCT platform) AS platforms
FROM staged_ads
WHERE device_type IS NOT NULL
GROUP BY device_type
