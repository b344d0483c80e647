-- uses: standardize_feeds, transform_feeds_sql
SELECT platform, timestamp_utc::DATE AS day, count(*) FILTER (is_full) AS full_rows,
    count(*) FILTER (NOT is_full) AS sql_rows,
    coalesce(sum(spend) FILTER (is_full), 0)::DECIMAL(28, 6) AS full_spend,
    coalesce(sum(spend) FILTER (NOT is_full AND currency = 'USD'), 0)::DECIMAL(28, 6) AS sql_spend,
    (full_spend - sql_spend)::DECIMAL(28, 6) AS spend_difference,
    count(*) FILTER (is_full AND device_type = 'unknown') AS full_unknown_devices,
    count(*) FILTER (NOT is_full AND device_type = 'unknown') AS sql_unknown_devices,
    count(*) FILTER (NOT is_full AND currency IS DISTINCT FROM 'USD') AS sql_unconverted
FROM (SELECT true AS is_full, * FROM standardize_feeds UNION ALL SELECT false, * FROM transform_feeds_sql)
WHERE platform IN ('meta', 'tiktok', 'youtube')
GROUP BY platform, day
