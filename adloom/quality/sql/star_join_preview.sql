SELECT (
    row_number() OVER (ORDER BY timestamp_utc DESC, platform, ad_id, device_type, spend, impressions)
)::INT AS position,
    ad_id, platform AS platform_name, timestamp_utc, device_type, spend, impressions
FROM staged_ads
WHERE timestamp_utc IS NOT NULL AND device_type IS NOT NULL
QUALIFY position <= 10
