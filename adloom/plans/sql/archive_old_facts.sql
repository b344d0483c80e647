SELECT 'day' AS grain, date_trunc('day', timestamp_utc)::TIMESTAMP AS period_start, platform, ad_id, device_type,
    currency, count(*) AS facts, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
    sum(video_views)::BIGINT AS video_views, sum(spend)::DECIMAL(28, 6) AS spend
FROM staged_ads
WHERE timestamp_utc < '2024-02-01'
GROUP BY ALL
UNION ALL
SELECT 'hour', timestamp_utc, platform, ad_id, device_type, currency, 1, impressions, clicks, video_views, spend
FROM staged_ads
WHERE timestamp_utc >= '2024-02-01'
